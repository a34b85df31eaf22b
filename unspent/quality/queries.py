"""Entry points for data quality checks. Each takes a Spark session and the raw data directory."""

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import project
from unspent.models.graph import Models
from unspent.models.ledger import MAX_CYCLES_PER_LESSON
from unspent.models.storage import LEDGER, MART
from unspent.operators import checks
from unspent.operators.relational import materialize, union_all
from unspent.params import DEFAULT_PARAMS, Params
from unspent.quality import audits, suite
from unspent.sources.raw import RawTables
from unspent.sources.schemas import ACCEPTED_VALUES


def data_test_suite(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    strict: bool = False,
) -> DataFrame:
    """Build the models without publishing them, run every declared test and return one row per test.

    If any test fails, an error is logged; with ``strict``, ``DataTestFailure`` is raised as well.
    """
    models = Models.read(spark, data_dir, params)
    # Several tests read each model, so materialize the expensive ones, pruned to the columns needed downstream.
    ledger_columns = sorted(
        {
            *suite.MODEL_TESTS[LEDGER].columns,
            "booked_at",
            "valid_from",
            "hours_allocated",
        }
    )
    models.continue_from(LEDGER, materialize(project(models.ledger, *ledger_columns)))
    model_dfs = {
        name: project(models.published(name), *tests.columns)
        for name, tests in suite.MODEL_TESTS.items()
    }
    model_dfs[MART] = materialize(model_dfs[MART])
    report = suite.check_models(model_dfs, models.students)
    report.log()
    if strict and not report.passed:
        raise checks.DataTestFailure("the models failed their data tests")
    return report.to_frame(spark)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs. Checks the raw tables because staging deduplicates them."""
    return audits.find_duplicate_ids(RawTables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null values in the raw tables by record, so they can be fixed at the source."""
    return audits.find_missing_values(RawTables(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges and double bookings, which deduplication misses because their IDs differ."""
    return audits.find_simultaneous_events(RawTables(spark, data_dir))


def check_relationships(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Find orphan student IDs in each model. Their payments and lessons are excluded from the mart."""
    models = Models.read(spark, data_dir, params)
    return union_all(
        project(
            checks.find_orphan_keys(
                models.published(name), "student_id", models.students
            ),
            f"'{name}' AS model",
            "*",
        )
        for name, tests in suite.MODEL_TESTS.items()
        if tests.refers_to_students
    )


def check_value_rules(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List the individual rows that violate the value rules, so failures can be investigated."""
    models = Models.read(spark, data_dir, params)
    model_dfs = {
        name: models.published(name)
        for name, tests in suite.MODEL_TESTS.items()
        if tests.value_rules
    }
    return suite.find_value_rule_violations(model_dfs)


def check_max_occurrences(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    at_most: int = MAX_CYCLES_PER_LESSON,
) -> DataFrame:
    """Find lessons in more cycles than the ledger can allocate across. Tests on the ledger cannot detect them."""
    return audits.find_lessons_over_cycle_limit(
        Models.read(spark, data_dir, params).counted_lessons, at_most
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students whose country, channel, persona or subject is null or not an accepted value."""
    invalid_values = checks.find_unaccepted_values(
        RawTables(spark, data_dir)["raw_students"], ACCEPTED_VALUES
    )
    return invalid_values.withColumnRenamed("n_rows", "n_students")


def check_calendar_coverage(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Find cycles that are partly or entirely missing from the mart because they fall outside the calendar."""
    return audits.find_cycles_outside_calendar(
        Models.read(spark, data_dir, params).cycles, params
    )


def unallocated_lessons(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List every lesson that is not allocated to a cycle, with the reason."""
    return audits.find_uncharged_lessons(
        Models.read(spark, data_dir, params).counted_lessons
    )


def usage_reconciliation(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Report each cycle's charged hours that fall outside its reported days and therefore count as breakage."""
    return audits.find_usage_mismatches(
        Models.read(spark, data_dir, params).charges, params
    )


def payment_rhythm_audit(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List early, late and simultaneous renewals, which cause all overlaps and gaps between cycles."""
    return audits.find_off_schedule_payments(Models.read(spark, data_dir, params))
