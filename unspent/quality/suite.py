"""Data test definitions and test runner for the published models."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import project, aggregate_by, total
from unspent.functions.forecast import TOLERANCE
from unspent.models.ledger import MAX_CYCLES_PER_LESSON
from unspent.models.mart import DAY_KEY
from unspent.models.usage import CYCLE_KEY
from unspent.operators import checks
from unspent.operators.membership import prefilter_by_keys
from unspent.operators.relational import materialize, create_small_dataframe, union_all
from unspent.operators.sizing import small_tasks
from unspent.session import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowRule:
    """Counts the rows where ``holds``, a SQL predicate on ``column`` and optionally ``other_column``, is false."""

    name: str
    column: str
    holds: str
    other_column: str | None = None


@dataclass(frozen=True)
class MaxOccurrencesRule:
    """Counts the values of ``columns`` that occur more than ``at_most`` times."""

    name: str
    columns: tuple[str, ...]
    at_most: int = 1

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the keys that exceed the occurrence limit."""
        if self.columns == DAY_KEY and self.at_most == 1:
            return checks.find_duplicate_days(df, CYCLE_KEY, "date_day")
        return checks.find_duplicates(df, self.columns, self.at_most)


@dataclass(frozen=True)
class ModelTests:
    """Test definitions for one model. ``refers_to_students`` adds a foreign key check on ``student_id``."""

    not_null: tuple[str, ...]
    occurrences: tuple[MaxOccurrencesRule, ...]
    value_rules: tuple[RowRule, ...] = ()
    refers_to_students: bool = False

    @classmethod
    def of_identifier(cls, column: str) -> "ModelTests":
        """Create the not-null and uniqueness tests for a model that only declares a primary key."""
        return cls((column,), (MaxOccurrencesRule("unique", (column,)),))

    @property
    def row_rules(self) -> tuple[RowRule, ...]:
        """All row-level rules, which can be evaluated in a single scan."""
        return (
            *(
                RowRule("not_null", column, f"{column} IS NOT NULL")
                for column in self.not_null
            ),
            *self.value_rules,
        )

    @property
    def columns(self) -> list[str]:
        """The columns that the tests read."""
        rule_columns = {
            name
            for rule in self.row_rules
            for name in (rule.column, rule.other_column)
            if name
        }
        return sorted(rule_columns.union(*(test.columns for test in self.occurrences)))

    def suspects(self, df: DataFrame) -> DataFrame:
        """Prefilter rows for the occurrence tests, which can only fail where their shared columns have duplicates."""
        shared_columns = [
            name
            for name in self.columns
            if all(name in test.columns for test in self.occurrences)
        ]
        if len(self.occurrences) < 2 or not shared_columns:
            return df
        return prefilter_by_keys(
            df, materialize(checks.find_duplicates(df, shared_columns)), *shared_columns
        )


MODEL_TESTS = {
    "stg_students": ModelTests.of_identifier("student_id"),
    "stg_payments": ModelTests.of_identifier("payment_id"),
    "stg_lessons": ModelTests.of_identifier("lesson_id"),
    "dim_date": ModelTests.of_identifier("date_day"),
    "student_paid_hours": ModelTests(
        not_null=("payment_id", "student_id"),
        occurrences=(MaxOccurrencesRule("unique", ("payment_id",)),),
        value_rules=(
            RowRule("hours_positive", "hours_purchased", "hours_purchased > 0"),
            RowRule("price_positive", "price_per_hour_usd", "price_per_hour_usd > 0"),
        ),
        refers_to_students=True,
    ),
    "dim_student": ModelTests.of_identifier("student_id"),
    "lesson_allocations": ModelTests(
        not_null=CYCLE_KEY,
        occurrences=(
            MaxOccurrencesRule("unique_combination", ("lesson_id", "payment_rk")),
            MaxOccurrencesRule(
                "max_occurrences", ("lesson_id",), MAX_CYCLES_PER_LESSON
            ),
        ),
        value_rules=(
            RowRule(
                "balance_not_negative",
                "remaining_cycle_hours",
                "remaining_cycle_hours >= 0",
            ),
        ),
        refers_to_students=True,
    ),
    "student_breakage_daily": ModelTests(
        not_null=DAY_KEY,
        occurrences=(MaxOccurrencesRule("unique_combination", DAY_KEY),),
        value_rules=(
            RowRule(
                "prediction_covers_usage",
                "predicted_hours_used_by_cycle_end",
                f"cumulative_hours_used - predicted_hours_used_by_cycle_end < {TOLERANCE}",
                other_column="cumulative_hours_used",
            ),
            RowRule(
                "prediction_within_purchase",
                "predicted_hours_used_by_cycle_end",
                f"predicted_hours_used_by_cycle_end - hours_purchased < {TOLERANCE}",
                other_column="hours_purchased",
            ),
            RowRule(
                "predicted_not_negative",
                "predicted_breakage",
                f"predicted_breakage > -{TOLERANCE}",
            ),
            RowRule("actual_not_negative", "actual_breakage", "actual_breakage >= 0"),
        ),
        refers_to_students=True,
    ),
}


@dataclass(frozen=True)
class CheckResult:
    """The result of a single test."""

    test_name: str
    column_name: str
    failures: int


@dataclass(frozen=True)
class ModelReport:
    """The row count and test results for one model."""

    row_count: int
    outcomes: tuple[CheckResult, ...]

    @property
    def n_failed(self) -> int:
        """The number of failed tests."""
        return sum(result.failures > 0 for result in self.outcomes)


def check_model(name: str, df: DataFrame, students: DataFrame) -> ModelReport:
    """Run all tests declared on a model without stopping on failures."""
    tests = MODEL_TESTS[name]
    rules_sql = ", ".join(
        _check_result_sql(rule.name, rule.column, f"count_if(NOT ({rule.holds}))")
        for rule in tests.row_rules
    )
    summaries = [
        aggregate_by(df, [], row_count="count(*)", outcomes=f"array({rules_sql})")
    ]
    candidates = tests.suspects(df)
    for test in tests.occurrences:
        result_sql = _check_result_sql(test.name, ",".join(test.columns), "count(*)")
        summaries.append(
            aggregate_by(test.failing(candidates), [], outcomes=f"array({result_sql})")
        )
    if tests.refers_to_students:
        result_sql = _check_result_sql("relationships", "student_id", total("n_rows"))
        summaries.append(
            aggregate_by(
                checks.find_orphan_keys(df, "student_id", students),
                [],
                outcomes=f"array({result_sql})",
            )
        )

    summary_rows = union_all(summaries).collect()
    return ModelReport(
        row_count=next(
            summary.row_count
            for summary in summary_rows
            if summary.row_count is not None
        ),
        outcomes=tuple(
            CheckResult(*result)
            for summary in summary_rows
            for result in summary.outcomes
        ),
    )


def _check_result_sql(test_name: str, column_name: str, failures_expr: str) -> str:
    return f"struct('{test_name}', '{column_name}', {failures_expr})"


@dataclass(frozen=True)
class SuiteReport:
    """Test results for multiple models, keyed by model name."""

    models: Mapping[str, ModelReport]

    def _outcomes(self) -> Iterator[tuple[str, CheckResult]]:
        return (
            (model, result)
            for model, report in self.models.items()
            for result in report.outcomes
        )

    @property
    def passed(self) -> bool:
        """Whether all tests passed."""
        return not any(report.n_failed for report in self.models.values())

    def log(self) -> None:
        """Log an error listing the failed tests, or an info message if all passed."""
        failure_messages = [
            f"{model}.{result.column_name} {result.test_name} ({result.failures})"
            for model, result in self._outcomes()
            if result.failures
        ]
        if failure_messages:
            logger.error("data tests failed: %s", "; ".join(failure_messages))
        else:
            logger.info("all data tests passed")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per test."""
        rows = (
            (
                model,
                result.test_name,
                result.column_name,
                result.failures,
                result.failures == 0,
            )
            for model, result in self._outcomes()
        )
        schema = "model string, test_name string, column_name string, failures bigint, passed boolean"
        return create_small_dataframe(spark, rows, schema)


def check_models(models: Mapping[str, DataFrame], students: DataFrame) -> SuiteReport:
    """Run the declared tests for the given models concurrently."""

    def run_model_checks(name: str) -> ModelReport:
        with small_tasks(models[name]):
            return check_model(name, models[name], students)

    return SuiteReport(
        run_concurrently(students.sparkSession, run_model_checks, models)
    )


def find_value_rule_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per violation of a declared value rule, with the offending ``value``."""

    def find_violations(name: str, df: DataFrame) -> DataFrame:
        rules = MODEL_TESTS[name].value_rules
        violations_sql = ", ".join(
            f"named_struct('rule', '{rule.name}', 'value', IF(NOT ({rule.holds}), double({rule.column}), NULL))"
            for rule in rules
        )
        is_invalid = " OR ".join(f"NOT ({rule.holds})" for rule in rules)
        key_columns = [
            column
            for column in (*CYCLE_KEY, "lesson_id", "date_day")
            if column in df.columns
        ]
        return project(
            df, *key_columns, f"inline(IF({is_invalid}, array({violations_sql}), NULL))"
        ).dropna(subset=["value"])

    violations = union_all(find_violations(name, df) for name, df in models.items())
    return project(violations, "rule", *CYCLE_KEY, "lesson_id", "date_day", "value")
