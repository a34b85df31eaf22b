"""The student dimension and student attribute history."""

from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.functions.dates import midnight
from unspent.operators.changes import top_n_per_key
from unspent.operators.ordered import Timeline
from unspent.operators.relational import union_all
from unspent.params import Params
from unspent.sources.schemas import STUDENT_ATTRIBUTES

# A payment with a null timestamp ranks last, which makes the student's latest cycle end null.
LATEST_CYCLE_END = "IF(bool_or(valid_to IS NULL), NULL, max(valid_to))"


def student_status(params: Params) -> str:
    """Return a SQL expression for subscription status on the as-of date, based on ``latest_cycle_end_date``."""
    return f"""
        CASE WHEN latest_cycle_end_date >= {midnight(params.as_of)} THEN 'Active'
             WHEN latest_cycle_end_date IS NOT NULL THEN 'Expired'
             ELSE 'Inactive' END
    """


def build_students(students: DataFrame, cycles: DataFrame, params: Params) -> DataFrame:
    """Add subscription status to each staged student. Duplicate cycles don't affect the result."""
    latest_cycle_ends = aggregate_by(
        cycles, ["student_id"], latest_cycle_end_date=LATEST_CYCLE_END
    )
    return project(
        students.join(latest_cycle_ends, "student_id", "left"),
        *students.columns,
        f"{student_status(params)} AS student_status",
        "latest_cycle_end_date",
    )


def build_attribute_history(
    initial_students: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of student attributes, with a validity period for each version.

    The initial version has no start date, so its ``valid_from`` is null. For updates with the same
    timestamp, the one with the highest id is kept. No-op updates don't create a new version.
    """
    attributes = f"struct({', '.join(STUDENT_ATTRIBUTES)})"
    initial_records = project(initial_students, "student_id", attributes=attributes)
    update_records = project(
        updates,
        "student_id",
        "update_id",
        valid_from="changed_ts",
        attributes=attributes,
    )
    timeline = Timeline.measure(update_records, "student_id", ["valid_from"])
    observations = union_all(
        [
            initial_records,
            top_n_per_key(
                update_records, ["student_id", "valid_from"], "update_id DESC"
            ),
        ]
    )

    observation_ranking = timeline.ranking("observation_no")
    changes = observation_ranking.neighbours(
        timeline.number(observations, "observation_no"),
        reach=1,
        is_change=f"NOT attributes <=> lag(attributes) OVER ({observation_ranking.window()})",
    ).filter("is_change")
    version_ranking = timeline.ranking("version_no")
    versions = version_ranking.neighbours(
        observation_ranking.running(changes, version_no="1"),
        reach=1,
        valid_to=f"lead(valid_from) OVER ({version_ranking.window()})",
    )
    versions = project(
        versions, "student_id", "version_no", "attributes.*", "valid_from", "valid_to"
    )
    return add_columns(versions, is_current="valid_to IS NULL")
