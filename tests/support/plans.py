"""Helpers for capturing and inspecting Spark physical plans."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from unspent.operators.sizing import SMALL_BYTES_SETTING


def make_plan_session(spark: SparkSession, small_bytes: int = 0) -> SparkSession:
    """Create a session with Spark's default file writer, auto-broadcast disabled and a low explicit broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.debug.maxToStringFields", "200")
    session.conf.set("spark.sql.ui.explainMode", "simple")
    session.conf.set(SMALL_BYTES_SETTING, str(small_bytes))
    return session


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans executed in the ``with`` block. The yielded list is populated on exit."""
    job_description, plans = uuid.uuid4().hex, []
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().iterator()
    )
    while executions.hasNext():
        if (execution := executions.next()).description() == job_description:
            plans.append(execution.physicalPlanDescription())


def get_shuffle_keys(plan: str | DataFrame) -> list[str]:
    """Return the keys of each hash-partitioned shuffle, with Spark's expression IDs removed."""
    plan_text = (
        plan
        if isinstance(plan, str)
        else plan._jdf.queryExecution().executedPlan().toString()
    )
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\), [A-Z]", plan_text
        )
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total row count across its shuffle stages."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    )
