"""Physical-plan checks for the choices that keep jobs scalable."""

import datetime as dt

from pyspark.sql import functions as F

from lakehold.operators.keyed import latest_per_key
from lakehold.plans import users
from lakehold.sources.landing import first_landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_aggregates_before_the_shuffle(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("k"), "id")
    p = plan(latest_per_key(df, ["k"], [F.col("id")], ["id"]))
    assert "partial_max" in p and "Window" not in p


def test_earliest_landing_uses_no_window_over_a_file(spark):
    rows = [("f", i, dt.datetime(2024, 1, 1), "{}") for i in range(10)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, arrived_at timestamp, body string")
    p = plan(first_landing(df))
    assert "Window" not in p and "partial_min" in p


def test_schema_sample_filter_reaches_the_scan(spark, sf01):
    p = plan(users.infer_schema_sample(spark, sf01))
    assert "PushedFilters: [In(file_name" in p or "PushedFilters: [IsNotNull(file_name), In(file_name" in p
