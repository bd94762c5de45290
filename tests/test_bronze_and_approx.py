"""Bronze parsing against DuckDB's JSON functions, and approximate queries against
exact answers within their stated error bounds."""

import math

from pyspark.sql import functions as F

from lakehold.plans import changes, users
from tests.conftest import assert_same


def test_bronze_fields_and_rescue_flags(spark, duck, sf01):
    bronze = users.bronze(spark, sf01)
    fields = bronze.select(*[c for c in bronze.columns if c != "_rescued_data"],
                           F.col("_rescued_data").isNotNull().alias("rescued"))
    assert_same(fields, duck, users.BRONZE_FIELDS)


def test_bronze_fields_on_odd_rows(spark, duck_odd, odd_dir):
    bronze = users.bronze(spark, odd_dir)
    fields = bronze.select(*[c for c in bronze.columns if c != "_rescued_data"],
                           F.col("_rescued_data").isNotNull().alias("rescued"))
    assert_same(fields, duck_odd, users.BRONZE_FIELDS)


def test_heavy_hitter_postcodes(spark, duck, sf01):
    exact = dict(duck.execute(users.BRONZE_POSTCODE_COUNTS).fetchall())
    total = sum(exact.values())
    got = {r.postcode: r.c for r in users.approx_top_postcodes(spark, sf01).collect()}
    for pc, c in exact.items():
        if c >= 0.01 * total:
            assert pc in got
        if c < 0.009 * total:
            assert pc not in got
    for pc, c in got.items():
        assert abs(c - exact[pc]) <= 0.001 * total


def test_spend_quantiles_rank_error(spark, duck, sf01):
    got = users.approx_spend_quantiles(spark, sf01).collect()
    assert len(got) == 9
    for r in got:
        values = sorted(v for (v,) in duck.execute(
            users._SPEND_SILVER + f"SELECT {r.feature} FROM silver WHERE {r.feature} IS NOT NULL").fetchall())
        n = len(values)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_customers_per_day_within_five_percent(spark, duck, sf01):
    exact = dict(duck.execute(changes._CLEAN_SEQUENCED + """
        SELECT CAST(s AS DATE), count(DISTINCT id) FROM seq GROUP BY 1""").fetchall())
    got = {r.day: r.customers for r in changes.approx_distinct_customers_daily(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
