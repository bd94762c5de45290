"""Generated transactions are reproducible for any partitioning."""

from pyspark.sql import functions as F

from lakehold.plans.synthetic import transactions


def test_same_seed_same_rows_any_partitioning(spark):
    customers = spark.createDataFrame([(f"c{i}",) for i in range(37)], "customer_id string")
    a = transactions(customers, n=2000, seed=7, partitions=3)
    b = transactions(customers.repartition(5), n=2000, seed=7, partitions=11)
    assert a.count() == 2000
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("id").distinct().count() == 2000
    stats = a.agg(F.avg("amount").alias("m"), F.avg("item_count").alias("i"),
                  F.count_if(F.col("customer_id").isNull()).alias("n")).first()
    assert abs(stats.m - 500) < 25 and abs(stats.i - 5) < 0.25 and stats.n == 0
    months = {r.transaction_date[:2] + r.transaction_date[5:10] for r in a.select("transaction_date").collect()}
    assert len(months) == 1


def test_generated_changes_draw_from_the_feed(spark):
    from lakehold.plans.changes import CHANGE_LANDING_SCHEMA
    from lakehold.plans.synthetic import customer_changes

    feed = spark.createDataFrame(
        [(f"k{i % 5}", f"F{i}", f"L{i}", None, f"{i} Road", "APPEND", "01-01-2024 00:00:00", None, "f", None)
         for i in range(20)], CHANGE_LANDING_SCHEMA)
    a = customer_changes(feed, n=3000, seed=5, partitions=4)
    b = customer_changes(feed.repartition(3), n=3000, seed=5, partitions=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    ids = {r.id for r in a.select("id").distinct().collect()}
    assert ids <= {f"k{i}" for i in range(5)}
    ops = {r.operation: r.n for r in a.groupBy("operation").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert abs(ops["APPEND"] / 3000 - 50 / 91) < 0.04 and None in ops
    months = {r.operation_date[:2] for r in a.select("operation_date").collect()}
    assert months <= {"12", "01", "02", "03"}


def test_generated_transactions_job_writes_ten_json_files(spark):
    import os

    from lakehold.plans.synthetic import generate_transactions

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = generate_transactions(spark, sf, n=500, seed=3)
    files = df.select(F.col("_metadata.file_path").alias("f")).distinct().count()
    assert df.count() == 500 and files == 10
    again = generate_transactions(spark, sf, n=500, seed=3)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.collect()))
