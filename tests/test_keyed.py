"""Dense positions and positional pairing against a brute-force numbering."""

from pyspark.sql import functions as F

from lakehold.operators.keyed import dense_positions, latest_per_key, positional_pairs


def test_dense_positions_across_partitions(spark):
    df = spark.range(0, 3000).select(F.sha1(F.col("id").cast("string")).alias("k")).repartition(7)
    got = sorted((r.pos, r.k) for r in dense_positions(df, "k", partitions=5).collect())
    keys = sorted(r.k for r in df.collect())
    assert got == list(enumerate(keys, start=1))


def test_positional_pairs_drop_the_longer_tail(spark):
    left = spark.createDataFrame([(f"t{i:03d}",) for i in range(10)], "t string")
    right = spark.createDataFrame([(f"c{i:03d}",) for i in range(4)], "c string")
    got = [tuple(r) for r in positional_pairs(left, right, "t", "c").orderBy("pos").collect()]
    assert got == [(i + 1, f"t{i:03d}", f"c{i:03d}") for i in range(4)]


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, "x"), ("b", 2, "y"), ("b", None, "z")],
                               "k string, s int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("s"), F.col("v")], ["v"]).collect()}
    assert got == {"a": "x", "b": "y"}
