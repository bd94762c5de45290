"""Reproducible synthetic transactions tied to existing customers.

Rows come from ``spark.range``; every random draw is a hash of (seed, row id, draw
number), so the same seed gives the same rows for any partitioning and a task retry
recomputes exactly what it lost.  Customers are paired by position: the i-th
transaction takes the customer at position (i mod m) + 1 of the ordered distinct
customer ids, so no row is lost whatever the two counts are.
"""

from __future__ import annotations

import calendar as cal
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators.keyed import dense_positions
from lakehold.runtime import new_workspace, table_path

# Operation weights of the change feeds: APPEND 50, UPDATE 30, DELETE 10, no operation 1.
OPERATION_WEIGHTS = [("APPEND", 50), ("UPDATE", 30), ("DELETE", 10), (None, 1)]
TRANSACTION_SCHEMA = ("id string, transaction_date string, amount double, item_count double, "
                      "operation string, operation_date string, customer_id string")


def uniform(seed: int, draw: int, row: Column | None = None) -> Column:
    """A uniform draw in [0, 1) from a hash of seed, row id and draw number."""
    row = F.col("id") if row is None else row
    h = F.xxhash64(F.lit(seed), row, F.lit(draw))
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def uuid_text(seed: int, row: Column | None = None) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex) from an MD5 of seed and row id."""
    row = F.col("id") if row is None else row
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def weighted_choice(u: Column, weights: list[tuple[str | None, int]]) -> Column:
    total = float(sum(w for _, w in weights))
    expr, acc = None, 0.0
    for value, w in weights:
        acc += w / total
        cond = u < F.lit(acc)
        lit = F.lit(value).cast("string")
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr


def transactions(customers: DataFrame, n: int = 10000, seed: int = 42, year: int = 2024, month: int = 1,
                 partitions: int = 10) -> DataFrame:
    """``n`` transactions of one calendar month, each with a customer id from ``customers``."""
    spark = customers.sparkSession
    ranked = dense_positions(customers.select("customer_id"), "customer_id", "_cpos")
    m = ranked.count()
    if m == 0:
        raise ValueError("no customers to assign")
    seconds = cal.monthrange(year, month)[1] * 86400
    base = spark.range(0, n, 1, partitions)
    secs = F.floor(uniform(seed, 1) * F.lit(seconds)).cast("long")
    day = (secs / 86400).cast("int") + 1
    ts = F.make_timestamp_ntz(F.lit(year), F.lit(month), day, (secs % 86400 / 3600).cast("int"),
                              (secs % 3600 / 60).cast("int"), (secs % 60).cast("decimal(10,6)"))
    text = F.date_format(ts, "MM-dd-yyyy HH:mm:ss")
    rows = base.select(
        "id",
        uuid_text(seed).alias("tid"),
        text.alias("transaction_date"),
        F.round(uniform(seed, 2) * F.lit(1000.0)).alias("amount"),
        F.round(uniform(seed, 3) * F.lit(10.0)).alias("item_count"),
        weighted_choice(uniform(seed, 4), OPERATION_WEIGHTS).alias("operation"),
        ((F.col("id") % F.lit(m)) + 1).alias("_cpos"),
    )
    out = rows.join(ranked, "_cpos")
    return out.select(F.col("tid").alias("id"), "transaction_date", "amount", "item_count", "operation",
                      F.col("transaction_date").alias("operation_date"), "customer_id")


def generate_transactions(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42,
                          files: int = 10) -> DataFrame:
    """Generate transactions for customers of the change feed; write them as JSON files."""
    changes = spark.read.parquet(table_path(source_dir, "customer_changes"))
    customers = changes.select(F.col("id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    path = f"{new_workspace(spark, 'transactions-generated')}/transactions"
    transactions(customers, n, seed).repartition(files).write.json(path)
    return spark.read.schema(TRANSACTION_SCHEMA).json(path)


CHANGE_SCHEMA = ("id string, firstname string, lastname string, email string, address string, "
                 "operation string, operation_date string")


def _pool(df: DataFrame, col: str, pos: str) -> tuple[DataFrame, int]:
    """Distinct non-null values of ``col`` numbered 1..m, and m."""
    values = df.select(F.col(col).alias(col)).where(F.col(col).isNotNull()).distinct()
    ranked = dense_positions(values, col, pos)
    return ranked, ranked.count()


def customer_changes(feed: DataFrame, n: int = 100_000, seed: int = 42, partitions: int = 100,
                     start: dt.datetime = dt.datetime(2023, 12, 1), days: int = 121) -> DataFrame:
    """``n`` change rows drawn from a feed's own keys, names and addresses.

    Keys come from the bounded pool of the feed's distinct ids, so keys repeat and the
    changes exercise sequencing; operations follow the feed's weights; change times are
    month-first text spread over ``days`` days from ``start``.
    """
    spark = feed.sparkSession
    pools = {c: _pool(feed, c, f"_p_{c}") for c in ["id", "firstname", "lastname", "address"]}
    if any(m == 0 for _, m in pools.values()):
        raise ValueError("the feed has no values to draw from")
    base = spark.range(0, n, 1, partitions)
    draws = [F.col("id").alias("_row")]
    for i, (c, (_, m)) in enumerate(pools.items()):
        draws.append((F.floor(uniform(seed, 10 + i) * F.lit(m)) + 1).cast("long").alias(f"_p_{c}"))
    secs = F.floor(uniform(seed, 20) * F.lit(days * 86400)).cast("long")
    origin = F.to_timestamp_ntz(F.lit(start.strftime("%Y-%m-%d %H:%M:%S")))
    ts = origin + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))
    rows = base.select(*draws, ts.alias("_ts"),
                       weighted_choice(uniform(seed, 21), OPERATION_WEIGHTS).alias("operation"))
    for c, (ranked, _) in pools.items():
        rows = rows.join(ranked, f"_p_{c}")
    email = F.concat(F.lower(F.substring("firstname", 1, 1)), F.lower(F.col("lastname")), F.lit("@example.com"))
    text = F.date_format(F.col("_ts"), "MM-dd-yyyy HH:mm:ss")
    return rows.select("id", "firstname", "lastname", email.alias("email"), "address", "operation",
                       text.alias("operation_date"))


def generate_customer_changes(spark: SparkSession, source_dir: str, n: int | None = None, seed: int = 42,
                              files: int = 100) -> DataFrame:
    """Generate a customer change feed from the landed feed's values; write it as JSON files.

    By default as many changes as the landed feed holds, so a synthetic feed for load
    tests grows with the real one.
    """
    feed = spark.read.parquet(table_path(source_dir, "customer_changes"))
    if n is None:
        n = feed.count()
    path = f"{new_workspace(spark, 'changes-generated')}/customers"
    customer_changes(feed, n, seed).repartition(files).write.json(path)
    return spark.read.schema(CHANGE_SCHEMA).json(path)


__all__ = ["customer_changes", "generate_customer_changes", "generate_transactions", "transactions",
           "uniform", "uuid_text"]
