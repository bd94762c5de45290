"""Layout jobs on lakehouse tables: compact the customers bronze table, Z-order and
partition the gold users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators.layout import (
    TARGET_FILE_BYTES,
    file_sizes,
    files_needed,
    write_clustered_partitions,
    write_partitioned,
    zorder,
)
from lakehold.plans import changes as C
from lakehold.plans.users import GOLD_USERS_INNER, gold_inner
from lakehold.runtime import new_workspace, remember_created, session_time_zone, size_of


def compact_files(spark: SparkSession, source_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Load customers bronze, a table file per landed file, then merge these; it stays the table that later changes are added to."""
    flow = C.flow_for(spark, source_dir, "customers-compact", files_apart=True)
    flow.ingest()
    flow.bronze.compact(target_bytes)
    return flow.bronze.read().select(*C.BRONZE_COLUMNS)


def zorder_layout(spark: SparkSession, source_dir: str, columns=("firstname", "postcode"),
                  min_files: int = 8, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the gold users table clustered on firstname and postcode."""
    ws = new_workspace(spark, "users-zorder")
    plain = f"{ws}/users_gold"
    gold_inner(spark, source_dir).write.parquet(plain)
    table = spark.read.parquet(plain)
    total = file_sizes(table).agg(F.sum("file_size")).first()[0] or 0
    files = max(min_files, files_needed(int(total), target_bytes))
    out = remember_created(f"{ws}/users_gold_zordered")
    zorder(table, list(columns), files).write.parquet(out)
    return spark.read.parquet(out)


def _with_year(spark: SparkSession, source_dir: str) -> DataFrame:
    tz = session_time_zone(spark)
    created = F.col("creation_date") if tz in ("UTC", "Etc/UTC") else F.to_utc_timestamp("creation_date", tz)
    return gold_inner(spark, source_dir).withColumn("creation_year", F.year(created))


def partition_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write gold users partitioned by the UTC year of creation (NULL years together)."""
    ws = new_workspace(spark, "users-by-year")
    g = _with_year(spark, source_dir)
    write_partitioned(g, f"{ws}/users_gold", "creation_year")
    return spark.read.schema(g.schema).parquet(f"{ws}/users_gold").select(*g.columns)


def partitioned_zorder_layout(spark: SparkSession, source_dir: str, target_bytes: int = TARGET_FILE_BYTES,
                              min_files: int = 64) -> DataFrame:
    """Write gold users by the year of creation, each year clustered on firstname and postcode."""
    ws = new_workspace(spark, "users-by-year-clustered")
    _with_year(spark, source_dir).write.parquet(f"{ws}/plain")
    plain = spark.read.parquet(f"{ws}/plain")
    files = max(min_files, files_needed(size_of(spark, f"{ws}/plain"), target_bytes))
    write_clustered_partitions(plain, f"{ws}/users_gold", "creation_year", "firstname", "postcode", max(1, plain.count() // files))
    return spark.read.schema(plain.schema).parquet(f"{ws}/users_gold").select(*plain.columns)


# Reference SQL (DuckDB): layout jobs keep the gold rows; partitioning adds the UTC year.
GOLD_USERS_WITH_YEAR = "SELECT *, CAST(year(creation_date) AS INTEGER) AS creation_year FROM (" + GOLD_USERS_INNER + ")"
