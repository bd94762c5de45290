"""File layout jobs: compaction, multi-column (Z-order) clustering and partitioning.

All of them rewrite data into a *new* folder and then repoint the table, so readers see
either the old files or the new ones, never a mix; old files are then unreferenced
(and deleted when this process created them).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.runtime import delete_created, remember_created

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_sizes(df: DataFrame) -> DataFrame:
    """One row per data file behind a file-based DataFrame: path and size in bytes."""
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_size")).distinct()


def files_needed(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {table} has no location")


def repoint(spark: SparkSession, table: str, new_location: str, old_location: str | None = None) -> None:
    """Switch a catalog table to a new folder in one metadata step, then drop old files
    if this process made them."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.sql(f"REFRESH TABLE {table}")
    if old_location:
        delete_created(spark, old_location)


def compact_table(spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite a table's small files into ceil(total bytes / target) files; returns the count."""
    data = spark.table(table)
    total = file_sizes(data).agg(F.sum("file_size")).first()[0] or 0
    n = files_needed(int(total), target_bytes)
    old = table_location(spark, table)
    new = remember_created(f"{old.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}")
    data.repartition(n).write.mode("error").parquet(new)
    repoint(spark, table, new, old)
    return n


def _order_key(df: DataFrame, col: str, ranges: int) -> Column:
    """A numeric key with the column's order: numbers as they are, text by its range of values.

    Ranges hold about equally many distinct values and are compared by whole values, so texts with a long
    common start, such as URLs, are told apart.  Only each range's first value reaches the driver.
    """
    if dict(df.dtypes)[col] != "string":
        return F.col(col).cast("double")
    ranged = df.select(col).where(F.col(col).isNotNull()).distinct().repartitionByRange(ranges, col)
    firsts = [r.first for r in ranged.groupBy(F.spark_partition_id()).agg(F.min(col).alias("first")).collect()]
    reached = F.filter(F.lit(firsts) if firsts else F.array().cast("array<string>"), lambda first: first <= F.col(col))
    return F.when(F.col(col).isNotNull(), F.size(reached).cast("double"))


def zorder(df: DataFrame, columns: list[str], files: int, bits: int = 6) -> DataFrame:
    """Cluster rows so that each output partition covers a narrow range of every column.

    Each column is cut into 2**bits quantile buckets (approximate quantiles computed by
    Spark, text by its range number), bucket numbers are
    bit-interleaved into one Z-value, and rows are range-partitioned and sorted on it.
    """
    keyed = df.select("*", *[_order_key(df, c, 2 ** bits).alias(f"_zk{i}") for i, c in enumerate(columns)])
    disc = QuantileDiscretizer(
        numBuckets=2 ** bits, relativeError=0.001, handleInvalid="keep",
        inputCols=[f"_zk{i}" for i in range(len(columns))],
        outputCols=[f"_zb{i}" for i in range(len(columns))],
    )
    bucketed = disc.fit(keyed).transform(keyed)
    z = F.lit(0).cast("long")
    for b in range(bits + 1):
        for i in range(len(columns)):
            bit = F.shiftright(F.col(f"_zb{i}").cast("long"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * len(columns) + i))
    # A row hash breaks ties, so rows sharing one Z-value (a hot pair of values) can still
    # be split across several files instead of landing in one task.
    clustered = bucketed.withColumn("_z", z).withColumn("_t", F.xxhash64(*df.columns))
    out = clustered.repartitionByRange(files, "_z", "_t").sortWithinPartitions("_z", *columns)
    return out.drop("_z", "_t", *[f"_zk{i}" for i in range(len(columns))], *[f"_zb{i}" for i in range(len(columns))])


def _join_same(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Join on keys of which NULL equals NULL; `other` adds its remaining columns."""
    renamed = other.withColumnsRenamed({c: f"_k{i}" for i, c in enumerate(keys)})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(keys)])
    return df.join(renamed, same).drop(*[f"_k{i}" for i in range(len(keys))])


def _cut(df: DataFrame, within: list[str], column: str, name: str, ranges: Callable[[Column], Column]) -> DataFrame:
    """Number ranges of a column's values within each group, so that a range holds about equally many rows.

    `ranges` is their number for a group of so many rows.  Only distinct values are sorted, and NULL is the lowest.
    """
    group = Window.partitionBy(*within)
    ordered = group.orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    total, before = F.sum("_n").over(group), F.coalesce(F.sum("_n").over(ordered), F.lit(0))
    counts = df.groupBy(*within, column).agg(F.count("*").alias("_n"))
    return _join_same(df, counts.select(*within, column, F.floor(before * ranges(total) / total).alias(name)), [*within, column])


def write_clustered_partitions(df: DataFrame, path: str, partition: str, first: str, second: str, rows_per_file: int) -> None:
    """Write one folder per value of `partition`, whose files each cover a narrow range of two other columns.

    Every folder is cut by its own values: into ranges of `first`, and each of these into ranges of `second`.
    A range is a file, so a filter on any of the three columns skips files.
    """
    def files(rows: Column) -> Column:
        return F.ceil(rows / F.lit(rows_per_file))

    cut = _cut(df, [partition], first, "_slab", lambda rows: F.ceil(F.sqrt(files(rows))))
    cut = _cut(cut, [partition, "_slab"], second, "_cell", files)
    place = [partition, "_slab", "_cell"]
    numbered = cut.select(*place).distinct().withColumn("_file", F.row_number().over(Window.orderBy(*place)) - 1)  # a row per file
    out = _join_same(cut, numbered, place).repartitionById(max(1, numbered.count()), F.col("_file").cast("int"))
    out.select(*df.columns).write.partitionBy(partition).parquet(path)


def apart(df: DataFrame, column: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Deal rows out so that no written file holds rows of two values of a column; a frequent value gets several files."""
    files = F.ceil(F.col("_n") / F.lit(rows_per_file))
    before = F.sum(files).over(Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1))
    counts = df.groupBy(column).agg(F.count("*").alias("_n"))  # a row per value
    places = counts.select(column, files.alias("_files"), F.coalesce(before, F.lit(0)).alias("_first"))
    total = places.agg(F.sum("_files")).first()[0] or 1
    place = F.col("_first") + F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    return _join_same(df, places, [column]).repartitionById(int(total), place.cast("int")).select(*df.columns)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column`` with files of a sensible size.

    The ``rebalance`` hint lets adaptive execution size the writer partitions from the
    measured data (toward ``spark.sql.adaptive.advisoryPartitionSizeInBytes``), merging
    small ones and splitting skewed ones, so a value holding a large share of the rows
    is written by several tasks and rare values do not scatter into tiny files.
    """
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)


def file_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per data file: min and max of each column (what Parquet footers let a reader skip on)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)
