"""Landing logs: one row per line of a landed file, with the file's name and landing time.

A landing folder receives files over time; a file may land again under the same name
(a re-export) and a line may be listed twice.  Ingestion reads each file name once, at
its earliest landing, and each line of it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.runtime import stream_path


def first_landing(lines: DataFrame, file_col: str = "file_name", time_col: str = "arrived_at",
                  line_col: str | None = "line_no", firsts: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Keep only each file's earliest landing, and each of its lines once.

    ``firsts`` (file, time) names the landings to keep where they are known already.  ``tasks`` deals the lines
    evenly over so many tasks: what follows, such as parsing, takes far longer than their size suggests.

    The earliest landing per file is an aggregation (partial on every map task, one row
    per file), joined back as a semi-join: AQE broadcasts it when its measured size
    allows, and otherwise splits skewed partitions, so even a file holding a large share
    of all lines is never sent whole to one task.  De-duplication is keyed by
    (file, line), which spreads a large file's lines evenly; if one line is listed twice
    with different content, the greatest content wins (NULL lowest), so reruns agree.
    """
    if firsts is None:
        firsts = lines.groupBy(file_col).agg(F.min(time_col).alias(time_col))
    kept = lines.join(firsts, [file_col, time_col], "left_semi")
    if line_col is None:
        return kept
    if tasks:
        kept = kept.repartition(tasks, file_col, line_col)
    others = [c for c in kept.columns if c not in (file_col, line_col, time_col)]
    best = kept.groupBy(file_col, line_col).agg(
        F.max(F.struct(F.col(time_col), *[F.col(c) for c in others])).alias("_w"))
    return best.select(file_col, line_col, *[F.col(f"_w.{c}").alias(c) for c in [time_col, *others]]).select(
        *kept.columns)


def new_files_only(batch: DataFrame, registry: DataFrame | None, file_col: str = "file_name") -> DataFrame:
    """Drop lines of files already ingested by an earlier run (anti-join on the file registry).

    The registry holds one row per ingested file, so it is small next to the lines; AQE
    turns the join into a broadcast at run time when its measured size allows.
    """
    if registry is None:
        return batch
    return batch.join(registry.select(file_col).distinct(), file_col, "left_anti")


# Streams forget paths older than this, and would take such a file again if it landed anew under its old name.
FILE_AGE = {"maxFileAge": "36500d"}


def batch_limit(max_files: int | None, max_bytes: int | None) -> dict[str, int]:
    """The file source's limit of a micro-batch: bytes where given, which suits files of any size, else files."""
    if max_bytes:
        return {"maxBytesPerTrigger": int(max_bytes)}
    return {"maxFilesPerTrigger": int(max_files)} if max_files else {}


def read_landing_stream(spark: SparkSession, path: str, schema, max_files: int | None = None,
                        max_bytes: int | None = None) -> DataFrame:
    """Stream a landing log (a Parquet folder, or a single Parquet file) with a fixed schema."""
    reader = spark.readStream.schema(schema).options(**batch_limit(max_files, max_bytes))
    return reader.parquet(stream_path(spark, path))


def read_folder_stream(spark: SparkSession, folder: str, fmt: str, max_files: int | None = None,
                       schema: str | None = None, max_bytes: int | None = None, **options) -> DataFrame:
    """Stream a landing *folder* of JSON or CSV files into the landing-log shape.

    Each line becomes one row with its file's path as ``file_name`` and the file's
    modification time as ``arrived_at``; the file source's checkpoint remembers every
    path it took, so a file is read once.  ``line_no`` is NULL: real files carry no line
    numbers, and their lines are kept as they are.
    """
    reader = spark.readStream.format(fmt).option("recursiveFileLookup", "true").options(**FILE_AGE, **batch_limit(max_files, max_bytes))
    if schema:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(folder)
    meta = [F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
            F.col("_metadata.file_modification_time").alias("arrived_at")]
    if fmt == "text":
        return df.select(*meta, F.col("value").alias("body"))
    return df.select(*meta, *[F.col(c) for c in df.columns])


def discover_files_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                          glob: str | None = None, max_bytes: int | None = None) -> DataFrame:
    """Stream the *names* of newly landed files (path, modification time, size).

    The binary-file source reads no content when the content column is not selected,
    so discovery costs a listing, and its checkpoint remembers every path it took.
    """
    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("recursiveFileLookup", "true").options(**FILE_AGE, **batch_limit(max_files, max_bytes)))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(F.col("path").alias("file_name"),
                                      F.col("modificationTime").alias("arrived_at"), "length")


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a file (a CSV header), read through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line or ""
    finally:
        stream.close()


def landed_files(lines: DataFrame, source: str, distinct_lines: bool) -> DataFrame:
    """One row per landed file: line count, number of deliveries, first and last landing."""
    lines_expr = F.count_distinct("line_no") if distinct_lines else F.count(F.lit(1))
    return (
        lines.groupBy("file_name")
        .agg(
            lines_expr.cast("bigint").alias("lines"),
            F.count_distinct("arrived_at").cast("bigint").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select(F.lit(source).alias("source"), "*")
    )


def landed_since(lines: DataFrame, start, file_col: str = "file_name", time_col: str = "arrived_at") -> DataFrame:
    """Lines of files whose earliest landing is at or after ``start`` (a backfill cut-off).

    A file first landed before the cut-off is skipped even when it lands again later.
    """
    first = lines.groupBy(file_col).agg(F.min(time_col).alias("_first"))
    old = first.where(F.col("_first") < F.lit(start).cast("timestamp")).select(file_col)
    return lines.join(old, file_col, "left_anti")
