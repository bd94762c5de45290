"""Tables appended one micro-batch at a time, safe to replay.

Each micro-batch writes its own folder ``<table>/_batch=<id>``.  A replayed batch whose
folder is already complete (it has ``_SUCCESS``) is skipped, and a partial folder is
replaced, so ``foreachBatch`` output is exactly-once even when a batch re-runs after a
failure.  Readers use the table's declared schema, so a column added by a later batch
(schema evolution) reads as NULL in earlier batches without footer merging.

``compact`` merges the small files of many batches into few large ones beside them.  Readers take the
large files and the batches that came later; streams that read the table go on with the batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, _parse_datatype_string

from lakehold.runtime import list_dir, make_dirs, path_exists, read_text, size_of, write_text

BATCH_COL = "_batch"
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _as_struct(schema) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return _parse_datatype_string(schema)


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema=None):
        self.spark = spark
        self.path = path.rstrip("/")
        stored = read_text(spark, f"{self.path}/_schema.json")
        if stored:
            self.schema = StructType.fromJson(json.loads(stored))
        elif schema is not None:
            self.schema = _as_struct(schema)
        else:
            self.schema = None

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COL}={int(batch_id)}"

    def has_batch(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.batch_path(batch_id)}/_SUCCESS")

    def complete(self, since: int = 0) -> list[int]:
        """The numbers of all complete batches from ``since`` on, in order."""
        names = [n for n in list_dir(self.spark, self.path) if n.startswith(f"{BATCH_COL}=")]
        return sorted(b for b in (int(n.split("=")[1]) for n in names) if b >= since and self.has_batch(b))

    def save_schema(self, schema: StructType) -> None:
        self.schema = schema
        write_text(self.spark, f"{self.path}/_schema.json", schema.json())

    def evolve(self, new_fields: list) -> bool:
        """Append new fields to the stored schema; returns True when the schema changed."""
        current = self.schema or StructType([])
        names = set(current.fieldNames())
        added = [f for f in new_fields if f.name not in names]
        if not added and self.schema is not None:
            return False
        self.save_schema(StructType(list(current.fields) + added))
        return bool(added)

    def notes(self, batch_id: int) -> dict | None:
        """What was noted about a batch when it was completed."""
        text = read_text(self.spark, f"{self.batch_path(batch_id)}/_notes.json")
        return json.loads(text) if text else None

    def write_noted(self, df: DataFrame, batch_id: int, notes: Callable[[], dict], save_schema: bool = True) -> dict:
        """Write one batch and keep with it what ``notes`` returns afterwards, such as counts observed on the way.

        After a stop between the two, the rows are evaluated again for their notes but not written again.
        """
        if (known := self.notes(batch_id)) is not None:
            return known
        if not self.write(df, batch_id, save_schema=save_schema):
            df.write.format("noop").mode("overwrite").save()
        write_text(self.spark, f"{self.batch_path(batch_id)}/_notes.json", json.dumps(found := notes()))
        return found

    def write(self, df: DataFrame, batch_id: int, num_files: int | None = None, save_schema: bool = True) -> bool:
        """Write one batch unless it is already complete.  Returns True when written.

        The first write stores the batch's schema as the table's, unless ``save_schema``
        is False (the caller then manages the table schema).
        """
        if self.has_batch(batch_id):
            return False
        if self.schema is None and save_schema:
            self.save_schema(df.schema)
        out = df.coalesce(num_files) if num_files else df
        out.write.mode("overwrite").parquet(self.batch_path(batch_id))
        return True

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Merge all complete batches into files of about ``target_bytes``; returns their number.

        The new files count once they are complete, so readers see either the old ones or the new ones.
        """
        batches = self.complete()
        if not batches or batches[-1] == self._compacted():
            return 0
        files = max(1, -(-sum(size_of(self.spark, self.batch_path(b)) for b in batches) // target_bytes))
        self.read(before=batches[-1] + 1).repartition(files).write.mode("overwrite").parquet(f"{self.path}/_compacted/{batches[-1]:020d}")
        return files

    def _compacted(self) -> int:
        """The last batch that a complete compaction covers, or -1."""
        folder = f"{self.path}/_compacted"
        return max((int(n) for n in list_dir(self.spark, folder) if path_exists(self.spark, f"{folder}/{n}/_SUCCESS")), default=-1)

    def exists(self) -> bool:
        return self.schema is not None and path_exists(self.spark, self.path)

    def read(self, before: int | None = None, since: int | None = None) -> DataFrame:
        """The table's rows (optionally only batches from ``since`` on and before ``before``), in the stored schema."""
        if self.schema is None:
            raise ValueError(f"table {self.path} has no schema yet")
        full = StructType(list(self.schema.fields)).add(BATCH_COL, LongType())
        if not path_exists(self.spark, self.path) or not any(
            n.startswith(f"{BATCH_COL}=") for n in list_dir(self.spark, self.path)
        ):
            return self.spark.createDataFrame([], self.schema)
        last = self._compacted()
        if since is None and last >= 0 and (before is None or before > last):
            merged = self.spark.read.schema(self.schema).parquet(f"{self.path}/_compacted/{last:020d}")
            later = self.spark.read.schema(full).parquet(self.path).where(F.col(BATCH_COL) > last)
            return merged.union((later if before is None else later.where(F.col(BATCH_COL) < int(before))).drop(BATCH_COL))
        df = self.spark.read.schema(full).parquet(self.path)
        if before is not None:
            df = df.where(F.col(BATCH_COL) < int(before))
        if since is not None:
            df = df.where(F.col(BATCH_COL) >= int(since))
        return df.drop(BATCH_COL)

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """The table as a stream of appended batches; an empty table streams once filled."""
        make_dirs(self.spark, self.path)
        full = StructType(list(self.schema.fields)).add(BATCH_COL, LongType())
        reader = self.spark.readStream.schema(full)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", int(max_files))
        return reader.parquet(self.path).drop(BATCH_COL)


class RunMode:
    """How stage streams run: once over what is available (default) or continuously."""

    def __init__(self, every: str | None = None):
        self.every = every
        self.queries: list = []

    @property
    def continuous(self) -> bool:
        return self.every is not None


def start_continuous(stream: DataFrame, process, checkpoint: str, every: str = "1 minute",
                     name: str | None = None):
    """Start a stream that keeps running micro-batches every ``every``; returns its handle.

    Restarting on the same checkpoint resumes where the previous run stopped.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(processingTime=every).start()


def run_once(stream: DataFrame, process, checkpoint: str, name: str | None = None) -> None:
    """Run a stream over everything available now, then stop (``availableNow`` trigger).

    ``availableNow`` honours per-trigger file caps, unlike the older run-once trigger, so a
    large backlog is split into bounded micro-batches.  The checkpoint records which files
    each batch took, so a restart neither loses nor repeats one.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
