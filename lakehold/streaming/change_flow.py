"""Incremental application of a change feed with Structured Streaming.

Landed changes stream into a bronze table; each bronze micro-batch is cleaned (rules
counted per batch) and appends its latest change per key, with the change's ordering fields
and a deletion flag (tombstone).  The current table is the latest of those, so a late, older
change never wins, a deleted key is not revived, and a replayed batch has no further effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from lakehold.operators.change_feed import FeedSpec, latest_changes
from lakehold.operators.event_log import EventLog
from lakehold.operators.keyed import latest_per_key
from lakehold.operators.layout import apart
from lakehold.operators.quality import RuleCheck
from lakehold.sources.landing import read_landing_stream
from lakehold.sources.users import parse_lines
from lakehold.streaming.latest import LatestTable
from lakehold.streaming.tables import BatchTable, run_once


class ChangeFlow:
    def __init__(self, spark: SparkSession, prefix: str, landing_path: str, feed: FeedSpec,
                 checkpoints: str | None = None, files_per_batch: int | None = None,
                 event_log: EventLog | None = None, landing_format: str = "log",
                 hints: dict[str, str] | None = None, files_apart: bool = False):
        self.spark = spark
        self.feed = feed
        self.prefix = prefix.rstrip("/")
        self.landing_path = landing_path
        self.checkpoints = (checkpoints or f"{self.prefix}/_checkpoints").rstrip("/")
        self.files_per_batch = files_per_batch
        self.bronze = BatchTable(spark, f"{self.prefix}/{feed.name}_bronze")
        # The cleaned changes are a temporary dataset of the flow: kept as scratch for
        # inspection and replay, never registered as a table.
        self.clean = BatchTable(spark, f"{self.prefix}/_scratch/{feed.name}_clean")
        self.log = event_log or EventLog(spark, f"{self.prefix}/system/events")
        self.batch_metrics: list[dict] = []
        # "log": a landing-log table; "json": a folder of landed JSON files, whose fields take the
        # feed's types (``hints`` win, and add fields of their own).
        self.landing_format = landing_format
        self.hints = hints or {}
        self.files_apart = files_apart  # bronze keeps the rows of each landed file in table files of their own
        types = {f.name: f.dataType.simpleString() for f in _parse_datatype_string(feed.landing_schema).fields}
        self.state = LatestTable(spark, f"{self.prefix}/{feed.name}_silver", self._latest, feed.state_schema(types))

    def ingest(self) -> None:
        """Append landed change rows to bronze; the schema is kept between runs."""
        if self.landing_format == "json":
            self._ingest_json_folder()
            return
        stream = read_landing_stream(self.spark, self.landing_path, self.feed.landing_schema, self.files_per_batch)

        def process(batch: DataFrame, batch_id: int) -> None:
            if self.bronze.has_batch(batch_id):
                return
            rows = apart(batch, "file_name") if self.files_apart else batch
            self.bronze.write(rows.select(*self.feed.bronze_columns), batch_id)

        run_once(stream, process, f"{self.checkpoints}/{self.feed.name}_bronze")

    def _ingest_json_folder(self) -> None:
        """Landed JSON files -> bronze: the feed's fields typed, everything else rescued.

        The stream reads the files' lines, so a field counts wherever it first appears, and no file's name
        passes through the driver.
        """
        stream = self.spark.readStream.format("text").option("recursiveFileLookup", "true")
        if self.files_per_batch:
            stream = stream.option("maxFilesPerTrigger", int(self.files_per_batch))
        lines = stream.load(self.landing_path).select(
            F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_path").alias("file_name"))
        declared = _parse_datatype_string(self.feed.landing_schema)
        types = {f.name: f.dataType.simpleString() for f in declared.fields
                 if f.name in self.feed.bronze_columns and f.name not in ("arrived_at", "_rescued_data")} | self.hints
        rows = parse_lines(lines, types, keep=["arrived_at", "file_name"])

        def process(batch: DataFrame, batch_id: int) -> None:
            self.bronze.write(batch, batch_id)

        run_once(rows, process, f"{self.checkpoints}/{self.feed.name}_bronze")

    def apply(self, merge: bool = True) -> None:
        """Stream bronze through the clean rules and, unless ``merge`` is False, merge
        each micro-batch into the state."""
        if self.bronze.schema is None:
            return  # nothing has landed yet
        feed, dataset = self.feed, f"{self.feed.name}_clean"
        declared = _parse_datatype_string(self.feed.landing_schema)

        def process(batch: DataFrame, batch_id: int) -> None:
            # Feed columns a folder's files never carried read as NULL.
            missing = [F.lit(None).cast(declared[c].dataType).alias(c)
                       for c in self.feed.bronze_columns if c not in batch.columns]
            batch = batch.select("*", *missing) if missing else batch
            rc = RuleCheck(dataset, self.feed.rules)
            clean = rc.apply(batch)
            res = self.clean.write_noted(clean, batch_id, rc.results)
            self.batch_metrics.append({"batch_id": batch_id, **res})
            self.log.progress(dataset, "COMPLETED", output_rows=res["output_records"], quality=res)
            if merge:
                # Read back as written, so a batch of any size needs no memory to be kept in.
                written = self.spark.read.schema(clean.schema).parquet(self.clean.batch_path(batch_id))
                self.state.add(latest_changes(written, feed), batch_id)

        name = f"{self.feed.name}_silver" if merge else dataset
        run_once(self.bronze.read_stream(), process, f"{self.checkpoints}/{name}")
        self.log.flush()

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self.feed.key], self.feed.order(), self.feed.payload)

    def current(self) -> DataFrame:
        """The live rows (tombstones filtered out)."""
        return self.state.read().where(F.col("_del") == 0).select(*self.feed.output)
