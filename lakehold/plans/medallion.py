"""Bronze -> silver -> gold refinement of users and their spend.

Transforms (pure DataFrame functions, usable on batch or streaming DataFrames):

* ``bronze_users``: earliest landing of each user file, JSON parsed with rescue.
* ``silver_users_titlecase``: title-cased names, pseudonymized email, parsed dates.
* ``silver_users_typed``: int id, pseudonymized email, parsed dates, names unchanged.
* ``silver_spend``: int-hinted spend with rescue.
* ``gold_users_inner`` / ``gold_users_checked``: users joined to spend.

``MedallionPipeline`` runs them incrementally with Structured Streaming: every stage
reads only what its input gained since its last run (file-source and table-stream
checkpoints), writes idempotent micro-batches, counts its quality rules and logs each
run in an event log.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from lakehold.functions import parse_mdy_utc, pseudonymize, title_case, try_cast
from lakehold.operators.event_log import EventLog
from lakehold.operators.layout import files_needed
from lakehold.operators.quality import CORRECT_SCHEMA, GOLD_RULES, VALID_ID, RuleCheck
from lakehold.runtime import list_dir, new_workspace, path_exists, read_text, table_path, write_text
from lakehold.sources.csv_files import read_csv_files
from lakehold.sources.landing import (
    discover_files_stream,
    first_landing,
    new_files_only,
    read_folder_stream,
    read_landing_stream,
)
from lakehold.sources.spend import SILVER_SCHEMA as SPEND_SCHEMA
from lakehold.sources.spend import spend_fields, type_spend, typed_columns
from lakehold.sources.users import (
    BRONZE_SCHEMA,
    USER_FIELDS,
    USER_TABLE_FIELDS,
    field_kinds,
    infer_field_types,
    parse_user_lines,
)
from lakehold.streaming.tables import BatchTable, RunMode, run_once, start_continuous

USER_LANDING_SCHEMA = "file_name string, line_no int, arrived_at timestamp, body string"
SPEND_LANDING_SCHEMA = (
    "file_name string, line_no int, arrived_at timestamp, id string, gender string, "
    "age string, annual_income string, spending_core string"
)
SILVER_TITLECASE_SCHEMA = (
    "id bigint, email string, firstname string, lastname string, address string, city string, "
    "postcode string, creation_date timestamp, last_activity_date timestamp, last_ip string, "
    "loyalty_tier string"
)
SILVER_TYPED_SCHEMA = (
    "id int, email string, firstname string, lastname string, address string, city string, "
    "postcode string, creation_date timestamp, last_activity_date timestamp, last_ip string"
)
GOLD_INNER_SCHEMA = SILVER_TITLECASE_SCHEMA + ", gender string, age int, annual_income int, spending_core int"
GOLD_CHECKED_SCHEMA = (
    SILVER_TYPED_SCHEMA + ", gender string, age int, annual_income int, spending_core int, _rescued_data string"
)
BATCH_BYTES = 8 * 1024**3
SPEND_FILES_AT_ONCE = 10  # of a folder, whose headers are read ahead
LINES_PER_TASK = 40_000  # of a landing log; parsing them takes a task a few seconds
LOADS_AT_ONCE = 8  # micro-batches of small files that are loaded side by side
SPEND_FEATURES = ["gender", "age", "annual_income", "spending_core"]


# ---------------------------------------------------------------- transforms

def bronze_users(lines: DataFrame) -> DataFrame:
    """Bronze users from a landing log: each file at its earliest landing, each line once."""
    return parse_user_lines(first_landing(lines))


def silver_users_titlecase(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "id",
        pseudonymize("email").alias("email"),
        title_case("firstname").alias("firstname"),
        title_case("lastname").alias("lastname"),
        "address", "city", "postcode",
        parse_mdy_utc("creation_date").alias("creation_date"),
        parse_mdy_utc("last_activity_date").alias("last_activity_date"),
        "last_ip", "loyalty_tier",
    )


def silver_users_typed(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return bronze.select(
        *keep,
        try_cast("id", "int").alias("id"),
        pseudonymize("email").alias("email"),
        "firstname", "lastname", "address", "city", "postcode",
        parse_mdy_utc("creation_date").alias("creation_date"),
        parse_mdy_utc("last_activity_date").alias("last_activity_date"),
        "last_ip",
    )


def silver_spend(rows: DataFrame) -> DataFrame:
    """Spend silver from a spend landing log: earliest landing per file, int hints, rescue."""
    return type_spend(first_landing(rows))


def gold_users_inner(silver: DataFrame, spend: DataFrame) -> DataFrame:
    """Inner equi-join on id; repeated ids on either side multiply, NULL ids never match."""
    s = spend.select(F.col("id").cast("bigint").alias("_sid"), *SPEND_FEATURES)
    joined = silver.join(s, silver["id"] == s["_sid"], "inner").drop("_sid")
    return joined.select(*silver.columns, *SPEND_FEATURES)


def gold_users_checked_joined(silver_typed: DataFrame, spend: DataFrame) -> DataFrame:
    """Left join of typed users with spend (before the gold rules)."""
    s = spend.select(F.col("id").alias("_sid"), *SPEND_FEATURES, "_rescued_data")
    joined = silver_typed.join(s, silver_typed["id"] == s["_sid"], "left").drop("_sid")
    return joined.select(*silver_typed.columns, *SPEND_FEATURES, "_rescued_data")


def gold_users_checked(silver_typed: DataFrame, spend: DataFrame) -> DataFrame:
    rc = RuleCheck("users_gold", GOLD_RULES)
    return rc.apply(gold_users_checked_joined(silver_typed, spend))


# ---------------------------------------------------------------- batch readers of the inputs

def user_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(USER_LANDING_SCHEMA).parquet(table_path(source_dir, "user_landing"))


def spend_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(SPEND_LANDING_SCHEMA).parquet(table_path(source_dir, "spend_landing"))


# ---------------------------------------------------------------- incremental pipeline

class MedallionPipeline:
    """Incremental refresh of users_bronze, users_silver, spend_silver and users_gold.

    ``prefix`` is the folder holding the tables, ``checkpoints`` the folder of the
    streams' checkpoints; both are arguments so several pipelines can share a cluster.
    """

    def __init__(self, spark: SparkSession, prefix: str, user_landing_path: str,
                 spend_landing_path: str, checkpoints: str | None = None,
                 event_log: EventLog | None = None, user_files_per_batch: int | None = None,
                 spend_files_per_batch: int | None = None, start_at=None, landing_format: str = "log",
                 bytes_per_batch: int | None = None):
        self.spark = spark
        self.prefix = prefix.rstrip("/")
        self.user_landing_path = user_landing_path
        self.spend_landing_path = spend_landing_path
        self.checkpoints = (checkpoints or f"{self.prefix}/_checkpoints").rstrip("/")
        self.log = event_log or EventLog(spark, f"{self.prefix}/system/events")
        # Unless limited in files, input is taken by size: a batch costs some seconds however little it holds.
        self.user_files_per_batch = user_files_per_batch
        self.spend_files_per_batch = spend_files_per_batch
        self.bytes_per_batch = bytes_per_batch  # takes the place of both limits in files
        self.start_at = start_at
        # "log": landing-log tables (one row per landed line); "files": folders of landed
        # JSON (users) and CSV (spend) files.
        self.landing_format = landing_format
        self._in_refresh = False
        self._mode: RunMode | None = None
        # The bronze schema starts from the fields seen in the first files and grows when
        # later files bring new known fields (schema evolution between runs).
        self.bronze = BatchTable(spark, f"{self.prefix}/users_bronze")
        self.user_files = BatchTable(spark, f"{self.prefix}/users_bronze/_files",
                                     "file_name string, arrived_at timestamp")
        self.spend = BatchTable(spark, f"{self.prefix}/spend_silver", SPEND_SCHEMA)
        self.spend_files = BatchTable(spark, f"{self.prefix}/spend_silver/_files",
                                      "file_name string, arrived_at timestamp")
        self.silver_titlecase = BatchTable(spark, f"{self.prefix}/users_silver_titlecase",
                                           SILVER_TITLECASE_SCHEMA)
        self.silver = BatchTable(spark, f"{self.prefix}/users_silver", SILVER_TYPED_SCHEMA)
        self.gold = BatchTable(spark, f"{self.prefix}/users_gold", GOLD_CHECKED_SCHEMA)
        self.gold_inner = BatchTable(spark, f"{self.prefix}/users_gold_inner", GOLD_INNER_SCHEMA)
        self._logged: dict[str, int] = {}

    # -- helpers
    def _run(self, stream: DataFrame, process, checkpoint: str) -> None:
        if self._mode is not None and self._mode.continuous:
            self._mode.queries.append(start_continuous(stream, process, checkpoint, self._mode.every))
        else:
            run_once(stream, process, checkpoint)

    def _log_run(self, dataset: str, table: BatchTable, inputs: list[str], flow_type: str) -> None:
        """Log the stage's definition and one COMPLETED event summing its batches since the last one that was logged.

        The counts come from the batches' own notes, so those of a run that was stopped are logged by the next.
        """
        if self._mode is not None and self._mode.continuous:
            return  # a running stream has no end; the next refresh logs its batches
        mark = f"{self.checkpoints}/logged/{dataset}"
        batches = table.complete(since=int(read_text(self.spark, mark) or 0))
        runs = [n for n in map(table.notes, batches) if n]
        if batches:
            self._logged[mark] = batches[-1] + 1
        self.log.definition(dataset, inputs, flow_type)
        total_out = sum(r["output_records"] for r in runs)
        quality = None
        if runs and runs[0].get("expectations"):
            merged: dict[str, dict] = {}
            dropped = 0
            for r in runs:
                dropped += r.get("dropped_records", 0)
                for e in r["expectations"]:
                    m = merged.setdefault(e["name"], {**e, "passed_records": 0, "failed_records": 0})
                    m["passed_records"] += e["passed_records"]
                    m["failed_records"] += e["failed_records"]
            quality = {"dropped_records": dropped, "expectations": list(merged.values())}
        self.log.progress(dataset, "COMPLETED", output_rows=total_out, quality=quality)
        if not self._in_refresh:
            self._flush()

    def _flush(self) -> None:
        self.log.flush()
        for mark, upto in self._logged.items():
            write_text(self.spark, mark, str(upto))
        self._logged = {}

    def _user_stream(self) -> DataFrame:
        size = self.bytes_per_batch or (None if self.user_files_per_batch else BATCH_BYTES)
        if self.landing_format == "files":
            return read_folder_stream(self.spark, self.user_landing_path, "text", self.user_files_per_batch, max_bytes=size)
        return read_landing_stream(self.spark, self.user_landing_path, USER_LANDING_SCHEMA, self.user_files_per_batch, size)

    def _spend_stream(self) -> DataFrame:
        if self.landing_format == "files":
            return discover_files_stream(self.spark, self.spend_landing_path, self.spend_files_per_batch or SPEND_FILES_AT_ONCE,
                                         max_bytes=self.bytes_per_batch)
        size = self.bytes_per_batch or (None if self.spend_files_per_batch else BATCH_BYTES)
        return read_landing_stream(self.spark, self.spend_landing_path, SPEND_LANDING_SCHEMA, self.spend_files_per_batch, size)

    def _new_files(self, batch: DataFrame, registry: BatchTable, batch_id: int) -> DataFrame:
        """Earliest landing of files not seen in earlier batches; registers the batch's files.

        Files of a folder are not registered: the stream's checkpoint remembers every path, and a path has
        one landing time.
        """
        start = None if self.start_at is None else F.lit(self.start_at).cast("timestamp")
        if self.landing_format == "files":
            return batch if start is None else batch.where(F.col("arrived_at") >= start)
        # The first batch has no earlier files to be compared with.
        new = new_files_only(batch.select("file_name", "arrived_at"), registry.read(before=batch_id) if batch_id else None)
        registry.write(new.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")), batch_id, num_files=1)
        files = registry.read(since=batch_id, before=batch_id + 1)
        return first_landing(batch, firsts=files if start is None else files.where(F.col("arrived_at") >= start),
                             tasks=max(1, -(-batch.count() // LINES_PER_TASK)))

    # -- stages
    def infer_bronze_schema(self, n_files: int = 10) -> StructType | None:
        """Fix the bronze schema before the first load: the known user fields found in the
        first ``n_files`` landed files (by name), typed as bronze declares them.

        Inference is a distributed aggregation over the sample's lines; only one row per
        field name comes back.  Later runs add fields that appear afterwards.
        """
        if self.landing_format == "files":
            lines = (self.spark.read.option("recursiveFileLookup", "true").text(self.user_landing_path)
                     .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")))
        else:
            lines = self.spark.read.schema(USER_LANDING_SCHEMA).parquet(self.user_landing_path)
        files = [r.file_name for r in
                 lines.select("file_name").distinct().orderBy("file_name").limit(n_files).collect()]
        sample = lines.where(F.col("file_name").isin(files))  # at most n_files names, pushed to the scan
        found = {r.field_name for r in infer_field_types(field_kinds(sample)).collect()}
        full = _parse_datatype_string(BRONZE_SCHEMA)
        fields = [full[f] for f in USER_FIELDS if f in found]
        if not fields:
            return None
        schema = StructType(fields + [full["_rescued_data"]])
        self.bronze.save_schema(schema)
        return schema

    def ingest_users(self) -> None:
        """Landed user JSON lines -> users_bronze, with rule correct_schema (kept rows)."""
        if self.bronze.schema is None and path_exists(self.spark, self.user_landing_path):
            self.infer_bronze_schema()
        stream = self._user_stream()

        def process(batch: DataFrame, batch_id: int) -> None:
            noted = self.bronze.notes(batch_id) or write(batch, batch_id)
            self._evolve_bronze(noted["new_fields"])

        def write(batch: DataFrame, batch_id: int) -> dict:
            lines = self._new_files(batch, self.user_files, batch_id)
            current = set(self.bronze.schema.fieldNames()) if self.bronze.schema else set()
            candidates = [f for f in USER_FIELDS if f not in current]
            rc = RuleCheck("users_bronze", [CORRECT_SCHEMA])
            # Every known field is written; the table's stored schema decides what readers
            # see.  Fields seen for the first time are observed during the same write.
            out = rc.apply(parse_user_lines(lines))
            seen = Observation(f"users-bronze-fields-{uuid.uuid4().hex[:8]}")
            if candidates:
                out = out.observe(seen, *[F.max(F.col(f).isNotNull().cast("int")).alias(f) for f in candidates])
            return self.bronze.write_noted(out, batch_id, lambda: rc.results() | {
                "new_fields": [f for f in candidates if (seen.get.get(f) or 0) > 0]}, save_schema=False)

        self._run(stream, process, f"{self.checkpoints}/users_bronze")
        self._log_run("users_bronze", self.bronze, [self.user_landing_path], "append")

    def _evolve_bronze(self, present: list[str]) -> None:
        """Add fields that appear for the first time (e.g. loyalty_tier) to the bronze schema."""
        full = _parse_datatype_string(BRONZE_SCHEMA)
        if not present and self.bronze.schema is not None:
            return
        kept = [f for f in (self.bronze.schema.fields if self.bronze.schema else []) if f.name != "_rescued_data"]
        names = {f.name for f in kept} | set(present)
        ordered = [full[f] for f in USER_FIELDS if f in names]
        self.bronze.save_schema(StructType(ordered + [full["_rescued_data"]]))

    def ingest_spend(self) -> None:
        """Landed spend CSV rows -> spend_silver with int hints, rescue and rule valid_id."""
        if self.landing_format == "files":
            self._load_spend_files()
        else:
            def process(batch: DataFrame, batch_id: int) -> None:
                if not self.spend.notes(batch_id):
                    self._write_spend(type_spend(self._new_files(batch, self.spend_files, batch_id)), batch_id)

            self._run(self._spend_stream(), process, f"{self.checkpoints}/spend_silver")
        self._log_run("spend_silver", self.spend, [self.spend_landing_path], "append")

    def _write_spend(self, rows: DataFrame, batch_id: int) -> None:
        rc = RuleCheck("spend_silver", [VALID_ID])
        self.spend.write_noted(rc.apply(rows), batch_id, rc.results)

    def _load_spend_files(self) -> None:
        """Load a folder's new files, several micro-batches at a time, as a few small files don't fill a cluster.

        The stream writes down which files a micro-batch holds before it counts as taken.  After a stop, batches
        that were written down but not loaded are loaded first.
        """
        folder = f"{self.checkpoints}/spend_silver_files"
        typed = typed_columns(unknown=True)

        def load(batch_id: int) -> None:
            if self.spend.notes(batch_id):
                return
            files = json.loads(read_text(self.spark, f"{folder}/{batch_id:020d}.json"))
            rows = spend_fields(read_csv_files(self.spark, [path for path, _ in files]))
            # Small files share a task and a table file.
            rows = rows.coalesce(files_needed(sum(length for _, length in files)))
            self._write_spend(self._new_files(rows, self.spend_files, batch_id).select(*typed), batch_id)

        with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
            logged = int(read_text(self.spark, f"{self.checkpoints}/logged/spend_silver") or 0)
            known = [int(n.split(".")[0]) for n in list_dir(self.spark, folder) if n.endswith(".json")]
            loads = {b: pool.submit(load, b) for b in known if b >= logged}
            continuous = self._mode is not None and self._mode.continuous

            def process(batch: DataFrame, batch_id: int) -> None:
                if batch_id in loads:
                    return
                files = [(r.file_name, r.length) for r in batch.select("file_name", "length").coalesce(1).collect()]
                write_text(self.spark, f"{folder}/{batch_id:020d}.json", json.dumps(files))
                if continuous:
                    load(batch_id)
                else:
                    loads[batch_id] = pool.submit(load, batch_id)

            self._run(self._spend_stream(), process, f"{self.checkpoints}/spend_silver")
            for done in loads.values():
                done.result()

    def refine_users_typed(self) -> None:
        """users_bronze (as a stream) -> users_silver, typed, with rule valid_id (kept rows)."""
        if self.bronze.schema is None:
            return  # nothing has landed yet

        def process(batch: DataFrame, batch_id: int) -> None:
            if self.silver.notes(batch_id):
                return
            rc = RuleCheck("users_silver", [VALID_ID])
            out = rc.apply(silver_users_typed(_with_all(batch, BRONZE_SCHEMA)))
            self.silver.write_noted(out, batch_id, rc.results)

        self._run(self.bronze.read_stream(), process, f"{self.checkpoints}/users_silver")
        self._log_run("users_silver", self.silver, ["users_bronze"], "append")

    def refine_users_titlecase(self) -> None:
        """users_bronze (as a stream) -> title-cased silver users."""
        if self.bronze.schema is None:
            return  # nothing has landed yet

        def process(batch: DataFrame, batch_id: int) -> None:
            if self.silver_titlecase.has_batch(batch_id):
                return
            self.silver_titlecase.write(silver_users_titlecase(_with_all(batch, BRONZE_SCHEMA)), batch_id)

        self._run(self.bronze.read_stream(), process, f"{self.checkpoints}/users_silver_titlecase")

    def build_gold_checked(self) -> None:
        """users_silver LEFT JOIN spend_silver -> users_gold, drop rules.

        Every refresh extends gold by what landed since the last one; in continuous mode each arrival
        of silver users does.
        """
        if self._mode is None:
            self._extend_gold()
        else:
            self._run(self.silver.read_stream(), lambda batch, batch_id: self._extend_gold(), f"{self.checkpoints}/users_gold")
        self._log_run("users_gold", self.gold, ["users_silver", "spend_silver"], "append")

    def _extend_gold(self) -> None:
        """Join new users with all spend, and earlier users with new spend, so every pair appears once.

        What an extension covers is written down before it starts.  After a stop the same extension is
        completed first, and its finished batches are not written again.
        """
        if self.silver.schema is None or self.spend.schema is None:
            return  # nothing has landed yet
        folder = f"{self.checkpoints}/users_gold_extensions"
        names = [n for n in list_dir(self.spark, folder) if n.endswith(".json")]
        done = [json.loads(read_text(self.spark, f"{folder}/{n}")) for n in sorted(names)]
        if done:
            self._write_extension(len(done) - 1, done[:-1], done[-1])

        def new(table: BatchTable, kind: str) -> list[int]:
            there = [int(n.split("=")[1]) for n in list_dir(self.spark, table.path) if n.startswith("_batch=")]
            covered = {b for e in done for b in e[kind]}
            return sorted(b for b in there if b not in covered and table.has_batch(b))

        extension = {"users": new(self.silver, "users"), "spend": new(self.spend, "spend")}
        if extension["users"] or extension["spend"]:
            write_text(self.spark, f"{folder}/{len(done):020d}.json", json.dumps(extension), replace=False)
            self._write_extension(len(done), done, extension)

    def _write_extension(self, number: int, before: list[dict], extension: dict) -> None:
        def rows(table: BatchTable, batches: list[int]) -> DataFrame:
            if not batches:
                return self.spark.createDataFrame([], table.schema)
            return self.spark.read.schema(table.schema).parquet(*map(table.batch_path, batches))

        earlier = {kind: [b for e in before for b in e[kind]] for kind in ("users", "spend")}
        if extension["users"] and not self.gold.notes(2 * number):
            spend = rows(self.spend, earlier["spend"] + extension["spend"])
            self._write_gold(rows(self.silver, extension["users"]), spend, 2 * number)
        if earlier["users"] and extension["spend"] and not self.gold.notes(2 * number + 1):
            late = rows(self.spend, extension["spend"])
            users = rows(self.silver, earlier["users"]).join(late.select("id").distinct(), "id", "left_semi")
            self._write_gold(users.select(*self.silver.schema.fieldNames()), late, 2 * number + 1)

    def _write_gold(self, users: DataFrame, spend: DataFrame, batch_id: int) -> None:
        rc = RuleCheck("users_gold", GOLD_RULES)
        self.gold.write_noted(rc.apply(gold_users_checked_joined(users, spend)), batch_id, rc.results)

    def build_gold_inner(self) -> None:
        """Title-cased silver users (stream) JOIN spend_silver (static) -> inner gold users."""
        def process(batch: DataFrame, batch_id: int) -> None:
            if self.gold_inner.has_batch(batch_id):
                return
            self.gold_inner.write(gold_users_inner(batch, self.spend.read()), batch_id)

        self._run(self.silver_titlecase.read_stream(), process, f"{self.checkpoints}/users_gold_inner")

    def start(self, every: str = "1 minute") -> list:
        """Run the four stages as continuously running streams (processing-time trigger).

        Each stage streams from the table its predecessor appends to, so new landed files
        flow through to gold without a scheduler.  Existing files are processed first by
        one run-once refresh.  A running stream keeps the schema it started with, so a
        field that bronze adds while running reaches the later stages at the next start
        (run-once refreshes always start with the current schema).  Returns the streaming query handles;
        stop them to end the run.  Rule counts are kept with every micro-batch.
        """
        # Catch up once in dependency order first: spend must be loaded before users stream
        # against it, since a stream-static join never revisits a user whose spend lands later.
        self.refresh()
        self._mode = RunMode(every)
        try:
            self.ingest_users()
            self.ingest_spend()
            self.refine_users_typed()
            self.build_gold_checked()
            return self._mode.queries
        finally:
            self._mode = None

    def bronze_rows(self) -> DataFrame:
        """The bronze table in its full column set (fields never seen read as NULL)."""
        full = _parse_datatype_string(BRONZE_SCHEMA)
        if self.bronze.schema is None:
            return self.spark.createDataFrame([], full)
        return _with_all(self.bronze.read(), BRONZE_SCHEMA).select(*full.fieldNames())

    def refresh(self) -> DataFrame:
        """One scheduled refresh in dependency order; returns the gold table."""
        self._in_refresh = True
        try:
            self.ingest_users()
            self.refine_users_typed()
            self.ingest_spend()
            self.build_gold_checked()
        finally:
            self._in_refresh = False
            self._flush()  # one event-log write per refresh
        return self.gold.read()


def _with_all(df: DataFrame, schema: str) -> DataFrame:
    """Add NULL columns for fields a table has not received yet (schema evolution)."""
    st = _parse_datatype_string(schema)
    have = set(df.columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields if f.name not in have]
    return df.select("*", *missing) if missing else df


def pipeline_for(spark: SparkSession, source_dir: str, name: str = "medallion", **kwargs) -> MedallionPipeline:
    """A pipeline over the landing logs of ``source_dir`` writing to a fresh workspace."""
    ws = new_workspace(spark, name)
    return MedallionPipeline(
        spark, ws,
        table_path(source_dir, "user_landing"),
        table_path(source_dir, "spend_landing"),
        **kwargs,
    )


__all__ = [
    "USER_TABLE_FIELDS",
    "MedallionPipeline",
    "bronze_users",
    "silver_users_titlecase",
    "silver_users_typed",
    "silver_spend",
    "gold_users_inner",
    "gold_users_checked",
    "gold_users_checked_joined",
    "pipeline_for",
    "user_landing",
    "spend_landing",
]
