"""A versioned table on plain Parquet: numbered versions, as-of reads, delete, merge,
restore, history and expiry.

Layout under the table folder:

* ``changes/_version=<n>/``: the rows version ``n`` inserted, updated or deleted, each
  with its row id ``_rid`` and ``_change``.  Rows repeat freely (no key is required);
  the row id, given at insertion, identifies a row across versions.
* ``base-<n>/``: after expiry, the full table as of version ``n``; older versions are gone.
* ``_log/<n>.json``: the commit record of version ``n`` (operation and row counts).  A
  version exists only once its record is written, so a failed write leaves no version.

Reading version ``n`` takes the base and the changes up to ``n`` and keeps, per row id,
the change of the greatest version (a partial aggregation, never a global sort); rows
whose last change is a delete are absent.  While rows were only inserted, each has one
change and is read as it is.  Every operation writes only changed rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lakehold.operators.keyed import latest_per_key
from lakehold.runtime import delete_created, list_dir, path_exists, read_text, remember_created, write_text


class VersionNotFound(ValueError):
    pass


class DuplicateMatchError(ValueError):
    pass


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = schema.fieldNames()

    # ---------------------------------------------------------------- log
    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: StructType) -> "VersionedTable":
        t = cls(spark, path, schema)
        if t.versions():
            raise ValueError(f"table {path} already exists")
        remember_created(t.path)
        write_text(spark, f"{t.path}/_schema.json", schema.json())
        t._commit(0, "CREATE", 0, 0, 0)
        return t

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        text = read_text(spark, f"{path.rstrip('/')}/_schema.json")
        if text is None:
            raise ValueError(f"no versioned table at {path}")
        return cls(spark, path, StructType.fromJson(json.loads(text)))

    def _commit(self, version: int, operation: str, inserted: int, updated: int, deleted: int) -> None:
        record = {"version": version, "operation": operation, "rows_inserted": inserted,
                  "rows_updated": updated, "rows_deleted": deleted,
                  "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        write_text(self.spark, f"{self.path}/_log/{version:020d}.json", json.dumps(record), replace=False)

    def log(self) -> list[dict]:
        """Commit records of the readable versions, oldest first."""
        base = self._base()
        out = []
        for name in list_dir(self.spark, f"{self.path}/_log"):
            if name.endswith(".json") and not name.startswith("_"):
                rec = json.loads(read_text(self.spark, f"{self.path}/_log/{name}"))
                if base is None or rec["version"] >= base:
                    out.append(rec)
        return sorted(out, key=lambda r: r["version"])

    def versions(self) -> list[int]:
        return [r["version"] for r in self.log()]

    def current_version(self) -> int:
        v = self.versions()
        if not v:
            raise VersionNotFound("table has no versions")
        return v[-1]

    def _base(self) -> int | None:
        text = read_text(self.spark, f"{self.path}/_log/_base.json")
        return json.loads(text)["version"] if text else None

    def history(self) -> DataFrame:
        schema = "version int, operation string, rows_inserted bigint, rows_updated bigint, rows_deleted bigint"
        rows = [(r["version"], r["operation"], r["rows_inserted"], r["rows_updated"], r["rows_deleted"])
                for r in self.log()]
        return self.spark.createDataFrame(rows, schema)

    # ---------------------------------------------------------------- reads
    def _change_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + [
            StructField("_rid", StringType()), StructField("_change", StringType())])

    def _rows(self, version: int) -> DataFrame:
        """Change rows (with base) visible at ``version``, before resolving row ids."""
        base = self._base()
        cs = self._change_schema()
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(cs).parquet(f"{self.path}/base-{base}")
                         .withColumn("_version", F.lit(base)))
        if path_exists(self.spark, f"{self.path}/changes"):
            full = StructType(list(cs.fields) + [StructField("_version", IntegerType())])
            ch = self.spark.read.schema(full).parquet(f"{self.path}/changes")
            lo = base if base is not None else -1
            parts.append(ch.where((F.col("_version") > lo) & (F.col("_version") <= version)))
        if not parts:
            return self.spark.createDataFrame([], StructType(list(cs.fields) + [StructField("_version", IntegerType())]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _state(self, version: int, only_keys: tuple[str, DataFrame] | None = None,
               known: tuple[int, DataFrame] | None = None) -> DataFrame:
        """Rows as of ``version`` with their row ids.

        ``only_keys`` = (column, keys) restricts the result to rows whose ``column`` is
        among ``keys``.  A row's key never changes across its versions, so the filter is
        applied to the change rows *before* resolving row ids: only matching rows are
        shuffled.  ``known`` = (version, rows) holds such change rows up to a version, so
        only later ones are looked for in the table.
        """
        log = self.log()
        if version not in [r["version"] for r in log]:
            raise VersionNotFound(f"version {version} does not exist")
        base = self._base()
        if base is not None and version < base:
            raise VersionNotFound(f"version {version} was expired")
        rows = self._rows(version)
        if known is not None:
            upto, found = known
            rows = found.unionByName(rows.where(F.col("_version") > upto))
        if only_keys is not None:
            col, keys = only_keys
            rows = rows.join(keys, col, "left_semi")
        # A base holds each row once, whatever the version it was taken at did.
        later = [r for r in log if (base is None or r["version"] > base) and r["version"] <= version]
        if any(r["rows_updated"] or r["rows_deleted"] for r in later):
            rows = self._latest(rows).where(F.col("_change") != "delete")
        return rows.select("_rid", *self.columns)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The last change of each row id; a deleted row's values are of no use, so they are not shuffled."""
        kept = {c: F.when(F.col("_change") != "delete", F.col(c)) for c in self.columns}
        return latest_per_key(rows.withColumns(kept), ["_rid"], [F.col("_version")], ["_change", *self.columns])

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        return self._state(v).select(*self.columns)

    # ---------------------------------------------------------------- writes
    def _write_version(self, changes: DataFrame, operation: str) -> int | None:
        """Write change rows as the next version; no version when nothing changed."""
        version = self.current_version() + 1
        target = f"{self.path}/changes/_version={version}"
        remember_created(target)
        obs_name = f"v{version}-{uuid.uuid4().hex[:8]}"
        from pyspark.sql import Observation

        obs = Observation(obs_name)
        observed = changes.select(*self.columns, "_rid", "_change").observe(
            obs,
            F.count_if(F.col("_change") == "insert").alias("i"),
            F.count_if(F.col("_change") == "update").alias("u"),
            F.count_if(F.col("_change") == "delete").alias("d"),
        )
        observed.write.mode("overwrite").parquet(target)
        m = obs.get
        ins, upd, dele = int(m.get("i", 0) or 0), int(m.get("u", 0) or 0), int(m.get("d", 0) or 0)
        if ins + upd + dele == 0:
            delete_created(self.spark, target)
            return None
        self._commit(version, operation, ins, upd, dele)
        return version

    @staticmethod
    def _new_ids(df: DataFrame, tag: str) -> Column:
        return F.concat(F.lit(tag + ":"), F.monotonically_increasing_id().cast("string"))

    def append(self, df: DataFrame, operation: str = "WRITE") -> int | None:
        tag = uuid.uuid4().hex[:12]
        rows = df.select(*[F.col(c).cast(self.schema[c].dataType) for c in self.columns])
        changes = rows.withColumn("_rid", self._new_ids(rows, tag)).withColumn("_change", F.lit("insert"))
        return self._write_version(changes, operation)

    def delete(self, predicate: Column) -> int | None:
        """Remove rows whose predicate is TRUE; a NULL predicate keeps the row."""
        state = self._state(self.current_version())
        gone = state.where(F.coalesce(predicate, F.lit(False)))
        return self._write_version(gone.withColumn("_change", F.lit("delete")), "DELETE")

    def restore(self, version: int) -> int | None:
        """Make ``version`` current again as a new version; earlier versions stay readable.

        Only rows changed after ``version`` can differ from it, so those are compared with what they were.
        """
        old = self._state(version)
        since = self._latest(self._rows(self.current_version()).where(F.col("_version") > version))
        o = old.select("_rid", *[F.col(c).alias(f"_o_{c}") for c in self.columns], F.lit(True).alias("_in_old"))
        c = since.select("_rid", *[F.col(x).alias(f"_c_{x}") for x in self.columns],
                         (F.col("_change") != "delete").alias("_in_cur"))
        j = c.join(o, "_rid", "left_outer")
        same = F.lit(True)
        for x in self.columns:
            same = same & F.col(f"_o_{x}").eqNullSafe(F.col(f"_c_{x}"))
        in_old, in_cur = F.col("_in_old").isNotNull(), F.col("_in_cur")
        change = (
            F.when(in_old & ~in_cur, F.lit("insert"))
            .when(~in_old & in_cur, F.lit("delete"))
            .when(in_old & in_cur & ~same, F.lit("update"))
        )
        out = j.withColumn("_change", change).where(F.col("_change").isNotNull())
        data = [F.when(F.col("_change") == "delete", F.col(f"_c_{x}")).otherwise(F.col(f"_o_{x}")).alias(x)
                for x in self.columns]
        return self._write_version(out.select("_rid", "_change", *data), "RESTORE")

    def merge_each(self, sources: Iterable[DataFrame], key: str, update_columns: list[str],
                   keys: DataFrame) -> list[int | None]:
        """Merge several sources in order, each as a version of its own; ``keys`` are the keys of them all.

        The table is searched once for the rows that any source matches, not once per source.
        They are kept on disk, as many sources may match much of the table.
        """
        upto = self.current_version()
        found = self._rows(upto).join(keys, key, "left_semi").persist(StorageLevel.DISK_ONLY)
        try:
            return [self.merge(s, key, update_columns, (upto, found)) for s in sources]
        finally:
            found.unpersist()

    def merge(self, source: DataFrame, key: str, update_columns: list[str],
              known: tuple[int, DataFrame] | None = None) -> int | None:
        """Upsert: matched target rows take ``update_columns`` from the source; unmatched
        source rows are inserted by column name (absent columns NULL, extra ones ignored).

        Fails, writing nothing, when two source rows match the same target row.  NULL
        keys never match.  Only target rows whose key occurs in the source are resolved, so a merge costs in
        proportion to the rows it touches plus one filtered scan of the change log, or of its part after ``known``.
        """
        if key in update_columns:
            raise ValueError("the merge key cannot be updated")
        src = source.select(*[F.col(c) for c in source.columns]).persist()
        state = None
        try:
            # One pass over the source: the keys it repeats.
            per_key = src.groupBy(key).count()  # NULL keys form one group
            stats = per_key.agg(
                F.count_if(F.col(key).isNotNull() & (F.col("count") > 1)).alias("dups"),
            ).first()
            src_keys = src.select(key).where(F.col(key).isNotNull()).distinct()
            state = self._state(self.current_version(), (key, src_keys), known).persist()
            keys = state.select(key).where(F.col(key).isNotNull()).distinct()
            if stats["dups"]:
                dup = per_key.where(F.col(key).isNotNull() & (F.col("count") > 1)).select(key)
                if dup.join(keys, key, "left_semi").limit(1).count() > 0:
                    raise DuplicateMatchError(f"two source rows match the same target row on {key}")
            s_upd = src.select(F.col(key).alias("_sk"), *[F.col(c).alias(f"_s_{c}") for c in update_columns])
            matched = state.join(s_upd, state[key] == F.col("_sk"), "inner")
            updates = matched.select(
                "_rid",
                *[(F.col(f"_s_{c}") if c in update_columns else F.col(c)).cast(self.schema[c].dataType).alias(c)
                  for c in self.columns],
                F.lit("update").alias("_change"),
            )
            hit = keys
            inserts_src = src.where(F.col(key).isNull()).unionByName(
                src.where(F.col(key).isNotNull()).join(hit, key, "left_anti"))
            tag = uuid.uuid4().hex[:12]
            have = set(source.columns)
            inserts = inserts_src.select(*[
                (F.col(c) if c in have else F.lit(None)).cast(self.schema[c].dataType).alias(c) for c in self.columns])
            inserts = inserts.withColumn("_rid", self._new_ids(inserts, tag)).withColumn("_change", F.lit("insert"))
            return self._write_version(updates.unionByName(inserts), "MERGE")
        finally:
            src.unpersist()
            if state is not None:
                state.unpersist()

    def expire(self, retain_versions: int = 1, allow_zero_retention: bool = False) -> None:
        """Discard versions older than the newest ``retain_versions``.

        Keeping only the current version (zero retention) must be requested explicitly.
        Older change folders are deleted only when this process created them; otherwise
        they are merely unreferenced.
        """
        if retain_versions < 1:
            raise ValueError("retain_versions must be at least 1")
        if retain_versions == 1 and not allow_zero_retention:
            raise ValueError("expiring every version but the current one needs allow_zero_retention=True")
        versions = self.versions()
        keep_from = versions[-retain_versions]
        base_path = f"{self.path}/base-{keep_from}"
        remember_created(base_path)
        snapshot = self._state(keep_from).withColumn("_change", F.lit("insert"))
        snapshot.select(*self.columns, "_rid", "_change").write.mode("overwrite").parquet(base_path)
        old_base = self._base()
        write_text(self.spark, f"{self.path}/_log/_base.json", json.dumps({"version": keep_from}))
        for v in versions:
            if v < keep_from:
                delete_created(self.spark, f"{self.path}/_log/{v:020d}.json")
            if v <= keep_from:
                delete_created(self.spark, f"{self.path}/changes/_version={v}")
        if old_base is not None and old_base != keep_from:
            delete_created(self.spark, f"{self.path}/base-{old_base}")
