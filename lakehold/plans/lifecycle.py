"""The gold users table kept as a versioned table: load, delete, restore, merge, history
and expiry.

Versions, in order: 0 created empty; 1 loads the inner gold users; 2 deletes users
created before 2015; 3 restores version 1; then one merge per batch of user updates
(address of matched users, new users inserted).  A step that changes no row makes no
version, and later numbers shift down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from lakehold.operators.versioned import DuplicateMatchError, VersionedTable
from lakehold.plans import medallion as M
from lakehold.plans.users import GOLD_USERS_INNER, gold_inner
from lakehold.runtime import new_workspace, table_path



def gold_schema():
    return _parse_datatype_string(M.GOLD_INNER_SCHEMA)

CUTOFF = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def created_before(cutoff: dt.datetime = CUTOFF):
    return F.col("creation_date") < F.lit(cutoff).cast("timestamp")


def user_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "user_updates"))


def merge_batches(table: VersionedTable, updates: DataFrame) -> list[int | None]:
    """Apply each batch of updates in batch order; one version per batch that changes rows."""
    batches = [r[0] for r in updates.select("batch_id").distinct().orderBy("batch_id").collect()]
    # A handful of batches; each merge is a distributed job.
    sources = [updates.where(F.col("batch_id") == b).drop("batch_id") for b in batches]
    return table.merge_each(sources, "id", ["address"], updates.select("id"))


class UsersLifecycle:
    def __init__(self, spark: SparkSession, source_dir: str, path: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.path = path or f"{new_workspace(spark, 'users-versioned')}/users_gold"
        self.table = VersionedTable.create(spark, self.path, gold_schema())
        self.load_version = None

    def load(self) -> None:
        self.load_version = self.table.append(gold_inner(self.spark, self.source_dir), "WRITE")

    def delete_old(self) -> None:
        self.table.delete(created_before())

    def restore_load(self) -> None:
        if self.load_version is not None:
            self.table.restore(self.load_version)

    def merge_updates(self) -> None:
        merge_batches(self.table, user_updates(self.spark, self.source_dir))

    def run(self) -> VersionedTable:
        self.load()
        self.delete_old()
        self.restore_load()
        self.merge_updates()
        return self.table


# ---------------------------------------------------------------- jobs

def users_versioned_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return UsersLifecycle(spark, source_dir).run().read()


def delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    lc = UsersLifecycle(spark, source_dir)
    lc.load()
    lc.delete_old()
    return lc.table.read()


def restore_version(spark: SparkSession, source_dir: str) -> DataFrame:
    lc = UsersLifecycle(spark, source_dir)
    lc.load()
    lc.delete_old()
    lc.restore_load()
    return lc.table.read()


def merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    lc = UsersLifecycle(spark, source_dir)
    lc.load()
    lc.merge_updates()
    return lc.table.read()


def read_as_of(spark: SparkSession, source_dir: str, version: int = 2) -> DataFrame:
    """The versioned gold users as of ``version``, whatever versions came later.

    A later merge batch that is refused (one of its ids repeats) makes no version and
    does not hide the earlier ones.
    """
    lc = UsersLifecycle(spark, source_dir)
    lc.load()
    lc.delete_old()
    lc.restore_load()
    try:
        lc.merge_updates()
    except DuplicateMatchError:
        pass
    return lc.table.read(version)


def table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return UsersLifecycle(spark, source_dir).run().history()


def expire_history(spark: SparkSession, source_dir: str) -> DataFrame:
    table = UsersLifecycle(spark, source_dir).run()
    table.expire(retain_versions=1, allow_zero_retention=True)
    return table.read()


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)



# Gold users after deleting those created before 2015 (a NULL date keeps the row).
GOLD_USERS_AFTER_DELETE = "SELECT * FROM (" + GOLD_USERS_INNER + """) AS g
WHERE NOT coalesce(creation_date < TIMESTAMP '2015-01-01 00:00:00', false)
"""

# Gold users after merging the update batches in order: a matched row takes the address of
# the last batch holding its id; an unmatched id is inserted from its first batch, then
# takes later batches' addresses too.
GOLD_USERS_MERGED = """
WITH g AS (""" + GOLD_USERS_INNER + """),
last_address AS (
  SELECT id, address FROM (
    SELECT id, address, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn FROM user_updates)
  WHERE rn = 1),
first_row AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id) AS rn FROM user_updates)
  WHERE rn = 1 AND id NOT IN (SELECT id FROM g WHERE id IS NOT NULL))
SELECT g.id, g.email, g.firstname, g.lastname,
       CASE WHEN l.id IS NOT NULL THEN l.address ELSE g.address END AS address,
       g.city, g.postcode, g.creation_date, g.last_activity_date, g.last_ip, g.loyalty_tier,
       g.gender, g.age, g.annual_income, g.spending_core
FROM g LEFT JOIN last_address l ON g.id = l.id
UNION ALL
SELECT f.id, f.email, f.firstname, f.lastname, l.address, f.city, f.postcode, f.creation_date,
       f.last_activity_date, f.last_ip, NULL AS loyalty_tier, f.gender, f.age, f.annual_income, f.spending_core
FROM first_row f JOIN last_address l ON f.id = l.id
"""

# Versions of the gold users lifecycle with the rows each inserted, updated and deleted.
VERSION_HISTORY = """
WITH g AS (""" + GOLD_USERS_INNER + """),
loaded AS (SELECT count(*) AS n FROM g),
deleted AS (SELECT count(*) AS n FROM g WHERE creation_date < TIMESTAMP '2015-01-01 00:00:00'),
first_batch AS (SELECT id, min(batch_id) AS b FROM user_updates GROUP BY id),
new_ids AS (SELECT id, b FROM first_batch WHERE id NOT IN (SELECT id FROM g WHERE id IS NOT NULL)),
hits_gold AS (SELECT u.batch_id, count(*) AS n FROM user_updates u JOIN g ON g.id = u.id GROUP BY 1),
hits_new AS (SELECT u.batch_id, count(*) AS n FROM user_updates u JOIN new_ids x ON x.id = u.id AND x.b < u.batch_id
             GROUP BY 1),
inserted AS (SELECT u.batch_id, count(*) AS n FROM user_updates u JOIN new_ids x ON x.id = u.id AND x.b = u.batch_id
             GROUP BY 1),
merges AS (
  SELECT b.batch_id, coalesce(i.n, 0) AS ins, coalesce(hg.n, 0) + coalesce(hn.n, 0) AS upd
  FROM (SELECT DISTINCT batch_id FROM user_updates) b
  LEFT JOIN inserted i USING (batch_id) LEFT JOIN hits_gold hg USING (batch_id) LEFT JOIN hits_new hn USING (batch_id)),
steps AS (
  SELECT 0 AS step, 'CREATE' AS operation, 0 AS ins, 0 AS upd, 0 AS del
  UNION ALL SELECT 1, 'WRITE', (SELECT n FROM loaded), 0, 0
  UNION ALL SELECT 2, 'DELETE', 0, 0, (SELECT n FROM deleted)
  UNION ALL SELECT 3, 'RESTORE', (SELECT n FROM deleted), 0, 0
  UNION ALL SELECT 3 + batch_id, 'MERGE', ins, upd, 0 FROM merges)
SELECT (row_number() OVER (ORDER BY step) - 1)::INTEGER AS version, operation,
       ins::BIGINT AS rows_inserted, upd::BIGINT AS rows_updated, del::BIGINT AS rows_deleted
FROM steps WHERE step = 0 OR ins + upd + del > 0
"""
