"""One current record per user out of repeated exports, kept up to date as files land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.functions import utc_date
from lakehold.operators.keyed import latest_per_key
from lakehold.operators.quality import VALID_ID
from lakehold.plans.medallion import (
    SILVER_TYPED_SCHEMA,
    SPEND_LANDING_SCHEMA,
    SPEND_SCHEMA,
    USER_LANDING_SCHEMA,
    silver_users_typed,
)
from lakehold.plans.users import SILVER_USERS_TYPED
from lakehold.runtime import new_workspace, session_time_zone, table_path
from lakehold.sources.landing import first_landing, new_files_only, read_landing_stream
from lakehold.sources.spend import type_spend
from lakehold.sources.users import parse_user_lines
from lakehold.streaming.latest import LatestTable
from lakehold.streaming.tables import BatchTable, run_once

PLACE = ("arrived_at", "file_name", "line_no")  # the export that landed last wins, whole
COLUMNS = [field.split()[0] for field in SILVER_TYPED_SCHEMA.split(", ")]


class CurrentRecords:
    """The row per id that landed last.  A file counts at its first landing; landing again makes none of its rows newer.

    `parse` turns landed lines into rows of `schema` (an id first) with the columns of their place.
    """

    def __init__(self, spark: SparkSession, path: str, landing: str, landing_schema: str, schema: str,
                 parse: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None):
        self.spark, self.path, self.landing, self.files_per_batch = spark, path.rstrip("/"), landing, files_per_batch
        self.landing_schema, self.parse = landing_schema, parse
        self.columns = [field.split()[0] for field in schema.split(", ")]
        self.files = BatchTable(spark, f"{self.path}/files", "file_name string")
        self.rows = LatestTable(spark, f"{self.path}/rows", self._latest, f"arrived_at timestamp, file_name string, line_no int, {schema}")

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, ["id"], [F.col(c) for c in PLACE], [*PLACE, *self.columns[1:]]).select(*PLACE, *self.columns)

    def ingest(self) -> None:
        """Take in the files that have landed since the last call."""
        def process(batch: DataFrame, batch_id: int) -> None:
            lines = first_landing(new_files_only(batch, self.files.read(before=batch_id)))
            self.rows.add(self.parse(lines).where(VALID_ID.predicate), batch_id)
            self.files.write(batch.select("file_name").distinct(), batch_id, num_files=1)

        stream = read_landing_stream(self.spark, self.landing, self.landing_schema, self.files_per_batch)
        run_once(stream, process, f"{self.path}/checkpoint")

    def read(self) -> DataFrame:
        return self.rows.read().select(*self.columns)


class CurrentUsers(CurrentRecords):
    def __init__(self, spark: SparkSession, path: str, landing: str, files_per_batch: int | None = None):
        super().__init__(spark, path, landing, USER_LANDING_SCHEMA, SILVER_TYPED_SCHEMA,
                         lambda lines: silver_users_typed(parse_user_lines(lines, keep=list(PLACE)), PLACE), files_per_batch)


class CurrentSpend(CurrentRecords):
    def __init__(self, spark: SparkSession, path: str, landing: str, files_per_batch: int | None = None):
        super().__init__(spark, path, landing, SPEND_LANDING_SCHEMA, SPEND_SCHEMA,
                         lambda lines: type_spend(lines, keep=list(PLACE)), files_per_batch)


def retention(users: DataFrame) -> DataFrame:
    """Per year of joining and later year, the users who joined and those still active in that year or after it.

    Users are first counted per year of joining and of last activity, so all further steps see only years.
    """
    tz = session_time_zone(users.sparkSession)
    counts = users.where(F.col("creation_date").isNotNull()).groupBy(
        F.year(utc_date(tz, "creation_date")).alias("cohort"), F.year(utc_date(tz, "last_activity_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort").agg(F.sum("n").alias("users")).withColumn("latest", counts.agg(F.max("year")).scalar())
    years = cohorts.where(F.col("cohort") <= F.col("latest")).select("cohort", "users", F.explode(F.sequence("cohort", "latest")).alias("year"))
    onward = Window.partitionBy("cohort").orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, 0)
    return years.join(counts, ["cohort", "year"], "left").select(
        "cohort", "year", "users", F.coalesce(F.sum("n").over(onward), F.lit(0)).cast("bigint").alias("active"))


def users_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's record in the export that landed last."""
    table = CurrentUsers(spark, new_workspace(spark, "users-current"), table_path(source_dir, "user_landing"))
    table.ingest()
    return table.read()


def users_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn by cohort: of the users who joined in a year, how many were still active in each later year."""
    return retention(users_current(spark, source_dir))


# Reference SQL (DuckDB): of each valid user's rows the one that landed last, by file name and line at the same time.
CURRENT_USERS = ("SELECT " + ", ".join(COLUMNS) + " FROM (" + SILVER_USERS_TYPED.replace("SELECT", "SELECT file_name, line_no,", 1).replace(
    "SELECT id_value AS id", "SELECT file_name, line_no, id_value AS id") + """) AS typed
JOIN (SELECT file_name, min(arrived_at) AS landed FROM user_landing GROUP BY file_name) AS files USING (file_name) WHERE id > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed DESC, file_name DESC, line_no DESC) = 1
""")

# Users per year of joining against every later year up to the latest activity.
USERS_RETENTION = "WITH joined AS (SELECT year(creation_date) AS cohort, year(last_activity_date) AS last FROM (" + CURRENT_USERS + """)
  WHERE creation_date IS NOT NULL),
years AS (SELECT DISTINCT cohort, unnest(range(cohort, (SELECT max(last) FROM joined) + 1)) AS year FROM joined)
SELECT cohort::INT AS cohort, years.year::INT AS year, count(*) AS users, count(*) FILTER (WHERE last >= years.year) AS active
FROM years JOIN joined USING (cohort) GROUP BY ALL
"""
