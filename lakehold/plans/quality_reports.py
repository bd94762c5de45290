"""Reports over the pipeline event log: lineage, rule results, run summaries and status.

``details`` is JSON text; it is parsed once per query with one ``from_json`` schema that
covers every event shape, and fields are then read by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions import utc_date
from lakehold.operators.event_log import EVENT_SCHEMA
from lakehold.runtime import checkpoint_root, new_workspace, session_time_zone, table_path
from lakehold.streaming.tables import BatchTable

DETAILS_SCHEMA = (
    "struct<"
    "flow_definition: struct<output_dataset: string, input_datasets: array<string>, flow_type: string>, "
    "flow_progress: struct<status: string, metrics: struct<num_output_rows: bigint>, "
    "data_quality: struct<dropped_records: bigint, expectations: array<struct<"
    "name: string, dataset: string, passed_records: bigint, failed_records: bigint>>>>>"
)


def parsed_events(events: DataFrame) -> DataFrame:
    return events.withColumn("_d", F.from_json("details", DETAILS_SCHEMA))


def lineage(events: DataFrame) -> DataFrame:
    e = parsed_events(events).where(F.col("_d.flow_definition").isNotNull())
    return e.select(
        "id", "timestamp",
        F.col("_d.flow_definition.output_dataset").alias("output_dataset"),
        F.col("_d.flow_definition.input_datasets").alias("input_datasets"),
        F.col("_d.flow_definition.flow_type").alias("flow_type"),
    ).orderBy("timestamp", "id")


def expectations(events: DataFrame) -> DataFrame:
    """One row per rule result of each COMPLETED flow progress event (nine columns)."""
    p = parsed_events(events).select("id", "timestamp", F.col("_d.flow_progress").alias("p"))
    p = p.where((F.col("p.status") == "COMPLETED") & F.col("p.data_quality.expectations").isNotNull())
    x = p.select("id", "timestamp", "p.status", "p.data_quality.dropped_records",
                 F.col("p.metrics.num_output_rows").alias("output_records"),
                 F.explode("p.data_quality.expectations").alias("e"))
    return x.select(
        "id",
        F.col("e.dataset").alias("dataset"),
        F.col("e.name").alias("name"),
        F.col("e.passed_records").alias("passed_records"),
        F.col("e.failed_records").alias("failed_records"),
        F.col("status").alias("status_update"),
        F.col("dropped_records"),
        F.col("output_records"),
        "timestamp",
    )


def by_dataset(report: DataFrame) -> DataFrame:
    """Rule evaluations per dataset; the per-event columns repeated per rule are not summed."""
    return report.groupBy("dataset").agg(
        F.sum("failed_records").cast("bigint").alias("failed_records"),
        F.sum("passed_records").cast("bigint").alias("passed_records"),
    ).select("failed_records", "passed_records", "dataset")


def daily(report: DataFrame, tz: str) -> DataFrame:
    d = report.withColumn("day", utc_date(tz, "timestamp")).groupBy("day", "dataset", "name").agg(
        F.sum("passed_records").cast("bigint").alias("passed_records"),
        F.sum("failed_records").cast("bigint").alias("failed_records"),
    )
    total = F.col("passed_records") + F.col("failed_records")
    return d.withColumn("failure_rate", F.when(total != 0, F.col("failed_records") / total))


def run_summary(events: DataFrame) -> DataFrame:
    p = parsed_events(events).where(F.col("event_type") == "flow_progress")
    status = F.col("_d.flow_progress.status")
    completed = status == "COMPLETED"
    return p.groupBy(F.col("origin.flow_name").alias("flow_name")).agg(
        F.count_distinct("origin.update_id").cast("bigint").alias("runs"),
        F.count_if(completed).cast("bigint").alias("completed"),
        F.count_if(status == "FAILED").cast("bigint").alias("failed"),
        F.sum(F.when(completed, F.col("_d.flow_progress.metrics.num_output_rows"))).cast("bigint")
        .alias("output_records"),
        F.sum(F.when(completed, F.col("_d.flow_progress.data_quality.dropped_records"))).cast("bigint")
        .alias("dropped_records"),
    )


def latest_status(events: DataFrame) -> DataFrame:
    """Most recent progress event per flow (ties: greater id), by a max-struct aggregate."""
    p = parsed_events(events).where(F.col("event_type") == "flow_progress")
    best = p.groupBy(F.col("origin.flow_name").alias("flow_name")).agg(
        F.max(F.struct("timestamp", "id", F.col("_d.flow_progress.status").alias("status"))).alias("w"))
    return best.select("flow_name", "w.id", "w.timestamp", "w.status")


def stale(events: DataFrame, path: str) -> DataFrame:
    """Per run, the datasets that a failed one leaves stale: itself and all that read it, directly or through others.

    ``steps`` is the fewest links from the failed dataset.  Each pass finds the readers one link further, for all
    runs together, and appends them to a table under ``path``; circles end since no dataset is found twice.
    """
    e = parsed_events(events).withColumn("update_id", F.col("origin.update_id")).where(F.col("update_id").isNotNull())
    last = (e.where((F.col("event_type") == "flow_progress") & F.col("origin.flow_name").isNotNull())
            .groupBy("update_id", F.col("origin.flow_name").alias("dataset"))
            .agg(F.max(F.struct("timestamp", "id", F.col("_d.flow_progress.status").alias("status"))).alias("w")))
    failed = last.where(F.col("w.status") == "FAILED")
    found = BatchTable(events.sparkSession, f"{path}/stale", "update_id string, failed_dataset string, dataset string, steps int")
    found.write(failed.select("update_id", F.col("dataset").alias("failed_dataset"), "dataset", F.lit(0).alias("steps")), 0)
    links = (e.select("update_id", F.explode("_d.flow_definition.input_datasets").alias("dataset"),
                      F.col("_d.flow_definition.output_dataset").alias("reader")).dropna().distinct()
             .join(found.read(), "update_id", "left_semi"))
    links.write.mode("overwrite").parquet(f"{path}/links")
    links, steps = events.sparkSession.read.parquet(f"{path}/links"), 0
    while not (newest := found.read(since=steps)).isEmpty():
        steps += 1
        readers = newest.join(links, ["update_id", "dataset"]).select(
            "update_id", "failed_dataset", F.col("reader").alias("dataset"), F.lit(steps).alias("steps")).distinct()
        found.write(readers.join(found.read(), ["update_id", "failed_dataset", "dataset"], "left_anti"), steps)
    return found.read()


# ---------------------------------------------------------------- jobs

def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(table_path(source_dir, "flow_events"))


def lineage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage(_events(spark, source_dir))


def expectation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces the report table on each run, then returns it."""
    path = f"{checkpoint_root(spark)}/lakehold/expectation_report"
    rows = expectations(_events(spark, source_dir))
    rows.write.mode("overwrite").option("path", path).saveAsTable("expectation_report")
    return spark.table("expectation_report")


def quality_by_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_dataset(expectations(_events(spark, source_dir)))


def expectation_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily(expectations(_events(spark, source_dir)), session_time_zone(spark))


def flow_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_summary(_events(spark, source_dir))


def latest_flow_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_status(_events(spark, source_dir))


def stale_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every failed flow of a run, the datasets that hold old data because of it."""
    return stale(_events(spark, source_dir), new_workspace(spark, "stale-datasets"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

RULE_TOTALS_BY_DATASET = """
WITH e AS (
  SELECT unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
                '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]')) AS x
  FROM flow_events
  WHERE json_extract_string(details, '$.flow_progress.status') = 'COMPLETED')
SELECT sum(x.failed_records)::BIGINT AS failed_records, sum(x.passed_records)::BIGINT AS passed_records,
       x.dataset AS dataset
FROM e GROUP BY x.dataset
"""

FLOW_RUN_SUMMARY = """
WITH p AS (SELECT origin.flow_name AS flow_name, origin.update_id AS update_id,
                  json_extract_string(details, '$.flow_progress.status') AS status,
                  json_extract(details, '$.flow_progress.metrics.num_output_rows')::BIGINT AS out_rows,
                  json_extract(details, '$.flow_progress.data_quality.dropped_records')::BIGINT AS dropped
           FROM flow_events WHERE event_type = 'flow_progress')
SELECT flow_name, count(DISTINCT update_id)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'COMPLETED')::BIGINT AS completed,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       sum(out_rows) FILTER (WHERE status = 'COMPLETED')::BIGINT AS output_records,
       sum(dropped) FILTER (WHERE status = 'COMPLETED')::BIGINT AS dropped_records
FROM p GROUP BY flow_name
"""

_PROGRESS = """
WITH p AS (
  SELECT id, timestamp, json_extract_string(details, '$.flow_progress.status') AS status,
         json_extract(details, '$.flow_progress.data_quality.dropped_records')::BIGINT AS dropped_records,
         json_extract(details, '$.flow_progress.metrics.num_output_rows')::BIGINT AS output_records,
         from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
                   '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]') AS ex
  FROM flow_events)
"""

# One row per rule result of each completed flow progress event.
EXPECTATION_ROWS = _PROGRESS + """
SELECT id, x.dataset AS dataset, x.name AS name, x.passed_records AS passed_records,
       x.failed_records AS failed_records, status AS status_update, dropped_records, output_records, timestamp
FROM (SELECT *, unnest(ex) AS x FROM p WHERE status = 'COMPLETED' AND ex IS NOT NULL)
"""

# Rule results per UTC day, dataset and rule, with the failure rate.
EXPECTATIONS_BY_DAY = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, dataset, name,
       sum(passed_records)::BIGINT AS passed_records, sum(failed_records)::BIGINT AS failed_records,
       CASE WHEN sum(passed_records) + sum(failed_records) <> 0
            THEN sum(failed_records) / (sum(passed_records) + sum(failed_records)) END AS failure_rate
FROM (""" + EXPECTATION_ROWS + """) GROUP BY 1, 2, 3
"""

# Dataset definitions: output, inputs and flow type.
DATASET_LINEAGE = """
SELECT id, timestamp, json_extract_string(details, '$.flow_definition.output_dataset') AS output_dataset,
       from_json(json_extract(details, '$.flow_definition.input_datasets'), '["VARCHAR"]') AS input_datasets,
       json_extract_string(details, '$.flow_definition.flow_type') AS flow_type
FROM flow_events WHERE json_type(details, '$.flow_definition') = 'OBJECT'
"""

# The most recent progress event per flow (ties: the greater id).
LATEST_FLOW_STATUS = """
SELECT flow_name, id, timestamp, status FROM (
  SELECT origin.flow_name AS flow_name, id, timestamp,
         json_extract_string(details, '$.flow_progress.status') AS status,
         row_number() OVER (PARTITION BY origin.flow_name ORDER BY timestamp DESC, id DESC) AS rn
  FROM flow_events WHERE event_type = 'flow_progress') WHERE rn = 1
"""

# Datasets reached from a failed one over the run's links, with the fewest links; no shortest path has more links than datasets.
STALE_DATASETS = """
WITH RECURSIVE links AS (
  SELECT DISTINCT origin.update_id AS run, json_extract_string(details, '$.flow_definition.output_dataset') AS reader,
         unnest(from_json(json_extract(details, '$.flow_definition.input_datasets'), '["VARCHAR"]')) AS dataset
  FROM flow_events WHERE json_type(details, '$.flow_definition') = 'OBJECT'),
last AS (
  SELECT origin.update_id AS run, origin.flow_name AS dataset, json_extract_string(details, '$.flow_progress.status') AS status
  FROM flow_events WHERE event_type = 'flow_progress' AND origin.update_id IS NOT NULL AND origin.flow_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run, dataset ORDER BY timestamp DESC, id DESC) = 1),
reached AS (
  SELECT run, dataset AS failed, dataset, 0 AS steps FROM last WHERE status = 'FAILED'
  UNION
  SELECT r.run, r.failed, l.reader, r.steps + 1 FROM reached r JOIN links l ON l.run = r.run AND l.dataset = r.dataset
  WHERE l.reader IS NOT NULL AND r.steps < (SELECT count(DISTINCT reader) FROM links))
SELECT run AS update_id, failed AS failed_dataset, dataset, min(steps)::INT AS steps FROM reached GROUP BY ALL
"""
