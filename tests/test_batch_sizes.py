"""How much a micro-batch takes and leaves: many small files must not cost a batch or a table file each."""

import pytest
from pyspark.sql import functions as F

from lakehold.plans import medallion
from lakehold.plans.changes import CHANGE_LANDING_SCHEMA, CustomerChangeFlow


def test_small_spend_files_share_table_files_and_survive_a_stop(spark, tmp_path, monkeypatch):
    for k in range(23):
        (tmp_path / "spend").mkdir(exist_ok=True)
        (tmp_path / "spend" / f"{k}.csv").write_text(f"id,gender,age,annual_income,spending_core\n{k}.0,Female,30,50,60\n")

    def pipeline():
        return medallion.MedallionPipeline(spark, str(tmp_path / "t"), "none", str(tmp_path / "spend"), landing_format="files")

    read = medallion.read_csv_files

    def stopping(session, files):
        if any(f.endswith("/7.csv") for f in files):
            raise OSError("stopped")
        return read(session, files)

    monkeypatch.setattr(medallion, "read_csv_files", stopping)
    with pytest.raises(OSError, match="stopped"):
        pipeline().ingest_spend()
    monkeypatch.setattr(medallion, "read_csv_files", read)
    for _ in range(2):
        done = pipeline()
        done.ingest_spend()
        assert sorted(r.id for r in done.spend.read().collect()) == list(range(23))
        assert done.spend.complete() == [0, 1, 2]  # ten files at most in each
        assert done.spend.read().select(F.input_file_name()).distinct().count() == 3


def test_user_batches_are_limited_by_size(spark, tmp_path):
    rows = spark.range(12).select(F.concat(F.lit("f"), F.col("id") % 4).alias("file_name"), F.col("id").cast("int").alias("line_no"),
                                  F.lit("2024-01-01").cast("timestamp").alias("arrived_at"), F.to_json(F.struct("id")).alias("body"))
    rows.repartition(4, "line_no").write.option("maxRecordsPerFile", 2).parquet(str(tmp_path / "users"))
    p = medallion.MedallionPipeline(spark, str(tmp_path / "t"), str(tmp_path / "users"), "none")
    p.ingest_users()
    assert p.bronze.complete() == [0]
    assert sorted(r.id for r in p.bronze_rows().collect()) == list(range(12))


def test_landed_change_files_stay_apart_in_one_batch(spark, tmp_path):
    names = F.concat(F.lit("f"), F.col("id") % 5)
    rows = spark.range(50).select(F.col("id").cast("string").alias("id"), names.alias("file_name"), names.alias("address"))
    missing = [c.split() for c in CHANGE_LANDING_SCHEMA.split(", ") if c.split()[0] not in rows.columns]
    rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in missing]).write.parquet(str(tmp_path / "changes"))
    flow = CustomerChangeFlow(spark, str(tmp_path / "t"), str(tmp_path / "changes"), files_apart=True)
    flow.ingest()
    held = flow.bronze.read().groupBy(F.input_file_name()).agg(F.count_distinct("address").alias("names"), F.count("*").alias("n"))
    assert flow.bronze.complete() == [0]
    assert [(r.names, r.n) for r in held.collect()] == [(1, 10)] * 5


def test_spend_batches_are_limited_by_size(spark, tmp_path):
    rows = spark.range(24).select(F.concat(F.lit("f"), "id").alias("file_name"), F.col("id").cast("int").alias("line_no"),
                                  F.lit("2024-01-01").cast("timestamp").alias("arrived_at"), (F.col("id") + 1).cast("string").alias("id"))
    texts = [F.lit(None).cast("string").alias(c) for c in ("gender", "age", "annual_income", "spending_core")]
    rows.select("*", *texts).coalesce(1).write.option("maxRecordsPerFile", 2).parquet(str(tmp_path / "spend"))
    p = medallion.MedallionPipeline(spark, str(tmp_path / "t"), "none", str(tmp_path / "spend"))
    p.ingest_spend()
    assert p.spend.complete() == [0]
    assert sorted(r.id for r in p.spend.read().collect()) == list(range(1, 25))
    limited = medallion.MedallionPipeline(spark, str(tmp_path / "u"), "none", str(tmp_path / "spend"), spend_files_per_batch=10)
    limited.ingest_spend()
    assert limited.spend.complete() == [0, 1]


def test_landed_lines_are_dealt_evenly_over_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(medallion, "LINES_PER_TASK", 100, raising=False)
    rows = spark.range(1000).select(F.lit("f").alias("file_name"), F.col("id").cast("int").alias("line_no"),
                                    F.lit("2024-01-01").cast("timestamp").alias("arrived_at"), F.to_json(F.struct("id")).alias("body"))
    rows.union(rows.limit(5)).coalesce(1).write.parquet(str(tmp_path / "users"))
    p = medallion.MedallionPipeline(spark, str(tmp_path / "t"), str(tmp_path / "users"), "none")
    p.ingest_users()
    parts = p.bronze.read().groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in parts) == 1000
    assert len(parts) > 8 and max(r["count"] for r in parts) < 200
