"""A refresh that stops right after a stage has written its rows loses neither new fields nor rule counts."""

import datetime as dt
import json

import pytest

from lakehold.plans import quality_reports
from lakehold.plans.medallion import SPEND_LANDING_SCHEMA, USER_LANDING_SCHEMA, MedallionPipeline
from lakehold.streaming.tables import BatchTable

T0 = dt.datetime(2024, 1, 1)
STAGES = {"users_bronze": ("correct_schema", 1, 1), "users_silver": ("valid_id", 1, 1), "spend_silver": ("valid_id", 2, 1),
          "users_gold": ("valid_age", 1, 1)}


def land(spark, folder: str, k: int) -> None:
    """Made-up users and their spend: the second landing brings a new field and rows that break rules."""
    users = [{"id": 1, "firstname": "Ann"}] if k == 0 else [{"id": 2, "loyalty_tier": "gold"}, {"id": -3, "other": 1}]
    spend = [("1", "F", "30", "40", "50")] if k == 0 else [("2", "M", "31", "41", "51"), ("-3", "M", None, "1", "1"), ("4", "M", "1", "1", "1")]
    at = T0 + dt.timedelta(days=k)
    for name, schema, rows in (("users", USER_LANDING_SCHEMA, [(f"u{k}", n, at, json.dumps(u)) for n, u in enumerate(users)]),
                               ("spend", SPEND_LANDING_SCHEMA, [(f"s{k}", n, at, *r) for n, r in enumerate(spend)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


@pytest.mark.parametrize("stage", STAGES)
def test_stop_after_a_stage_has_written(spark, tmp_path, monkeypatch, stage):
    folder = str(tmp_path)

    def pipeline() -> MedallionPipeline:
        return MedallionPipeline(spark, f"{folder}/lake", f"{folder}/users", f"{folder}/spend")

    land(spark, folder, 0)
    pipeline().refresh()
    land(spark, folder, 1)
    write = BatchTable.write

    def stopping(self, *args, **kwargs):
        write(self, *args, **kwargs)
        if self.path.endswith(f"/{stage}"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(BatchTable, "write", stopping)
        with pytest.raises(Exception, match="stopped"):
            pipeline().refresh()
    again = pipeline()
    assert sorted(r.id for r in again.refresh().collect()) == [1, 2]
    assert {r.id: r.loyalty_tier for r in again.bronze.read().collect()} == {1: None, 2: "gold", -3: None}
    found = quality_reports.expectations(again.log.read()).where(f"dataset = '{stage}' AND name = '{STAGES[stage][0]}'")
    counts = [(r.passed_records, r.failed_records) for r in found.orderBy("timestamp").collect()]
    assert counts[-1] == STAGES[stage][1:] and len(counts) == 2
