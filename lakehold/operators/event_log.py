"""An event log of pipeline runs, in the shape of a declarative pipeline's event table.

Rows: ``id``, ``timestamp``, ``event_type``, ``origin`` (update id and flow name) and
``details``, a JSON text holding ``flow_definition``, ``flow_progress`` (status, metrics,
data quality) or ``user_action``.  Events are a few rows per dataset and run, so they
are built on the driver and appended as one small write per run.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = (
    "id string, timestamp timestamp, event_type string, "
    "origin struct<update_id:string, flow_name:string>, details string"
)


class EventLog:
    def __init__(self, spark: SparkSession, path: str, update_id: str | None = None):
        self.spark = spark
        self.path = path
        self.update_id = update_id or str(uuid.uuid4())
        self._events: list[tuple] = []

    def _add(self, event_type: str, flow_name: str | None, details: dict) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self._events.append(
            (str(uuid.uuid4()), now, event_type, (self.update_id, flow_name), json.dumps(details))
        )

    def definition(self, dataset: str, inputs: list[str], flow_type: str, explain_text: str = "") -> None:
        self._add("flow_definition", dataset, {"flow_definition": {
            "output_dataset": dataset, "input_datasets": list(inputs),
            "flow_type": flow_type, "explain_text": explain_text}})

    def progress(self, dataset: str, status: str, output_rows: int | None = None,
                 quality: dict | None = None) -> None:
        body: dict = {"status": status}
        if status == "COMPLETED":
            if output_rows is not None:
                body["metrics"] = {"num_output_rows": int(output_rows)}
            if quality is not None and quality.get("expectations"):
                body["data_quality"] = {
                    "dropped_records": int(quality.get("dropped_records", 0)),
                    "expectations": quality["expectations"],
                }
        self._add("flow_progress", dataset, {"flow_progress": body})

    def user_action(self, action: str, user_name: str) -> None:
        self._add("user_action", None, {"user_action": {"action": action, "user_name": user_name}})

    def flush(self) -> None:
        if not self._events:
            return
        df = self.spark.createDataFrame(self._events, EVENT_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.path)
        self._events = []

    def read(self) -> DataFrame:
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)
