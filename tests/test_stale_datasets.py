"""Datasets left stale by failed ones, on made-up runs with circles, gaps and repeated links."""

import datetime as dt
import json

from lakehold.plans.quality_reports import stale


def definition(run, output, inputs):
    return run, None, "flow_definition", {"flow_definition": {"output_dataset": output, "input_datasets": inputs, "flow_type": "append"}}


def progress(run, dataset, status):
    return run, dataset, "flow_progress", {"flow_progress": {"status": status}}


def test_readers_are_found_once_at_their_shortest_distance(spark, tmp_path):
    events = [definition("r1", "b", ["a"]), definition("r1", "c", ["b", "a"]), definition("r1", "c", ["b", None]), definition("r1", "d", ["c"]),
              definition("r1", "a", ["d"]), definition("r1", "e", None), definition("r1", None, ["a"]),
              progress("r1", "a", "RUNNING"), progress("r1", "a", "FAILED"), progress("r1", "b", "FAILED"), progress("r1", "b", "COMPLETED"),
              definition("r2", "z", ["a"]), progress("r2", "a", "COMPLETED"), definition("r3", "y", ["x"]), progress("r3", "y", "FAILED"),
              definition(None, "b", ["a"]), progress(None, "a", "FAILED")]
    start = dt.datetime(2024, 1, 1)
    rows = [(f"e{i}", start + dt.timedelta(minutes=i), kind, (run, dataset), json.dumps(details))
            for i, (run, dataset, kind, details) in enumerate(events)]
    frame = spark.createDataFrame(rows, "id string, timestamp timestamp, event_type string, "
                                        "origin struct<update_id string, flow_name string>, details string")
    found = sorted(map(tuple, stale(frame, str(tmp_path / "s")).collect()))
    assert found == [("r1", "a", "a", 0), ("r1", "a", "b", 1), ("r1", "a", "c", 1), ("r1", "a", "d", 2), ("r3", "y", "y", 0)]
    assert stale(frame.limit(0), str(tmp_path / "none")).collect() == []
