"""Change application: parsed sequencing, deletes, late changes and incremental batches."""

import datetime as dt
import itertools

import pytest

from lakehold.plans.changes import (
    CHANGE_LANDING_SCHEMA,
    CustomerChangeFlow,
    apply_scd1,
    as_of,
    changes_since,
    clean_changes,
    customers_bronze,
    history,
    late_changes,
)

A = dt.datetime(2024, 4, 1)


def change(id_, op, when, arrived, first="Ann", address="1 Road"):
    # A made-up customer change for the test.
    return (id_, first, "Lee", f"{id_}@x", address, op, when, None, "f", arrived)


def frame(spark, rows):
    return spark.createDataFrame(rows, CHANGE_LANDING_SCHEMA)


def current(spark, rows):
    clean, _ = clean_changes(customers_bronze(frame(spark, rows)))
    return {r.id: r for r in apply_scd1(clean).collect()}


def test_sequence_is_parsed_time_not_text(spark):
    rows = [change("k", "UPDATE", "12-31-2023 10:00:00", A, first="Old"),
            change("k", "UPDATE", "01-01-2024 10:00:00", A, first="New")]
    assert current(spark, rows)["k"].firstname == "New"


def test_delete_wins_and_unparsed_dates_are_ignored(spark):
    rows = [change("k", "APPEND", "01-01-2024 10:00:00", A),
            change("k", "DELETE", "01-02-2024 10:00:00", A),
            change("k", "UPDATE", "2024-01-03T10:00:00", A),
            change(None, "UPDATE", "01-05-2024 10:00:00", A),
            change("j", None, "01-05-2024 10:00:00", A)]
    assert current(spark, rows) == {}


def test_late_older_changes_never_win(spark, tmp_path):
    """DELETE at t3, then UPDATE at t2, then APPEND at t4, landing in that order."""
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    t2, t3, t4 = "01-02-2024 00:00:00", "01-03-2024 00:00:00", "01-04-2024 00:00:00"
    batches = [[change("k", "DELETE", t3, A)], [change("k", "UPDATE", t2, A + dt.timedelta(days=1))],
               [change("k", "APPEND", t4, A + dt.timedelta(days=2))]]
    landing = str(tmp_path / "landing")
    flow = CustomerChangeFlow(spark, str(tmp_path / "cdc"), landing)
    seen = []
    for i, b in enumerate(batches):
        frame(spark, b).coalesce(1).write.mode("append").parquet(landing)
        flow.ingest()
        flow.apply()
        seen.append(sorted(r.id for r in flow.current().collect()))
    assert seen == [[], [], ["k"]]


def test_incremental_equals_batch_for_any_order(spark, tmp_path):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i, (key, op) in enumerate(itertools.product(["a", "b", "c"], ["APPEND", "UPDATE", "DELETE", "UPDATE"])):
        when = (base + dt.timedelta(hours=(i * 7) % 11)).strftime("%m-%d-%Y %H:%M:%S")
        rows.append(change(key, op, when, base + dt.timedelta(days=i % 3), first=f"n{i}"))
    expected = sorted((r.id, r.firstname) for r in current(spark, rows).values())
    for order in (rows, list(reversed(rows))):
        landing = str(tmp_path / f"landing{id(order)}")
        flow = CustomerChangeFlow(spark, str(tmp_path / f"cdc{id(order)}"), landing)
        for chunk in (order[:4], order[4:9], order[9:]):
            frame(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
            flow.ingest()
            flow.apply()
        flow.apply()  # a rerun with nothing new changes nothing
        assert sorted((r.id, r.firstname) for r in flow.current().collect()) == expected


def test_late_changes_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(40):
        seq = base + dt.timedelta(minutes=37 * i % 500)
        arrived = base + dt.timedelta(hours=(i * 13) % 17)
        rows.append(change("hot" if i % 3 else f"k{i % 4}", "UPDATE", seq.strftime("%m-%d-%Y %H:%M:%S"), arrived))
    clean, _ = clean_changes(customers_bronze(frame(spark, rows)))
    got = {r.id: (r.late_changes, r.max_lateness_seconds) for r in late_changes(clean, "UTC").collect()}
    expect = {}
    parsed = [(r[0], dt.datetime.strptime(r[6], "%m-%d-%Y %H:%M:%S"), r[9]) for r in rows]
    for key in {p[0] for p in parsed}:
        mine = [p for p in parsed if p[0] == key]
        late = []
        for _, s, a in mine:
            newer = [a2 for _, s2, a2 in mine if s2 > s]
            if newer and min(newer) < a:
                late.append(int((a - min(newer)).total_seconds()))
        if late:
            expect[key] = (len(late), max(late))
    assert got == expect


def test_transaction_flow_matches_batch_application(spark, tmp_path):
    from lakehold.plans.changes import TRANSACTION_LANDING_SCHEMA, current_transactions, transaction_flow

    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(30):
        when = (base + dt.timedelta(hours=(i * 5) % 13)).strftime("%m-%d-%Y %H:%M:%S")
        op = ["APPEND", "UPDATE", "DELETE", None][i % 4]
        rows.append((f"t{i % 6}", when, float(i), float(i % 3), op, when, f"c{i % 4}", "f", base + dt.timedelta(days=i % 5)))
    df = spark.createDataFrame(rows, TRANSACTION_LANDING_SCHEMA)
    expected = sorted(map(tuple, current_transactions(df).collect()), key=str)
    landing = str(tmp_path / "landing")
    flow = transaction_flow(spark, str(tmp_path / "tx"), landing)
    for chunk in (rows[20:], rows[:7], rows[7:20]):  # late files land last
        spark.createDataFrame(chunk, TRANSACTION_LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        flow.ingest()
        flow.apply()
    assert sorted(map(tuple, flow.current().collect()), key=str) == expected


def test_json_landing_folder_keeps_everything(spark, tmp_path):
    import json

    from lakehold.plans.changes import CustomerChangeFlow

    folder = tmp_path / "landing"
    folder.mkdir()

    def land(name, recs):
        (folder / name).write_text("\n".join(json.dumps(r) for r in recs) + "\n")

    def rec(i, op, when, **extra):
        r = {"id": f"k{i}", "firstname": f"F{i}", "lastname": "L", "email": f"k{i}@x", "address": "1 Road",
             "operation": op, "operation_date": when}
        r.update(extra)
        return r

    land("part-0.json", [rec(1, "APPEND", "01-01-2024 10:00:00"), rec(2, "APPEND", "01-01-2024 10:00:00")])
    flow = CustomerChangeFlow(spark, str(tmp_path / "cdc"), str(folder), landing_format="json",
                              hints={"operation_date": "string"})
    flow.ingest()
    flow.apply()
    assert sorted(r.id for r in flow.current().collect()) == ["k1", "k2"]
    assert flow.bronze.schema["operation_date"].dataType.simpleString() == "string"
    # a later file deletes k1, updates k2 and brings a new field
    land("part-1.json", [rec(1, "DELETE", "01-02-2024 10:00:00"),
                         rec(2, "UPDATE", "01-03-2024 10:00:00", firstname="New", phone="555")])
    flow.ingest()
    flow.apply()
    assert [(r.id, r.firstname) for r in flow.current().collect()] == [("k2", "New")]
    phone = flow.bronze.read().where("_rescued_data IS NOT NULL").select("_rescued_data").collect()
    assert [json.loads(r[0]) for r in phone] == [{"phone": "555"}]
    flow.ingest()  # nothing new: bronze keeps its rows
    assert flow.bronze.read().count() == 4


def test_a_late_field_and_a_broken_line_are_rescued(spark, tmp_path):
    """Twelve made-up files; the last brings a field of its own and a deliberately truncated line."""
    folder = tmp_path / "landing"
    folder.mkdir()
    for k in range(11):
        (folder / f"part-{k:02}.json").write_text('{"id": "k%d", "operation": "APPEND"}\n' % k)
    (folder / "part-11.json").write_text('{"id": "last", "tier": 3}\n{"id": "cut", "oper\n')
    flow = CustomerChangeFlow(spark, str(tmp_path / "cdc"), str(folder), landing_format="json", files_per_batch=5)
    flow.ingest()
    rows = {r.id: r._rescued_data for r in flow.bronze.read().collect()}
    assert len(rows) == 13 and rows["last"] == '{"tier":"3"}' and rows[None] == '{"id": "cut", "oper'


def test_current_table_survives_a_stop(spark, tmp_path, monkeypatch):
    landing, base = str(tmp_path / "landing"), dt.datetime(2024, 1, 1)
    prefix = str(tmp_path / "cdc")

    def land(name: str, day: int) -> CustomerChangeFlow:
        rows = [change(f"k{i}", "UPDATE", f"01-0{day}-2024 00:00:00", base, first=name) for i in range(20)]
        frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        flow = CustomerChangeFlow(spark, prefix, landing)
        flow.ingest()
        return flow

    land("old", 1).apply()
    flow = land("new", 2)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the batch is written")

    with monkeypatch.context() as m:
        m.setattr("lakehold.streaming.latest.LatestTable.add", stopped)
        with pytest.raises(Exception, match="stopped"):
            flow.apply()
    assert {r.firstname for r in flow.current().collect()} == {"old"}
    again = CustomerChangeFlow(spark, prefix, landing)
    again.apply()
    assert [r.firstname for r in again.current().collect()] == ["new"] * 20


def test_history_spans_and_past_states(spark):
    base = dt.datetime(2024, 1, 9)
    rows = [change("a", "APPEND", "01-01-2024 00:00:00", base, first="one"),
            change("a", "UPDATE", "01-03-2024 00:00:00", base, first="two"),
            change("a", "DELETE", "01-05-2024 00:00:00", base), change("b", "APPEND", "01-04-2024 00:00:00", base, first="b")]
    clean, _ = clean_changes(customers_bronze(frame(spark, rows)))
    spans = sorted((r.id, r.firstname, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history(clean).collect())
    assert spans == [("a", "one", 1, 3), ("a", "two", 3, 5), ("b", "b", 4, None)]
    at = {day: sorted(r.firstname for r in as_of(clean, f"2024-01-0{day} 00:00:00").collect()) for day in (2, 4, 6)}
    assert at == {2: ["one"], 4: ["b", "two"], 6: ["b"]}


def test_history_of_a_busy_customer(spark):
    """Spans join up within an hour, across hours and over days without changes."""
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(minutes=m) for m in [0, 1, 59, 60, 61, 200, 5000, 5001]]
    rows = [change("a", "UPDATE", t.strftime("%m-%d-%Y %H:%M:%S"), A) for t in times]
    clean, _ = clean_changes(customers_bronze(frame(spark, rows)))
    spans = sorted(((r.valid_from, r.valid_to) for r in history(clean).collect()), key=lambda s: s[0])
    assert [(b - a) if b else None for a, b in spans] == [b - a for a, b in zip(times, times[1:])] + [None]


def test_exported_changes_turn_the_old_table_into_the_new_one(spark):
    later = A + dt.timedelta(days=1)
    rows = [change("same", "APPEND", "01-01-2024 00:00:00", A), change("same", "UPDATE", "01-02-2024 00:00:00", later),
            change("moved", "APPEND", "01-01-2024 00:00:00", A), change("moved", "UPDATE", "01-02-2024 00:00:00", later, address=None),
            change("gone", "APPEND", "01-01-2024 00:00:00", A), change("gone", "DELETE", "01-02-2024 00:00:00", later),
            change("new", "APPEND", "01-02-2024 00:00:00", later), change("never", "DELETE", "01-02-2024 00:00:00", later)]
    clean, _ = clean_changes(customers_bronze(frame(spark, rows)))
    found = {r.id: (r.operation, r.firstname, r.address) for r in changes_since(clean, "2024-04-01 12:00:00").collect()}
    assert found == {"moved": ("UPDATE", "Ann", None), "gone": ("DELETE", None, None), "new": ("APPEND", "Ann", "1 Road")}
    assert {r.operation for r in changes_since(clean, "2024-01-01 00:00:00").collect()} == {"APPEND"}
    assert changes_since(clean, "2025-01-01 00:00:00").collect() == []


def test_changes_are_applied_without_keeping_a_batch_in_memory(spark, tmp_path, monkeypatch):
    def refuse(self, *args):
        raise MemoryError("a batch may be larger than the cluster's memory")

    monkeypatch.setattr(type(spark.range(0)), "persist", refuse)
    rows = [("a", "old", "APPEND", "01-01-2024 00:00:00"), ("a", "new", "UPDATE", "01-02-2024 00:00:00"), (None, "x", "UPDATE", "01-02-2024 00:00:00")]
    landed = spark.createDataFrame(rows, "id string, address string, operation string, operation_date string")
    landed.coalesce(1).write.parquet(str(tmp_path / "changes"))
    flow = CustomerChangeFlow(spark, str(tmp_path / "t"), str(tmp_path / "changes"))
    flow.ingest()
    flow.apply()
    assert [(r.id, r.address) for r in flow.current().collect()] == [("a", "new")]
    assert flow.batch_metrics[0]["dropped_records"] == 1
