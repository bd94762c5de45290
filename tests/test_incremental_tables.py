"""Tables that grow run by run end up the same for any split of the landed files, and after a stop."""

import datetime as dt
import json
import random

import pytest

from lakehold.plans.changes import CHANGE_LANDING_SCHEMA, TRANSACTION_LANDING_SCHEMA
from lakehold.plans.current_users import CurrentUsers
from lakehold.plans.medallion import USER_LANDING_SCHEMA
from lakehold.plans.purchases import CustomerPurchases
from lakehold.streaming.latest import LatestTable

T0 = dt.datetime(2024, 1, 1)


def text(day: int) -> str:
    return (T0 + dt.timedelta(days=day)).strftime("%m-%d-%Y %H:%M:%S")


def feeds() -> tuple[list, list]:
    """Made-up changes: transactions that change their amount, date or customer, or go; customers that come and go."""
    rng = random.Random(3)
    customers, transactions = [], []
    for k in range(60):
        arrived = T0 + dt.timedelta(hours=k)
        c = f"c{rng.randrange(6)}"
        customers.append((c, f"n{k}", "Lee", f"{c}@x", "1 Road", rng.choice(["APPEND", "UPDATE", "UPDATE", "DELETE"]), text(rng.randrange(40)),
                          None, f"f{k}", arrived))
        day = "no date" if k % 9 == 0 else text(rng.randrange(300))
        transactions.append((f"t{rng.randrange(20)}", day, None if k % 7 == 0 else rng.random() * 100, 1.0,
                             rng.choice(["APPEND", "UPDATE", "UPDATE", "DELETE"]), text(rng.randrange(40)),
                             rng.choice([None, "c9", *[f"c{i}" for i in range(6)]]), f"f{k}", arrived))
    return customers, transactions


def test_purchases_are_the_same_for_any_order_of_landing(spark, tmp_path, monkeypatch):
    customers, transactions = feeds()

    def tables(name: str):
        return CustomerPurchases(spark, str(tmp_path / name), str(tmp_path / f"{name}-c"), str(tmp_path / f"{name}-t"))

    def land(name: str, c: list, t: list) -> None:
        spark.createDataFrame(c, CHANGE_LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}-c"))
        spark.createDataFrame(t, TRANSACTION_LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}-t"))

    def rows(df):
        return sorted((r.id, r.firstname, r.transactions, r.total_amount and round(r.total_amount, 9), r.first_purchase, r.last_purchase)
                      for r in df.collect())

    land("once", customers, transactions)
    expected = rows(tables("once").refresh())
    assert expected and any(r[2] for r in expected)

    land("sales", [], transactions[:25])
    tables("sales").refresh()
    land("sales", customers[30:], transactions[25:])
    with monkeypatch.context() as m:
        m.setattr(LatestTable, "add", stop_after(1))
        with pytest.raises(Exception, match="stopped"):
            tables("sales").refresh()
    land("sales", customers[:30], [])
    assert rows(tables("sales").refresh()) == expected

    runs = sorted(p.name for p in (tmp_path / "sales").rglob("_SUCCESS"))
    assert rows(tables("sales").refresh()) == expected
    assert sorted(p.name for p in (tmp_path / "sales").rglob("_SUCCESS")) == runs


def stop_after(calls: int):
    """A batch is appended `calls` times; the next run stops before its write."""
    add, done = LatestTable.add, []

    def stopping(self, rows, batch_id):
        if len(done) == calls:
            raise RuntimeError("stopped")
        done.append(batch_id)
        add(self, rows, batch_id)

    return stopping


def test_current_users_are_the_same_for_any_split(spark, tmp_path):
    rng = random.Random(1)
    files = []
    for k in range(12):
        body = [json.dumps({"id": rng.randrange(-1, 8), "firstname": f"f{k}-{n}", "city": rng.choice([None, "Lyon"])}) for n in range(5)]
        files.append([(f"file{k % 9}", n, T0 + dt.timedelta(days=k // 2), b) for n, b in enumerate(body)])
    found = []
    for split in (12, 5, 1):
        landing = str(tmp_path / f"landing-{split}")
        for k in range(0, 12, split):
            rows = [r for f in files[k: k + split] for r in f]
            spark.createDataFrame(rows, USER_LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            CurrentUsers(spark, str(tmp_path / f"users-{split}"), landing).ingest()
        found.append(sorted(map(repr, CurrentUsers(spark, str(tmp_path / f"users-{split}"), landing).read().collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 7


def test_folded_batches_read_the_same(spark, tmp_path):
    def latest(rows):
        return rows.groupBy("k").max("v").toDF("k", "v")

    plain, folded = (LatestTable(spark, str(tmp_path / str(n)), latest, "k int, v int", fold_every=n) for n in (100, 2))
    for batch, values in enumerate([[(1, 5), (2, 1)], [(1, 3)], [(3, 1), (2, 9)], [(1, 7)], [(3, 0)]]):
        for table in (plain, folded):
            table.add(spark.createDataFrame(values, "k int, v int"), batch)
    for before in (None, 0, 1, 2, 3, 4, 5):
        assert sorted(plain.read(before).collect()) == sorted(folded.read(before).collect())
