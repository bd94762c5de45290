"""The user segments table is the same for any split of the landed files over runs."""

import datetime as dt
import json
import random

import numpy as np

from lakehold.operators.segments import FEATURES, SegmentModel
from lakehold.plans.medallion import SPEND_LANDING_SCHEMA, USER_LANDING_SCHEMA
from lakehold.plans.user_segments import UserSegments

T0 = dt.datetime(2024, 1, 1)


def landed() -> tuple[list, list]:
    """Made-up exports and spend records, some repeated later with other values or gaps."""
    rng = random.Random(5)
    users, spend = [], []
    for n in range(120):
        day = T0 + dt.timedelta(days=n // 10)
        users.append((f"u{n // 10}", n, day, json.dumps({"id": rng.randrange(1, 70), "firstname": f"n{n}"})))
        base = rng.choice([20, 40, 60])
        spend.append((f"s{n // 10}", n, day, f"{rng.randrange(1, 70)}.0", "Female", str(base + rng.randrange(4)),
                      None if n % 11 == 0 else str(base + 5), str(base + rng.randrange(9))))
    return users, spend


def test_same_rows_for_any_split(spark, tmp_path):
    users, spend = landed()

    def land(name: str, u: list, s: list) -> None:
        for rows, schema, kind in ((u, USER_LANDING_SCHEMA, "users"), (s, SPEND_LANDING_SCHEMA, "spend")):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}-{kind}"))

    def table(name: str) -> UserSegments:
        return UserSegments(spark, str(tmp_path / name), str(tmp_path / f"{name}-users"), str(tmp_path / f"{name}-spend"))

    land("once", users, spend)
    once = table("once").refresh().toPandas().sort_values("id")
    land("split", users[60:], spend[:20])
    table("split").refresh()
    land("split", users[:60], spend[20:])
    again = table("split").refresh().toPandas().sort_values("id")
    assert once[["id", *FEATURES]].values.tolist() == again[["id", *FEATURES]].values.tolist()

    newest = {}
    for file, line, day, uid, _, *features in spend:
        newest[int(float(uid))] = max(newest.get(int(float(uid)), ((T0,),)), ((day, file, line), features), key=lambda r: r[0])
    exported = {json.loads(body)["id"] for *_, body in users}
    expected = {uid: [int(f) for f in features] for uid, (_, features) in newest.items() if uid in exported and None not in features}
    assert {r[0]: r[1:] for r in once[["id", *FEATURES]].values.tolist()} == expected

    model = SegmentModel.load(spark, table("once").model_path(0))
    scaled = (once[FEATURES].to_numpy() - [model.bounds[f][0] for f in FEATURES]) * [10 / (model.bounds[f][1] - model.bounds[f][0]) for f in FEATURES]
    nearest = ((scaled[:, None] - np.array(model.centroids)[None]) ** 2).sum(2).argmin(1)
    assert [model.labels[c] for c in nearest] == once.segment.tolist()


def test_nothing_in_common_yet(spark, tmp_path):
    users, spend = landed()
    spark.createDataFrame(users, USER_LANDING_SCHEMA).write.parquet(str(tmp_path / "u"))
    spark.createDataFrame(spend[:0], SPEND_LANDING_SCHEMA).write.parquet(str(tmp_path / "s"))
    assert UserSegments(spark, str(tmp_path / "t"), str(tmp_path / "u"), str(tmp_path / "s")).refresh().collect() == []
