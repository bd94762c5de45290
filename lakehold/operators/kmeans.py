"""Multi-start k-means that advances many models in one distributed pass per iteration.

Rows are first reduced to distinct feature tuples with weights (an exact histogram; for
bounded feature domains it stays small whatever the row count).  Starting points come from
the whole histogram: a few distributed rounds each draw tuples with a chance that grows with
their squared distance to those drawn before (k-means||), and every model (a k and a seed) is
seeded by weighted k-means++ among them.  All models then take Lloyd steps together over
the full histogram.  Models that stop moving drop out of later passes.  At convergence each
centroid is the mean of the rows nearest to it (ties to the lower centroid number).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.runtime import ship_package

ROUNDS = 5  # of drawing starting points


def histogram(df: DataFrame, features: list[str]) -> DataFrame:
    """Distinct feature tuples with their row counts as weight ``_w`` (NULL rows dropped)."""
    rows = df.select(*[F.col(f).cast("double").alias(f) for f in features]).dropna()
    return rows.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("_w"))


def _kmeanspp(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    n = len(points)
    first = rng.choice(n, p=weights / weights.sum())
    cents = [points[first]]
    d2 = ((points - cents[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        p = weights * d2
        total = p.sum()
        idx = rng.choice(n, p=p / total) if total > 0 else rng.choice(n)
        cents.append(points[idx])
        d2 = np.minimum(d2, ((points - points[idx]) ** 2).sum(axis=1))
    return np.array(cents, dtype=float)


def _points(batch: pa.RecordBatch, features: list[str]) -> np.ndarray:
    return np.stack([batch[f].to_numpy() for f in features], axis=1)


def _squares(points: np.ndarray, cents: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)


def _sums(batches: Iterator[pa.RecordBatch], features: list[str], models: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per model and centroid: weight, cost and weighted feature sums of the rows nearest to it."""
    total = [np.zeros((len(cents), 2 + len(features))) for cents in models]
    for batch in batches:
        points, weights = _points(batch, features), batch["_w"].to_numpy()
        for cents, sums in zip(models, total):
            d = _squares(points, cents)
            nearest = d.argmin(axis=1)  # first minimum: ties go to the lower centroid number
            for i, x in enumerate([np.ones(len(d)), d.min(axis=1), *points.T]):
                sums[:, i] += np.bincount(nearest, weights=weights * x, minlength=len(cents))
    places = [(m, c) for m, cents in enumerate(models) for c in range(len(cents))]
    columns = [*np.array(places).T, *np.concatenate(total).T]
    yield pa.record_batch(columns, names=["m", "c", *(f"s{i}" for i in range(2 + len(features)))])


def _pass(hist: DataFrame, features: list[str], models: list[np.ndarray]) -> list[np.ndarray]:
    """The totals of `_sums` over all rows, an array per model."""
    names = [f"s{i}" for i in range(2 + len(features))]
    found = hist.select(*features, "_w").mapInArrow(partial(_sums, features=features, models=models),
                                                    ", ".join(["m long", "c long", *(f"{n} double" for n in names)]))
    out = [np.zeros((len(cents), len(names))) for cents in models]
    for row in found.groupBy("m", "c").agg(*[F.sum(n).alias(n) for n in names]).collect():
        out[row.m][row.c] = row[2:]
    return out


def _drawn(batches: Iterator[pa.RecordBatch], features: list[str], near: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    """The rows of each batch that can be among the `n` drawn ones: those with the smallest keys."""
    for batch in batches:
        chance = batch["_w"].to_numpy() * (_squares(_points(batch, features), near).min(axis=1) if len(near) else 1.0)
        open_rows = np.flatnonzero(chance > 0)
        key = -np.log(batch["_u"].to_numpy()[open_rows]) / chance[open_rows]
        first = np.argsort(key, kind="stable")[:n]
        yield pa.record_batch([*(batch[f].take(pa.array(open_rows[first])) for f in features), pa.array(key[first])],
                              names=[*features, "_key"])


def starting_points(hist: DataFrame, features: list[str], n: int, seed: int) -> np.ndarray:
    """Tuples drawn from the whole histogram, `n` in every round, whatever its partitions."""
    points = np.zeros((0, len(features)))
    schema = ", ".join(f"`{c}` double" for c in [*features, "_key"])
    for r in range(ROUNDS):
        even = (F.shiftrightunsigned(F.xxhash64(*features, F.lit(seed), F.lit(r)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        rows = (hist.select(*features, "_w", even.alias("_u"))
                .mapInArrow(partial(_drawn, features=features, near=points, n=n), schema)
                .orderBy("_key", *features).limit(n).collect())
        points = np.concatenate([points, np.array([row[:-1] for row in rows], dtype=float).reshape(-1, len(features))])
    return points


def fit_many(hist: DataFrame, features: list[str], specs: list[tuple[int, int]],
             max_iter: int = 300, patience: int = 50) -> dict[int, tuple[np.ndarray, float]]:
    """Best model per k over the ``(k, seed)`` specs; returns ``{k: (centroids, inertia)}``.

    The starts are refined over the full histogram, all in the same passes, until no centroid
    moves by more than rounding.  After `patience` passes a start's inertia hardly changes any more:
    only the cheapest of each k then goes on, if no start that has ended is cheaper still.  Raises a
    RuntimeError if one still moves after `max_iter` passes.
    """
    ship_package(hist.sparkSession)
    points = starting_points(hist, features, 4 * max(k for k, _ in specs), min(seed for _, seed in specs))
    weights = _pass(hist, features, [points])[0][:, 0]
    active = [(k, _kmeanspp(points, weights, min(k, len(points)), np.random.default_rng(seed))) for k, seed in specs]
    best: dict[int, tuple[np.ndarray, float]] = {}
    for done in range(1, max_iter + 1):
        moving = []
        for (k, cents), sums in zip(active, _pass(hist, features, [cents for _, cents in active])):
            n, cost = sums[:, :1], float(sums[:, 1].sum())
            new = np.where(n > 0, sums[:, 2:] / np.where(n > 0, n, 1), cents)
            if np.abs(new - cents).max() > 1e-12 * np.abs(new).max():
                moving.append((k, new, cost))
            elif k not in best or cost < best[k][1]:
                best[k] = (new, cost)
        if done >= patience:
            leading = {k: min(cost for other, _, cost in moving if other == k) for k, _, _ in moving}
            moving = [m for m in moving if m[2] == leading[m[0]] and (m[0] not in best or m[2] < best[m[0]][1])]
        active = [(k, cents) for k, cents, _ in moving]
        if not active:
            return best
    raise RuntimeError(f"{len(active)} of {len(specs)} k-means starts still move after {max_iter} passes")
