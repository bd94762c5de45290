"""Runs against a direct search over all periods, on made-up word sequences."""

import random

import numpy as np
import pytest

from lakehold.llm.periodic_runs import WaveletTree, collapse_periodic_runs, runs_of_texts


def expected(words: list, repeats: int = 4, min_length: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k == len(words) or words[k] != words[k - period]:
                if k - start >= max(min_length, repeats * period):
                    found.setdefault((start, k - start), period)
                start = k - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def texts(seed: int, n: int) -> list[list[bytes]]:
    """Few different words, runs inside runs, runs that touch, and Fibonacci words."""
    rng = random.Random(seed)
    out = [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 3000, [b"a", b"b"] * 4, ([b"a"] * 7 + [b"b"]) * 9]
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < 400:
        a, b = b, b + a
    out.append(b)
    while len(out) < n:
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice([b"a", b"b", b"c", b"d"][:rng.randint(1, 4)]) for _ in range(rng.randint(1, 25))]
            if rng.random() < 0.3:
                unit = unit[:3] * rng.randint(1, 9) + unit
            words += unit * rng.randint(1, 9) + unit[:rng.randint(0, len(unit))]
        out.append(words)
    return out


@pytest.mark.parametrize("seed", range(5))
def test_all_runs_are_found(seed):
    for batch in (1, 50):
        rows = texts(seed, 400)
        for k in range(0, len(rows), batch):
            part = rows[k: k + batch]
            begin, want = 0, []
            for words in part:
                want += [(begin + s, n, p) for s, n, p in expected(words)]
                begin += len(words)
            assert list(map(tuple, runs_of_texts(part, 4, 6).tolist())) == want, part


def test_successors_of_ranges():
    rng = np.random.default_rng(2)
    values = rng.permutation(1000)
    tree = WaveletTree(values)
    low = rng.integers(0, 900, 300)
    high, limit = low + rng.integers(1, 100, 300), rng.integers(0, 1001, 300)
    below = tree.below(low, high, limit)
    for a, b, x, n in zip(low, high, limit, below):
        inside = np.sort(values[a:b])
        assert n == (inside < x).sum()
        if n < b - a:
            assert tree.smallest(np.array([a]), np.array([b]), np.array([n]))[0] == inside[inside >= x][0]


def test_collapsed_tables(spark):
    rows = [(1, "start " + "buy it now " * 5 + "end", "x", "y"), (2, None, "x", "y"), (3, " \n\t", "x", "y"), (4, "no\truns  here", None, "y"),
            (5, "é " * 7, "x", "y"), (None, "go " * 6, "x", None), (6, "w " * 100_000, "", ""), (4, "no\truns  here", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, doc string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [(1, 15, 3)], "start buy it now end"), (2, [], ""), (3, [], ""), (4, [], "no runs here"), (5, [(0, 7, 1)], "é"),
        (None, [(0, 6, 1)], "go"), (6, [(0, 100_000, 1)], "w"), (4, [], "no runs here")], key=str)
    assert collapse_periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_periodic_runs(docs, repeats=3)
