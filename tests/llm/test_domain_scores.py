"""Losses against the same models counted word by word in plain Python."""

import math
import random
from collections import Counter

import pytest
import xxhash

from lakehold.llm.common import words
from lakehold.llm.domain_scores import CLASSES, domain_scores

DOCS = "doc_id long, text string, part string, n long"


def expected(rows: list[tuple], target: set[int]) -> dict[int, tuple[float, float]]:
    number = {w: xxhash.xxh3_64_intdigest(w) % (CLASSES - 1) + 1 for _, t, *_ in rows for w in words((t or "").encode())}
    texts = [(doc, words((t or "").encode())) for doc, t, *_ in rows]
    members, models = Counter(number.values()), []
    for chosen in ([t for doc, t in texts if doc in target], [t for _, t in texts]):
        pairs = Counter((number[t[k - 1]] if k else 0, number[w]) for t in chosen for k, w in enumerate(t))
        before, own = Counter(), Counter()
        for (a, b), n in pairs.items():
            before[a] += n
            own[b] += n
        models.append((Counter(w for t in chosen for w in t), pairs, before, own, sum(own.values())))
    out = {}
    for doc, t in texts:
        losses = []
        for n, pairs, before, own, total in models:
            loss = 0.0
            for k, w in enumerate(t):
                a, b = (number[t[k - 1]] if k else 0), number[w]
                loss -= math.log((pairs[a, b] + 50 * (own[b] + 1) / (total + CLASSES)) / (before[a] + 50))
                loss -= math.log((n[w] + 1) / (own[b] + members[b]))
            losses.append(loss / len(t) if t else None)
        out[doc] = tuple(losses)
    return out


def test_losses_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr("lakehold.llm.domain_scores.PART_BYTES", 3000)
    rng = random.Random(5)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(3000)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(1, 60))), "x", 1) for k in range(150)]
    rows += [(200, None, "", 0), (201, " ", "", 0), (202, "Once É", None, None), (203, "a " * 3000, "", 0)]
    target = set(range(0, 150, 3)) | {999}
    ids = spark.createDataFrame([(k,) for k in [*target, None, 3]], "doc_id long")
    found = domain_scores(spark.createDataFrame(rows, DOCS), ids).collect()
    want = expected(rows, target)
    assert len(found) == len(rows)
    for r in found:
        if want[r.doc_id][0] is None:
            assert r.target_loss is None and r.score is None and r.n_tokens == 0
        else:
            assert (r.target_loss, r.background_loss) == pytest.approx(want[r.doc_id], rel=1e-9)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert domain_scores(spark.createDataFrame([], DOCS), none).count() == 0
    rows = [(1, "a b", "", 0), (1, "a b", "", 0), (None, "c", "", 0), (None, None, "", 0)]
    found = domain_scores(spark.createDataFrame(rows, DOCS), none).collect()
    assert sorted(r.n_tokens for r in found) == [0, 1, 2, 2]
