"""Source comparison against a plain count of the same rows in exact integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lakehold.llm.source_divergence import radix_order, share, source_divergence

COLUMNS = "doc_id long, text string, lang string, source string, term string, n long"


def expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    found = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
              re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for _, text, lang, source, *_ in rows]
    docs, n, groups = defaultdict(Counter), defaultdict(Counter), {(lang, source) for lang, source, _ in found}
    for lang, source, terms in found:
        docs[lang].update(set(terms))
        n[lang, source].update(terms)
    out = set()
    for lang, source in groups:
        kept = {t for t, k in docs[lang].items() if k >= min_docs}
        peers = sorted(s for x, s in groups if x == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

        p = {s: shares(n[lang, s]) for s in peers}
        q = shares(sum((n[lang, s] for s in peers), Counter()))
        pairs = [(-sum(abs(p[source][t] - p[s][t]) for t in kept), s.encode(), s) for s in peers if s != source]
        terms = [(q[t] - p[source][t], t.encode(), t) for t in kept if n[lang, source][t] and p[source][t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, k + 1) for k, (value, _, item) in enumerate(items)}
    return out


def test_matches_exact_counts(spark):
    rng = random.Random(4)
    words = ["a", "The", "the", "Éa", "éa", "eightsix", "ninelette", "sixteenlettersab", "seventeenlettersa", "x" * 40, "X" * 40,
             "x" * 39, "日本", "\U0001f600", "naïveté", "one-two", "3four5", "[a]", "_b_", "\x7fz", "\x00y", *(f"w{c}" for c in "abcdefghij")]
    rows = []
    for k in range(400):
        lang, source = rng.choice(["en", "en", "en", "fr", None]), rng.choice(["web", "web", "web", "Web", "books", "é", "", None])
        rows.append((k, " ".join(rng.choices(words, k=rng.randint(0, 30))), lang, source, "clash", 1))
    rows += [(1, None, "en", "silent", None, None), (2, "", "xx", "a", "", 0), (3, " 12 ", "xx", "b", "", 0), (4, "rare", "xx", "c", "", 0),
             (5, "lone", "yy", "only", "", 0), (6, "b" * 200_000, "en", "web", "", 0), rows[0], rows[0]]
    found = source_divergence(spark.createDataFrame(rows, COLUMNS), min_docs=12, top=7).collect()
    assert {tuple(r) for r in found} == expected(rows, 12, 7) and len(found) == len({tuple(r) for r in found})
    assert {r.value for r in found if r.lang == "xx"} == {0}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_numbers_sort_by_radix_and_shares_stay_exact():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 63, (5000, 2), dtype=np.uint64) >> np.uint64(40)
    assert (radix_order(words) == np.lexsort([words[:, 1], words[:, 0]])).all()
    n, total = 4_000_000_000_000_123, 9_000_000_000_000_001
    assert share(np.array([n]), np.array([total]))[0] == 1 + 10 ** 9 * (n + 5) // total
