"""Text operators against brute force on small made-up documents, odd rows included."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakehold.llm.common import words
from lakehold.llm.contamination import contaminated
from lakehold.llm.near_duplicates import near_duplicates
from lakehold.llm.quality_rules import Threshold, fails_basics, learn_rules, with_statistics
from lakehold.llm.repeated_runs import delete_repeated_runs

DOCS = "doc_id long, text string, band string, words string"


def made_up(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("abcdefghij") * rng.randint(1, 3) + rng.choice("xyz0123") for _ in range(n)]


def documents(seed: int = 3) -> list[tuple]:
    """Random texts, near copies of a few of them, and rows that are null, blank, tiny, long or repeated."""
    rng = random.Random(seed)
    rows = []
    for base in range(6):
        text = made_up(rng, rng.choice([15, 60, 200]))
        for _ in range(8):
            copy = list(text)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "WORD"])
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t", "one", "ONE", "one two", "two  one", "a b " * 3000, "a b " * 3001, "é é é é"]
    return [(k, t, "x", "y") for k, t in enumerate(rows)] + [(3, rows[3], "x", "y"), (None, rows[0], None, None)]


def pair_set(text: str | None) -> frozenset:
    w = words(text.encode() if text else None)
    return frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset([tuple(w)] if w else [])


def test_near_duplicates_match_brute_force(spark):
    rows = documents()
    sets = {doc: pair_set(text) for doc, text, *_ in rows if doc is not None}
    component = {doc: doc for doc in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {d: low if c == high else c for d, c in component.items()}
    found = near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.n_shingles) == (component[row.doc_id], len(sets[row.doc_id]))
            assert row.kept == (component[row.doc_id] == row.doc_id)


def test_chains_of_copies_are_one_group(spark):
    """Each text differs from the next by little, and from the last by everything."""
    line = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(line[10 * k: 10 * k + 200]), "", "") for k in range(20)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("operator", [near_duplicates, delete_repeated_runs])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_runs_keep_one_copy_of_each_line(spark):
    rng = random.Random(5)
    passage = "\n".join(" ".join(made_up(rng, 20)) for _ in range(4))
    long_line = " ".join(made_up(rng, 55))
    short = " ".join(made_up(rng, 10))
    rows = [(1, f"first\n{passage}\nend", "a", "b"), (2, f"start\n{passage}\n\nnext\n{short}", "a", "b"),
            (3, f"{long_line}\n{short}\n{long_line}", None, "b"), (4, passage, "a", None), (5, None, "a", "b"),
            (6, "", "a", "b"), (7, short, "a", "b"), (None, f"x\n{long_line}", "a", "b")]
    found = {r.doc_id: r for r in delete_repeated_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert {k: r.text for k, r in found.items()} == {
        1: rows[0][1], 2: f"start\n\nnext\n{short}", 3: f"{long_line}\n{short}", 4: "", 5: None, 6: "", 7: short, None: "x"}
    assert found[1].removed_runs is None and found[3].band is None and found[4].words is None


def test_every_long_shared_run_goes(spark):
    """Brute force: a line goes exactly if it lies in a run of 50 words that an earlier place has."""
    rng = random.Random(9)
    pool = [" ".join(made_up(rng, rng.choice([3, 12, 30]))) for _ in range(12)]
    rows = []
    for k in range(30):
        start = rng.randrange(8)
        rows.append((k, "\n".join([*pool[start: start + rng.randint(1, 5)], f"own {k}", *rng.sample(pool, 3)]), "", ""))
    seen, expected = set(), {}
    for doc, text, *_ in rows:
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(x.split()) for x in run) >= 50:
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        expected[doc] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    found = {r.doc_id: r.text for r in delete_repeated_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == expected


def test_repeated_passages_inside_lines_go(spark):
    rng = random.Random(6)
    passage = made_up(rng, 70)
    whole = " ".join(passage)
    broken = " ".join(passage[:30]) + "\n" + " ".join(passage[30:])
    rows = [(1, f"one {whole} two", "", ""), (2, f"top\nthree  {whole}  four\nend", "", ""), (3, f"five {broken} six", "", ""),
            (4, f"seven {whole}\neight", "", ""), (5, " ".join(["nine", *passage[:49], "ten"]), "", "")]
    found = {r.doc_id: r for r in delete_repeated_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert {k: r.text for k, r in found.items()} == {
        1: rows[0][1], 2: "top\nthree  four\nend", 3: "five\nsix", 4: "seven\neight", 5: rows[4][1]}
    assert [tuple(r) for r in found[2].removed_runs] == [(2, 71)]


def test_repeated_words_match_brute_force(spark):
    """A word goes exactly if it lies in a run of 12 words that begins at an earlier place, too."""
    rng = random.Random(8)
    pool = made_up(rng, 400)
    rows, seen, expected = [], set(), {}
    for doc in range(60):
        text = []
        for _ in range(rng.randint(0, 6)):
            start = rng.randrange(380)
            text += pool[start: start + rng.randint(1, 40)] * rng.choice([1, 1, 1, 3])
        rows.append((doc, " ".join(text), "", ""))
        gone = set()
        for a in range(len(text) - 11):
            run = tuple(text[a: a + 12])
            gone |= set(range(a, a + 12)) if run in seen else set()
            seen.add(run)
        expected[doc] = [w for k, w in enumerate(text) if k not in gone]
    found = delete_repeated_runs(spark.createDataFrame(rows, DOCS), min_words=12).collect()
    assert {r.doc_id: r.text.split() for r in found} == expected


def test_contamination_matches_brute_force(spark):
    rng = random.Random(2)
    items = [(k, " ".join(made_up(rng, n))) for k, n in enumerate([14, 30, 59, 200])]
    items += [(9, "only three words"), (10, None), (11, " . "), (0, items[0][1])]
    docs = []
    for k in range(40):
        item = (items[k % 4][1]).split()
        for _ in range(rng.randint(0, 3)):
            item[rng.randrange(len(item))] = "changed"
        docs.append((k, " ".join([*made_up(rng, 300), *item, *made_up(rng, 5)]).replace("x ", "X, "), "", ""))
    docs += [(50, "Only THREE words!", "", ""), (51, None, "", ""), (52, "", "", ""), (None, items[0][1], "", "")]

    def runs(text):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    expected = {(d, i, len(runs(t) & runs(s)), len(runs(s))) for d, t, *_ in docs for i, s in items
                if d is not None and runs(s) and 100 * len(runs(t) & runs(s)) >= 80 * len(runs(s))}
    found = contaminated(spark.createDataFrame(docs, DOCS.replace("band", "doc")), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "x" * 100_000, "A! b#\n\nA! b#\n A! b#", "a b c d e f g h " * 3, "no-break space",
             "\v\f\r lead", *(" ".join(rng.choices("abc", k=n)) for n in (7, 8, 9, 40, 3000))]

    def expected(text):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[k: k + 8]) for k in range(len(w) - 7)]
        often = {x for x, n in Counter(windows).items() if n > 1}
        repeated = {k + j for k, x in enumerate(windows) if x in often for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))

    rows = [(k, t, "", "") for k, t in enumerate(texts)]
    found = with_statistics(spark.createDataFrame(rows, DOCS)).withColumn("failed", fails_basics()).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.row.text), r.row.text[:50]
        assert r.failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_rules_recover_a_planted_conjunction():
    rng = random.Random(1)
    names = ("words", "letters_per_word", "symbols_per_word", "shouts_per_word", "capitals_per_letter", "repeated_words",
             "repeated_lines")
    rows = [{n: rng.random() for n in names} for _ in range(1500)]
    labelled = [(r, r["symbols_per_word"] > 0.8 or (r["words"] <= 0.3 and r["shouts_per_word"] > 0.6)) for r in rows]
    rules = learn_rules(labelled)
    hits = [any(all(t.holds(r) for t in rule) for rule in rules) for r, _ in labelled]
    assert sum(h == bad for h, (_, bad) in zip(hits, labelled)) > 0.97 * len(rows)
    assert all(isinstance(t, Threshold) for rule in rules for t in rule)
    assert learn_rules([]) == [] and learn_rules([(rows[0], False)]) == []


def test_column_names_cannot_clash(spark):
    row = spark.createDataFrame([("t", 1, 2, 3)], "text string, words int, runs int, n_words int")
    assert with_statistics(row).select("row.*").first() == ("t", 1, 2, 3)
    assert with_statistics(row).select(F.col("n_words")).first() == (1,)


def test_large_groups_of_near_copies_match_brute_force(spark):
    """Two to five edits each: some copies are linked to most of the group, some to a few members, some to none."""
    rng = random.Random(12)
    base = made_up(rng, 90)
    rows = []
    for k in range(1300):
        copy = list(base)
        for _ in range(rng.randint(2, 5)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10 ** 6)}"
        rows.append((k, " ".join(copy), "", ""))
    sets = [pair_set(text) for _, text, *_ in rows]
    component = list(range(len(rows)))

    def root(k):
        while component[k] != k:
            k = component[k]
        return k

    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if 180 * both >= 80 * (len(sets[a]) + len(sets[b])):
            low, high = sorted((root(a), root(b)))
            component[high] = low
    found = near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: root(k) for k in range(len(rows))}
    assert 100 < len({r.component_id for r in found}) < 1200
