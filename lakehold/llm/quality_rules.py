"""Learned quality rules: an ordered list of interpretable thresholds over text statistics.

Sequential covering learns the list from labelled documents.  Each rule grows one threshold at a time
while that makes it more precise, is pruned on documents held back from growing, and joins
the list if it is still precise there.  What it covers is then set aside for the next rule.
The list becomes one Spark CASE expression: the first rule that holds rejects a document, and a
document that no rule covers is kept.

Statistics and rules are Spark expressions, so whole texts are judged where they are read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import run_hash, with_value

WINDOW = 8  # words of the runs that count as repeated

# What the rules may test: name -> expression over the counts of `with_statistics`.
FEATURES = {
    "words": "n_words",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "capitals_per_letter": "n_capitals / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
}

# Words of runs that occur at least twice: sort the runs by hash, keep the positions whose neighbour
# has the same hash, and add up how far each position's run reaches beyond the one before.
_REPEATED = f"""
CASE WHEN size(array_distinct(runs)) < size(runs) THEN
  aggregate(
    transform(array(sort_array(transform(runs, (h, i) -> struct(h AS h, i AS i)))), s ->
      sort_array(transform(filter(s, (x, k) ->
        (k > 0 AND s[greatest(k - 1, 0)].h = x.h) OR (k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].h = x.h)),
        x -> x.i)))[0],
    struct(0L AS n, CAST(-{WINDOW} AS INT) AS before),
    (a, i) -> struct(a.n + least({WINDOW}, i - a.before) AS n, i AS before),
    a -> a.n)
ELSE 0L END"""


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, counts): each input row as a struct, beside its text's counts.

    The counts are words, their characters, symbols, shouts, capitals, repeated lines and words in
    repeated runs.  Words are runs of anything but ASCII white space; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\v\f\r"))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    split = with_value(rows, "words", F.when(bare != "", F.split(bare, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>")))
    runs = with_value(split, "runs", F.expr(f"""
        CASE WHEN size(words) >= {WINDOW} THEN transform(sequence(1, size(words) - {WINDOW - 1}),
        i -> {run_hash(WINDOW)}) ELSE CAST(array() AS array<bigint>) END"""))
    lines = with_value(runs, "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_shouts": F.regexp_count(text, F.lit("!")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_REPEATED),
    }
    return with_value(lines, "counts", F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])).select(
        "row", "counts.*")


@dataclass(frozen=True)
class Threshold:
    """One threshold: `feature` above (or not above) `bound`."""

    feature: str
    above: bool
    bound: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.bound) == self.above

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.bound!r}D"


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, rows: list[tuple[dict, bool]]) -> tuple[int, int]:
    """How many bad and good documents a rule covers."""
    hit = [bad for row, bad in rows if all(t.holds(row) for t in rule)]
    return sum(hit), len(hit) - sum(hit)


def _best_test(rows: list[tuple[dict, bool]]) -> tuple[float, Threshold | None]:
    """The threshold with the largest information gain for bad documents (as in FOIL)."""
    all_bad = sum(bad for _, bad in rows)
    before, best = math.log2(all_bad / len(rows)), (0.0, None)
    for feature in FEATURES:
        ordered = sorted((row[feature], bad) for row, bad in rows)
        bad_below = 0
        for k, (value, bad) in enumerate(ordered[:-1], start=1):
            bad_below += bad
            if value == ordered[k][0]:
                continue
            for above, p, n in ((False, bad_below, k), (True, all_bad - bad_below, len(rows) - k)):
                if p and (gain := p * (math.log2(p / n) - before)) > best[0] + 1e-9:
                    best = gain, Threshold(feature, above, (value + ordered[k][0]) / 2)
    return best


def _worth(bad: int, good: int) -> float:
    """The pruning measure of RIPPER: -1 for a rule that covers good documents only, 1 for bad only."""
    return (bad - good) / (bad + good) if bad + good else -1.0


def learn_rules(rows: list[tuple[dict, bool]], precision: float = 0.95) -> list[Rule]:
    """An ordered list of rules that reject bad documents.

    `rows` are (features, is bad).  Every third row is held back from growing, to prune and judge rules;
    learning ends with the first rule that is not precise enough on these.
    """
    grow, judge = [r for k, r in enumerate(rows) if k % 3], rows[::3]
    rules: list[Rule] = []
    while any(bad for _, bad in grow):
        rule, covered = (), grow
        while any(not bad for _, bad in covered):
            _, test = _best_test(covered)
            if test is None:
                break
            rule, covered = (*rule, test), [r for r in covered if test.holds(r[0])]
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        best = max(prefixes, key=lambda r: _worth(*_covers(r, judge)), default=())
        bad, good = _covers(best, judge)
        if not best or bad < precision * (bad + good) or not bad:
            break
        rules.append(best)
        grow, judge = ([r for r in part if not all(t.holds(r[0]) for t in best)] for part in (grow, judge))
    return rules


def fails_basics(min_words: int = 20, repeated_percent: int = 30) -> Column:
    """Too short, or mostly made of repeated runs; needs no learning."""
    return F.expr(f"n_words < {min_words} OR 100 * n_repeat_words > {repeated_percent} * n_words")


def verdict(rules: list[Rule]) -> Column:
    """The ordered list as one expression over the counts: false where a rule rejects the document."""
    cases = " ".join(f"WHEN {' AND '.join(map(str, rule))} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END") if rules else F.lit(True)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      label_col: str = "quality", fit_rows: int = 20_000) -> list[Rule]:
    """Learn rules from documents labelled 1 (good) or 0 (bad).

    At most `fit_rows` labelled documents are used, chosen by a hash of their id; documents that fail
    the basics are left out, as they are rejected anyway.  Without labels there are no rules.
    """
    wanted = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("labelled")).agg((F.min(label_col) == 0).alias("bad"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(fit_rows))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(wanted), F.col("doc") == F.col("labelled"))
    features = with_statistics(chosen).where(~fails_basics()).select(
        "row.doc", "row.bad", *[F.expr(f"CAST({e} AS double)").alias(f) for f, e in FEATURES.items()])
    rows = sorted(features.withColumn("place", F.xxhash64("doc")).collect(), key=lambda row: (row.place, row.doc))
    return learn_rules([(row.asDict(), row.bad) for row in rows])


def judged(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """(row, counts, `base_failed`, `kept`) of every document."""
    return with_statistics(docs, text_col).withColumn("base_failed", fails_basics()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))
