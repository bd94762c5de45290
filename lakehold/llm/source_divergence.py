"""How the sources of a corpus differ in their words, language by language.

Every term's share of a source's words is compared with its share in each other source and in the
language.  Sources that use other words than the rest (boilerplate, spam, a wrong language) stand out, and
so do the terms that set them apart.

Terms are counted in numpy by their length: up to 8 bytes fit into one 64-bit word and up to 16 into two,
so they are radix-sorted as numbers; longer ones are sorted as bytes, in one bucket for each length.
Equal terms then lie side by side and are counted as runs.  Spark adds up the counts of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.common import saved
from lakehold.runtime import new_workspace, ship_package

CHUNK = 16 << 20  # bytes of text counted at a time
SALTS = 64  # parts of a language's terms that can be compared in different tasks

# Letters A-Z in lower case and all bytes of non-ASCII characters belong to terms; other bytes become zero.
_TERM_BYTES = np.zeros(256, dtype=np.uint8)
_TERM_BYTES[128:] = np.arange(128, 256)
_TERM_BYTES[ord("a"): ord("z") + 1] = _TERM_BYTES[ord("A"): ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FIRST_BYTES = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], dtype=np.uint64)


def packed(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Terms of up to 16 bytes as one or two numbers each that sort like the terms; `text` reaches 16 bytes past them."""
    at = np.lib.stride_tricks.sliding_window_view(text, 8)
    width = 1 + int(lengths.max() > 8)
    return np.stack([at[starts + 8 * k].view(">u8").ravel().astype(np.uint64) & _FIRST_BYTES[np.clip(lengths - 8 * k, 0, 8)]
                     for k in range(width)], axis=1)


def radix_order(words: np.ndarray) -> np.ndarray:
    """The stable order of rows of 64-bit words: numpy sorts 16-bit digits by radix, the least digit first."""
    order = np.arange(len(words))
    for column in reversed(words.T):
        for shift in range(0, 64, 16):
            digit = (column >> np.uint64(shift)).astype(np.uint16)
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(the terms' places in `starts`, sorted by term; the sorted terms as fixed-width bytes) for each bucket of lengths."""
    for low, high in ((1, 8), (9, 16)):
        chosen = np.flatnonzero((lengths >= low) & (lengths <= high))
        if len(chosen):
            words = packed(text, starts[chosen], lengths[chosen])
            order = radix_order(words)
            yield chosen[order], words[order].astype(">u8").view(f"S{8 * words.shape[1]}").ravel()
    for length in np.unique(lengths[lengths > 16]).tolist():
        chosen = np.flatnonzero(lengths == length)
        terms = np.lib.stride_tricks.sliding_window_view(text, length)[starts[chosen]].view(f"S{length}").ravel()
        order = np.argsort(terms, kind="stable")
        yield chosen[order], terms[order]


def _term_counts(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and the documents that have it, by language and source."""
    docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    keys = list(zip(docs["lang"].to_pylist(), docs["source"].to_pylist()))
    groups = sorted(set(keys))
    place = {g: k for k, g in enumerate(groups)}
    group = np.array([place[k] for k in keys])
    langs, sources = (pa.array(c, pa.string()) for c in zip(*groups))
    text = pa.concat_arrays(docs["text"].chunks)
    ends = np.cumsum([0, *pc.binary_length(text).to_pylist()])
    text = _TERM_BYTES[np.frombuffer(b"".join([*text.to_pylist(), bytes(16)]), dtype=np.uint8)]
    inside = text != 0
    cut = np.zeros(len(text), dtype=bool)
    cut[ends] = True
    starts = np.flatnonzero(inside & (cut | ~np.concatenate([[False], inside[:-1]])))
    lengths = np.flatnonzero(inside[:-1] & (cut | ~inside)[1:]) + 1 - starts
    doc = np.searchsorted(ends, starts, side="right") - 1
    for order, terms in _buckets(text, starts, lengths):
        # The sorts are stable, so a term's documents still lie in the order of their groups.
        of, by = doc[order], group[doc[order]]
        run = np.concatenate([[True], (terms[1:] != terms[:-1]) | (by[1:] != by[:-1])])
        first = np.flatnonzero(run)
        new_doc = run | np.concatenate([[True], of[1:] != of[:-1]])
        yield pa.record_batch({
            "lang": langs.take(pa.array(by[first])), "source": sources.take(pa.array(by[first])),
            "term": pa.array(terms[first].tolist(), pa.binary()), "n": np.diff(np.append(first, len(run))),
            "docs": np.add.reduceat(new_doc, first, dtype=np.int64)})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        for k in range(0, len(batch), 1000):
            waiting.append(batch.slice(k, 1000))
            size += pc.sum(pc.binary_length(waiting[-1]["text"])).as_py()
            if size >= CHUNK:
                yield from _term_counts(pa.Table.from_batches(waiting))
                waiting, size = [], 0
    if waiting:
        yield from _term_counts(pa.Table.from_batches(waiting))


def share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (n + 5) / total), three digits at a time, which stays exact in 64 bits up to totals of 9 * 10^15."""
    whole, rest = np.divmod(n + 5, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between the shares of all sources of a language, over the terms of a batch."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in pc.unique(batch["lang"]):
            rows = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            totals = rows["totals"][0].values.to_numpy()
            counts = pa.concat_arrays(rows["counts"].chunks)
            n = np.zeros((len(rows), len(totals)), dtype=np.int64)
            term = np.repeat(np.arange(len(rows)), counts.value_lengths().to_numpy())
            n[term, counts.flatten().field("place").to_numpy()] = counts.flatten().field("n").to_numpy()
            p = share(n, totals)
            for k in range(len(totals)):
                yield pa.record_batch({
                    "lang": pa.repeat(lang, len(totals)), "place": np.full(len(totals), k), "other": np.arange(len(totals)),
                    "value": np.abs(p - p[:, k: k + 1]).sum(axis=0)})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by their terms: words of letters, A-Z in lower case.

    A language keeps the V terms that at least `min_docs` of its rows have.  A term's share in a group of N
    kept words is 1 + floor(10^9 * (n + 5) / (N + 5 * V)).  Returns `lang`, `source`, `part`, `item`, `value` and `rank`:

    * part `pair`: every other source of the language, with the sum of the absolute differences of all shares;
    * part `term`: the `top` terms that the source has more of than the language, with the difference.

    Ranks go by falling value, then by item.  Nulls in the three columns count as empty strings.  Sources without
    terms are compared, too; a language without kept terms has distances of 0.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_workspace(spark, "source-divergence")
    named = docs.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    sources = named.select("lang", "source").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    sources = saved(sources, f"{work}/sources")

    # One shuffle serves both sums.
    counts = (named.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long").repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                                           F.collect_list(F.struct("source", "n")).alias("by_source")).where(F.col("docs") >= min_docs))
    kept = saved(counts.select("lang", F.col("term").cast("string").alias("term"), "total", "by_source"), f"{work}/kept")

    uses = kept.select("lang", "term", "total", F.inline("by_source"))
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("total").alias("words"))
    of_source = uses.groupBy("lang", "source").agg(F.sum("n").alias("source_words"))
    sources = saved(sources.join(of_lang, "lang", "left").join(of_source, ["lang", "source"], "left").select(
        "lang", "source", "place", (F.coalesce("source_words", F.lit(0)) + 5 * F.coalesce("vocabulary", F.lit(0))).alias("source_total"),
        (F.col("words") + 5 * F.col("vocabulary")).alias("lang_total")), f"{work}/totals")
    placed = saved(uses.join(sources, ["lang", "source"]), f"{work}/uses")

    def share_of(n: str, total: str) -> str:
        return f"1 + (1000000000BD * ({n} + 5)) div {total}"

    above = placed.selectExpr("lang", "source", "'term' AS part", "term AS item",
                              f"({share_of('n', 'source_total')}) - ({share_of('total', 'lang_total')}) AS value").where("value > 0")

    totals = sources.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "source_total"))),
                                                     lambda s: s["source_total"]).alias("totals"))
    totals = saved(totals.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), f"{work}/salted")
    terms = placed.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "n")).alias("counts"))
    terms = terms.withColumn("salt", F.expr(f"pmod(xxhash64(term), {SALTS})")).join(totals, ["lang", "salt"])
    distances = (terms.select("lang", "counts", "totals").mapInArrow(_distances, "lang string, place long, other long, value long")
                 .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))
    others = sources.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = (sources.select("lang", "source", "place").join(others, "lang").where("place != other")
             .join(distances, ["lang", "place", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(above.withColumn("rank", rank).where(F.col("rank") <= top))
