"""Cross-entropy difference: how much better a target domain's language model predicts a document than
a background model does, per token.

Both models share the corpus's whole vocabulary.  A word's probability is that of its class after the class
of the word before it, times the word's own share of its class.  Classes are hashed, so their pairs fit
into a table of fixed size; what tells words apart is their own counts, of which there are as many as the
corpus has words.  Each part of the corpus is sent only the counts of the words that it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import keyed_texts, saved, word_hashes, words
from lakehold.runtime import new_workspace, ship_package

CLASSES = 512  # class 0 is the start of a text
PART_BYTES = 16 << 20  # text that is counted and scored in one place


def _hashed(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts as hashes, each with its class pair; and where each text begins and the last ends."""
    found = [word_hashes(words(t.as_py())) for t in texts]
    begin = np.cumsum([0, *map(len, found)])
    hashes = np.concatenate([*found, np.zeros(0, dtype=np.uint64)])
    own = (hashes % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    before = np.concatenate([[0], own[:-1]])[:len(own)]
    before[begin[:-1][np.diff(begin) > 0]] = 0
    return hashes.view(np.int64), before * CLASSES + own, begin


def _counts(rows: pa.Table) -> pa.Table:
    """How often a part's words and class pairs occur in the background and in the target.

    Rows of the target hold a text of its own, or none and the id of a background document.
    """
    own = rows["target"].to_numpy()
    listed = np.isin(rows["doc"].fill_null(0).to_numpy(), rows.filter(rows["target"])["doc"].drop_null().to_numpy())
    keys, pairs, begin = _hashed(rows["text"])
    by_id = rows.filter(rows["target"])["text"].null_count > 0
    targeted = np.repeat(own | (by_id & listed & rows["doc"].is_valid().to_numpy()), np.diff(begin))
    background = np.repeat(~own, np.diff(begin))
    tables = []
    for is_pair, values in ((False, keys), (True, pairs)):
        distinct, place = np.unique(values, return_inverse=True)
        tables.append(pa.table({
            "part": pa.array(np.full(len(distinct), rows["part"][0].as_py())), "pair": pa.array(np.full(len(distinct), is_pair)), "key": distinct,
            "n": np.bincount(place[background], minlength=len(distinct)), "target": np.bincount(place[targeted], minlength=len(distinct))}))
    return pa.concat_tables(tables)


def pair_losses(counts: np.ndarray, weight: float = 50.0) -> np.ndarray:
    """-log P(class | class before) for every pair, smoothed towards the class's own frequency."""
    own = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    return -np.log((counts + weight * own) / (counts.sum(axis=1, keepdims=True) + weight)).ravel()


def domain_scores(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document of `docs`, the background, by its likeness to the texts of `target`.

    Without a text column, `target` lists the ids of those documents of `docs` that belong to it.
    Returns a row per input row: the id, `n_tokens`, the mean losses `target_loss` and `background_loss` in nats per
    word, and `score`, their difference; lower means closer to the target.  Texts that are null or
    without words have null losses.  An empty target gives a model of equally likely words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_workspace(spark, "domain-scores")
    texts = keyed_texts(docs, id_col, text_col)
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    part = F.expr(f"pmod(xxhash64(coalesce(doc, xxhash64(text))), {parts})").alias("part")
    texts = texts.select(part, "doc", "text")

    if text_col in target.columns:
        chosen = keyed_texts(target, id_col, text_col).where("text IS NOT NULL")
    else:
        chosen = target.selectExpr(f"CAST(`{id_col}` AS LONG) AS doc", "CAST(NULL AS BINARY) AS text").where("doc IS NOT NULL")
    rows = texts.withColumn("target", F.lit(False)).union(chosen.select(part, "doc", "text", F.lit(True)))
    counts = saved(rows.groupBy("part").applyInArrow(_counts, "part long, pair boolean, key long, n long, target long"), f"{work}/counts")
    total = [F.sum("n").alias("n"), F.sum("target").alias("target")]
    vocabulary = saved(counts.where("NOT pair").groupBy("key").agg(*total), f"{work}/words")

    table = np.zeros((2, CLASSES * CLASSES))
    for row in counts.where("pair").groupBy("key").agg(*total).toLocalIterator():  # at most one per pair of classes
        table[:, row.key] = row.target, row.n
    table = table.reshape(2, CLASSES, CLASSES)
    # Of each class, the number of different words.
    members = np.zeros(CLASSES)
    unsigned = F.expr(f"1 + pmod(pmod(key, {CLASSES - 1}) + IF(key < 0, {2 ** 64 % (CLASSES - 1)}, 0), {CLASSES - 1})")
    for row in vocabulary.groupBy(unsigned.alias("class")).count().collect():
        members[row["class"]] = row["count"]
    model = spark.sparkContext.broadcast(([pair_losses(t) for t in table], table.sum(axis=1) + members))

    def score(rows: pa.Table) -> pa.Table:
        losses, sizes = model.value
        known = rows.filter(rows["key"].is_valid())
        texts = rows.filter(rows["key"].is_null())
        keys, pairs, begin = _hashed(texts["text"])
        order = np.argsort(known["key"].to_numpy())
        place = order[np.searchsorted(known["key"].to_numpy()[order], keys)] if len(keys) else np.zeros(0, dtype=np.int64)
        n = np.diff(begin)
        means = []
        for column, loss, size in zip(("target", "n"), losses, sizes):
            each = loss[pairs] - np.log((known[column].to_numpy()[place] + 1) / size[pairs % CLASSES])
            sums = np.diff(np.concatenate([[0], np.cumsum(each)])[begin])
            means.append(pa.array(sums / np.maximum(n, 1), mask=n == 0))
        return pa.table({"doc": texts["doc"], "n_tokens": n, "target_loss": means[0], "background_loss": means[1]})

    own_words = counts.where("NOT pair").select("part", "key").join(vocabulary, "key")
    rows = texts.selectExpr("part", "doc", "text", "CAST(NULL AS LONG) AS key", "0L AS n", "0L AS target").union(
        own_words.selectExpr("part", "CAST(NULL AS LONG)", "CAST(NULL AS BINARY)", "key", "n", "target"))
    scored = rows.groupBy("part").applyInArrow(score, "doc long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss")).withColumnRenamed("doc", id_col)
