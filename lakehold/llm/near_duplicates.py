"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch of T coordinates is filled in rounds: in each of the first T rounds every shingle falls
into a random coordinate with a random value, and round T + j sends all shingles to coordinate j,
so every coordinate fills.  A coordinate keeps its smallest (round, value).  Two sketches agree in a
coordinate with the probability of the sets' Jaccard similarity, and their agreement is
concentrated as if coordinates were independent, at a cost of O(set size + T log T).

Sketches are cut into bands.  Documents that share a band are candidates, and only links that hold
on the full shingle sets count.  With the default 32 bands of 5 coordinates, a pair at similarity
0.8 is missed with probability 3e-6.

Groups of copies may be huge, so no step pairs all members of a group:

* documents with equal shingle sets are one class, represented by its smallest id;
* each class is first compared with the smallest document it shares a band with;
* what then still lies outside the main component of a shared band is compared, in blocks, with all
  documents of that component's bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import keyed_texts, mixed, saved, shingles
from lakehold.runtime import new_workspace, ship_package

BLOCK = 2048  # hashed values per step of a sketch
PART, SHINGLES = 1024, 1 << 20  # documents and shingles that are compared with as many others in one place
COLUMNS = 4096  # shingles of a matrix
NO_DOCUMENT = np.iinfo(np.int64).max


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """The fast similarity sketch of a non-empty array of 64-bit hashes."""
    out = np.full(size, np.iinfo(np.uint64).max)
    empty, start = out[0], 0
    while start < 2 * size and (out == empty).any():
        # Later rounds never replace earlier ones, so several rounds can run at once.
        rounds = np.arange(start, min(2 * size, start + max(1, BLOCK // len(items))), dtype=np.uint64)[:, None]
        h = mixed(items[None, :] ^ mixed(rounds + np.uint64(1)))
        place = np.where(rounds < size, (h >> np.uint64(40)) % np.uint64(size), rounds % np.uint64(size))
        value = (rounds << np.uint64(40)) | (h & np.uint64((1 << 40) - 1))
        np.minimum.at(out, place.ravel().astype(np.intp), value.ravel())
        start += len(rounds)
    return out


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of a sketch; equal bands at different places get different keys."""
    rows = coordinates.reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py(), words) for t in batch["text"]]
        keys = [band_keys(sketch(s, bands * rows), bands) if len(s) else [] for s in sets]
        yield pa.record_batch({
            "doc": batch["doc"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            "bands": pa.array(keys, pa.list_(pa.int64())),
        })


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({
            "doc": batch["doc"],
            "shingles": pa.array([shingles(t.as_py(), words).view(np.int64) for t in batch["text"]],
                                 pa.list_(pa.int64())),
        })


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    sizes = F.size("of_a") + F.size("of_b")
    close = F.least(F.size("of_a"), F.size("of_b")) * 100 >= F.greatest(F.size("of_a"), F.size("of_b")) * percent
    both = F.when(close, F.size(F.array_intersect("of_a", "of_b"))).otherwise(0)
    return (pairs.join(right, "b").join(left, "a").select("a", "b", sizes.alias("sizes"), both.alias("both"))
            .where(F.expr(f"100 * both >= {percent} * (sizes - both)")).select("a", "b"))


def shared_counts(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """How many elements each set of `a` has in common with each set of `b`."""
    both = np.intersect1d(a.flatten().to_numpy(), b.flatten().to_numpy())
    sides = []
    for sets in (a, b):
        items = sets.flatten().to_numpy()
        column = np.minimum(np.searchsorted(both, items), max(len(both) - 1, 0))
        known = np.flatnonzero(both[column] == items) if len(both) else column[:0]
        known = known[np.argsort(column[known], kind="stable")]
        sides.append((np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[known], column[known]))
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for start in range(0, len(both), COLUMNS):
        matrices = []
        for sets, (row, column) in zip((a, b), sides):
            here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            matrix = np.zeros((len(sets), COLUMNS), dtype=np.float32)
            matrix[row[here], column[here] - start] = 1
            matrices.append(matrix)
        out += matrices[0] @ matrices[1].T
    return out


def _linked(docs: pa.Table, percent: int) -> pa.Table:
    """Components that are linked between the documents outside and all those near, each with the smallest one it reaches."""
    outside, near = docs.filter(docs["outside"]), docs.filter(pc.invert(docs["outside"]))
    sets = [pa.concat_arrays(t["shingles"].chunks) if len(t) else pa.array([], pa.list_(pa.int64())) for t in (outside, near)]
    sizes = [s.value_lengths().to_numpy().astype(np.int64) for s in sets]
    linked = (100 + percent) * shared_counts(*sets).astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1])
    rows, columns = (t["component"].to_numpy() for t in (outside, near))
    of_column, before = columns, None
    while before is None or (of_column != before).any():
        before = of_column
        of_row = np.where(linked, of_column, rows[:, None]).min(axis=1, initial=NO_DOCUMENT)
        of_column = np.minimum(of_column, np.where(linked, of_row[:, None], NO_DOCUMENT).min(axis=0, initial=NO_DOCUMENT))
    links = np.unique(np.stack([np.append(rows, columns), np.append(of_row, of_column)], axis=1), axis=0)
    links = links[links[:, 0] != links[:, 1]]
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _apart(members: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links of documents that share a band with a component but are not part of it.

    Bands are gathered by their main component.  The documents outside it meet all documents of these bands in
    blocks of bounded size, which are compared as matrices, so no pair becomes a row.
    """
    main = (members.groupBy("band").agg(F.mode("component").alias("main"), F.min("component").alias("low"),
                                        F.max("component").alias("high")).where("low < high").select("band", "main"))
    near = members.join(main, "band").select("main", "doc", "component").distinct()
    near = saved(near.join(sets, "doc"), f"{folder}/near")
    parts = f"greatest(ceil(count(*) / {PART}), ceil(sum(size(shingles)) / {SHINGLES}))"
    others = near.groupBy("main").agg(F.expr(parts).alias("parts"))
    outside = near.where("component != main").groupBy("main").agg(F.expr(parts).alias("blocks"))
    near = near.join(others.join(outside, "main"), "main")
    queries = near.where("component != main").selectExpr(
        "main", "explode(sequence(0, parts - 1)) AS part", "pmod(xxhash64(doc, 1), blocks) AS block", "true AS outside", "component", "shingles")
    near = near.selectExpr(
        "main", "pmod(xxhash64(doc), parts) AS part", "explode(sequence(0, blocks - 1)) AS block", "false AS outside", "component", "shingles")

    def linked(docs: pa.Table) -> pa.Table:
        return _linked(docs, percent)

    return queries.union(near).groupBy("main", "part", "block").applyInArrow(linked, "a long, b long")


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(doc, component) for every document of the links (a, b): the smallest document reachable.

    Each pass takes the smallest label among the neighbours and then follows labels one step
    further, so chains shorten geometrically.  Labels are written between passes.
    """
    edges = saved(links.union(links.select("b", "a")).toDF("doc", "other").distinct(), f"{folder}/edges")
    labels = saved(edges.groupBy("doc").agg(F.least(F.min("other"), F.col("doc")).alias("component")), f"{folder}/0")
    step, changed = 0, 1
    while changed:
        step += 1
        near = (edges.join(labels.withColumnRenamed("doc", "other"), "other")
                .groupBy("doc").agg(F.min("component").alias("near")))
        lower = labels.join(near, "doc").select("doc", F.least("component", "near").alias("next"),
                                                F.col("component").alias("before"))
        jump = labels.select(F.col("doc").alias("next"), F.col("component").alias("beyond"))
        moved = saved(lower.join(jump, "next", "left").select(
            "doc", F.least("next", "beyond").alias("component"), "before"), f"{folder}/{step}")
        changed = moved.where("component < before").limit(1).count()
        labels = moved.select("doc", "component")
    return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, bands: int = 32, band_rows: int = 5) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least `percent` / 100.

    Returns a row per input row: the id, `n_shingles`, `component_id` (the smallest id reachable over
    links, its own included) and `kept` (true for that smallest document alone).  Texts that are
    null or without words have no shingles and no links.  Rows that repeat an id count as one
    document with the links of all of them; rows without an id are kept with a null component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_workspace(spark, "near-duplicates")
    texts = keyed_texts(docs, id_col, text_col)
    sketches = saved(texts.mapInArrow(
        partial(_sketches, words=shingle_words, bands=bands, rows=band_rows),
        "doc long, n_shingles long, set_key binary, bands array<long>"), f"{work}/sketches")

    named = sketches.where("n_shingles > 0 AND doc IS NOT NULL")
    classes = saved(named.groupBy("set_key").agg(F.min("doc").alias("class")), f"{work}/classes")
    one_each = named.join(classes, (named.doc == classes["class"]) & (named.set_key == classes.set_key), "left_semi")
    members = one_each.select("doc", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    members = saved(members.join(shared.select("band", "first"), "band"), f"{work}/members")
    sets = saved(texts.join(members.select("doc").distinct(), "doc", "left_semi")
                 .mapInArrow(partial(_sets, words=shingle_words), "doc long, shingles array<long>"), f"{work}/sets")

    nearest = members.groupBy("doc").agg(F.min("first").alias("a")).where("a < doc").select("a", F.col("doc").alias("b"))
    links = saved(_verified(nearest, sets, percent), f"{work}/links-0")
    found = connected_components(links, f"{work}/components-0")

    labelled = members.join(found, "doc", "left").select("band", "doc", F.coalesce("component", "doc").alias("component"))
    links = links.union(saved(_apart(saved(labelled, f"{work}/labelled"), sets, percent, work), f"{work}/links-1"))
    found = connected_components(links, f"{work}/components-1")

    whole = classes.join(found.withColumnRenamed("doc", "class"), "class", "left").select(
        "set_key", F.coalesce("component", "class").alias("class"))
    return sketches.join(whole, "set_key", "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("doc").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("doc"))).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True)))
