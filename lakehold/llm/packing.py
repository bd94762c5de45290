"""Pack tokenized documents into training sequences of a fixed length by hierarchical best fit.

Texts longer than a sequence are cut; their full pieces are sequences already.  The other pieces are
packed where they lie: every partition places them, longest first, into the fullest bin with room.  Nearly
full bins are final.  The others become items of the next round, in which fewer partitions
merge them by the same rule, and so on up a tree, until one task holds what is left, or until a round over
many tasks merges less than one item in a hundred: then the rest does not fit together.

A bin carries its members (at most one per token of its length), so a final bin needs no join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import keyed_texts, saved
from lakehold.llm.tokens import text_encoder
from lakehold.runtime import new_workspace, ship_package

_PIECES = "doc long, piece int, start long, length int, ids_crc32 long"
_MEMBER = "struct<doc:bigint,piece:int,start:bigint,length:int,ids_crc32:bigint>"


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        rows = []
        for k in range(0, len(batch), 2000):
            texts = [(t.as_py() or b"").decode() for t in batch["text"][k: k + 2000]]
            for doc, ids in zip(batch["doc"][k: k + 2000].to_pylist(), text_encoder(tokenizer).encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")]).astype(
            {"doc": "Int64", "piece": "int32", "start": "int64", "length": "int32", "ids_crc32": "int64"}), preserve_index=False)


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """The bin of each item: the fullest with room for it, or else a new one.

    Free space is looked up in a bit set of the residuals that occur, so a step takes constant time.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, n = 0, [], 0
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        left = room - size
        by_room[left].append(chosen)
        rooms |= 1 << left
        bins.append(chosen)
    return bins


def _merge(batches: Iterator[pa.RecordBatch], capacity: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Best-fit the items of a partition, longest first; `final` marks the bins that are 98% full, or all."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    size = table["size"].to_numpy()
    order = np.argsort(-size, kind="stable")
    bins = np.array(best_fit(size[order].tolist(), capacity))
    by_bin = np.argsort(bins, kind="stable")
    members = pa.concat_arrays(table["members"].chunks).take(pa.array(order[by_bin]))
    ends = np.cumsum(np.bincount(bins[by_bin], weights=members.value_lengths().to_numpy())).astype(np.int32)
    filled = np.bincount(bins, weights=size[order]).astype(np.int32)
    yield pa.record_batch({
        "size": filled,
        "members": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), members.flatten()),
        "final": pa.array(last | (filled >= 0.98 * capacity)),
    })


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per member of each sequence, with its offset there."""
    for batch in batches:
        members, counts = batch["members"].flatten(), batch["members"].value_lengths().to_numpy()
        length = members.field("length").to_numpy()
        before = np.cumsum(length, dtype=np.int64) - length
        first = np.repeat(before[np.cumsum(counts) - counts], counts) if len(before) else before
        yield pa.record_batch({
            **{members.type[k].name: members.field(k) for k in range(members.type.num_fields)},
            "sequence_id": np.repeat(batch["sequence_id"].to_numpy(), counts),
            "offset": before - first,
        })


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1, items_per_task: int = 50_000) -> DataFrame:
    """Place every document, tokenized and ended by `end_id`, in sequences of at most `capacity` tokens.

    Returns a row per piece: the id, `piece` (from 0), `start` (the document's tokens before it), `length`,
    `ids_crc32` (checksum of its ids as little-endian unsigned 32-bit integers), `sequence_id` and `offset` (its
    place there; a sequence has no gaps).  Null and empty texts are one end token.  Repeated rows are
    packed as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_workspace(spark, "packing")
    pieces = saved(keyed_texts(docs, id_col, text_col).mapInArrow(
        partial(_pieces, tokenizer=tokenizer, capacity=capacity, end_id=end_id), _PIECES), f"{work}/pieces")
    items = pieces.select(F.col("length").alias("size"), F.array(F.struct("*")).alias("members"))
    full, items = items.where(F.col("size") == capacity), items.where(F.col("size") < capacity)
    done, step, left, before = [full], 0, items.count(), None
    while before is None or 0 < left < 0.99 * before:
        tasks = max(1, -(-left // items_per_task))
        bins = saved(items.repartition(tasks).mapInArrow(
            partial(_merge, capacity=capacity, last=tasks == 1), f"size int, members array<{_MEMBER}>, final boolean"),
            f"{work}/round-{step}")
        done.append(bins.where("final").select("size", "members"))
        items, step = bins.where("NOT final").select("size", "members"), step + 1
        before, left = left, items.count()
    done.append(items)
    sequences = reduce(DataFrame.union, done).withColumn("sequence_id", F.monotonically_increasing_id())
    sequences = saved(sequences, f"{work}/sequences")
    return sequences.mapInArrow(_placed, f"{_PIECES}, sequence_id long, offset long").withColumnRenamed("doc", id_col)
