"""Token ids of documents in binary shards with constant-time access by document id.

A shard holds documents of one id range, in ascending order:

    ids of all its documents, little-endian, 2 bytes each (4 if the vocabulary is larger)
    the index's arrays
    a JSON footer that says where each array lies, its length (8 bytes) and MAGIC

The index is a minimal perfect hash: it numbers the shard's keys without storing them in a table to
search.  A key's number leads to its offset, length and fingerprint, and the fingerprint tells keys of
the shard from others (one in 4 billion passes by chance).
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import keyed_texts, mixed, saved
from lakehold.llm.files import create, open_file
from lakehold.llm.tokens import text_encoder
from lakehold.runtime import new_workspace, ship_package

MAGIC = b"TOKSHARD"
_SHARDS = "path string, first_doc long, n_tokens long"


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1.

    Keys are hashed into a bit array twice their number; those alone in their place are done, the
    others go on to the next, smaller array.  A key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: list[int], taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self._rank = np.cumsum(taken, dtype=np.int64) - taken

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            slot = _slots(keys, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[slot]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some of the keys that were not built in."""
        out, before = np.full(len(keys), -1, dtype=np.int64), 0
        for level, size in enumerate(self.sizes):
            slot = before + _slots(keys, level, size)
            found = (out < 0) & self.taken[slot]
            out[found] = self._rank[slot[found]]
            before += size
        return out


class Shard:
    """Reads a shard's documents by id."""

    def __init__(self, path: str):
        self._file = open_file(path)
        end = self._file.size()
        tail = self._at(end - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        length = int.from_bytes(tail[:8], "little")
        footer = json.loads(self._at(end - 16 - length, length))
        arrays = {name: np.frombuffer(self._at(at, n), dtype=kind) for name, (at, n, kind) in footer["arrays"].items()}
        self.width, self.keys = footer["width"], arrays["keys"]
        bits = np.unpackbits(arrays["taken"])[: sum(footer["sizes"])]
        self._number = PerfectHash(footer["sizes"], bits.astype(bool))
        self._offset, self._length, self._print = arrays["offset"], arrays["length"], arrays["print"]

    def _at(self, offset: int, n: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(n)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(offset, length) in tokens of each key's document; length -1 where the shard lacks it."""
        keys = np.asarray(keys, dtype=np.int64).view(np.uint64)
        if not len(self._offset):
            return np.zeros(len(keys), np.int64), np.full(len(keys), -1)
        number = self._number(keys)
        there = (number >= 0) & (self._print[number] == _fingerprints(keys))
        return np.where(there, self._offset[number], 0), np.where(there, self._length[number].astype(np.int64), -1)

    def ids(self, offset: int, length: int) -> np.ndarray:
        return np.frombuffer(self._at(int(offset) * self.width, int(length) * self.width), dtype=f"<u{self.width}")


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    keys, lengths, out, path, width = [], [], None, None, text_encoder(tokenizer).id_bytes
    for batch in batches:
        for k in range(0, len(batch), 500):
            if out is None:
                path, out = create(folder, ".tokens")
            part = batch.slice(k, 500)
            texts = [(t.as_py() or b"").decode() for t in part["text"]]
            for doc, raw in zip(part["doc"].to_pylist(), text_encoder(tokenizer).encode(texts)):
                ids = np.append(np.frombuffer(raw, dtype="<u4"), np.uint32(end_id)).astype(f"<u{width}")
                out.write(ids.tobytes())
                if keys and keys[-1] == doc:
                    lengths[-1] += len(ids)
                else:
                    keys.append(doc)
                    lengths.append(len(ids))
    if out is None:
        return
    key, length = np.array(keys, dtype=np.int64), np.array(lengths, dtype=np.int64)
    number = PerfectHash.build(key.view(np.uint64))
    place = np.argsort(number(key.view(np.uint64)))
    arrays = {"keys": key, "taken": np.packbits(number.taken), "offset": (np.cumsum(length) - length)[place],
              "length": length[place].astype(np.uint32), "print": _fingerprints(key.view(np.uint64))[place]}
    where = {}
    for name, values in arrays.items():
        where[name] = (out.tell(), values.nbytes, values.dtype.str)
        out.write(values.tobytes())
    footer = json.dumps({"width": width, "sizes": number.sizes, "arrays": where}).encode()
    out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
    out.close()
    yield pa.record_batch({"path": [path], "first_doc": [keys[0]], "n_tokens": [int(length.sum())]})


def write_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Write every text's ids, each ended by `end_id`, and return the shards: path, first_doc, n_tokens, start.

    Documents lie in ascending order of their ids; `start` counts the tokens of the shards before.  Null
    and empty texts are one end token.  Rows that repeat an id are stored as one document, one after
    the other.  Rows without an id can't be found by it and are not stored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or f"{new_workspace(spark, 'tokens')}"
    ordered = (keyed_texts(docs, id_col, text_col).where("doc IS NOT NULL")
               .repartitionByRange("doc").sortWithinPartitions("doc"))
    shards = saved(ordered.mapInArrow(partial(_write, folder=f"{folder}/shards", tokenizer=tokenizer, end_id=end_id),
                                      _SHARDS), f"{folder}/manifest")
    rows, start = [], 0
    for shard in shards.orderBy("first_doc").collect():  # one row per shard
        rows.append((*shard, start))
        start += shard.n_tokens
    return spark.createDataFrame(rows, f"{_SHARDS}, start long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            shard = Shard(path)
            for k in range(0, len(shard.keys), 10_000):
                keys = shard.keys[k: k + 10_000]
                offset, length = shard.find(keys)
                sums = [zlib.crc32(shard.ids(o, n).astype("<u4").tobytes()) for o, n in zip(offset, length)]
                yield pa.record_batch({"doc": keys, "start": start + offset, "n_tokens": length,
                                       "ids_crc32": np.array(sums, dtype=np.int64)})


def read_checksums(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Look every stored document up by its id: id, start, n_tokens and ids_crc32 (of its ids as 4-byte integers)."""
    return shards.repartition(max(1, shards.count())).mapInArrow(
        _read, "doc long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("doc", id_col)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, path = None, None
    for batch in batches:
        ids = []
        for own, doc in zip(batch["path"].to_pylist(), batch["doc"].to_pylist()):
            if own != path:
                shard, path = Shard(own), own
            offset, length = shard.find(np.array([doc]))
            ids.append(shard.ids(offset[0], length[0]) if length[0] >= 0 else None)
        yield pa.record_batch({"doc": batch["doc"], "ids": pa.array(ids, pa.list_(pa.int64()))})


def read_tokens(shards: DataFrame, wanted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The ids of the documents that `wanted` lists, once each; null for those that are not stored.

    The shards' first documents lead from a key to its shard, whose own index leads to the place there.
    """
    by_first = shards.orderBy("first_doc").collect()  # one row per shard
    keys = wanted.select(F.col(id_col).cast("long").alias("doc")).where("doc IS NOT NULL").distinct()
    if not by_first:
        return keys.select(F.col("doc").alias(id_col), F.lit(None).cast("array<long>").alias("ids"))
    firsts = np.array([s.first_doc for s in by_first], dtype=np.int64)
    paths = pa.array([s.path for s in by_first])

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.maximum(np.searchsorted(firsts, batch["doc"].to_numpy(), side="right") - 1, 0)
            yield pa.record_batch({"doc": batch["doc"], "path": paths.take(pa.array(shard))})

    found = keys.mapInArrow(located, "doc long, path string").repartition("path").sortWithinPartitions("path", "doc")
    return found.mapInArrow(_fetch, "doc long, ids array<long>").withColumnRenamed("doc", id_col)
