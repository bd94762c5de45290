"""SentencePiece ids of whole texts, each with the bytes of the original text that it stands for, and back.

A model changes a text before it cuts it: its character map replaces the longest matching prefix at each place
(ligatures, full-width letters, combining accents), spaces are merged and marked.  Here this step runs on its
own and notes for every byte it writes which byte of the source it came from.  The model then
cuts the changed text, and each piece is projected back over that alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakehold.llm.common import keyed_texts
from lakehold.runtime import ship_package

SPACE = "▁".encode()  # stands for a space inside pieces
TEXTS = 1000  # encoded at a time


class CharacterMap:
    """A model's compiled map: a double-array trie of UTF-8 keys, whose values are places of zero-ended strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4).astype(np.int64)
        self._strings = compiled[4 + size:]

    @staticmethod
    def _children(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)

    def replacements(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """(start, end, new bytes) from left to right, each the longest key there; all places step through the trie at once."""
        source = np.frombuffer(text, dtype=np.uint8).astype(np.int64)
        at = np.flatnonzero(source & 0xC0 != 0x80)
        node = np.full(len(at), self._children(self._units[:1])[0])
        length, value, depth = np.zeros(len(source), np.int64), np.zeros(len(source), np.int64), 0
        while len(at):
            node ^= source[at + depth]
            units = self._units[node]
            on = units & 0x800000FF == source[at + depth]
            at, units = at[on], units[on]
            node = node[on] ^ self._children(units)
            depth += 1
            ends = units & 0x100 != 0
            length[at[ends]], value[at[ends]] = depth, self._units[node[ends]] & 0x7FFFFFFF
            inside = at + depth < len(source)
            at, node = at[inside], node[inside]
        end = 0
        for start in np.flatnonzero(length).tolist():
            if start >= end:
                end = start + int(length[start])
                yield start, end, self._strings[value[start]: self._strings.index(b"\0", value[start])]


class PieceModel:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as f:
            proto = ModelProto.FromString(f.read())
        kinds = ModelProto.SentencePiece
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with trailing space marks or user-defined symbols are not supported")
        self._decoder = SentencePieceProcessor(model_proto=proto.SerializeToString())
        spec = proto.normalizer_spec
        self._prefix, self._merge, self._mark = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self._map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self._cutter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._unknown = self._cutter.unk_id()
        self._bytes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])

    def normalized(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model cuts it and, for each of its bytes and its end, the place in the source."""
        source = np.arange(len(text) + 1)
        if self._map:
            parts, places, done = [], [], 0
            for start, end, new in self._map.replacements(text):
                parts += [text[done:start], new]
                places += [source[done:start], np.full(len(new), start)]
                done = end
            text, source = b"".join([*parts, text[done:]]), np.concatenate([*places, source[done:]])
        if self._merge:
            space = np.frombuffer(text, dtype=np.uint8) == 0x20
            keep = ~(space & np.concatenate([[True], space[:-1]])) if len(space) else space
            text = np.frombuffer(text, dtype=np.uint8)[keep].tobytes()
            source = source[np.append(keep, True)]
        if self._prefix and text:
            text, source = b" " + text, np.concatenate([source[:1], source])
        mark = SPACE if self._mark else b" "
        if self._mark:
            wide = np.where(np.frombuffer(text, dtype=np.uint8) == 0x20, len(SPACE), 1)
            text, source = text.replace(b" ", SPACE), np.repeat(source, np.append(wide, 1))
        while self._merge and text.endswith(mark):
            text, source = text[:-len(mark)], source[:len(text) - len(mark) + 1]
        return text, source

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids and one more place than ids: piece k stands for the source's bytes from place k up to place k + 1."""
        text, source = self.normalized(text)
        ids = self._cutter.encode(text.decode(), return_type="numpy")
        size = self._bytes[ids]
        if (ids == self._unknown).any():
            pieces = self._cutter.encode(text.decode(), out_type=str)
            size = np.where(ids == self._unknown, [len(p.encode()) for p in pieces], size)
        return ids, source[np.concatenate([[0], np.cumsum(size, dtype=np.int64)])]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._decoder.decode(ids) if ids else []


@cache
def piece_model(path: str) -> PieceModel:
    """One model per worker process and file."""
    return PieceModel(path)


def _encoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), TEXTS):
            part = batch.slice(k, TEXTS)
            ids, places = zip(*(piece_model(model).encode(t.as_py() or b"") for t in part["text"]))
            yield pa.record_batch({"doc": part["doc"], "ids": pa.array(ids, pa.list_(pa.int32())),
                                   "places": pa.array(places, pa.list_(pa.int64()))})


def _decoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), TEXTS):
            part = batch.slice(k, TEXTS)
            texts = piece_model(model).decode([ids or [] for ids in part["ids"].to_pylist()])
            yield pa.record_batch({"doc": part["doc"], "ids": part["ids"], "text": pa.array(texts, pa.string())})


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with a SentencePiece model file, without begin or end ids.

    Returns a row per input row: the id, `ids` (as the sentencepiece library gives them for the text) and `places`, byte offsets
    in the UTF-8 text: piece k stands for the bytes from places[k] up to places[k + 1].  A piece that only holds
    the mark before the first word stands for no bytes.  Null and empty texts have no ids and one place.
    """
    ship_package(docs.sparkSession)
    return keyed_texts(docs, id_col, text_col).mapInArrow(
        partial(_encoded, model=model), "doc long, ids array<int>, places array<long>").withColumnRenamed("doc", id_col)


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The id, `ids` and decoded `text` of every row; without ids the text is empty."""
    ship_package(encoded.sparkSession)
    return encoded.selectExpr(f"cast(`{id_col}` AS long) AS doc", f"`{ids_col}` AS ids").mapInArrow(
        partial(_decoded, model=model), "doc long, ids array<int>, text string").withColumnRenamed("doc", id_col)
