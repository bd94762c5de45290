"""Helpers that the corpus operators share: saved intermediate tables and words of a text."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write a table into the shared workspace and read it back, which cuts its lineage.

    A lost executor then costs a re-read of files, not a recomputation.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the UTF-8 bytes of the text, so other columns can neither clash nor travel."""
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    The optimizer otherwise copies a column's expression into later filters and lambdas, where a
    split text would be split again for each of its words.  It does not look through an explode.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def run_hash(size: int) -> str:
    """SQL for the hash of the `size` words from place i (from 1) of the array `words`, or of those that are left.

    Elements are taken one by one: slice() copies the whole array for every run.
    """
    return f"xxhash64({', '.join(f'get(words, i - 1 + {k})' for k in range(size))})"


def words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of `size` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    h = word_hashes(words(text))
    if not len(h):
        return h
    size = min(size, len(h))
    out = np.zeros(len(h) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + h[k: len(h) - size + 1 + k])
    return np.unique(out)
