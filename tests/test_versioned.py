"""Versioned table: load, delete, restore, merge, history, as-of reads and expiry."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from lakehold.operators.versioned import DuplicateMatchError, VersionedTable, VersionNotFound

SCHEMA = "id bigint, address string, created timestamp"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def table(spark, tmp_path):
    return VersionedTable.create(spark, str(tmp_path / "t"), _parse_datatype_string(SCHEMA))


def content(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_lifecycle_versions_and_counts(spark, tmp_path):
    t = table(spark, tmp_path)
    old, new = dt.datetime(2014, 12, 31), dt.datetime(2015, 1, 1)
    base = [(1, "a", old), (1, "a", old), (2, "b", new), (3, "c", None)]
    assert t.append(rows(spark, base)) == 1
    assert t.delete(F.col("created") < F.lit(dt.datetime(2015, 1, 1))) == 2
    assert content(t.read()) == content(rows(spark, base[2:]))
    assert t.delete(F.col("id") > 100) is None  # touches nothing: no version
    assert t.restore(1) == 3
    assert content(t.read()) == content(t.read(1))
    updates = spark.createDataFrame([(1, " new road", "x"), (9, "nine", "y")], "id bigint, address string, extra string")
    assert t.merge(updates, "id", ["address"]) == 4
    cur = content(t.read())
    assert sorted(r[1] for r in cur if r[0] == 1) == [" new road", " new road"]
    assert (9, "nine", None) in cur
    hist = [(r.version, r.operation, r.rows_inserted, r.rows_updated, r.rows_deleted) for r in t.history().collect()]
    assert hist == [(0, "CREATE", 0, 0, 0), (1, "WRITE", 4, 0, 0), (2, "DELETE", 0, 0, 2),
                    (3, "RESTORE", 2, 0, 0), (4, "MERGE", 1, 2, 0)]
    with pytest.raises(VersionNotFound):
        t.read(9)


def test_merge_fails_on_double_match_and_changes_nothing(spark, tmp_path):
    t = table(spark, tmp_path)
    t.append(rows(spark, [(1, "a", None)]))
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "id bigint, address string")
    with pytest.raises(DuplicateMatchError):
        t.merge(dup, "id", ["address"])
    assert t.current_version() == 1
    nulls = spark.createDataFrame([(None, "x"), (None, "y")], "id bigint, address string")
    t.merge(nulls, "id", ["address"])  # NULL keys never match: both inserted
    assert t.read().count() == 3


def test_expiry_needs_explicit_zero_retention(spark, tmp_path):
    t = table(spark, tmp_path)
    t.append(rows(spark, [(1, "a", None), (2, "b", None)]))
    t.delete(F.col("id") == 1)
    with pytest.raises(ValueError):
        t.expire(retain_versions=1)
    before = content(t.read())
    t.expire(retain_versions=1, allow_zero_retention=True)
    assert content(t.read()) == before
    assert [r.version for r in t.history().collect()] == [2]
    with pytest.raises(VersionNotFound):
        t.read(1)


def test_restore_undoes_every_kind_of_change(spark, tmp_path):
    t = table(spark, tmp_path)
    t.append(rows(spark, [(1, "a", None), (1, "a", None), (2, None, None), (3, "c", None), (None, None, None)]))
    t.delete(F.col("id") == 3)
    t.append(rows(spark, [(4, "d", None), (5, "e", None)]))
    goal = content(t.read())
    t.merge(spark.createDataFrame([(1, "b"), (2, None), (6, "f")], "id bigint, address string"), "id", ["address"])
    t.append(rows(spark, [(7, "g", None)]))
    t.delete(F.col("id").isin(4, 7) | F.col("id").isNull())  # 7 came after version 3 and is gone again
    t.restore(1)
    t.restore(3)
    assert content(t.read()) == content(t.read(3)) == goal
    counts = [(r.operation, r.rows_inserted, r.rows_updated, r.rows_deleted) for r in t.history().collect()]
    # Restoring version 1 brings back 3 and the row without id, resets both rows 1 and removes 5 and 6.
    assert counts[-2:] == [("RESTORE", 2, 2, 2), ("RESTORE", 2, 0, 1)]
    assert t.restore(3) is None  # nothing differs: no version
    t.expire(retain_versions=1, allow_zero_retention=True)
    base = t.current_version()
    t.delete(F.col("id") == 5)
    t.restore(base)
    assert content(t.read()) == content(t.read(base)) == goal


def test_rows_that_were_only_inserted_are_read_without_a_shuffle(spark, tmp_path):
    t = table(spark, tmp_path)

    def shuffled(df):
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString()

    t.append(rows(spark, [(1, "a", None), (2, "b", None)]))
    t.append(rows(spark, [(3, "c", None)]))
    assert not shuffled(t.read())
    t.delete(F.col("id") == 1)
    assert shuffled(t.read()) and not shuffled(t.read(2))
    t.expire(retain_versions=1, allow_zero_retention=True)
    assert not shuffled(t.read()) and t.read().count() == 2


def test_merges_in_a_row_search_the_table_once(spark, tmp_path):
    t = table(spark, tmp_path)
    t.append(rows(spark, [(1, "a", None), (1, "a", None), (2, "b", None), (3, "c", None), (None, "n", None)]))
    t.delete(F.col("id") == 3)
    batches = [[(1, "a1"), (4, "d1"), (3, "c1")], [(9, "i2"), (None, "n2")], [(1, "a3"), (2, None), (4, "d3"), (None, "n3")]]
    sources = [spark.createDataFrame(b, "id bigint, address string") for b in batches]
    loaded, aside = tmp_path / "t" / "changes" / "_version=1", tmp_path / "aside"

    def landing():
        yield sources[0]
        loaded.rename(aside)  # what the later merges need of it was found already
        yield from sources[1:]

    keys = spark.createDataFrame([(i,) for b in batches for i, _ in b], "id bigint")
    assert t.merge_each(landing(), "id", ["address"], keys) == [3, 4, 5]
    aside.rename(loaded)
    assert sorted(((r.id or 0, r.address) for r in t.read().collect()), key=str) == sorted([
        (0, "n"), (0, "n2"), (0, "n3"), (1, "a3"), (1, "a3"), (2, None), (3, "c1"), (4, "d3"), (9, "i2")], key=str)
    assert [(r.rows_inserted, r.rows_updated) for r in t.history().collect()][3:] == [(2, 2), (2, 0), (1, 4)]
