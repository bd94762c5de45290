"""Spend records from landed CSV files: type hints with rescue of values that do not fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.functions import hint_int, hint_int_rescued

# CSV columns of a spend file, in file order, and the ones hinted as int.
SPEND_COLUMNS = ["id", "gender", "age", "annual_income", "spending_core"]
SPEND_INT_HINTS = ["id", "age", "annual_income", "spending_core"]

SILVER_SCHEMA = "id int, gender string, age int, annual_income int, spending_core int, _rescued_data string"


def spend_fields(rows: DataFrame) -> DataFrame:
    """The spend columns of CSV rows, and the values of all other columns as the map ``unknown``."""
    known = F.array(*map(F.lit, SPEND_COLUMNS))
    unknown = F.map_filter("fields", lambda k, v: v.isNotNull() & ~F.array_contains(known, k))
    return rows.select("file_name", "arrived_at", *[F.col("fields")[c].alias(c) for c in SPEND_COLUMNS], unknown.alias("unknown"))


def type_spend(rows: DataFrame, hints: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Apply ``int`` hints: whole-number text becomes its value; blank text is NULL; other
    text is NULL and kept verbatim in ``_rescued_data`` (a JSON object by column name), as are
    the values of a map column ``unknown``."""
    return rows.select(*(keep or []), *typed_columns("unknown" in rows.columns, hints))


def typed_columns(unknown: bool, hints: list[str] | None = None) -> list[Column]:
    """The columns of ``type_spend``; building them takes longer than loading a small file, so many batches may share them."""
    hints = hints or SPEND_INT_HINTS
    pairs = []
    for c in hints:
        pairs += [F.lit(c), F.when(hint_int_rescued(c), F.col(c))]
    rescued_map = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    if unknown:
        entries = F.concat(F.map_entries(rescued_map), F.map_entries("unknown"))
        rescued_map = F.map_from_entries(F.array_sort(entries))
    rescued = F.when(F.size(rescued_map) > 0, F.to_json(rescued_map))
    cols = [hint_int(c).alias(c) if c in hints else F.col(c) for c in SPEND_COLUMNS]
    return [*cols, rescued.alias("_rescued_data")]
