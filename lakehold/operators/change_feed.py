"""Change feeds: per-key sequencing of changes and type-1 application (no history).

A feed names its key, its change-time column (month-first text, sequenced by the parsed
time, never by the text), the columns that break ties after the time, the landing time
and DELETE, and the columns of the current table.  Applying changes keeps, per key, the
change with the greatest ``(time, landing time, DELETE, tie-break columns…)``; a DELETE
winner removes the key.  The ordering is total, so batch and incremental application
agree for any split and arrival order of the changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.functions import parse_mdy_utc
from lakehold.operators.keyed import latest_per_key
from lakehold.operators.quality import Rule


@dataclass(frozen=True)
class FeedSpec:
    name: str
    landing_schema: str
    key: str
    bronze_columns: list[str]
    tiebreak: list[str]                    # after time, landing time and DELETE; NULL lowest
    output: list[str]                      # columns of the current table, key first
    rules: list[Rule] = field(default_factory=list)
    time_col: str = "operation_date"
    operation_col: str = "operation"

    @property
    def payload(self) -> list[str]:
        """State columns: ordering fields first, then the rest of the output."""
        rest = [c for c in self.output if c != self.key and c not in self.tiebreak]
        return ["_seq", "arrived_at", "_del", *self.tiebreak, *rest]

    def state_schema(self, types: dict[str, str]) -> str:
        cols = [f"{self.key} {types[self.key]}", "_seq timestamp", "arrived_at timestamp", "_del int"]
        cols += [f"{c} {types[c]}" for c in self.payload[3:]]
        return ", ".join(cols)

    def order(self) -> list[Column]:
        return [F.col("_seq"), F.col("arrived_at"), F.col("_del"), *[F.col(c) for c in self.tiebreak]]


def sequenced(changes: DataFrame, time_col: str = "operation_date") -> DataFrame:
    """Add ``_seq``, the parsed change time; rows whose time does not parse are ignored."""
    return changes.withColumn("_seq", parse_mdy_utc(time_col)).where(F.col("_seq").isNotNull())


def with_delete_flag(changes: DataFrame, operation_col: str = "operation") -> DataFrame:
    return changes.withColumn("_del", (F.col(operation_col) == F.lit("DELETE")).cast("int"))


def latest_changes(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """The winning change per key with the state columns (tombstones included)."""
    prepared = with_delete_flag(sequenced(rows, feed.time_col), feed.operation_col)
    return latest_per_key(prepared, [feed.key], feed.order(), feed.payload)


def apply_changes(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Current table of a feed: the winning change per key, DELETE winners removed."""
    return latest_changes(rows, feed).where(F.col("_del") == 0).select(*feed.output)
