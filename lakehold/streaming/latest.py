"""Current tables out of append-only batches.

Each batch appends its own latest row per key; the current table is one more maximum over those.  Taking the
latest is associative, so the table is the same for any split of the rows into batches, nothing is
rewritten, and a replayed batch changes nothing.  Now and then the batches so far are folded into one, so that
readers meet a bounded number of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakehold.streaming.tables import BatchTable


class LatestTable:
    """`latest` keeps one row per key of any rows in the table's schema."""

    def __init__(self, spark: SparkSession, path: str, latest: Callable[[DataFrame], DataFrame], schema: str | None = None,
                 fold_every: int = 50):
        self.batches = BatchTable(spark, f"{path}/batches", schema)
        self._folds = BatchTable(spark, f"{path}/folds", schema)
        self._latest, self._fold_every = latest, fold_every

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, each key's latest only; a batch that is complete already is left as it is."""
        self.batches.write(self._latest(rows), batch_id)
        if batch_id % self._fold_every == self._fold_every - 1:
            self._folds.write(self.read(), batch_id)

    def exists(self) -> bool:
        return self.batches.schema is not None

    def read(self, before: int | None = None) -> DataFrame:
        """The latest row per key, optionally as it was before a batch."""
        folds = [b for b in self._folds.complete() if before is None or b < before]
        if not folds:
            return self._latest(self.batches.read(before))
        rows = self._folds.read(since=max(folds), before=max(folds) + 1)
        return self._latest(rows.unionByName(self.batches.read(before, since=max(folds) + 1)))
