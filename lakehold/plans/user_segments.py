"""Every user's current features and segment, refreshed as user and spend files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehold.operators.segments import FEATURES
from lakehold.plans.current_users import CurrentSpend, CurrentUsers
from lakehold.plans.segmentation import Segmentation
from lakehold.runtime import checkpoint_root, new_workspace, table_path
from lakehold.streaming.tables import BatchTable


class UserSegments:
    """A table with one complete version per run, and beside each version the model that gave its segments.

    A user is in it once both an export and a spend record with all features have landed, in either order.
    The newest spend record counts whole; older ones don't fill its gaps.
    """

    def __init__(self, spark: SparkSession, path: str, users: str, spend: str, files_per_batch: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.users = CurrentUsers(spark, f"{self.path}/users", users, files_per_batch)
        self.spend = CurrentSpend(spark, f"{self.path}/spend", spend, files_per_batch)
        self.versions = BatchTable(spark, f"{self.path}/segments", "id int, age int, annual_income int, spending_core int, segment string")

    def model_path(self, version: int) -> str:
        return f"{self.path}/models/{version}"

    def refresh(self) -> DataFrame:
        """Take in what has landed, fit the model to the current rows and write the table's next version."""
        self.users.ingest()
        self.spend.ingest()
        checkpoint_root(self.spark)  # sets the session's checkpoint folder where none is set
        current = self.spend.read().select("id", *FEATURES).dropna()
        rows = self.users.read().select("id").join(current, "id").checkpoint()
        version = max(self.versions.complete(), default=-1) + 1
        if rows.isEmpty():
            return self.spark.createDataFrame([], self.versions.schema)
        fit = Segmentation(rows)
        model, _ = fit.fit()
        fit.close()
        model.save(self.spark, self.model_path(version))
        self.versions.write(rows.withColumn("segment", model.segment()), version)
        return self.read()

    def read(self) -> DataFrame:
        """The newest complete version."""
        last = max(self.versions.complete(), default=0)
        return self.versions.read(since=last, before=last + 1)


def user_segments_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One refresh from landed user and spend files to every user's features and segment."""
    return UserSegments(spark, new_workspace(spark, "user-segments"), table_path(source_dir, "user_landing"),
                        table_path(source_dir, "spend_landing")).refresh()
