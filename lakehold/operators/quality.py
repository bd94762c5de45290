"""Row-level quality rules (expectations) with counts taken in the same pass as the data.

A rule is a named boolean SQL predicate.  A row passes only when the predicate is TRUE;
NULL fails.  Every rule is counted over all input rows before any row is dropped, and a
row failing several drop rules is counted once in ``dropped_records``.  Counting uses
``DataFrame.observe``, so it costs no extra scan: the numbers arrive with the action
that writes the data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    drop: bool = False


# The rule sets of the retail lakehouse.
CORRECT_SCHEMA = Rule("correct_schema", "_rescued_data IS NULL")
VALID_ID = Rule("valid_id", "id IS NOT NULL AND id > 0")
GOLD_RULES = [
    Rule("valid_age", "age IS NOT NULL", drop=True),
    Rule("valid_income", "annual_income IS NOT NULL", drop=True),
    Rule("valid_score", "spending_core IS NOT NULL", drop=True),
]
CDC_RULES = [
    Rule("valid_id", "id IS NOT NULL", drop=True),
    Rule("valid_address", "address IS NOT NULL"),
    Rule("valid_operation", "operation IS NOT NULL", drop=True),
]


class RuleCheck:
    """Apply rules to one DataFrame; read the counts after the action that consumes it."""

    def __init__(self, dataset: str, rules: list[Rule]):
        self.dataset = dataset
        self.rules = list(rules)
        self._obs: Observation | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        flags = {f"_ok{i}": F.coalesce(F.expr(r.predicate), F.lit(False)) for i, r in enumerate(self.rules)}
        drop_flags = [F.col(f"_ok{i}") for i, r in enumerate(self.rules) if r.drop]
        keep = F.lit(True)
        for f in drop_flags:
            keep = keep & f
        self._obs = Observation(f"{self.dataset}-{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("input_records"), F.count_if(keep).alias("output_records")]
        for i, _ in enumerate(self.rules):
            metrics.append(F.count_if(F.col(f"_ok{i}")).alias(f"passed_{i}"))
            metrics.append(F.count_if(~F.col(f"_ok{i}")).alias(f"failed_{i}"))
        observed = df.withColumns(flags).withColumn("_keep", keep).observe(self._obs, *metrics)
        return observed.where(F.col("_keep")).drop("_keep", *flags.keys())

    def results(self) -> dict:
        """Counts of the last action: input, output, dropped, and per-rule passed/failed."""
        raw = self._obs.get if self._obs is not None else {}
        n_in = int(raw.get("input_records", 0) or 0)
        n_out = int(raw.get("output_records", 0) or 0)
        expectations = [
            {
                "name": r.name,
                "dataset": self.dataset,
                "passed_records": int(raw.get(f"passed_{i}", 0) or 0),
                "failed_records": int(raw.get(f"failed_{i}", 0) or 0),
            }
            for i, r in enumerate(self.rules)
        ]
        return {
            "input_records": n_in,
            "output_records": n_out,
            "dropped_records": n_in - n_out,
            "expectations": expectations,
        }


def check(df: DataFrame, dataset: str, rules: list[Rule]) -> tuple[DataFrame, RuleCheck]:
    rc = RuleCheck(dataset, rules)
    return rc.apply(df), rc
