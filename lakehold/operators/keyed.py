"""Keyed operators: latest row per key, dense row positions and positional pairing.

``latest_per_key`` is an aggregation, ``max(struct(order..., payload...))``, rather than a
``row_number`` window: Spark aggregates partially on every map task before the shuffle,
so a key holding a large share of all rows (a hot customer id) shrinks to one row per
map task and never lands whole in a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.runtime import checkpoint_root


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest).

    ``payload`` columns ride along in the struct after the ordering fields, so full ties
    are broken deterministically by the payload values.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(f"_p_{c}") for c in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w._p_{c}").alias(c) for c in payload])


def dense_positions(df: DataFrame, order_col: str, pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by ``order_col`` ascending without a single-partition window.

    Rows are range-partitioned and sorted within partitions; each row's local position
    comes from ``monotonically_increasing_id`` (partition index in the upper bits).  The
    per-partition counts (one row per partition: a proven small bound) give each
    partition's offset.  The ranged data is checkpointed so both passes see one layout.
    """
    checkpoint_root(df.sparkSession)  # the lineage cut below needs the shared checkpoint folder
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (
        df.repartitionByRange(n, F.col(order_col).asc())
        .sortWithinPartitions(F.col(order_col).asc())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.selectExpr(
        "_part", "coalesce(sum(_n) OVER (ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _off"
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    out = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    return out.select(*df.columns, (F.col("_off") + local + 1).cast("bigint").alias(pos_col))


def positional_pairs(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                     pos_col: str = "pos") -> DataFrame:
    """Pair the i-th value of each ordered list; values beyond the shorter list are dropped."""
    lp = dense_positions(left.select(left_col), left_col, pos_col)
    rp = dense_positions(right.select(right_col), right_col, pos_col)
    return lp.join(rp, pos_col, "inner").select(pos_col, left_col, right_col)
