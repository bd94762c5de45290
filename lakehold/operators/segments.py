"""A customer segmentation model as data: feature bounds, centroids and labels.

The model is tiny (a few numbers), so scoring is a plain column expression with the
numbers as literals: min-max scaling, squared distances to each centroid, and the
nearest centroid as ``array_min`` over ``(distance, cluster)`` structs (ties go to the
lower cluster number).  Scoring therefore runs inside whole-stage code generation with
no Python worker, in DataFrames, in streams and as a SQL function alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["age", "annual_income", "spending_core"]
# Segment names for clusters numbered by ascending spending score.
SEGMENT_LABELS = ["small_spenders", "medium_spenders", "large_spenders", "critical_spenders"]
SCALE_MAX = 10.0


@dataclass
class SegmentModel:
    bounds: dict[str, tuple[float, float]]
    centroids: list[list[float]]
    labels: list[str] = field(default_factory=lambda: list(SEGMENT_LABELS))
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    # ---------------------------------------------------------------- expressions
    def scaled(self, feature: str, col: Column | None = None) -> Column:
        c = (F.col(feature) if col is None else col).cast("double")
        lo, hi = self.bounds[feature]
        if hi == lo:
            return F.when(c.isNotNull(), F.lit(SCALE_MAX / 2))
        return (c - F.lit(lo)) * F.lit(SCALE_MAX / (hi - lo))

    def cluster(self, scaled_cols: list[Column]) -> Column:
        """Nearest centroid of already-scaled values; NULL when any value is NULL."""
        dists = []
        for j, cen in enumerate(self.centroids):
            d = None
            for x, cj in zip(scaled_cols, cen):
                term = (x - F.lit(float(cj))) * (x - F.lit(float(cj)))
                d = term if d is None else d + term
            dists.append(F.struct(d.alias("d"), F.lit(j).alias("c")))
        nearest = F.array_min(F.array(*dists)).getField("c")
        any_null = None
        for x in scaled_cols:
            any_null = x.isNull() if any_null is None else (any_null | x.isNull())
        return F.when(~any_null, nearest)

    def cluster_raw(self, cols: list[Column] | None = None) -> Column:
        cols = cols or [F.col(f) for f in self.features]
        return self.cluster([self.scaled(f, c) for f, c in zip(self.features, cols)])

    def label(self, cluster: Column) -> Column:
        return F.element_at(F.array(*[F.lit(x) for x in self.labels]), cluster + 1)

    def segment(self, cols: list[Column] | None = None) -> Column:
        return self.label(self.cluster_raw(cols))

    def sql_expression(self, names: list[str]) -> str:
        """The segment of raw values as a SQL expression over the given argument names."""
        def num(v: float) -> str:
            return repr(float(v)) + "D"

        scaled = []
        for f, n in zip(self.features, names):
            lo, hi = self.bounds[f]
            if hi == lo:
                scaled.append(f"(CASE WHEN {n} IS NULL THEN NULL ELSE {num(SCALE_MAX / 2)} END)")
            else:
                scaled.append(f"((CAST({n} AS DOUBLE) - {num(lo)}) * {num(SCALE_MAX / (hi - lo))})")
        structs = []
        for j, cen in enumerate(self.centroids):
            d = " + ".join(f"({s} - {num(c)}) * ({s} - {num(c)})" for s, c in zip(scaled, cen))
            structs.append(f"named_struct('d', {d}, 'c', {j})")
        labels = ", ".join(f"'{x}'" for x in self.labels)
        nulls = " OR ".join(f"{n} IS NULL" for n in names)
        return (f"CASE WHEN {nulls} THEN NULL ELSE "
                f"element_at(array({labels}), array_min(array({', '.join(structs)})).c + 1) END")

    # ---------------------------------------------------------------- persistence
    MODEL_SCHEMA = ("part string, cluster int, label string, feature string, "
                    "lower double, upper double, age double, annual_income double, spending_core double")

    def to_rows(self) -> list[tuple]:
        rows = [("bounds", None, None, f, float(lo), float(hi), None, None, None)
                for f, (lo, hi) in self.bounds.items()]
        for j, cen in enumerate(self.centroids):
            rows.append(("centroid", j, self.labels[j], None, None, None, *[float(v) for v in cen]))
        return rows

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.to_rows(), self.MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        rows = spark.read.schema(cls.MODEL_SCHEMA).parquet(path).collect()  # a handful of rows
        bounds = {r.feature: (r.lower, r.upper) for r in rows if r.part == "bounds"}
        cents = sorted((r for r in rows if r.part == "centroid"), key=lambda r: r.cluster)
        return cls(bounds=bounds,
                   centroids=[[r.age, r.annual_income, r.spending_core] for r in cents],
                   labels=[r.label for r in cents])

    def register_sql_function(self, spark: SparkSession, name: str = "get_customer_segmentation_cluster") -> None:
        args = ["age", "annual_income", "spending_core"]
        params = ", ".join(f"{a} DOUBLE" for a in args)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS STRING "
                  f"RETURN {self.sql_expression(args)}")


def feature_bounds(df: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    row = df.agg(*[x for f in features for x in (F.min(f).alias(f"{f}_lo"), F.max(f).alias(f"{f}_hi"))]).first()
    return {f: (float(row[f"{f}_lo"]), float(row[f"{f}_hi"])) for f in features}


def order_centroids(centroids: list[list[float]], features: list[str] = FEATURES) -> list[list[float]]:
    """Number centroids by ascending spending score, then income, then age."""
    idx = {f: i for i, f in enumerate(features)}
    return sorted(centroids, key=lambda c: (c[idx["spending_core"]], c[idx["annual_income"]], c[idx["age"]]))
