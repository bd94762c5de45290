"""Customer segmentation of gold users by k-means on min-max scaled features.

Rows are those of the checked gold users (all three features present), repeats counted.
Only feature bounds, centroids and a few aggregates ever reach the driver; fitting uses
multi-start k-means over a cached weighted histogram of the scaled features
(``lakehold.operators.kmeans``), and scoring is a column expression.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators.kmeans import fit_many, histogram
from lakehold.operators.segments import FEATURES, SegmentModel, feature_bounds, order_centroids
from lakehold.plans import medallion as M
from lakehold.plans.users import GOLD_USERS_CHECKED as _GOLD_CHECKED
from lakehold.plans.users import gold_checked
from lakehold.runtime import new_workspace
from lakehold.streaming.tables import BatchTable, run_once

PAIRS = [("age", "annual_income"), ("age", "spending_core"), ("annual_income", "spending_core")]
REGRESSION_PAIRS = [("annual_income", "age"), ("spending_core", "age"), ("spending_core", "annual_income")]


def segmentation_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_checked(spark, source_dir).select("id", *FEATURES)


def scale(rows: DataFrame, bounds: dict) -> DataFrame:
    model = SegmentModel(bounds=bounds, centroids=[])
    return rows.select("id", *[model.scaled(f).alias(f) for f in FEATURES])


def inertia(scaled: DataFrame, centroids: list[list[float]]) -> float:
    d = None
    for cen in centroids:
        dist = sum(((F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(FEATURES, cen)),
                   F.lit(0.0))
        d = dist if d is None else F.least(d, dist)
    return float(scaled.agg(F.sum(d)).first()[0] or 0.0)


class Segmentation:
    """Bounds, scaled features (as a weighted histogram) and fitted models over gold rows.

    The histogram is computed once, written and cached, so every fit reuses the prepared features.  A fit
    passes over it many times: read from a few files it has few partitions, however many shuffles have.
    """

    def __init__(self, rows: DataFrame, restarts: int = 10):
        self.rows = rows
        self.restarts = restarts
        self.bounds = feature_bounds(rows)
        self.scaled = scale(rows, self.bounds)
        hist = histogram(self.scaled, FEATURES)
        path = f"{new_workspace(rows.sparkSession, 'segmentation')}/features"
        hist.write.parquet(path)
        self.hist = rows.sparkSession.read.schema(hist.schema).parquet(path).persist()

    def fit_ks(self, ks, seed: int = 0) -> dict[int, tuple[list[list[float]], float]]:
        specs = [(k, seed + r) for k in ks for r in range(self.restarts)]
        best = fit_many(self.hist, FEATURES, specs)
        return {k: ([list(map(float, c)) for c in cents], cost) for k, (cents, cost) in best.items()}

    def fit(self, k: int = 4, seed: int = 0) -> tuple[SegmentModel, float]:
        cents, cost = self.fit_ks([k], seed)[k]
        return SegmentModel(bounds=self.bounds, centroids=order_centroids(cents)), cost

    def elbow(self, ks=range(2, 10), seed: int = 0) -> list[tuple[int, float]]:
        fits = self.fit_ks(list(ks), seed)
        return [(k, fits[k][1]) for k in ks]

    def close(self) -> None:
        self.hist.unpersist()


def fit_segments(rows: DataFrame) -> SegmentModel:
    seg = Segmentation(rows)
    model, _ = seg.fit(4)
    seg.close()
    return model


def fitted(spark: SparkSession, source_dir: str) -> tuple[DataFrame, SegmentModel]:
    rows = segmentation_rows(spark, source_dir)
    return rows, fit_segments(rows)


# ---------------------------------------------------------------- exploration jobs

def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = segmentation_rows(spark, source_dir)
    return scale(rows, feature_bounds(rows))


def feature_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = segmentation_rows(spark, source_dir)
    aggs = []
    for i, (x, y) in enumerate(REGRESSION_PAIRS):
        aggs += [F.regr_slope(F.col(y), F.col(x)).alias(f"s{i}"), F.regr_intercept(F.col(y), F.col(x)).alias(f"i{i}"),
                 F.corr(x, y).alias(f"r{i}"), F.var_pop(x).alias(f"vx{i}"), F.var_pop(y).alias(f"vy{i}")]
    one = rows.agg(*aggs)
    parts = []
    for i, (x, y) in enumerate(REGRESSION_PAIRS):
        x_flat = F.col(f"vx{i}") == 0
        parts.append(one.select(
            F.lit(x).alias("x_feature"), F.lit(y).alias("y_feature"),
            F.when(~x_flat, F.col(f"s{i}")).cast("double").alias("slope"),
            F.when(~x_flat, F.col(f"i{i}")).cast("double").alias("intercept"),
            F.when(~x_flat & (F.col(f"vy{i}") != 0), F.col(f"r{i}")).cast("double").alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grid_density(counts: DataFrame, features: list[str], points: int) -> DataFrame:
    """Gaussian kernel density (Scott's rule) of one or two features on an even grid over their ranges.

    `counts` holds distinct feature values with their number of rows `_w`; the sums over them are exact.
    A feature without spread, or two that lie on a line, have no density (null).
    """
    values = counts.groupBy(*features).agg(F.sum("_w").alias("_w"))
    one = values.agg(F.sum("_w").alias("n"), *[x for f in features for x in (F.min(f), F.max(f), F.sum(F.col("_w") * F.col(f)))],
                     *[F.sum(F.col("_w") * F.col(f) * F.col(g)) for f in features for g in features]).first()
    n, d = one["n"] or 0.0, len(features)
    low, high, total = (np.array(one[1 + i:1 + 3 * d:3], dtype=float) for i in range(3))
    products = np.array(one[1 + 3 * d:], dtype=float).reshape(d, d)
    spread = n ** (-2 / (d + 4)) * (products - np.outer(total, total) / n) / (n - 1) if n > 1 else np.zeros((d, d))
    volume = np.linalg.det(spread)
    inverse = np.linalg.inv(spread) if volume > 0 else spread
    steps = (high - low) / (points - 1)
    places = [F.floor(F.col("_cell") / points ** (d - 1 - i)) % points for i in range(d)]
    at = [F.lit(float(low[i])) + places[i] * F.lit(float(steps[i])) for i in range(d)]
    off = [at[i] - F.col(features[i]) for i in range(d)]
    distance = sum((off[i] * off[j] * F.lit(float(inverse[i, j])) for i in range(d) for j in range(d)), F.lit(0.0))
    kernel = F.col("_w") * F.exp(distance * -0.5) / F.lit(n * math.sqrt((2 * math.pi) ** d * volume)) if volume > 0 else F.lit(None)
    cells = values.withColumn("_cell", F.explode(F.sequence(F.lit(0), F.lit(points ** d - 1))))
    pad = [F.lit(None)] * (2 - d)
    return cells.groupBy("_cell").agg(F.sum(kernel.cast("double")).alias("density")).select(
        *[c.cast("string").alias(x) for x, c in zip(("feature_x", "feature_y"), [*map(F.lit, features), *pad])],
        *[c.cast("int").alias(x) for x, c in zip("ij", [*places, *pad])],
        *[c.cast("double").alias(x) for x, c in zip("xy", [*at, *pad])], "density")


def densities(counts: DataFrame, points: int = 50, grid: int = 25) -> DataFrame:
    """The density of each feature at `points` places and of each pair on `grid` x `grid` places."""
    parts = [grid_density(counts, [f], points) for f in FEATURES] + [grid_density(counts, list(pair), grid) for pair in PAIRS]
    return reduce(DataFrame.unionByName, parts)


def feature_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Densities of the features for visual exploration, all from one joint count of the gold rows."""
    path = f"{new_workspace(spark, 'feature-density')}/counts"
    histogram(segmentation_rows(spark, source_dir), FEATURES).write.parquet(path)
    return densities(spark.read.parquet(path))


# ---------------------------------------------------------------- model jobs

def kmeans_fit(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Fit k segments; the model (bounds kept with the centroids) is saved as a table."""
    rows = segmentation_rows(spark, source_dir)
    seg = Segmentation(rows)
    model, _ = seg.fit(k)
    if k == len(model.labels):
        save_model(spark, model)
    else:
        save_model(spark, SegmentModel(model.bounds, model.centroids, [f"segment_{j}" for j in range(k)]))
    assigned = seg.hist.withColumn("cluster", model.cluster([F.col(f) for f in FEATURES]))
    sizes = {r["cluster"]: int(r["n"]) for r in assigned.groupBy("cluster").agg(F.sum("_w").alias("n")).collect()}
    seg.close()
    data = [(j, *c, int(sizes.get(j, 0))) for j, c in enumerate(model.centroids)]
    return spark.createDataFrame(data, "cluster int, age double, annual_income double, spending_core double, size bigint")


def kmeans_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    seg = Segmentation(segmentation_rows(spark, source_dir))
    try:
        return spark.createDataFrame(seg.elbow(range(2, 10)), "k int, inertia double")
    finally:
        seg.close()


def cluster_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, model = fitted(spark, source_dir)
    scaled = [model.scaled(f).alias(f) for f in FEATURES]
    out = rows.select("id", *scaled)
    return out.withColumn("cluster", model.cluster([F.col(f) for f in FEATURES]).cast("int"))


def segment_label(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, model = fitted(spark, source_dir)
    return rows.select("id", model.segment().alias("segment"))


def profile(rows: DataFrame, model: SegmentModel) -> DataFrame:
    """Size and mean scaled features of every segment that has rows."""
    scaled = rows.select(*[model.scaled(f).alias(f) for f in FEATURES])
    assigned = scaled.withColumn("cluster", model.cluster([F.col(f) for f in FEATURES]).cast("int"))
    prof = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"),
                                           *[F.avg(f).alias(f) for f in FEATURES])
    return prof.select("cluster", model.label(F.col("cluster")).alias("segment"), "customers", *FEATURES)


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile(*fitted(spark, source_dir))


def save_model(spark: SparkSession, model: SegmentModel) -> str:
    path = f"{new_workspace(spark, 'segment-model')}/model"
    model.save(spark, path)
    return path


def segment_saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the fitted model as a table, reload it in a fresh session and score raw rows."""
    rows, model = fitted(spark, source_dir)
    path = save_model(spark, model)
    fresh = spark.newSession()
    loaded = SegmentModel.load(fresh, path)
    raw = segmentation_rows(fresh, source_dir)
    return raw.select("id", loaded.segment().alias("segment"))


def segment_sql_function(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the saved model as a SQL function and apply it to every gold row."""
    rows, model = fitted(spark, source_dir)
    loaded = SegmentModel.load(spark, save_model(spark, model))
    loaded.register_sql_function(spark)
    view = "segmentation_rows"
    rows.createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, get_customer_segmentation_cluster(age, annual_income, spending_core) AS segment "
                     f"FROM {view}")


def segment_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the gold rows through the saved model into a segmented gold table.

    The model is fitted to the gold table, so the landed files are parsed only once.
    """
    p = M.pipeline_for(spark, source_dir, "segment-stream")
    p.ingest_spend()
    p.ingest_users()
    p.refine_users_typed()
    p.build_gold_checked()
    loaded = SegmentModel.load(spark, save_model(spark, fit_segments(p.gold.read().select("id", *FEATURES))))
    out = BatchTable(spark, f"{p.prefix}/users_gold_segmented")

    def process(batch: DataFrame, batch_id: int) -> None:
        out.write(batch.withColumn("segment", loaded.segment()), batch_id)

    run_once(p.gold.read_stream(), process, f"{p.checkpoints}/users_gold_segmented")
    return out.read()


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)



# Features of the checked gold users scaled to 0..10 over their own range (flat: 5).
SCALED_FEATURES = "SELECT id, " + ", ".join(
    f"CASE WHEN max({f}) OVER () = min({f}) OVER () THEN 5.0 "
    f"ELSE 10.0 * ({f} - min({f}) OVER ()) / (max({f}) OVER () - min({f}) OVER ()) END AS {f}"
    for f in FEATURES) + " FROM (" + _GOLD_CHECKED + ")"

# Least-squares line and correlation per feature pair over the raw features.
FEATURE_FITS = " UNION ALL ".join(
    f"SELECT '{x}' AS x_feature, '{y}' AS y_feature, "
    f"CASE WHEN var_pop({x}) > 0 THEN regr_slope({y}, {x}) END AS slope, "
    f"CASE WHEN var_pop({x}) > 0 THEN regr_intercept({y}, {x}) END AS intercept, "
    f"CASE WHEN var_pop({x}) > 0 AND var_pop({y}) > 0 THEN corr({x}, {y}) END AS r FROM ({_GOLD_CHECKED})"
    for x, y in REGRESSION_PAIRS)
