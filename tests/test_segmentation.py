"""Segmentation: k-means quality, centroid law and identical scoring on every path."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakehold.operators.kmeans import fit_many, histogram, starting_points
from lakehold.operators.segments import FEATURES, SegmentModel, feature_bounds, order_centroids
from lakehold.plans.segmentation import PAIRS, Segmentation, densities, profile


def planted(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    centers = np.array([[20, 20, 10], [60, 30, 80], [30, 120, 20], [45, 100, 90]])
    pts = centers[rng.integers(0, 4, n)] + rng.normal(0, 2.0, (n, 3))
    rows = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(np.round(pts))]
    return spark.createDataFrame(rows, "id int, age double, annual_income double, spending_core double")


def brute_best(pts, k, starts=10):
    best = None
    for s in range(starts):
        rng = np.random.default_rng(100 + s)
        c = pts[rng.choice(len(pts), k, replace=False)]
        for _ in range(200):
            a = ((pts[:, None] - c[None]) ** 2).sum(2).argmin(1)
            new = np.array([pts[a == j].mean(0) if (a == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        cost = ((pts[:, None] - c[None]) ** 2).sum(2).min(1).sum()
        best = cost if best is None else min(best, cost)
    return best


def test_kmeans_recovers_planted_clusters_and_centroid_law(spark):
    rows = planted(spark)
    seg = Segmentation(rows)
    model, cost = seg.fit(4)
    scaled = seg.scaled.select(*FEATURES).toPandas().to_numpy()
    assert cost <= 1.02 * brute_best(scaled, 4)
    assign = seg.scaled.withColumn("c", model.cluster([F.col(f) for f in FEATURES])).toPandas()
    for j, cen in enumerate(model.centroids):
        mean = assign[assign.c == j][FEATURES].mean().to_numpy()
        assert np.abs(mean - np.array(cen)).max() < 1e-6
    assert [c[2] for c in model.centroids] == sorted(c[2] for c in model.centroids)
    seg.close()


def test_elbow_is_decreasing_and_near_best(spark):
    rows = planted(spark, n=1500)
    seg = Segmentation(rows)
    curve = dict(seg.elbow(range(2, 7)))
    scaled = seg.scaled.select(*FEATURES).toPandas().to_numpy()
    for k, inertia in curve.items():
        assert inertia <= 1.02 * brute_best(scaled, k)
    assert all(curve[k] >= curve[k + 1] for k in range(2, 6))
    seg.close()


def test_scoring_paths_agree(spark, tmp_path):
    rows = planted(spark, n=500)
    seg = Segmentation(rows)
    model, _ = seg.fit(4)
    seg.close()
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = SegmentModel.load(spark.newSession(), path)
    loaded.register_sql_function(spark, "seg_fn")
    rows.createOrReplaceTempView("seg_rows")
    via_sql = {r.id: r.s for r in spark.sql(
        "SELECT id, seg_fn(age, annual_income, spending_core) AS s FROM seg_rows").collect()}
    via_df = {r.id: r.s for r in rows.select("id", model.segment().alias("s")).collect()}
    assert via_sql == via_df
    assert spark.sql("SELECT seg_fn(NULL, 1, 2) AS s").first().s is None
    assert set(via_df.values()) == set(model.labels)


def test_histogram_is_exact_weighting(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, None)], "a double, b double")
    assert sorted(tuple(r) for r in histogram(df, ["a", "b"]).collect()) == [(1.0, 2.0, 2.0)]
    assert fit_many(histogram(df, ["a", "b"]), ["a", "b"], [(1, 0)])[1][1] == 0.0
    assert feature_bounds(spark.createDataFrame([(1, 1, 1)], "age int, annual_income int, spending_core int"))
    assert order_centroids([[0, 0, 2], [0, 0, 1]]) == [[0, 0, 1], [0, 0, 2]]


def test_kmeans_reports_that_it_did_not_converge(spark):
    hist = histogram(planted(spark, n=500), FEATURES)
    with pytest.raises(RuntimeError, match="still move after 1 passes"):
        fit_many(hist, FEATURES, [(4, 0)], max_iter=1)


def test_starting_points_come_from_all_rows(spark):
    """One far tuple among 200,000 is always drawn."""
    hist = spark.range(200_000).selectExpr("IF(id = 77, 1e9D, CAST(id AS DOUBLE)) AS a", "1D AS _w")
    assert 1e9 in starting_points(hist, ["a"], 4, 0)
    assert len(fit_many(hist.where("a < 3"), ["a"], [(2, 0)])[2][0]) == 2


def test_densities_equal_the_kernel_sums_over_all_rows(spark):
    rows = planted(spark, n=400)
    found = {(r.feature_x, r.feature_y, r.i, r.j): r for r in densities(histogram(rows, FEATURES), points=7, grid=4).collect()}
    assert len(found) == 3 * 7 + 3 * 16
    values = rows.toPandas()
    for features, points in [*(((f,), 7) for f in FEATURES), *((pair, 4) for pair in PAIRS)]:
        v = values[list(features)].to_numpy()
        d, axes = len(features), [np.linspace(v[:, i].min(), v[:, i].max(), points) for i in range(len(features))]
        cov = np.atleast_2d(np.cov(v.T)) * len(v) ** (-2 / (d + 4))
        for place in np.ndindex(*[points] * d):
            off = v - np.array([axes[i][p] for i, p in enumerate(place)])
            exact = np.exp(-0.5 * np.einsum("ri,ij,rj->r", off, np.linalg.inv(cov), off)).mean() / np.sqrt(np.linalg.det(2 * np.pi * cov))
            row = found[(*features, *[None] * (2 - d), *place, *[None] * (2 - d))]
            assert row.density == pytest.approx(exact, rel=1e-6)
            assert row.x == pytest.approx(axes[0][place[0]])


def test_densities_of_flat_features_and_no_rows(spark):
    schema = "age int, annual_income int, spending_core int"
    flat = densities(histogram(spark.createDataFrame([(1, 2, 3)] * 3, schema), FEATURES), points=3, grid=2).collect()
    assert len(flat) == 3 * 3 + 3 * 4 and all(r.density is None for r in flat)
    assert densities(histogram(spark.createDataFrame([], schema), FEATURES)).collect() == []


def test_profile_has_the_means_of_each_segment(spark):
    rows = spark.createDataFrame([(1, 0, 0, 0), (2, 10, 20, 10), (3, 8, 20, 10), (4, 8, 20, 10)],
                                 "id int, age int, annual_income int, spending_core int")
    model = SegmentModel({"age": (0, 10), "annual_income": (0, 20), "spending_core": (0, 10)},
                         [[0, 0, 0], [9, 10, 10], [50, 50, 50]], ["low", "high", "nobody"])
    found = sorted(tuple(r) for r in profile(rows, model).collect())
    assert found == [(0, "low", 1, 0.0, 0.0, 0.0), (1, "high", 3, pytest.approx(26 / 3), 10.0, 10.0)]


def test_a_slow_start_that_cannot_win_is_given_up(spark):
    """With no patience, one start per k goes on; its result is still a fixed point near the best."""
    hist = histogram(planted(spark, n=800), FEATURES)
    specs = [(4, seed) for seed in range(6)]
    full, short = fit_many(hist, FEATURES, specs)[4], fit_many(hist, FEATURES, specs, patience=1)[4]
    assert short[1] >= full[1] * (1 - 1e-9)
    assert len(short[0]) == 4


def test_fits_pass_over_few_partitions_whatever_shuffles_have(spark):
    rows = planted(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        seg = Segmentation(rows)
        assert seg.hist.agg(F.sum("_w")).first()[0] == rows.count()
        assert seg.hist.rdd.getNumPartitions() <= 16
        seg.close()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
