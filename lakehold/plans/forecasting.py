"""Daily demand forecasts per (store, item): calendar, fitted series and backtest.

Series are independent, so Spark groups rows by (store, item) and fits each series in
one ``applyInPandas`` task; a series is a few thousand days, so no group is large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators.forecast import OUTPUT_COLUMNS, SeriesModel, day_numbers
from lakehold.runtime import ship_package, table_path

SERIES_KEYS = ["store", "item"]
FORECAST_SCHEMA = "store int, item int, ds date, " + ", ".join(f"{c} float" for c in OUTPUT_COLUMNS)
BACKTEST_ROW_SCHEMA = ("store int, item int, cutoff date, horizon int, y double, yhat double, "
                       "yhat_lower double, yhat_upper double")


def store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "store_sales"))


def calendar(sales: DataFrame, horizon: int = 90) -> DataFrame:
    """Every date present per series, plus ``horizon`` days after its latest date."""
    hist = sales.select(*SERIES_KEYS, "ds").distinct()
    last = sales.groupBy(*SERIES_KEYS).agg(F.max("ds").alias("_last"))
    future = last.select(*SERIES_KEYS, F.explode(F.sequence(
        F.date_add("_last", 1), F.date_add("_last", horizon))).alias("ds"))
    return hist.unionByName(future)


def _predicted(obs: pd.DataFrame, days: np.ndarray) -> pd.DataFrame:
    """The series model's output for ``days``; a series with one or two observations is flat at their mean.

    Only a series that never had an observation has no forecast.
    """
    y = obs["y"].to_numpy(dtype=float)
    if len(y) >= 3:
        return SeriesModel().fit(day_numbers(obs["ds"]), y).predict(days)
    level = y.mean() if len(y) else np.nan
    return pd.DataFrame({c: np.full(len(days), level if c.startswith(("trend", "yhat")) else 0.0 * level)
                         for c in OUTPUT_COLUMNS})


def _fit_predict(pdf: pd.DataFrame) -> pd.DataFrame:
    """One series: fit on rows with a y, predict on every row of its calendar."""
    obs = pdf[pdf["y"].notna()]
    out = pdf[["store", "item", "ds"]].drop_duplicates().sort_values("ds").reset_index(drop=True)
    days_out = day_numbers(out["ds"])
    pred = _predicted(obs, days_out)
    res = pd.concat([out, pred], axis=1)
    return res.astype({c: "float32" for c in OUTPUT_COLUMNS})


def forecast(sales: DataFrame, horizon: int = 90) -> DataFrame:
    """Forecast rows for the calendar of every series (history and ``horizon`` days)."""
    observed = sales.where(F.col("y").isNotNull()).select(*SERIES_KEYS, "ds", "y").distinct()
    cal = calendar(sales, horizon).withColumn("y", F.lit(None).cast("double"))
    rows = observed.unionByName(cal)
    ship_package(sales.sparkSession)
    return rows.groupBy(*SERIES_KEYS).applyInPandas(_fit_predict, FORECAST_SCHEMA)


def cutoffs(sales: DataFrame, initial: int = 730, period: int = 90, horizon: int = 180) -> DataFrame:
    """Rolling origins per series: last date minus ``horizon``, stepping back ``period`` days
    while at least ``initial`` days separate the first date from the cutoff."""
    span = sales.groupBy(*SERIES_KEYS).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    latest = F.date_sub("_last", horizon)
    n = F.floor((F.datediff(latest, F.col("_first")) - F.lit(initial)) / F.lit(period))
    steps = F.when(n >= 0, F.sequence(F.lit(0), n.cast("int"))).otherwise(F.array().cast("array<int>"))
    return span.select(*SERIES_KEYS, F.explode(steps).alias("_i"), latest.alias("_latest")).select(
        *SERIES_KEYS, F.date_sub("_latest", F.col("_i") * period).alias("cutoff"))


def _backtest_series(horizon: int):
    def errors(series: pd.DataFrame, cutoff) -> pd.DataFrame | None:
        days = (pd.to_datetime(series["ds"]) - pd.Timestamp(cutoff)).dt.days
        train, test = series[days <= 0], series[(days > 0) & (days <= horizon)]
        if train.empty or test.empty:
            return None
        pred = _predicted(train, day_numbers(test["ds"]))
        return pd.DataFrame({
            "store": test["store"].to_numpy(), "item": test["item"].to_numpy(),
            "cutoff": cutoff, "horizon": days[test.index].to_numpy(dtype="int32"),
            "y": test["y"].to_numpy(dtype=float), "yhat": pred["yhat"].to_numpy(),
            "yhat_lower": pred["yhat_lower"].to_numpy(), "yhat_upper": pred["yhat_upper"].to_numpy(),
        })

    def run(series: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
        found = [e for cutoff in cuts["cutoff"] if (e := errors(series, cutoff)) is not None]
        return pd.concat(found) if found else pd.DataFrame(
            columns=["store", "item", "cutoff", "horizon", "y", "yhat", "yhat_lower", "yhat_upper"])
    return run


def backtest(sales: DataFrame, initial: int = 730, period: int = 90, horizon: int = 180) -> DataFrame:
    """Rolling-origin errors by horizon over all series and cutoffs."""
    observed = sales.where(F.col("y").isNotNull()).select(*SERIES_KEYS, "ds", "y").distinct()
    cuts = cutoffs(sales, initial, period, horizon)
    ship_package(sales.sparkSession)
    # Each series is sent once, together with its cutoffs.
    preds = observed.groupBy(*SERIES_KEYS).cogroup(cuts.groupBy(*SERIES_KEYS)).applyInPandas(
        _backtest_series(horizon), BACKTEST_ROW_SCHEMA)
    err = F.col("y") - F.col("yhat")
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    out = preds.groupBy("horizon").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("y") > 0, F.abs(err) / F.col("y"))).alias("mape"),
        F.avg(inside.cast("double")).alias("coverage"),
    )
    return out.select("horizon", "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", "coverage")


# ---------------------------------------------------------------- jobs

def forecast_calendar(spark: SparkSession, source_dir: str, horizon: int = 90) -> DataFrame:
    return calendar(store_sales(spark, source_dir), horizon)


def forecast_series(spark: SparkSession, source_dir: str, horizon: int = 90) -> DataFrame:
    return forecast(store_sales(spark, source_dir), horizon)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtest(store_sales(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

FORECAST_CALENDAR = """
SELECT DISTINCT store, item, ds FROM store_sales
UNION ALL
SELECT store, item, CAST(last_ds + to_days(CAST(g AS INTEGER)) AS DATE) AS ds
FROM (SELECT store, item, max(ds) AS last_ds, unnest(generate_series(1, 90)) AS g FROM store_sales GROUP BY store, item)
"""
