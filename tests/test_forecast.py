"""Forecast laws on a planted series, and the rolling-origin backtest."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lakehold.plans.forecasting import backtest, calendar, forecast


def planted_sales(spark, days=1300, series=2, seed=1):
    rng = np.random.default_rng(seed)
    start = dt.date(2019, 1, 1)
    rows = []
    for s in range(series):
        for d in range(days):
            if rng.random() < 0.03:
                continue  # a closed day: no row
            day = start + dt.timedelta(days=d)
            trend = 50 + 0.02 * d + 10 * s
            season = 0.3 * np.sin(2 * np.pi * d / 7) + 0.2 * np.cos(2 * np.pi * d / 365.25)
            y = float(round(trend * (1 + season) + rng.normal(0, 2)))
            rows.append((day, 1, s + 1, None if rng.random() < 0.01 else y))
    return spark.createDataFrame(rows, "ds date, store int, item int, y double")


def test_forecast_laws_and_accuracy(spark):
    sales = planted_sales(spark)
    out = forecast(sales, 30).toPandas()
    assert len(out) == calendar(sales, 30).count()
    ok = (out.yhat - out.trend * (1 + out.multiplicative_terms)).abs() <= 1e-4 * out.yhat.abs().clip(lower=1)
    assert ok.all()
    for c in ["yhat", "trend", "weekly", "yearly", "multiplicative_terms"]:
        assert (out[f"{c}_lower"] <= out[c] + 1e-3).all() and (out[c] <= out[f"{c}_upper"] + 1e-3).all()
    one = out[out.item == 1].set_index(pd.to_datetime(out[out.item == 1].ds)).weekly
    diff = (one - one.shift(7, freq="D")).dropna()
    assert diff.abs().max() < 1e-4
    hist = sales.where(F.col("y") > 0).toPandas().merge(out, on=["store", "item", "ds"])
    mape = ((hist.y - hist.yhat).abs() / hist.y).mean()
    cover = ((hist.y >= hist.yhat_lower) & (hist.y <= hist.yhat_upper)).mean()
    assert mape < 0.3 and 0.85 <= cover <= 0.99


def test_backtest_by_horizon(spark):
    res = backtest(planted_sales(spark, days=1600, series=6), initial=730, period=90, horizon=180).toPandas()
    assert res.n.min() >= 6 * 7
    assert sorted(res.horizon) == list(range(1, 181))
    assert (res.coverage >= 0.7).all()
    assert np.allclose(res.rmse, np.sqrt(res.mse))


def test_short_series_are_forecast_at_their_mean(spark):
    import datetime as dt

    from lakehold.plans.forecasting import forecast

    rows = [(dt.date(2024, 1, 1), 1, 1, 4.0), (dt.date(2024, 1, 2), 1, 1, 6.0)]
    out = forecast(spark.createDataFrame(rows, "ds date, store int, item int, y double"), horizon=3).collect()
    assert [r.yhat for r in out] == [5.0] * 5
