"""Per-series demand model: piecewise-linear trend times (1 + weekly + yearly seasonality).

After Taylor and Letham, "Forecasting at Scale" (2018): the trend has changepoints
spread over the first 80% of the history with a ridge penalty on slope changes; weekly
(period 7 days, 3 harmonics) and yearly (period 365.25 days, 10 harmonics) seasonality
are Fourier series and act multiplicatively.  Trend and seasonality are fitted by
alternating weighted least squares.  Intervals (95%) come from empirical residual
quantiles scaled by the trend, widened in the future by simulated trend changes.

This module is the per-group body of ``applyInPandas``: Spark groups the rows by
series and runs one fit per group, so a fit only ever sees one bounded series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

WEEK = 7.0
YEAR = 365.25
Z95 = 1.959964

OUTPUT_COLUMNS = [
    "trend", "yhat_lower", "yhat_upper", "trend_lower", "trend_upper",
    "multiplicative_terms", "multiplicative_terms_lower", "multiplicative_terms_upper",
    "weekly", "weekly_lower", "weekly_upper", "yearly", "yearly_lower", "yearly_upper",
    "additive_terms", "additive_terms_lower", "additive_terms_upper", "yhat",
]


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        arg = 2.0 * np.pi * n * days / period
        cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols)


class SeriesModel:
    def __init__(self, n_changepoints: int = 25, changepoint_range: float = 0.8, ridge: float = 1.0,
                 weekly_order: int = 3, yearly_order: int = 10, rounds: int = 4,
                 future_widening: float = 0.2):
        self.n_changepoints = n_changepoints
        self.changepoint_range = changepoint_range
        self.ridge = ridge
        self.weekly_order = weekly_order
        self.yearly_order = yearly_order
        self.rounds = rounds
        # In-sample residuals understate errors beyond the history; future bands are
        # widened by this fraction (backtests put plain in-sample bands near 90%).
        self.future_widening = future_widening

    # ------------------------------------------------------------ design matrices
    def _trend_basis(self, t: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones_like(t), t] + [np.maximum(0.0, t - s) for s in self.cps])

    def _season_basis(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _fourier(days, WEEK, self.weekly_order), _fourier(days, YEAR, self.yearly_order)

    def fit(self, days: np.ndarray, y: np.ndarray) -> "SeriesModel":
        """``days``: day numbers (integers); ``y``: observed values, no NULLs."""
        self.d0 = float(days.min())
        self.span = max(float(days.max()) - self.d0, 1.0)
        t = (days - self.d0) / self.span
        hist = np.sort(np.unique(t))
        upto = hist[hist <= self.changepoint_range]
        k = min(self.n_changepoints, max(len(upto) - 2, 0))
        self.cps = np.quantile(upto, np.linspace(0, 1, k + 2)[1:-1]) if k > 0 else np.array([])
        B = self._trend_basis(t)
        W, Yr = self._season_basis(days)
        S = np.column_stack([W, Yr])
        pen = np.zeros(B.shape[1])
        pen[2:] = self.ridge * max(len(y), 1) * 1e-3
        scale = max(np.abs(y).mean(), 1e-9)
        ys = y / scale
        seas = np.zeros(len(y))
        beta = np.zeros(B.shape[1])
        gamma = np.zeros(S.shape[1])
        for _ in range(self.rounds):
            X = B * (1.0 + seas)[:, None]
            beta = np.linalg.solve(X.T @ X + np.diag(pen), X.T @ ys)
            g = B @ beta
            g_safe = np.where(np.abs(g) < 1e-9, 1e-9, g)
            w = g_safe ** 2
            target = ys / g_safe - 1.0
            A = S * w[:, None]
            gamma = np.linalg.solve(S.T @ A + 1e-6 * np.eye(S.shape[1]), A.T @ target)
            seas = S @ gamma
        self.beta = beta * scale
        self.gamma_w = gamma[: W.shape[1]]
        self.gamma_y = gamma[W.shape[1]:]
        trend = B @ self.beta
        yhat = trend * (1.0 + seas)
        rel = (y - yhat) / np.where(np.abs(trend) < 1e-9, 1e-9, trend)
        self.q_lo = min(float(np.quantile(rel, 0.025)), 0.0) if len(rel) else 0.0
        self.q_hi = max(float(np.quantile(rel, 0.975)), 0.0) if len(rel) else 0.0
        deltas = self.beta[2:]
        self.delta_scale = float(np.abs(deltas).mean()) if len(deltas) else 0.0
        self.cp_rate = len(self.cps) / max(self.changepoint_range, 1e-9)
        return self

    def predict(self, days: np.ndarray) -> pd.DataFrame:
        t = (days - self.d0) / self.span
        trend = self._trend_basis(t) @ self.beta
        W, Yr = self._season_basis(days)
        weekly = W @ self.gamma_w
        yearly = Yr @ self.gamma_y
        mult = weekly + yearly
        yhat = trend * (1.0 + mult)
        ahead = np.maximum(t - 1.0, 0.0)
        trend_sd = np.sqrt(2.0 * self.cp_rate / 3.0) * self.delta_scale * ahead ** 1.5
        t_abs = np.abs(trend) * np.where(ahead > 0, 1.0 + self.future_widening, 1.0)
        lo = np.sqrt((self.q_lo * t_abs) ** 2 + (Z95 * trend_sd * np.abs(1.0 + mult)) ** 2)
        hi = np.sqrt((self.q_hi * t_abs) ** 2 + (Z95 * trend_sd * np.abs(1.0 + mult)) ** 2)
        zero = np.zeros_like(trend)
        return pd.DataFrame({
            "trend": trend, "yhat_lower": yhat - lo, "yhat_upper": yhat + hi,
            "trend_lower": trend - Z95 * trend_sd, "trend_upper": trend + Z95 * trend_sd,
            "multiplicative_terms": mult, "multiplicative_terms_lower": mult, "multiplicative_terms_upper": mult,
            "weekly": weekly, "weekly_lower": weekly, "weekly_upper": weekly,
            "yearly": yearly, "yearly_lower": yearly, "yearly_upper": yearly,
            "additive_terms": zero, "additive_terms_lower": zero, "additive_terms_upper": zero,
            "yhat": yhat,
        })


def day_numbers(ds: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ds).values.astype("datetime64[D]").astype(np.int64)).astype(float)
