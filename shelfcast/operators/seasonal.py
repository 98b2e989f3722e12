"""Per-series trend and seasonality fits.

The model follows the additive-components form of Taylor and Letham (*Forecasting at
Scale*, 2018) in its multiplicative variant: y(t) = g(t) · (1 + s(t)), where g is a
piecewise-linear trend with changepoints spread over the first 80 % of the history and s
is a Fourier series with yearly (order 10) and weekly (order 3) terms.  There is no daily
seasonality, holiday term or extra regressor.  Both parts are fit by alternating ridge
regressions in NumPy; the ridge penalties stand in for the priors and keep short series
(fewer points than parameters) well posed.

Spark runs one fit per series inside ``applyInPandas``: a group holds at most one row per
day of history, so its memory is bounded whatever the total data size.  This module
imports only NumPy and pandas so it can be shipped to executors by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

YEAR_DAYS = 365.25
WEEK_DAYS = 7.0
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
# Ridge penalties: weak on seasonality, strong on trend changes.
SEASONAL_PENALTY = 0.01
CHANGEPOINT_PENALTY = 400.0
ITERATIONS = 8
FLOOR = 0.01

RESULT_SCHEMA = "row_id long, quantity double, fitted boolean"


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2.0 * np.pi * days[:, None] * np.arange(1, order + 1)[None, :] / period
    return np.hstack([np.sin(x), np.cos(x)])


def seasonal_design(days: np.ndarray) -> np.ndarray:
    return np.hstack([fourier(days, YEAR_DAYS, YEARLY_ORDER), fourier(days, WEEK_DAYS, WEEKLY_ORDER)])


def trend_design(t: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[:, None] - changepoints[None, :], 0.0)
    return np.hstack([np.ones((len(t), 1)), t[:, None], hinge])


def ridge(a: np.ndarray, b: np.ndarray, penalty: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """argmin ||W(a x - b)||² + Σ penalty_i x_i², by least squares on an augmented system."""
    if weights is not None:
        w = np.sqrt(weights)
        a, b = a * w[:, None], b * w
    aug_a = np.vstack([a, np.diag(np.sqrt(penalty))])
    aug_b = np.concatenate([b, np.zeros(len(penalty))])
    return np.linalg.lstsq(aug_a, aug_b, rcond=None)[0]


class SeasonalFit:
    """A fitted multiplicative trend-seasonality model of one series."""

    def __init__(self, start: float, span: float, scale: float, changepoints, theta, beta):
        self.start, self.span, self.scale = start, span, scale
        self.changepoints, self.theta, self.beta = changepoints, theta, beta

    def predict(self, days: np.ndarray) -> np.ndarray:
        t = (days - self.start) / self.span
        g = trend_design(t, self.changepoints) @ self.theta
        s = seasonal_design(days) @ self.beta
        return g * (1.0 + s) * self.scale


def fit_series(days: np.ndarray, y: np.ndarray) -> SeasonalFit:
    """Fit one series; ``days`` are day numbers of the observed dates (gaps allowed)."""
    if len(days) < 2 or np.ptp(days) == 0:
        raise ValueError("a fit needs at least two distinct days")
    if not np.all(np.isfinite(y)):
        raise ValueError("history has non-finite values")
    start, span = float(days.min()), float(np.ptp(days))
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    t = (days - start) / span
    changepoints = np.linspace(0.0, CHANGEPOINT_RANGE, N_CHANGEPOINTS + 2)[1:-1]
    a_trend = trend_design(t, changepoints)
    a_seas = seasonal_design(days)
    trend_penalty = np.concatenate([[1e-6, 1e-6], np.full(len(changepoints), CHANGEPOINT_PENALTY)])
    seas_penalty = np.full(a_seas.shape[1], SEASONAL_PENALTY) * len(days)
    theta = ridge(a_trend, ys, trend_penalty)
    beta = np.zeros(a_seas.shape[1])
    for _ in range(ITERATIONS):
        g = a_trend @ theta
        g_safe = np.where(np.abs(g) < 1e-6, 1e-6, g)
        beta = ridge(a_seas, ys / g_safe - 1.0, seas_penalty, weights=g_safe ** 2)
        m = 1.0 + a_seas @ beta
        theta = ridge(a_trend * m[:, None], ys, trend_penalty)
    fit = SeasonalFit(start, span, scale, changepoints, theta, beta)
    if not np.all(np.isfinite(fit.predict(days))):
        raise ValueError("fit diverged")
    return fit


def day_numbers(dates: pd.Series) -> np.ndarray:
    return (pd.to_datetime(dates).values.astype("datetime64[D]").astype(np.int64)).astype(float)


def forecast_group(history: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
    """One series: fit on (ds, y) history and forecast each target row, floored at 0.

    A failed fit returns the target rows with a null quantity and ``fitted`` false, so the
    caller can fall back for the whole series.
    """
    if targets.empty:
        return pd.DataFrame({"row_id": pd.Series([], dtype="int64"),
                             "quantity": pd.Series([], dtype="float64"),
                             "fitted": pd.Series([], dtype="bool")})
    try:
        if history.empty:
            raise ValueError("no history")
        hist = history.sort_values("ds")
        fit = fit_series(day_numbers(hist["ds"]), np.maximum(hist["y"].to_numpy(float), FLOOR))
        pred = fit.predict(day_numbers(targets["date"]))
        if not np.all(np.isfinite(pred)):
            raise ValueError("non-finite forecast")
        quantity, fitted = np.maximum(pred, 0.0), True
    except (ValueError, np.linalg.LinAlgError):
        quantity, fitted = np.full(len(targets), np.nan), False
    return pd.DataFrame({"row_id": targets["row_id"].astype("int64").to_numpy(),
                         "quantity": quantity, "fitted": fitted})
