"""A forecast averaged over the baselines, each weighted by its accuracy on the last month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.baselines import (BASELINES, COMPARE_BASELINES_SQL, FORECAST_MEAN_BASELINE_SQL,
                                       FORECAST_MEDIAN_BASELINE_SQL, FORECAST_MONTH_PROFILE_SQL, SERIES_LINE_COLUMNS,
                                       add_months, backtest_baselines, baseline_forecasts, baseline_levels,
                                       baseline_window)
from shelfcast.plans.common import grid_month_start, lines, parsed_grid
from shelfcast.session import output_path
from shelfcast.sources.sinks import read_forecast, write_forecast

log = logging.getLogger(__name__)


def accuracy_weights(rmse: dict[str, float | None]) -> dict[str, float]:
    """Weights that add up to 1, in proportion to 1 / rmse².

    Members without any error share the weight among themselves.  Without measured errors
    all members weigh the same.
    """
    if any(error is None for error in rmse.values()):
        shares = {name: 1.0 for name in rmse}
    elif min(rmse.values()) == 0:
        shares = {name: float(error == 0) for name, error in rmse.items()}
    else:
        best = min(rmse.values())
        shares = {name: (best / error) ** 2 for name, error in rmse.items()}
    total = sum(shares.values())
    return {name: share / total for name, share in shares.items()}


def weighted_average(weights: dict[str, float]):
    """The members' weighted mean, held between their smallest and largest value."""
    members = [F.col(name) for name in weights]
    total = sum((F.col(name) * F.lit(weight) for name, weight in weights.items()), F.lit(0.0))
    return F.greatest(F.least(total, F.greatest(*members)), F.least(*members))


def weighted_ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of the mean, median and month-profile baselines, weighted by a backtest on the month
    before the grid.  Errors and weights are stored beside the forecast."""
    sales_lines = lines(spark, data_dir, SERIES_LINE_COLUMNS)
    month = grid_month_start(spark, data_dir)
    errors = {row["model"]: row["rmse"] for row in backtest_baselines(sales_lines, add_months(month, -1)).collect()}
    rmse = {name: errors.get(name) for name in BASELINES}
    weights = accuracy_weights(rmse)
    report = spark.createDataFrame([(name, rmse[name], weights[name]) for name in BASELINES],
                                   "model string, rmse double, weight double")
    report.coalesce(1).write.json(output_path(spark, "ensemble_weights"))
    log.info("ensemble errors %s, weights %s", rmse, weights)
    members = baseline_forecasts(baseline_levels(sales_lines, *baseline_window(month)),
                                 parsed_grid(spark, data_dir, with_calendar=False))
    forecast = members.select("row_id", weighted_average(weights).alias("quantity"))
    return read_forecast(spark, write_forecast(forecast, output_path(spark, "forecasts", "weighted_ensemble")))


WEIGHTED_ENSEMBLE_FORECAST_SQL = f"""WITH errors AS ({COMPARE_BASELINES_SQL}),
w AS (SELECT model, 1 / rmse ^ 2 / (SELECT sum(1 / rmse ^ 2) FROM errors) AS weight FROM errors),
members AS (SELECT 'mean' AS model, * FROM ({FORECAST_MEAN_BASELINE_SQL})
            UNION ALL SELECT 'median', * FROM ({FORECAST_MEDIAN_BASELINE_SQL})
            UNION ALL SELECT 'month_profile', * FROM ({FORECAST_MONTH_PROFILE_SQL}))
SELECT row_id, sum(weight * coalesce(quantity, 0)) AS quantity FROM members JOIN w USING (model) GROUP BY row_id"""
