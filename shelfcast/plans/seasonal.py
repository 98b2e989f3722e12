"""Per-series seasonal forecasts and the router that sends short series to the month
profile."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip_lower
from shelfcast.operators import seasonal as seasonal_fit
from shelfcast.operators.demand import series_history
from shelfcast.operators.enrich import restrict_to_series
from shelfcast.plans.baselines import SERIES_LINE_COLUMNS, profile_rows, profile_value
from shelfcast.plans.common import lines, parsed_grid
from shelfcast.schemas import SERIES_KEY
from shelfcast.session import output_path

# The fit module needs only NumPy and pandas; shipping it by value means executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(seasonal_fit)

MIN_LINES = 30


def seasonal_forecast(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Fit each series of ``targets`` on its daily ``history`` and forecast its rows.

    Both sides are shuffled once by series and cogrouped; history of series without
    targets is dropped first by a semi join on the same key, which reuses the partitioning.
    """
    hist = restrict_to_series(history, targets.select(*SERIES_KEY).distinct()).select(*SERIES_KEY, "ds", "y")
    tgt = targets.select(*SERIES_KEY, "row_id", "date")
    return (hist.groupBy(*SERIES_KEY).cogroup(tgt.groupBy(*SERIES_KEY))
            .applyInPandas(seasonal_fit.forecast_group, seasonal_fit.RESULT_SCHEMA))


def forecast_seasonal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trend and seasonality fit per grid series on its daily history; a series whose
    fit fails (or that has no history) keeps a null forecast and ``fitted`` false."""
    history = series_history(lines(spark, data_dir, SERIES_LINE_COLUMNS))
    grid = parsed_grid(spark, data_dir, with_calendar=False)
    return seasonal_forecast(history, grid)


def daily_sums(sales_lines: DataFrame) -> DataFrame:
    """Per series and day what both routes add up: quantity, lines with a quantity, and all lines."""
    return sales_lines.groupBy(*SERIES_KEY, "date").agg(
        F.sum("quantity").alias("quantity"), F.count("quantity").alias("measured"), F.count(F.lit(1)).alias("lines"))


def forecast_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with fewer than 30 lines get the month profile; the others a seasonal fit,
    falling back to the month profile when the fit fails.  ``method`` names the route.

    Lines are read once, into a table of daily sums below the shared folder.
    """
    path = output_path(spark, "daily_sums")
    daily_sums(lines(spark, data_dir, SERIES_LINE_COLUMNS)).write.parquet(path)
    daily = spark.read.parquet(path)
    grid = parsed_grid(spark, data_dir, with_calendar=False)
    per_month = daily.groupBy(*SERIES_KEY, F.month("date").alias("month")).agg(
        F.try_divide(F.sum("quantity"), F.sum("measured")).alias("m_mean"), F.sum("lines").alias("lines"))
    profile = profile_rows(per_month, F.sum("lines").alias("lines"))
    routed = (grid.join(profile, SERIES_KEY, "left")
              .select("row_id", *SERIES_KEY, "date", F.coalesce("lines", F.lit(0)).alias("lines"),
                      clip_lower(profile_value(F.month("date")), 0.0).alias("quantity")))
    long_rows = routed.where(F.col("lines") >= MIN_LINES).select(*SERIES_KEY, "row_id", "date")
    fits = seasonal_forecast(series_history(daily), long_rows).withColumnsRenamed(
        {"quantity": "_seasonal"})
    out = routed.join(fits, "row_id", "left")
    method = (F.when(F.col("lines") < MIN_LINES, "month_profile")
              .when(F.col("fitted"), "seasonal").otherwise("fallback"))
    return out.select("row_id", method.alias("method"),
                      F.when(method == "seasonal", F.col("_seasonal")).otherwise(F.col("quantity"))
                      .alias("quantity"))
