"""Baseline forecasts (series mean, median and month profile), their evaluation, the grid
parser and the output audits."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip_lower
from shelfcast.operators.aggregates import series_level
from shelfcast.operators.audit import audit_forecast, reconcile_row_ids
from shelfcast.operators.cleaning import filter_window
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.metrics import regression_metrics
from shelfcast.plans.common import (GRID_SQL, LINES_SQL, OFFLINE_LINES_SQL, grid_month_start,
                                    history_end, lines, parsed_grid)
from shelfcast.schemas import DAY_KEY, SERIES_KEY
from shelfcast.session import output_path
from shelfcast.sources.sinks import read_forecast, verify_written, write_csv, write_forecast
from shelfcast.sources.tables import read_table

log = logging.getLogger(__name__)

WINDOW_MONTHS = 10
SERIES_LINE_COLUMNS = ["date", "item_id", "store_id", "quantity"]


def add_months(day: dt.date, months: int) -> dt.date:
    y, m = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(y, m + 1, 1)


def baseline_window(month_start: dt.date, months: int = WINDOW_MONTHS) -> tuple[str, str]:
    """The ``months`` whole calendar months before ``month_start``, as inclusive dates."""
    start = add_months(month_start, -months)
    end = month_start - dt.timedelta(days=1)
    return start.isoformat(), end.isoformat()


# ----------------------------------------------------------------------------- forecasts


def lookup_baseline(grid: DataFrame, levels: DataFrame, default: float = 0.0,
                    level_col: str = "level") -> DataFrame:
    """Grid rows with their series' level; series without one get ``default``."""
    return (grid.join(levels, SERIES_KEY, "left")
            .select("row_id", F.coalesce(F.col(level_col), F.lit(default)).alias("quantity")))


def forecast_level(sales_lines: DataFrame, grid: DataFrame, start: str, end: str,
                   stat: str = "mean") -> DataFrame:
    """Every grid row forecast as its series' mean or median line quantity in the window."""
    levels = series_level(filter_window(sales_lines, start, end), stat)
    return lookup_baseline(grid, levels)


def _baseline(spark: SparkSession, data_dir: str, stat: str, offline_only: bool) -> DataFrame:
    start, end = baseline_window(grid_month_start(spark, data_dir))
    sales_lines = lines(spark, data_dir, SERIES_LINE_COLUMNS, offline_only=offline_only)
    grid = read_table(spark, data_dir, "forecast_grid")
    return forecast_level(sales_lines, grid, start, end, stat)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a forecast file under the shared folder and return what was written."""
    path = write_forecast(df, output_path(spark, "forecasts", name))
    log.info("wrote %s to %s", name, path)
    return read_forecast(spark, path)


def forecast_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series mean line quantity over the ten months before the grid month, both channels."""
    return _written(spark, _baseline(spark, data_dir, "mean", False), "forecast_mean_baseline")


def forecast_mean_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean baseline over till lines only, as the submitted forecast was computed."""
    return _written(spark, _baseline(spark, data_dir, "mean", True), "forecast_mean_offline")


def forecast_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series median line quantity over the ten-month window, both channels."""
    return _written(spark, _baseline(spark, data_dir, "median", False), "forecast_median_baseline")


def _level_sql(lines_sql: str, stat: str) -> str:
    return f"""WITH {lines_sql},
lv AS (SELECT item_id, store_id, {stat}(quantity) AS level FROM lines
       WHERE date BETWEEN DATE '2024-06-01' AND DATE '2025-03-31' GROUP BY 1, 2)
SELECT g.row_id, coalesce(lv.level, 0.0) AS quantity FROM forecast_grid g LEFT JOIN lv USING (item_id, store_id)"""


FORECAST_MEAN_BASELINE_SQL = _level_sql(LINES_SQL, "avg")
FORECAST_MEAN_OFFLINE_SQL = _level_sql(OFFLINE_LINES_SQL, "avg")
FORECAST_MEDIAN_BASELINE_SQL = _level_sql(LINES_SQL, "median")


def series_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series mean line quantity over the ten-month window, written as CSV."""
    start, end = baseline_window(grid_month_start(spark, data_dir))
    sales_lines = lines(spark, data_dir, SERIES_LINE_COLUMNS)
    levels = series_level(filter_window(sales_lines, start, end), "mean", name="monthly_avg")
    out = levels.select("store_id", "item_id", "monthly_avg")
    path = write_csv(out, output_path(spark, "series_levels"))
    return (spark.read.option("header", True).schema("store_id string, item_id string, monthly_avg double")
            .csv(path))


SERIES_LEVELS_SQL = f"""WITH {LINES_SQL}
SELECT store_id, item_id, avg(quantity) AS monthly_avg FROM lines
WHERE date BETWEEN DATE '2024-06-01' AND DATE '2025-03-31' GROUP BY 1, 2"""


def profile_rows(per_month: DataFrame, *extra: Column) -> DataFrame:
    """One row per series from its mean per month of year (``m_mean``): a map of at most twelve
    entries and their unweighted mean."""
    return per_month.groupBy(*SERIES_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "m_mean"))).alias("by_month"),
        F.avg("m_mean").alias("o_mean"), *extra)


def month_profile_levels(sales_lines: DataFrame) -> DataFrame:
    """One row per series: its mean quantity per month of year and the mean of those means."""
    return profile_rows(sales_lines.groupBy(*SERIES_KEY, F.month("date").alias("month"))
                        .agg(F.avg("quantity").alias("m_mean")))


def profile_value(month: Column) -> Column:
    """The same-month mean when the series has that month, else its overall value."""
    return F.coalesce(F.try_element_at(F.col("by_month"), month), F.col("o_mean"))


def forecast_month_profile_rows(sales_lines: DataFrame, grid: DataFrame,
                                keep=("row_id",)) -> DataFrame:
    """Grid rows forecast from the series' same-month mean, else the mean of its monthly
    means, floored at 0; null for a series without lines.  ``grid`` has a parsed ``date``.

    The grid is joined once, on the series key, to a per-series profile row.
    """
    joined = grid.join(month_profile_levels(sales_lines), SERIES_KEY, "left")
    return joined.select(*keep, clip_lower(profile_value(F.month("date")), 0.0).alias("quantity"))


def forecast_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-of-year profile forecast for every grid row."""
    grid = parsed_grid(spark, data_dir, with_calendar=False)
    return forecast_month_profile_rows(lines(spark, data_dir, SERIES_LINE_COLUMNS), grid)


FORECAST_MONTH_PROFILE_SQL = f"""WITH {LINES_SQL}, {GRID_SQL},
mp AS (SELECT item_id, store_id, month(date) AS month, avg(quantity) AS q FROM lines GROUP BY 1, 2, 3),
ov AS (SELECT item_id, store_id, avg(q) AS o FROM mp GROUP BY 1, 2)
SELECT g.row_id, CASE WHEN coalesce(mp.q, ov.o) < 0 THEN 0.0 ELSE coalesce(mp.q, ov.o) END AS quantity
FROM grid g LEFT JOIN mp ON mp.item_id = g.item_id AND mp.store_id = g.store_id AND mp.month = month(g.date)
LEFT JOIN ov ON ov.item_id = g.item_id AND ov.store_id = g.store_id"""


def finalize(partial: DataFrame) -> DataFrame:
    """Floor at 0, then fill nulls with the mean of the non-null values (0 when none)."""
    floored = partial.withColumn("quantity", clip_lower("quantity", 0.0))
    mean = F.broadcast(floored.agg(F.coalesce(F.avg("quantity"), F.lit(0.0)).alias("_fill")))
    return (floored.crossJoin(mean)
            .select("row_id", F.coalesce("quantity", "_fill").alias("quantity")))


def finalize_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-profile forecast made final: floored, gaps filled, written in id order."""
    final = finalize(forecast_month_profile(spark, data_dir))
    path = write_forecast(final, output_path(spark, "forecasts", "finalize_forecast"), ordered=True)
    written = read_forecast(spark, path)
    log.info("finalized forecast at %s: %s", path, verify_written(spark, path).first())
    return written


FINALIZE_FORECAST_SQL = f"""WITH p AS ({FORECAST_MONTH_PROFILE_SQL})
SELECT row_id, coalesce(quantity, (SELECT coalesce(avg(quantity), 0.0) FROM p)) AS quantity FROM p"""


# ---------------------------------------------------------------------------- audits


def audit_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible-value counts of the month-profile forecast."""
    grid = parsed_grid(spark, data_dir, with_calendar=False)
    fc = forecast_month_profile_rows(lines(spark, data_dir, SERIES_LINE_COLUMNS), grid,
                                     keep=("row_id", "item_id", "store_id"))
    return audit_forecast(fc)


AUDIT_FORECAST_SQL = f"""WITH p AS ({FORECAST_MONTH_PROFILE_SQL})
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE quantity < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE quantity = 0)::BIGINT AS zero, count(*) FILTER (WHERE quantity > 1000)::BIGINT AS large,
       count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS missing,
       (SELECT count(*) FROM (SELECT DISTINCT item_id, store_id FROM forecast_grid))::BIGINT AS series
FROM p"""


def reconcile_forecast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the non-null month-profile forecast against the grid, both ways."""
    fc = forecast_month_profile(spark, data_dir).where(F.col("quantity").isNotNull())
    return reconcile_row_ids(fc, read_table(spark, data_dir, "forecast_grid"))


RECONCILE_FORECAST_IDS_SQL = f"""WITH p AS ({FORECAST_MONTH_PROFILE_SQL}),
f AS (SELECT DISTINCT row_id::VARCHAR AS id FROM p WHERE quantity IS NOT NULL),
t AS (SELECT DISTINCT row_id::VARCHAR AS id FROM forecast_grid),
miss AS (SELECT id FROM t EXCEPT SELECT id FROM f),
extra AS (SELECT id FROM f EXCEPT SELECT id FROM t)
SELECT 'missing_from_forecast' AS direction, (SELECT count(*) FROM miss)::BIGINT AS count,
       coalesce((SELECT list(id ORDER BY id::HUGEINT) FROM (SELECT id FROM miss ORDER BY id::HUGEINT LIMIT 5)), []) AS examples
UNION ALL
SELECT 'extra_in_forecast', (SELECT count(*) FROM extra)::BIGINT,
       coalesce((SELECT list(id ORDER BY id::HUGEINT) FROM (SELECT id FROM extra ORDER BY id::HUGEINT LIMIT 5)), [])"""


def verify_written_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean-baseline forecast as CSV, read it back and report its shape."""
    path = write_forecast(_baseline(spark, data_dir, "mean", False),
                          output_path(spark, "forecasts", "verify_written_forecast"))
    return verify_written(spark, path)


VERIFY_WRITTEN_FORECAST_SQL = """SELECT count(*)::BIGINT AS rows, ['row_id', 'quantity'] AS columns,
       count(DISTINCT row_id)::BIGINT AS distinct_ids FROM forecast_grid"""


def parse_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows with parsed dates and calendar parts; unparseable dates give nulls."""
    return parsed_grid(spark, data_dir).select("row_id", "item_id", "store_id", "date", "year",
                                               "month", "day", "day_of_week")


PARSE_FORECAST_GRID_SQL = f"""WITH {GRID_SQL}
SELECT row_id, item_id, store_id, date, year(date)::INT AS year, month(date)::INT AS month,
       day(date)::INT AS day, (isodow(date) - 1)::INT AS day_of_week FROM grid"""


# ------------------------------------------------------------------------ backtests


BASELINES = ["mean", "median", "month_profile"]


def baseline_levels(history: DataFrame, start: str, end: str) -> DataFrame:
    """One row per series with all that the three baselines need, from one grouping of the lines:
    mean and median within the window, and the means by month of year over the whole history."""
    in_window = F.when(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")), F.col("quantity"))
    months = [F.avg(F.when(F.month("date") == m, F.col("quantity"))) for m in range(1, 13)]
    return history.groupBy(*SERIES_KEY).agg(F.avg(in_window).alias("mean"), F.median(in_window).alias("median"),
                                            F.array(*months).alias("by_month"))


def baseline_forecasts(levels: DataFrame, target: DataFrame) -> DataFrame:
    """``target`` (rows with a series and a date) with a column for each baseline's forecast, 0 where
    a series has no history."""
    sold = F.filter("by_month", lambda mean: mean.isNotNull())
    overall = F.try_divide(F.aggregate(sold, F.lit(0.0), lambda total, mean: total + mean), F.size(sold))
    profile = clip_lower(F.coalesce(F.try_element_at("by_month", F.month("date")), overall), 0.0)
    forecasts = {"mean": F.col("mean"), "median": F.col("median"), "month_profile": profile}
    return (target.join(levels, SERIES_KEY, "left")
            .withColumns({name: F.coalesce(value, F.lit(0.0)) for name, value in forecasts.items()}).drop("by_month"))


def backtest_baselines(sales_lines: DataFrame, month: dt.date) -> DataFrame:
    """Errors of the three baselines on the daily demand of one month, forecast from earlier lines."""
    history = sales_lines.where(F.col("date") < F.lit(month))
    recent = sales_lines.where((F.col("date") >= F.lit(month)) & (F.col("date") < F.lit(add_months(month, 1))))
    actuals = daily_demand(recent, None).withColumnRenamed("quantity", "label")
    forecasts = baseline_forecasts(baseline_levels(history, *baseline_window(month)), actuals)
    models = F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in BASELINES])
    return regression_metrics(forecasts.select("label", F.inline(models)), group_by=["model"])


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the mean, median and month-profile baselines on the last history month."""
    month = history_end(spark, data_dir).replace(day=1)
    return backtest_baselines(lines(spark, data_dir, SERIES_LINE_COLUMNS), month).select("model", "rows", "rmse", "r2")


COMPARE_BASELINES_SQL = f"""WITH {LINES_SQL},
a AS (SELECT date, store_id, item_id, sum(quantity) AS label FROM lines
      WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY 1, 2, 3),
h AS (SELECT * FROM lines WHERE date < DATE '2025-03-01'),
w AS (SELECT item_id, store_id, avg(quantity) AS mean_l, median(quantity) AS med_l FROM h
      WHERE date BETWEEN DATE '2024-05-01' AND DATE '2025-02-28' GROUP BY 1, 2),
mp AS (SELECT item_id, store_id, month(date) AS month, avg(quantity) AS q FROM h GROUP BY 1, 2, 3),
ov AS (SELECT item_id, store_id, avg(q) AS o FROM mp GROUP BY 1, 2),
p AS (SELECT a.label, coalesce(w.mean_l, 0) AS f_mean, coalesce(w.med_l, 0) AS f_median,
             coalesce(greatest(coalesce(mp.q, ov.o), 0), 0) AS f_profile
      FROM a LEFT JOIN w USING (item_id, store_id)
      LEFT JOIN mp ON mp.item_id = a.item_id AND mp.store_id = a.store_id AND mp.month = 3
      LEFT JOIN ov ON ov.item_id = a.item_id AND ov.store_id = a.store_id),
s AS (SELECT avg(label) AS mu FROM a)
SELECT 'mean' AS model, count(*)::BIGINT AS rows, sqrt(avg((f_mean - label) ^ 2)) AS rmse,
       1 - sum((f_mean - label) ^ 2) / sum((label - mu) ^ 2) AS r2 FROM p, s
UNION ALL
SELECT 'median', count(*), sqrt(avg((f_median - label) ^ 2)),
       1 - sum((f_median - label) ^ 2) / sum((label - mu) ^ 2) FROM p, s
UNION ALL
SELECT 'month_profile', count(*), sqrt(avg((f_profile - label) ^ 2)),
       1 - sum((f_profile - label) ^ 2) / sum((label - mu) ^ 2) FROM p, s"""


def rolling_forecasts(sales_lines: DataFrame, cutoffs: list[dt.date],
                      months: int = WINDOW_MONTHS) -> DataFrame:
    """Daily demand of the month after each cutoff (``label``) with its mean baseline
    (``prediction``), all cutoffs in one job.

    Each line is matched to the cutoffs whose window holds it through a join with the small
    literal cutoff table (at most ``len(cutoffs)`` copies per line), so levels for every
    cutoff come out of one grouped aggregate.  The windows' common range is a literal filter,
    which reaches the scan.
    """
    spark = sales_lines.sparkSession
    rows = [F.struct(F.lit(c).alias("cutoff"), F.lit(add_months(c, -months)).alias("w_start"))
            for c in cutoffs]
    cut = F.broadcast(spark.range(1).select(F.inline(F.array(*rows))))
    first, last, end = min(cutoffs), max(cutoffs), add_months(max(cutoffs), 1)
    history = sales_lines.where((F.col("date") >= F.lit(add_months(first, -months))) & (F.col("date") < F.lit(last)))
    levels = (history.join(cut, (F.col("date") >= F.col("w_start")) & (F.col("date") < F.col("cutoff")))
              .groupBy("cutoff", *SERIES_KEY).agg(F.avg("quantity").alias("level")))
    recent = sales_lines.where((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(end)))
    actuals = (daily_demand(recent, None).withColumn("cutoff", F.trunc("date", "month"))
               .join(F.broadcast(cut.select("cutoff")), "cutoff"))
    return (actuals.join(levels, ["cutoff", *SERIES_KEY], "left")
            .select("cutoff", *DAY_KEY, F.col("quantity").alias("label"),
                    F.coalesce("level", F.lit(0.0)).alias("prediction")))


def last_cutoffs(spark: SparkSession, data_dir: str, n: int = 3) -> list[dt.date]:
    """First days of the last ``n`` history months."""
    last_month = history_end(spark, data_dir).replace(day=1)
    return [add_months(last_month, -k) for k in reversed(range(n))]


def rolling_backtest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest of the mean baseline over the last three history months."""
    scored = rolling_forecasts(lines(spark, data_dir, SERIES_LINE_COLUMNS), last_cutoffs(spark, data_dir))
    return regression_metrics(scored, group_by=["cutoff"]).select("cutoff", "rows", "rmse", "mae")


ROLLING_BACKTEST_BASELINES_SQL = f"""WITH {LINES_SQL},
c AS (SELECT * FROM (VALUES (DATE '2025-01-01', DATE '2024-03-01'), (DATE '2025-02-01', DATE '2024-04-01'),
                            (DATE '2025-03-01', DATE '2024-05-01')) t(cutoff, w_start)),
lv AS (SELECT c.cutoff, item_id, store_id, avg(quantity) AS level FROM lines JOIN c
       ON lines.date >= c.w_start AND lines.date < c.cutoff GROUP BY 1, 2, 3),
a AS (SELECT date_trunc('month', date)::DATE AS cutoff, date, store_id, item_id, sum(quantity) AS label
      FROM lines WHERE date >= DATE '2025-01-01' AND date < DATE '2025-04-01' GROUP BY 1, 2, 3, 4)
SELECT a.cutoff, count(*)::BIGINT AS rows, sqrt(avg((coalesce(level, 0) - label) ^ 2)) AS rmse,
       avg(abs(coalesce(level, 0) - label)) AS mae
FROM a LEFT JOIN lv USING (cutoff, item_id, store_id) GROUP BY a.cutoff"""
