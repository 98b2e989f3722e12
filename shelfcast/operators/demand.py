"""Daily demand and per-series daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_of_week
from shelfcast.functions.numeric import clip_lower
from shelfcast.schemas import DAY_KEY, SERIES_KEY


def daily_demand(lines: DataFrame, price_agg: str | None = "median") -> DataFrame:
    """Per (date, store, item): summed quantity and the median or mean line price
    (``price_agg=None`` leaves the price out).

    Both aggregates combine map-side (the median keeps a value-to-count map), so a hot
    (date, store, item) key never reaches one reducer as raw lines.
    """
    if price_agg is None:
        return lines.groupBy(*DAY_KEY).agg(F.sum("quantity").alias("quantity")) \
            .select(*DAY_KEY, "quantity")
    if price_agg == "median":
        price = F.median("price_base")
    elif price_agg == "mean":
        price = F.avg("price_base")
    else:
        raise ValueError("price_agg must be 'median' or 'mean'")
    return (lines.groupBy(*DAY_KEY)
            .agg(F.sum("quantity").alias("quantity"), price.alias("price_base"))
            .select(*DAY_KEY, "quantity", "price_base"))


def series_history(lines: DataFrame, floor: float = 0.01) -> DataFrame:
    """Daily history per series for seasonal fits: ``ds``, ``y`` floored, month, weekday."""
    daily = lines.groupBy(*SERIES_KEY, F.col("date").alias("ds")).agg(F.sum("quantity").alias("y"))
    return daily.select(*SERIES_KEY, "ds", clip_lower("y", floor).alias("y"),
                        F.month("ds").alias("month"), day_of_week("ds").alias("day_of_week"))


def lag_features(daily: DataFrame, lags=(1, 7, 30), windows=(7, 30)) -> DataFrame:
    """Quantity on exactly ``date - k`` and the mean over the previous ``w`` days.

    Days are gap-aware: the frame is a range over day numbers, so a missing day shortens a
    window instead of shifting it.  Windows are partitioned by series, so the work splits by
    series; a series holds at most one row per day, which bounds every partition.
    """
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")).cast("long")
    df = daily.withColumn("_day", day_no)
    ordered = Window.partitionBy(*SERIES_KEY).orderBy("_day")
    cols = {}
    for k in lags:
        cols[f"lag_{k}"] = F.first("quantity").over(ordered.rangeBetween(-k, -k))
    for w in windows:
        cols[f"rolling_mean_{w}"] = F.avg("quantity").over(ordered.rangeBetween(-w, -1))
    return df.withColumns(cols).drop("_day")


def date_continuity(daily: DataFrame) -> DataFrame:
    """Per series: first and last day, active days and days without sales in between."""
    return (daily.groupBy(*SERIES_KEY)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("active_days"))
            .withColumn("missing_days",
                        (F.datediff("last_date", "first_date") + 1 - F.col("active_days")).cast("bigint")))
