"""Demand tables: daily demand, per-series aggregates, totals and the rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import aggregates as agg
from shelfcast.operators.demand import daily_demand, date_continuity, lag_features, series_history
from shelfcast.operators.enrich import enrich_catalog, enrich_stores, prune_dimension
from shelfcast.plans.common import (DAILY_SQL, FIRST_CATALOG_SQL, LINES_SQL, OFFLINE_LINES_SQL,
                                    catalog_first, lines)
from shelfcast.sources.tables import read_table

PRICED = ["date", "item_id", "store_id", "quantity", "price_base"]


def daily_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed quantity and median line price per (date, store, item), channels pooled."""
    return daily_demand(lines(spark, data_dir, PRICED))


DAILY_DEMAND_SQL = f"""WITH {LINES_SQL}, {DAILY_SQL}
SELECT date, store_id, item_id, quantity, price_base FROM daily"""


def daily_demand_mean_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand with the unweighted mean line price."""
    return daily_demand(lines(spark, data_dir, PRICED), price_agg="mean")


DAILY_DEMAND_MEAN_PRICE_SQL = f"""WITH {LINES_SQL}
SELECT date, store_id, item_id, sum(quantity) AS quantity, avg(price_base) AS price_base
FROM lines GROUP BY date, store_id, item_id"""


def series_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series mean, sample deviation and max of quantity; mean and deviation of price."""
    return agg.series_stats(lines(spark, data_dir, PRICED))


SERIES_STATS_SQL = f"""WITH {LINES_SQL}
SELECT item_id, store_id, avg(quantity) AS item_store_qty_mean,
       stddev_samp(quantity) AS item_store_qty_std, max(quantity) AS item_store_qty_max,
       avg(price_base) AS item_store_price_mean, stddev_samp(price_base) AS item_store_price_std
FROM lines GROUP BY item_id, store_id"""


def series_month_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line quantity per series and month of year, with the series' line count."""
    return agg.month_profile(lines(spark, data_dir, ["date", "item_id", "store_id", "quantity"]))


SERIES_MONTH_PROFILE_SQL = f"""WITH {LINES_SQL}
SELECT item_id, store_id, CAST(month(date) AS INTEGER) AS month, avg(quantity) AS qty_mean,
       CAST(sum(count(*)) OVER (PARTITION BY item_id, store_id) AS BIGINT) AS series_rows
FROM lines GROUP BY item_id, store_id, month(date)"""


def monthly_activity_growth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity, active stores and items after trimming quantity outliers, with
    growth against the previous month present."""
    from shelfcast.operators.cleaning import trim_percentiles
    kept = trim_percentiles(lines(spark, data_dir, ["date", "item_id", "store_id", "quantity"]))
    return agg.monthly_growth(agg.monthly_activity(kept)).select(
        "month", "quantity", "stores", "items", "growth_pct")


MONTHLY_ACTIVITY_GROWTH_SQL = f"""WITH {LINES_SQL},
b AS (SELECT quantile_cont(quantity, 0.01) AS lo, quantile_cont(quantity, 0.99) AS hi FROM lines),
m AS (SELECT date_trunc('month', date)::DATE AS month, sum(quantity) AS quantity,
             count(DISTINCT store_id)::BIGINT AS stores, count(DISTINCT item_id)::BIGINT AS items
      FROM lines, b WHERE quantity BETWEEN lo AND hi GROUP BY 1)
SELECT month, quantity, stores, items,
       CASE WHEN lag(quantity) OVER (ORDER BY month) <> 0
            THEN 100.0 * (quantity - lag(quantity) OVER (ORDER BY month)) / lag(quantity) OVER (ORDER BY month)
       END AS growth_pct
FROM m"""


def daily_offline_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total offline quantity per sale date, returns included."""
    return agg.daily_totals(lines(spark, data_dir, ["date", "quantity"], offline_only=True))


DAILY_OFFLINE_TOTALS_SQL = f"""WITH {OFFLINE_LINES_SQL}
SELECT date, sum(quantity) AS quantity FROM lines GROUP BY date"""


def monthly_offline_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total offline quantity per calendar month, labelled yyyy-MM."""
    return agg.monthly_totals(lines(spark, data_dir, ["date", "quantity"], offline_only=True))


MONTHLY_OFFLINE_TOTALS_SQL = f"""WITH {OFFLINE_LINES_SQL}
SELECT strftime(date, '%Y-%m') AS month, sum(quantity) AS quantity FROM lines GROUP BY 1"""


def distinct_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series with sales and its line count over both channels."""
    return agg.distinct_series(lines(spark, data_dir, ["item_id", "store_id"]))


DISTINCT_SERIES_SQL = f"""WITH {LINES_SQL}
SELECT item_id, store_id, count(*)::BIGINT AS lines FROM lines GROUP BY item_id, store_id"""


def demand_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and lines by store, department, department and class, month, and overall."""
    return agg.demand_rollup(lines(spark, data_dir, ["date", "item_id", "store_id", "quantity"]),
                             catalog_first(spark, data_dir))


DEMAND_ROLLUP_SQL = f"""WITH {LINES_SQL}, {FIRST_CATALOG_SQL},
e AS (SELECT l.*, cat.dept_name, cat.class_name FROM lines l LEFT JOIN cat USING (item_id))
SELECT 'store' AS level, store_id, NULL::VARCHAR AS dept_name, NULL::VARCHAR AS class_name,
       NULL::DATE AS month, sum(quantity) AS quantity, count(*)::BIGINT AS lines FROM e GROUP BY store_id
UNION ALL
SELECT 'dept', NULL, dept_name, NULL, NULL, sum(quantity), count(*) FROM e GROUP BY dept_name
UNION ALL
SELECT 'dept_class', NULL, dept_name, class_name, NULL, sum(quantity), count(*) FROM e
GROUP BY dept_name, class_name
UNION ALL
SELECT 'month', NULL, NULL, NULL, date_trunc('month', date)::DATE, sum(quantity), count(*) FROM e GROUP BY 5
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, sum(quantity), count(*) FROM e"""


def seasonal_training_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums per series floored at 0.01, with month and weekday."""
    return series_history(lines(spark, data_dir, ["date", "item_id", "store_id", "quantity"]))


SEASONAL_TRAINING_HISTORY_SQL = f"""WITH {LINES_SQL},
d AS (SELECT item_id, store_id, date AS ds, sum(quantity) AS y FROM lines GROUP BY 1, 2, 3)
SELECT item_id, store_id, ds, CASE WHEN y < 0.01 THEN 0.01 ELSE y END AS y,
       CAST(month(ds) AS INTEGER) AS month, CAST(isodow(ds) - 1 AS INTEGER) AS day_of_week FROM d"""


def demand_lag_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand with 1-, 7- and 30-day lags and 7- and 30-day trailing means."""
    daily = daily_demand(lines(spark, data_dir, ["date", "item_id", "store_id", "quantity"]), None)
    return lag_features(daily)


DEMAND_LAG_FEATURES_SQL = f"""WITH {LINES_SQL},
d AS (SELECT date, store_id, item_id, sum(quantity) AS quantity FROM lines GROUP BY 1, 2, 3)
SELECT d.date, d.store_id, d.item_id, d.quantity,
  (SELECT quantity FROM d p WHERE p.item_id = d.item_id AND p.store_id = d.store_id AND p.date = d.date - 1) AS lag_1,
  (SELECT quantity FROM d p WHERE p.item_id = d.item_id AND p.store_id = d.store_id AND p.date = d.date - 7) AS lag_7,
  (SELECT quantity FROM d p WHERE p.item_id = d.item_id AND p.store_id = d.store_id AND p.date = d.date - 30) AS lag_30,
  (SELECT avg(quantity) FROM d p WHERE p.item_id = d.item_id AND p.store_id = d.store_id
     AND p.date BETWEEN d.date - 7 AND d.date - 1) AS rolling_mean_7,
  (SELECT avg(quantity) FROM d p WHERE p.item_id = d.item_id AND p.store_id = d.store_id
     AND p.date BETWEEN d.date - 30 AND d.date - 1) AS rolling_mean_30
FROM d"""


def date_continuity_check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: first and last sale day, active days and days without sales between."""
    daily = daily_demand(lines(spark, data_dir, ["date", "item_id", "store_id", "quantity"]), None)
    return date_continuity(daily)


DATE_CONTINUITY_CHECK_SQL = f"""WITH {LINES_SQL},
d AS (SELECT DISTINCT date, store_id, item_id FROM lines)
SELECT item_id, store_id, min(date) AS first_date, max(date) AS last_date,
       count(*)::BIGINT AS active_days, (max(date) - min(date) + 1 - count(*))::BIGINT AS missing_days
FROM d GROUP BY item_id, store_id"""


def enrich_daily_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand with department, class, store format and city attached."""
    daily = daily_demand(lines(spark, data_dir, PRICED))
    stores = read_table(spark, data_dir, "stores")
    out = enrich_stores(enrich_catalog(daily, catalog_first(spark, data_dir)), stores)
    return out.select("date", "store_id", "item_id", "quantity", "price_base", "dept_name",
                      "class_name", "format", "city")


ENRICH_DAILY_DEMAND_SQL = f"""WITH {LINES_SQL}, {DAILY_SQL}, {FIRST_CATALOG_SQL}
SELECT d.date, d.store_id, d.item_id, d.quantity, d.price_base, cat.dept_name, cat.class_name,
       s.format, s.city
FROM daily d LEFT JOIN cat USING (item_id) LEFT JOIN stores s USING (store_id)"""


def prune_catalog_to_sold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose item sold in either channel, unchanged and never repeated."""
    sold = [read_table(spark, data_dir, name).select("item_id") for name in ("store_sales", "online_sales")]
    return prune_dimension(read_table(spark, data_dir, "product_catalog"),
                           sold[0].unionByName(sold[1]), "item_id")


PRUNE_CATALOG_TO_SOLD_SQL = """SELECT * FROM product_catalog c
WHERE c.item_id IN (SELECT item_id FROM store_sales UNION SELECT item_id FROM online_sales)"""
