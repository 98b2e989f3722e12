"""Data quality of the sales sources month by month, and how far the grid departs from the
history that models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_of_week
from shelfcast.operators.enrich import enrich_catalog, enrich_stores
from shelfcast.operators.lines import union_channels
from shelfcast.plans.common import FIRST_CATALOG_SQL, GRID_SQL, LINES_SQL, catalog_first, parsed_grid
from shelfcast.schemas import DAY_KEY, SALES_COLUMNS
from shelfcast.sources.tables import read_table

TOTAL_TOLERANCE = 0.01      # sum_total is rounded to cents
LATE_DAYS = 1               # most lines load in the night after the sale


def line_checks() -> dict:
    """Condition under which a line fails each check that needs no other table."""
    difference = F.abs(F.col("sum_total") - F.col("quantity") * F.col("price_base"))
    return {"missing_price": F.col("price_base").isNull(),
            "missing_total": F.col("sum_total").isNull(),
            "total_mismatch": difference > TOTAL_TOLERANCE,
            "not_positive": F.col("quantity") <= 0,
            "late": F.datediff(F.to_date("loaded_at"), F.col("date")) > LATE_DAYS}


def quality_by_month(sales: DataFrame, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """Failed lines per channel, month and check, with a row for checks that nothing fails.

    ``sales`` holds the stored rows with their channel, copies included.  Counts are taken per
    item and store first, so the catalog is joined to those counts and not to the lines.
    """
    once = sales.groupBy("channel", *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    checks = line_checks()
    per_series = once.groupBy("channel", F.trunc("date", "month").alias("month"), "item_id", "store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("copies") - 1).alias("repeated"),
        *[F.count_if(failed).alias(name) for name, failed in checks.items()])
    known = (per_series
             .join(catalog.select("item_id", F.lit(True).alias("in_catalog")).distinct(), "item_id", "left")
             .join(stores.select("store_id", F.lit(True).alias("in_stores")).distinct(), "store_id", "left")
             .withColumns({"unknown_item": F.when(F.col("in_catalog").isNull(), F.col("lines")).otherwise(0),
                           "unlisted_store": F.when(F.col("in_stores").isNull(), F.col("lines")).otherwise(0)}))
    names = ["repeated", *checks, "unknown_item", "unlisted_store"]
    monthly = known.groupBy("channel", "month").agg(*[F.sum(c).alias(c) for c in ["lines", *names]])
    rows = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failed")) for c in names])
    return (monthly.select("channel", "month", "lines", F.inline(rows))
            .select("channel", "month", "check_name", "lines", "failed",
                    (F.lit(100.0) * F.col("failed") / F.col("lines")).alias("failed_pct")))


def sales_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, incomplete, inconsistent, unmatched and late lines of both channels per month."""
    sales = union_channels(*[read_table(spark, data_dir, name) for name in ("store_sales", "online_sales")])
    return quality_by_month(sales, read_table(spark, data_dir, "product_catalog"), read_table(spark, data_dir, "stores"))


SALES_QUALITY_BY_MONTH_SQL = """WITH stored AS (
  SELECT 'offline' AS channel, * FROM store_sales UNION ALL BY NAME SELECT 'online' AS channel, * FROM online_sales),
l AS (SELECT channel, row_idx, count(*) AS copies, any_value(date) AS date, any_value(item_id) AS item_id,
             any_value(store_id) AS store_id, any_value(quantity) AS quantity, any_value(price_base) AS price_base,
             any_value(sum_total) AS sum_total, any_value(loaded_at) AS loaded_at
      FROM stored GROUP BY channel, row_idx),
f AS (SELECT channel, date_trunc('month', date)::DATE AS month, unnest([
        {'check_name': 'repeated', 'failed': copies - 1},
        {'check_name': 'missing_price', 'failed': (price_base IS NULL)::BIGINT},
        {'check_name': 'missing_total', 'failed': (sum_total IS NULL)::BIGINT},
        {'check_name': 'total_mismatch', 'failed': coalesce(abs(sum_total - quantity * price_base) > 0.01, false)::BIGINT},
        {'check_name': 'not_positive', 'failed': (quantity <= 0)::BIGINT},
        {'check_name': 'unknown_item', 'failed': (item_id NOT IN (SELECT item_id FROM product_catalog))::BIGINT},
        {'check_name': 'unlisted_store', 'failed': (store_id NOT IN (SELECT store_id FROM stores))::BIGINT},
        {'check_name': 'late', 'failed': (loaded_at::DATE - date > 1)::BIGINT}], recursive := true)
      FROM l)
SELECT channel, month, check_name, count(*)::BIGINT AS lines, sum(failed)::BIGINT AS failed,
       100.0 * sum(failed) / count(*) AS failed_pct FROM f GROUP BY ALL"""


DRIFT_FEATURES = ["store_id", "item_id", "month", "day_of_week", "dept_name", "class_name", "format", "city"]


def value_counts(rows: DataFrame, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows per value of each drift feature; ``rows`` has a date, store_id and item_id.

    Rows are counted per series and calendar part before products and stores are attached.
    """
    counted = (rows.groupBy("store_id", "item_id", F.month("date").alias("month"), day_of_week("date").alias("day_of_week"))
               .agg(F.count(F.lit(1)).alias("n")))
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in DRIFT_FEATURES])
    return (enrich_stores(enrich_catalog(counted, catalog), stores).select("n", F.inline(values))
            .groupBy("feature", "value").agg(F.sum("n").alias("n")))


def distribution_drift(history: DataFrame, grid: DataFrame) -> DataFrame:
    """Distance between the value shares of two tables of (feature, value, n).

    Both sides are added up under one grouping, which treats nulls as one value and needs no
    outer join.  Where one side has no rows, shares are undefined and come out null.
    """
    both = (history.select("feature", "value", F.col("n").alias("h"), F.lit(0).cast("long").alias("g"))
            .unionByName(grid.select("feature", "value", F.lit(0).cast("long").alias("h"), F.col("n").alias("g")))
            .groupBy("feature", "value").agg(F.sum("h").alias("h"), F.sum("g").alias("g")))
    totals = both.groupBy("feature").agg(F.sum("h").alias("all_h"), F.sum("g").alias("all_g"))
    apart = F.abs(F.try_divide("h", "all_h") - F.try_divide("g", "all_g"))
    return both.join(totals, "feature").groupBy("feature").agg(
        F.count_if(F.col("h") > 0).alias("history_values"), F.count_if(F.col("g") > 0).alias("grid_values"),
        F.try_divide(F.sum(F.when(F.col("h") == 0, F.col("g")).otherwise(0)), F.max("all_g")).alias("unseen_share"),
        (F.sum(apart) / 2).alias("distance"))


def train_grid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the rows to forecast differs from the daily demand history."""
    catalog, stores = catalog_first(spark, data_dir), read_table(spark, data_dir, "stores")
    sold = [read_table(spark, data_dir, name).select(*DAY_KEY) for name in ("store_sales", "online_sales")]
    return distribution_drift(value_counts(sold[0].unionByName(sold[1]).distinct(), catalog, stores),
                              value_counts(parsed_grid(spark, data_dir, with_calendar=False), catalog, stores))


_DRIFT_VALUES = ", ".join(f"{{'feature': '{c}', 'value': {c}::VARCHAR}}" for c in DRIFT_FEATURES)
TRAIN_GRID_DRIFT_SQL = f"""WITH {LINES_SQL}, {GRID_SQL}, {FIRST_CATALOG_SQL},
r AS (SELECT DISTINCT 'h' AS side, 0 AS row_id, date, store_id, item_id FROM lines
      UNION ALL SELECT 'g', row_id, date, store_id, item_id FROM grid),
e AS (SELECT side, store_id, item_id, month(date) AS month, isodow(date) - 1 AS day_of_week, dept_name, class_name, format, city
      FROM r LEFT JOIN cat USING (item_id) LEFT JOIN stores USING (store_id)),
v AS (SELECT side, unnest([{_DRIFT_VALUES}], recursive := true) FROM e),
c AS (SELECT feature, value, count(*) FILTER (WHERE side = 'h') AS h, count(*) FILTER (WHERE side = 'g') AS g
      FROM v GROUP BY feature, value),
t AS (SELECT count(*) FILTER (WHERE side = 'h') AS all_h, count(*) FILTER (WHERE side = 'g') AS all_g FROM e)
SELECT feature, count(*) FILTER (WHERE h > 0)::BIGINT AS history_values, count(*) FILTER (WHERE g > 0)::BIGINT AS grid_values,
       sum(CASE WHEN h = 0 THEN g ELSE 0 END) / any_value(all_g) AS unseen_share, sum(abs(h / all_h - g / all_g)) / 2 AS distance
FROM c, t GROUP BY feature"""
