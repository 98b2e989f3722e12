"""Promotions and markdowns: features of daily demand, and how much promotions move it.

A promotion row names one day of a promotion and that day's number, so the days before it
belong to the promotion as well.  Promotion rows are few and cover two weeks at most, while
sales are many: each row is spread over its days, which turns the search for a covering
promotion into a join on equal keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.demand import daily_demand
from shelfcast.plans.baselines import SERIES_LINE_COLUMNS, last_cutoffs, rolling_forecasts
from shelfcast.plans.common import DAILY_SQL, LINES_SQL, lines
from shelfcast.schemas import DAY_KEY, SERIES_KEY
from shelfcast.sources.tables import read_table


def promotion_days(promotions: DataFrame) -> DataFrame:
    """One row per (date, store, item) that a promotion covers: ``promo_day``,
    ``discount_depth`` and ``promo_type``.

    Of several covering rows the one with the earliest date counts, then the smallest
    ``row_idx``.  The depth is null where the price before is null or not above 0.
    """
    before = F.when(F.col("sale_price_before_promo") > 0, F.col("sale_price_before_promo"))
    days = (promotions.where(F.col("number_disc_day") > 0)
            .select("*", F.explode(F.sequence(F.lit(0), F.col("number_disc_day") - 1)).alias("_ago")))
    listed = F.struct(F.col("date").alias("listed"), "row_idx",
                      (F.col("number_disc_day") - F.col("_ago")).cast("int").alias("promo_day"),
                      (1 - F.col("sale_price_time_promo") / before).alias("discount_depth"),
                      F.col("promo_type_code").alias("promo_type"))
    return (days.groupBy(F.date_sub("date", F.col("_ago")).alias("date"), *SERIES_KEY)
            .agg(F.min(listed).alias("_p"))
            .select(*DAY_KEY, "_p.promo_day", "_p.discount_depth", "_p.promo_type"))


def markdown_days(markdowns: DataFrame) -> DataFrame:
    """The deepest markdown of each (date, store, item)."""
    return (markdowns.where(F.col("normal_price") > 0).groupBy(*DAY_KEY)
            .agg(F.max(1 - F.col("price") / F.col("normal_price")).alias("markdown_depth")))


def attach_promotions(daily: DataFrame, promotions: DataFrame, markdowns: DataFrame) -> DataFrame:
    """Add the promotion and markdown features; they are null on days without either."""
    return (daily.join(promotion_days(promotions), DAY_KEY, "left")
            .join(markdown_days(markdowns), DAY_KEY, "left"))


def promotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand with promotion day number, discount depth, promotion type and markdown
    depth."""
    daily = daily_demand(lines(spark, data_dir, ["date", "item_id", "store_id", "quantity", "price_base"]))
    return attach_promotions(daily, read_table(spark, data_dir, "discount_history"), read_table(spark, data_dir, "markdowns"))


COVERED_SQL = """covered AS (
  SELECT d.date, d.store_id, d.item_id,
         first(p ORDER BY p.date, p.row_idx) AS p
  FROM daily d JOIN discount_history p ON p.store_id = d.store_id AND p.item_id = d.item_id
       AND p.date - d.date >= 0 AND p.date - d.date < p.number_disc_day
  GROUP BY 1, 2, 3)"""

PROMOTION_FEATURES_SQL = f"""WITH {LINES_SQL}, {DAILY_SQL}, {COVERED_SQL},
m AS (SELECT date, store_id, item_id, max(1 - price / normal_price) AS markdown_depth FROM markdowns
      WHERE normal_price > 0 GROUP BY 1, 2, 3)
SELECT d.*, (p.number_disc_day - (p.date - d.date))::INT AS promo_day,
       CASE WHEN p.sale_price_before_promo > 0 THEN 1 - p.sale_price_time_promo / p.sale_price_before_promo END AS discount_depth,
       p.promo_type_code AS promo_type, markdown_depth
FROM daily d LEFT JOIN covered USING (date, store_id, item_id) LEFT JOIN m USING (date, store_id, item_id)"""


def promotion_uplift(daily: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per series: days sold with and without an active promotion, mean daily quantity on
    each, and the relative uplift (promotion mean / regular mean − 1)."""
    flagged = daily.join(promotion_days(promotions), DAY_KEY, "left")
    promoted = F.col("promo_day").isNotNull()
    q = F.col("quantity")
    stats = flagged.groupBy(*SERIES_KEY).agg(
        F.count_if(promoted).alias("promo_days"),
        F.avg(F.when(promoted, q)).alias("promo_mean"),
        F.count_if(~promoted).alias("regular_days"),
        F.avg(F.when(~promoted, q)).alias("regular_mean"))
    uplift = F.try_divide(F.col("promo_mean"), F.when(F.col("regular_mean") != 0, F.col("regular_mean"))) - 1
    return stats.withColumn("uplift", uplift)


def promotion_uplift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each series sells per day while promoted than otherwise."""
    daily = daily_demand(lines(spark, data_dir, SERIES_LINE_COLUMNS), None)
    return promotion_uplift(daily, read_table(spark, data_dir, "discount_history"))


PROMOTION_UPLIFT_SQL = f"""WITH {LINES_SQL}, {DAILY_SQL}, {COVERED_SQL},
f AS (SELECT d.*, p IS NOT NULL AS promo FROM daily d LEFT JOIN covered USING (date, store_id, item_id)),
s AS (SELECT item_id, store_id, count(*) FILTER (WHERE promo)::BIGINT AS promo_days,
             avg(quantity) FILTER (WHERE promo) AS promo_mean,
             count(*) FILTER (WHERE NOT promo)::BIGINT AS regular_days,
             avg(quantity) FILTER (WHERE NOT promo) AS regular_mean FROM f GROUP BY 1, 2)
SELECT *, CASE WHEN regular_mean <> 0 THEN promo_mean / regular_mean - 1 END AS uplift FROM s"""


def demand_with_promotions_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean baseline's errors over the last three history months, apart for days with
    and without a promotion."""
    scored = rolling_forecasts(lines(spark, data_dir, SERIES_LINE_COLUMNS), last_cutoffs(spark, data_dir))
    flagged = scored.join(promotion_days(read_table(spark, data_dir, "discount_history")), DAY_KEY, "left")
    error = F.col("prediction") - F.col("label")
    return (flagged.groupBy("cutoff", F.col("promo_day").isNotNull().alias("promoted"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean_actual"), F.avg("prediction").alias("mean_forecast"),
                 F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae")))


DEMAND_WITH_PROMOTIONS_BACKTEST_SQL = f"""WITH {LINES_SQL}, {DAILY_SQL}, {COVERED_SQL},
c AS (SELECT unnest([DATE '2025-01-01', DATE '2025-02-01', DATE '2025-03-01']) AS cutoff),
lv AS (SELECT c.cutoff, item_id, store_id, avg(quantity) AS level FROM lines JOIN c
       ON lines.date >= c.cutoff - INTERVAL 10 MONTH AND lines.date < c.cutoff GROUP BY 1, 2, 3),
a AS (SELECT date_trunc('month', d.date)::DATE AS cutoff, d.item_id, d.store_id, quantity, p IS NOT NULL AS promoted
      FROM daily d LEFT JOIN covered USING (date, store_id, item_id)),
e AS (SELECT a.*, coalesce(level, 0) AS forecast FROM a JOIN c USING (cutoff) LEFT JOIN lv USING (cutoff, item_id, store_id))
SELECT cutoff, promoted, count(*)::BIGINT AS rows, avg(quantity) AS mean_actual, avg(forecast) AS mean_forecast,
       sqrt(avg((forecast - quantity) ^ 2)) AS rmse, avg(abs(forecast - quantity)) AS mae FROM e GROUP BY 1, 2"""
