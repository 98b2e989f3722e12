"""Seeded splits of daily demand and the category codes and vocabulary models learn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.enrich import enrich_stores, fill_unknown
from shelfcast.operators.ranking import global_row_number
from shelfcast.operators.splits import holdout_split, train_val_test_split
from shelfcast.plans.common import FIRST_CATALOG_SQL, LINES_SQL, catalog_first, lines
from shelfcast.schemas import DAY_KEY
from shelfcast.sources.tables import read_table

SEED = 42
KEY_COLUMNS = ["date", "item_id", "store_id", "quantity"]

# Hash of the seed and row key as a fraction of 2^32, DuckDB flavour.
_UNIT_SQL = ("('0x' || substr(md5('42||' || strftime(date, '%Y-%m-%d') || '|' || store_id || '|' || item_id), 1, 8))"
             "::BIGINT / 4294967296.0")


def holdout_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test split of daily demand rows by row key."""
    daily = daily_demand(lines(spark, data_dir, KEY_COLUMNS), None)
    return holdout_split(daily, DAY_KEY, 0.2, SEED).select(*DAY_KEY, "split")


HOLDOUT_SPLIT_SQL = f"""WITH {LINES_SQL},
d AS (SELECT DISTINCT date, store_id, item_id FROM lines)
SELECT date, store_id, item_id, CASE WHEN {_UNIT_SQL} < 0.2 THEN 'test' ELSE 'train' END AS split FROM d"""


def train_val_test_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded nested 60/20/20 split of positive daily demand rows."""
    daily = daily_demand(lines(spark, data_dir, KEY_COLUMNS), None).where(F.col("quantity") > 0)
    return train_val_test_split(daily, DAY_KEY, (0.6, 0.2, 0.2), SEED).select(*DAY_KEY, "split")


TRAIN_VAL_TEST_SPLIT_SQL = f"""WITH {LINES_SQL},
d AS (SELECT date, store_id, item_id FROM lines GROUP BY 1, 2, 3 HAVING sum(quantity) > 0)
SELECT date, store_id, item_id,
       CASE WHEN {_UNIT_SQL} < 0.2 THEN 'test' WHEN {_UNIT_SQL} < 0.4 THEN 'validation' ELSE 'train' END AS split
FROM d"""


CATEGORY_COLUMNS = ["dept_name", "class_name", "format", "city"]


def category_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based codes of department, class, format and city values occurring in the lines,
    in code-point order; nulls get no code."""
    series = lines(spark, data_dir, ["item_id", "store_id"]).select("item_id", "store_id").distinct()
    cat = fill_unknown(catalog_first(spark, data_dir), ["dept_name", "class_name"])
    enriched = enrich_stores(series.join(cat, "item_id", "left"), read_table(spark, data_dir, "stores"))
    values = enriched.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS]))
        .alias("e")).select("e.*").where(F.col("value").isNotNull()).distinct()
    by_column = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("idx", (F.row_number().over(by_column) - 1).cast("int"))


CATEGORY_INDEX_SQL = f"""WITH {LINES_SQL}, {FIRST_CATALOG_SQL},
s AS (SELECT DISTINCT item_id, store_id FROM lines),
e AS (SELECT CASE WHEN cat.item_id IS NOT NULL THEN coalesce(cat.dept_name, 'Unknown') END AS dept_name,
             CASE WHEN cat.item_id IS NOT NULL THEN coalesce(cat.class_name, 'Unknown') END AS class_name,
             st.format, st.city
      FROM s LEFT JOIN cat USING (item_id) LEFT JOIN stores st USING (store_id)),
v AS (SELECT DISTINCT 'dept_name' AS column_name, dept_name AS value FROM e WHERE dept_name IS NOT NULL
      UNION SELECT DISTINCT 'class_name', class_name FROM e WHERE class_name IS NOT NULL
      UNION SELECT DISTINCT 'format', format FROM e WHERE format IS NOT NULL
      UNION SELECT DISTINCT 'city', city FROM e WHERE city IS NOT NULL)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS idx FROM v"""


VOCABULARY_COLUMNS = ["day_of_week", "item_id", "month", "store_id", "year"]


def one_hot_vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot slots learned from the forest's training rows: ``column=value`` names in
    code-point order with their 0-based positions."""
    daily = daily_demand(lines(spark, data_dir, KEY_COLUMNS), None)
    train = holdout_split(daily, DAY_KEY, 0.2, SEED).where(F.col("split") == "train")
    train = calendar_features(train)
    values = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in VOCABULARY_COLUMNS])).alias("e")).select("e.*").distinct()
    features = values.withColumn("feature", F.concat_ws("=", "column_name", "value"))
    ranked = global_row_number(features, [F.col("feature")], "position")
    return ranked.select("feature", "column_name", "value",
                         (F.col("position") - 1).cast("int").alias("position"))


ONE_HOT_VOCABULARY_SQL = f"""WITH {LINES_SQL},
d AS (SELECT DISTINCT date, store_id, item_id FROM lines),
t AS (SELECT * FROM d WHERE {_UNIT_SQL} >= 0.2),
v AS (SELECT DISTINCT 'day_of_week' AS column_name, (isodow(date) - 1)::VARCHAR AS value FROM t
      UNION SELECT DISTINCT 'item_id', item_id FROM t
      UNION SELECT DISTINCT 'month', month(date)::VARCHAR FROM t
      UNION SELECT DISTINCT 'store_id', store_id FROM t
      UNION SELECT DISTINCT 'year', year(date)::VARCHAR FROM t)
SELECT column_name || '=' || value AS feature, column_name, value,
       (row_number() OVER (ORDER BY column_name || '=' || value) - 1)::INT AS position FROM v"""
