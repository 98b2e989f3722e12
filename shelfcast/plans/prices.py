"""Price jobs: last shelf price, median fallbacks and grid price imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import prices
from shelfcast.operators.demand import daily_demand
from shelfcast.plans.common import DAILY_SQL, FIRST_CATALOG_SQL, LINES_SQL, lines
from shelfcast.sources.tables import read_table

PRICED = ["date", "item_id", "store_id", "quantity", "price_base"]


def last_price_per_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null shelf price per series; the higher price wins a same-day tie."""
    return prices.last_price(read_table(spark, data_dir, "price_history"))


LAST_PRICE_PER_SERIES_SQL = """WITH p AS (SELECT * FROM price_history WHERE price IS NOT NULL),
m AS (SELECT item_id, store_id, max(date) AS last_date FROM p GROUP BY 1, 2)
SELECT m.item_id, m.store_id, m.last_date, max(p.price) AS price
FROM m JOIN p ON p.item_id = m.item_id AND p.store_id = m.store_id AND p.date = m.last_date
GROUP BY 1, 2, 3"""


def grid_last_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid row with its series' last shelf price, null when there is none."""
    grid = read_table(spark, data_dir, "forecast_grid").select("row_id", "item_id", "store_id")
    return prices.attach_last_price(grid, read_table(spark, data_dir, "price_history")).select(
        "row_id", "item_id", "store_id", "price", "has_price")


GRID_LAST_PRICE_SQL = f"""WITH lp AS ({LAST_PRICE_PER_SERIES_SQL})
SELECT g.row_id, g.item_id, g.store_id, lp.price, lp.price IS NOT NULL AS has_price
FROM forecast_grid g LEFT JOIN lp USING (item_id, store_id)"""


def _levels(spark: SparkSession, data_dir: str, approx: bool) -> DataFrame:
    daily = daily_demand(lines(spark, data_dir, PRICED))
    return prices.median_price_levels(daily, read_table(spark, data_dir, "product_catalog"), approx)


def median_price_levels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median daily price by item, department and class, department and overall."""
    return _levels(spark, data_dir, approx=False)


MEDIAN_PRICE_LEVELS_SQL = f"""WITH {LINES_SQL}, {DAILY_SQL}, {FIRST_CATALOG_SQL},
v AS (SELECT d.item_id, d.price_base, c.item_id IS NOT NULL AS listed,
             coalesce(c.dept_name, 'Unknown') AS dept_name, coalesce(c.class_name, 'Unknown') AS class_name
      FROM daily d LEFT JOIN cat c USING (item_id) WHERE d.price_base IS NOT NULL)
SELECT 'item' AS level, item_id, NULL::VARCHAR AS dept_name, NULL::VARCHAR AS class_name,
       median(price_base) AS median_price FROM v GROUP BY item_id
UNION ALL
SELECT 'dept_class', NULL, dept_name, class_name, median(price_base) FROM v WHERE listed GROUP BY 3, 4
UNION ALL
SELECT 'dept', NULL, dept_name, NULL, median(price_base) FROM v WHERE listed GROUP BY 3
UNION ALL
SELECT 'global', NULL, NULL, NULL, median(price_base) FROM v HAVING count(*) > 0"""


def approx_price_levels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price levels from mergeable quantile sketches (rank error 1/10,000)."""
    return _levels(spark, data_dir, approx=True)


def impute_grid_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price for every grid row from the first available level, naming the level used."""
    grid = read_table(spark, data_dir, "forecast_grid").select("row_id", "item_id", "store_id")
    out = prices.impute_price(grid, read_table(spark, data_dir, "price_history"),
                              _levels(spark, data_dir, approx=False),
                              read_table(spark, data_dir, "product_catalog"))
    return out.select("row_id", "price_base", "price_source")


IMPUTE_GRID_PRICE_SQL = f"""WITH lvl AS ({MEDIAN_PRICE_LEVELS_SQL}),
lp AS ({LAST_PRICE_PER_SERIES_SQL}),
{FIRST_CATALOG_SQL},
g AS (SELECT g.row_id, g.item_id, g.store_id, lp.price AS last_p,
             coalesce(c.dept_name, 'Unknown') AS dept_name, coalesce(c.class_name, 'Unknown') AS class_name,
             c.item_id IS NOT NULL AS listed
      FROM forecast_grid g LEFT JOIN lp USING (item_id, store_id) LEFT JOIN cat c ON c.item_id = g.item_id),
j AS (SELECT g.row_id, g.last_p,
             (SELECT median_price FROM lvl WHERE level = 'item' AND lvl.item_id = g.item_id) AS item_p,
             CASE WHEN listed THEN (SELECT median_price FROM lvl WHERE level = 'dept_class'
                  AND lvl.dept_name = g.dept_name AND lvl.class_name = g.class_name) END AS dc_p,
             CASE WHEN listed THEN (SELECT median_price FROM lvl WHERE level = 'dept'
                  AND lvl.dept_name = g.dept_name) END AS d_p,
             (SELECT median_price FROM lvl WHERE level = 'global') AS g_p
      FROM g)
SELECT row_id, coalesce(last_p, item_p, dc_p, d_p, g_p) AS price_base,
       CASE WHEN last_p IS NOT NULL THEN 'last_price' WHEN item_p IS NOT NULL THEN 'item_median'
            WHEN dc_p IS NOT NULL THEN 'dept_class_median' WHEN d_p IS NOT NULL THEN 'dept_median'
            WHEN g_p IS NOT NULL THEN 'global_median' END AS price_source
FROM j"""
