"""Loading helpers shared by the jobs, and the DuckDB SQL fragments their checks share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features, parse_dotted_date
from shelfcast.operators.enrich import first_catalog_rows
from shelfcast.operators.lines import read_lines
from shelfcast.sources.tables import read_table

# DuckDB SQL over views named after the tables: every line once, both channels.
LINES_SQL = """lines AS (
  SELECT DISTINCT 'offline' AS channel, row_idx, date, item_id, store_id, quantity, price_base, sum_total
  FROM store_sales
  UNION ALL
  SELECT DISTINCT 'online' AS channel, row_idx, date, item_id, store_id, quantity, price_base, sum_total
  FROM online_sales)"""

OFFLINE_LINES_SQL = """lines AS (
  SELECT DISTINCT row_idx, date, item_id, store_id, quantity, price_base, sum_total FROM store_sales)"""

DAILY_SQL = """daily AS (
  SELECT date, store_id, item_id, sum(quantity) AS quantity, median(price_base) AS price_base
  FROM lines GROUP BY date, store_id, item_id)"""

FIRST_CATALOG_SQL = """cat AS (
  SELECT item_id, dept_name, class_name FROM (
    SELECT item_id, dept_name, class_name,
           row_number() OVER (PARTITION BY item_id ORDER BY row_idx) AS rn
    FROM product_catalog) WHERE rn = 1)"""

# Calendar parts of a parsed d.M.yyyy grid date, DuckDB flavour.
GRID_SQL = """grid AS (
  SELECT row_id, item_id, store_id,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}')
              THEN try_strptime(date, '%d.%m.%Y')::DATE END AS date
  FROM forecast_grid)"""


def lines(spark: SparkSession, data_dir: str, columns=None, offline_only: bool = False) -> DataFrame:
    sources = ("store_sales",) if offline_only else ("store_sales", "online_sales")
    return read_lines(spark, data_dir, columns, sources)


def parsed_grid(spark: SparkSession, data_dir: str, with_calendar: bool = True,
                with_day: bool = True) -> DataFrame:
    """Grid rows with the ``d.M.yyyy`` date parsed and calendar parts added."""
    grid = read_table(spark, data_dir, "forecast_grid")
    out = grid.withColumn("date", parse_dotted_date("date"))
    return calendar_features(out, with_day=with_day) if with_calendar else out


def catalog_first(spark: SparkSession, data_dir: str, cols=("dept_name", "class_name")) -> DataFrame:
    return first_catalog_rows(read_table(spark, data_dir, "product_catalog"), cols)


def grid_month_start(spark: SparkSession, data_dir: str):
    """First day of the month of the earliest grid date (one scalar aggregate)."""
    grid = parsed_grid(spark, data_dir, with_calendar=False)
    return grid.agg(F.trunc(F.min("date"), "month").alias("m")).first()["m"]


def history_end(spark: SparkSession, data_dir: str):
    """The latest line date over both sources (one scalar aggregate)."""
    dates = [read_table(spark, data_dir, name).select("date") for name in ("store_sales", "online_sales")]
    return dates[0].unionByName(dates[1]).agg(F.max("date").alias("d")).first()["d"]
