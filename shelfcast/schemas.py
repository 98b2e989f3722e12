"""Declared schemas of the retail tables.

Ids are text from ingestion on (``item_id`` is 12 hex digits, ``store_id`` a number written
as text), so nothing is ever inferred.  ``row_idx`` is the source export's line index and,
within one source, identifies a line: rows sharing it are repeated deliveries.
"""

from pyspark.sql import types as T

SALES_COLUMNS = ["row_idx", "date", "item_id", "store_id", "quantity", "price_base",
                 "sum_total", "loaded_at"]

SALES = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("price_base", T.DoubleType()),
    T.StructField("sum_total", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CATALOG = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("subclass_name", T.StringType()),
    T.StructField("weight_volume", T.DoubleType()),
    T.StructField("weight_netto", T.DoubleType()),
    T.StructField("fatness", T.DoubleType()),
])

STORES = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("area", T.DoubleType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

DISCOUNT_HISTORY = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("sale_price_before_promo", T.DoubleType()),
    T.StructField("sale_price_time_promo", T.DoubleType()),
    T.StructField("promo_type_code", T.StringType()),
    T.StructField("number_disc_day", T.IntegerType()),
])

MARKDOWNS = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("normal_price", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
])

ASSORTMENT = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

GRID = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "store_sales": SALES,
    "online_sales": SALES,
    "product_catalog": CATALOG,
    "stores": STORES,
    "price_history": PRICE_HISTORY,
    "discount_history": DISCOUNT_HISTORY,
    "markdowns": MARKDOWNS,
    "assortment_matrix": ASSORTMENT,
    "forecast_grid": GRID,
    "score_requests": REQUESTS,
}

# Tables whose first column is the export's row index rather than data.
INDEXED_TABLES = ["store_sales", "online_sales", "product_catalog", "stores", "price_history",
                  "discount_history", "markdowns", "assortment_matrix"]

# The nine input tables that the profiling jobs describe, in report order.
PROFILED_TABLES = ["store_sales", "online_sales", "product_catalog", "stores", "price_history",
                   "discount_history", "markdowns", "assortment_matrix", "forecast_grid"]

CHANNELS = {"store_sales": "offline", "online_sales": "online"}

SERIES_KEY = ["item_id", "store_id"]
DAY_KEY = ["date", "store_id", "item_id"]
