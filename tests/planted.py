"""Made-up retail tables with a planted demand signal, written in the layout of a data
folder so every job can run on them.

Four stores and ten items sell one line per day for 760 days.  Quantity is an item level
times a mild linear trend times (1 + weekday effect + yearly sine), lowered by price, plus
small noise.  The last 30 days form the grid and are held out of the sales tables; their
planted values are the actuals.  Extra series exercise the routing threshold: 29 and 30
lines, 30 lines on one date (a fit that must fail), a constant series, and a grid series
without history.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START = dt.date(2023, 3, 1)
DAYS = 760
HOLDOUT = 30
WEEKDAY_EFFECT = [0.0, -0.1, -0.05, 0.0, 0.15, 0.35, 0.25]


def item_id(i: int) -> str:
    return f"{0xabc000000000 + i:012x}"


def item_id_col(i):
    return F.lower(F.lpad(F.hex(F.lit(0xabc000000000) + i), 12, "0"))


def planted(spark: SparkSession) -> DataFrame:
    """Every (store, item, day) with its planted quantity and price."""
    days = spark.range(DAYS).select(F.col("id").cast("int").alias("t"))
    series = spark.range(40).select((F.col("id") % 4 + 1).cast("string").alias("store_id"),
                                    (F.col("id") / 4).cast("int").alias("i"))
    df = days.crossJoin(series).withColumn("date", F.date_add(F.lit(START), F.col("t")))
    weekday = F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_EFFECT]), F.weekday("date") + 1)
    level = F.lit(5.0) + F.col("i") * 2.0 + F.col("store_id").cast("int")
    price = F.lit(10.0) + F.col("i") + F.sin(F.col("t") / 17.0) * 0.5
    yearly = F.sin(F.lit(2 * math.pi) * F.dayofyear("date") / F.lit(365.25)) * 0.2
    noise = (F.rand(7) - 0.5) * 0.4
    qty = level * (1 + 0.0005 * F.col("t")) * (1 + weekday + yearly) - (price - 10.0) * 0.1 + noise
    return df.select("t", "date", "store_id", item_id_col(F.col("i")).alias("item_id"),
                     F.round(qty, 3).alias("quantity"), F.round(price, 2).alias("price_base"))


def write_planted_tables(spark: SparkSession, folder: str) -> dict:
    """Write the data folder; returns paths and the held-out actuals as a DataFrame."""
    os.makedirs(folder, exist_ok=True)
    p = planted(spark).persist()
    cut = DAYS - HOLDOUT
    history = p.where(F.col("t") < cut)
    extra = []
    base = dt.date(2024, 6, 1)
    for n, store in ((29, "1"), (30, "2")):
        for k in range(n):
            extra.append((base + dt.timedelta(days=k), f"{0xdef000000000 + n:012x}", store, 3.0, 4.0))
    for k in range(30):  # thirty lines on one single date: a fit must fail
        extra.append((base, f"{0xdef000000001:012x}", "3", 2.0, 4.0))
    for k in range(60):  # a constant series
        extra.append((base + dt.timedelta(days=k), f"{0xdef000000002:012x}", "4", 5.0, 4.0))
    extra_df = spark.createDataFrame(extra, "date date, item_id string, store_id string, quantity double, price_base double")
    lines = history.select("date", "item_id", "store_id", "quantity", "price_base").unionByName(extra_df)
    lines = lines.withColumns({
        "row_idx": F.monotonically_increasing_id(),
        "sum_total": F.round(F.col("quantity") * F.col("price_base"), 2),
        "loaded_at": F.col("date").cast("timestamp") + F.expr("INTERVAL 1 DAY")})
    cols = ["row_idx", "date", "item_id", "store_id", "quantity", "price_base", "sum_total", "loaded_at"]
    lines = lines.select(*cols).persist()
    offline = lines.where(F.col("row_idx") % 5 != 0)
    online = lines.where(F.col("row_idx") % 5 == 0)
    offline.coalesce(1).write.parquet(f"{folder}/store_sales.parquet")
    online.coalesce(1).write.parquet(f"{folder}/online_sales.parquet")

    grid_rows = p.where(F.col("t") >= cut).select("item_id", "store_id", "date")
    special = spark.createDataFrame(
        [(f"{0xdef000000000 + n:012x}", s) for n, s in ((29, "1"), (30, "2"))]
        + [(f"{0xdef000000001:012x}", "3"), (f"{0xdef000000002:012x}", "4"), ("0000000000ff", "1")],
        "item_id string, store_id string")
    special_days = special.crossJoin(p.where(F.col("t") >= cut).select("date").distinct())
    grid = (grid_rows.unionByName(special_days)
            .withColumn("row_id", F.row_number().over(Window.orderBy("store_id", "item_id", "date")) - 1))
    grid.select(F.col("row_id").cast("long"), "item_id", "store_id",
                F.date_format("date", "dd.MM.yyyy").alias("date")).coalesce(1) \
        .write.parquet(f"{folder}/forecast_grid.parquet")

    items = spark.range(10).select(item_id_col(F.col("id")).alias("item_id"),
                                   F.col("id").alias("row_idx"))
    items.select("row_idx", "item_id", F.lit("Dept").alias("dept_name"),
                 F.concat(F.lit("Class "), (F.col("row_idx") % 3).cast("string")).alias("class_name"),
                 F.lit(None).cast("string").alias("subclass_name"),
                 F.lit(None).cast("double").alias("weight_volume"),
                 F.lit(None).cast("double").alias("weight_netto"),
                 F.lit(None).cast("double").alias("fatness")).coalesce(1) \
        .write.parquet(f"{folder}/product_catalog.parquet")
    spark.createDataFrame([(i - 1, str(i), "div", "Big" if i % 2 else "Small", f"City{i}", 100.0 * i)
                           for i in range(1, 5)],
                          "row_idx long, store_id string, division string, format string, city string, area double") \
        .coalesce(1).write.parquet(f"{folder}/stores.parquet")
    lines.select("row_idx", "date", "item_id", "store_id", F.col("price_base").alias("price")) \
        .coalesce(1).write.parquet(f"{folder}/price_history.parquet")
    actuals = grid.join(p.select("item_id", "store_id", "date", "quantity"), ["item_id", "store_id", "date"])
    return {"folder": folder, "actuals": actuals.select("row_id", F.col("quantity").alias("actual"))}
