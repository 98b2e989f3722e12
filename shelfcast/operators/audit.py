"""Output audits: implausible values and id coverage of a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_forecast(forecast: DataFrame, large: float = 1000.0, value_col: str = "quantity") -> DataFrame:
    """Counts of rows, negative, zero, large and missing values, and distinct series."""
    q = F.col(value_col)
    return forecast.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(q < 0).alias("negative"),
        F.count_if(q == 0).alias("zero"),
        F.count_if(q > large).alias("large"),
        F.count_if(q.isNull()).alias("missing"),
        F.count_distinct("item_id", "store_id").alias("series"),
    )


def reconcile_row_ids(forecast: DataFrame, template: DataFrame, examples: int = 5) -> DataFrame:
    """Ids missing from the forecast and extra in it, compared as decimal text.

    Each direction is an anti join of distinct ids; the examples are the numerically
    smallest few, taken by a top-k (each task keeps ``examples`` rows) rather than a sort or
    collection of all ids.
    """
    f_ids = forecast.select(F.col("row_id").cast("string").alias("id")).distinct()
    t_ids = template.select(F.col("row_id").cast("string").alias("id")).distinct()
    return _summary(t_ids.join(f_ids, "id", "left_anti"), "missing_from_forecast", examples) \
        .unionByName(_summary(f_ids.join(t_ids, "id", "left_anti"), "extra_in_forecast", examples))


def _summary(ids: DataFrame, direction: str, examples: int) -> DataFrame:
    num = F.col("id").cast("decimal(38,0)")
    count = ids.agg(F.count(F.lit(1)).alias("count"))
    first = (ids.orderBy(num, F.col("id")).limit(examples)
             .agg(F.collect_list(F.struct(num.alias("n"), F.col("id").alias("s"))).alias("_ex")))
    return count.crossJoin(first).select(
        F.lit(direction).alias("direction"), "count",
        F.transform(F.array_sort("_ex"), lambda x: x["s"]).alias("examples"))
