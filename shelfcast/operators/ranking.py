"""Ordering, ranking and top-k."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_root


def global_row_number(df: DataFrame, order_cols, name: str = "rank") -> DataFrame:
    """1-based position of each row in the total order ``order_cols``, without one task
    holding all rows.

    Rows are range-partitioned on the order (ties of the leading column split by the later
    columns), numbered within each range, and shifted by the row counts of the earlier
    ranges; only one count per range passes through a single task.  The partitioned rows
    are checkpointed so both passes see the same assignment.
    """
    order_cols = list(order_cols)
    checkpoint_root(df.sparkSession)
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parted = (df.repartitionByRange(n_parts, *order_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    within = parted.withColumn("_pos", F.row_number().over(
        Window.partitionBy("_part").orderBy(*order_cols)))
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                            .alias("_offset"))
    return (within.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int"))
            .drop("_part", "_pos", "_offset"))


def top_items(lines: DataFrame, k: int | None = None) -> DataFrame:
    """Items ranked by total quantity, ties by item id; every item unless ``k`` is given.

    Totals are summed as decimals: sums of doubles depend on the order of the lines, and could
    rank equal totals apart.
    """
    exact = F.sum(F.col("quantity").cast("decimal(24,6)"))
    totals = lines.groupBy("item_id").agg(exact.cast("double").alias("quantity"))
    order = [F.col("quantity").desc(), F.col("item_id").asc()]
    if k is not None:
        top = totals.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
            .select("rank", "item_id", "quantity")
    return global_row_number(totals, order).select("rank", "item_id", "quantity")


def top_categories(enriched: DataFrame, dims, k: int = 5) -> DataFrame:
    """Top ``k`` values by mean quantity for each dimension, ties by value; nulls skipped.

    ``enriched`` holds partial sums ``q`` and line counts ``n``; all dimensions are grouping
    sets of one aggregate over those pre-aggregated rows, and the ranking window is
    partitioned by dimension, seeing one row per distinct value.
    """
    dims = list(dims)
    grouped = (enriched.groupingSets([[d] for d in dims], *dims)
               .agg((F.sum("q") / F.sum("n")).alias("mean_quantity"), F.grouping_id().alias("_gid")))
    width = len(dims)
    dimension, value = None, None
    for pos, d in enumerate(dims):
        gid = (1 << width) - 1 - (1 << (width - 1 - pos))
        dimension = (F.when(F.col("_gid") == gid, F.lit(d)) if dimension is None
                     else dimension.when(F.col("_gid") == gid, F.lit(d)))
        value = (F.when(F.col("_gid") == gid, F.col(d).cast("string")) if value is None
                 else value.when(F.col("_gid") == gid, F.col(d).cast("string")))
    out = grouped.select(dimension.alias("dimension"), value.alias("value"), "mean_quantity") \
        .where(F.col("value").isNotNull())
    w = Window.partitionBy("dimension").orderBy(F.col("mean_quantity").desc(), F.col("value").asc())
    return (out.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("dimension", "rank", "value", "mean_quantity"))


def first_series(grid: DataFrame, n: int = 3000, order_by: str = "row_id") -> DataFrame:
    """The first ``n`` distinct series in order of appearance (smallest ``order_by``)."""
    firsts = grid.groupBy("store_id", "item_id").agg(F.min(order_by).alias("first_row_id"))
    top = firsts.orderBy("first_row_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("first_row_id")).cast("int").alias("rank"),
                      "store_id", "item_id", "first_row_id")


def preview(df: DataFrame, order_by, n: int = 5, tail: bool = False) -> DataFrame:
    """First or last ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    cols = [F.col(c).desc() if tail else F.col(c).asc() for c in order_by]
    return df.orderBy(*cols).limit(n)


def sample_first_rows(lines: DataFrame, groups, n: int = 10_000, key: str = "row_idx",
                      by: str = "channel") -> DataFrame:
    """The ``n`` rows with the smallest ``key`` for each value of ``by`` in ``groups``.

    One top-k per group: every task keeps its ``n`` smallest rows, and only those are merged.
    """
    tops = [lines.where(F.col(by) == group).orderBy(key).limit(n) for group in groups]
    return reduce(DataFrame.unionByName, tops)
