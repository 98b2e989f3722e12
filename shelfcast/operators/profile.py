"""Profiling aggregates: the tables behind the charts and printouts of data exploration.

Each profile is a single aggregate pass (plus one for cut points where needed) that
returns a small long-format table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.dates import day_of_week
from shelfcast.session import checkpoint_root


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and, per column, its type and non-null count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}")
                                                 for i, c in enumerate(df.columns)]
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"))
               for i, c in enumerate(df.columns)]
    return (df.agg(*aggs)
            .select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                    F.inline(F.array(*entries)))
            .select("table_name", "column_name", "data_type", "rows", "non_null"))


def missing_values(profile: DataFrame, only_missing: bool = True) -> DataFrame:
    """Null count and percentage per column, from a :func:`profile_table` result."""
    out = profile.select("table_name", "column_name",
                         (F.col("rows") - F.col("non_null")).alias("nulls"),
                         F.try_divide((F.col("rows") - F.col("non_null")) * 100.0,
                                      F.col("rows")).alias("null_pct"))
    return out.where(F.col("nulls") > 0) if only_missing else out


def _ranked_values(values: DataFrame) -> DataFrame:
    """Different values of (column_name, value) rows, each with its ``rows``, and ``up_to``, the
    number of non-null values of its column that are not larger.

    Values are counted, then dealt into ranges that are numbered on their own; only one row per
    range and column goes through a single task.  ``total`` and ``mean`` describe the column.
    """
    checkpoint_root(values.sparkSession)
    counted = (values.groupBy("column_name", "value")
               .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("n"))
               .repartitionByRange("column_name", "value")
               .withColumn("range", F.spark_partition_id()).checkpoint())
    column = Window.partitionBy("column_name")
    ranges = (counted.groupBy("column_name", "range")
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("sum"))
              .select("column_name", "range", F.sum("n").over(column).alias("total"),
                      (F.sum("n").over(column.orderBy("range")) - F.col("n")).alias("before"),
                      F.try_divide(F.sum("sum").over(column), F.sum("n").over(column)).alias("mean")))
    within = F.sum("n").over(Window.partitionBy("column_name", "range").orderBy("value"))
    return (counted.join(F.broadcast(ranges), ["column_name", "range"])
            .withColumn("up_to", F.col("before") + within))


def _percentile(share: float) -> Column:
    """Interpolated percentile, as an aggregate over :func:`_ranked_values`."""
    position = (F.col("total") - 1) * share

    def value_at(place: Column) -> Column:
        return F.min(F.when(F.col("up_to") > place, F.col("value")))

    low, high = value_at(F.floor(position)), value_at(F.ceil(position))
    part = F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise(low * (1 - part) + high * part)


def describe(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in cols))
    squares = F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2)
    found = (_ranked_values(df.select(F.inline(cells))).groupBy("column_name")
             .agg(F.sum("n").alias("count"), F.max("mean").alias("mean"),
                  F.sqrt(F.try_divide(squares, F.sum("n") - 1)).alias("std"), F.min("value").alias("min"),
                  _percentile(0.25).alias("p25"), _percentile(0.5).alias("p50"),
                  _percentile(0.75).alias("p75"), F.max("value").alias("max")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").withColumn("count", F.coalesce("count", F.lit(0)))


def column_cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-null values per column and the total row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_distinct(c).alias(f"_d{i}")
                                                 for i, c in enumerate(df.columns)]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("distinct"))
               for i, c in enumerate(df.columns)]
    return (df.agg(*aggs).select(F.inline(F.array(*entries)), F.col("_rows").alias("rows")))


def histogram(spark: SparkSession, df: DataFrame, col: str = "quantity", bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; the last bin also holds the maximum.

    Every bin is listed, empty ones with count 0, by a left join from the literal range
    of bin numbers.  A constant column gives one bin.
    """
    stats = df.agg(F.min(col).alias("_min"), F.max(col).alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(bins)
    nbins = F.when(F.col("_max") > F.col("_min"), F.lit(bins)).otherwise(F.lit(1))
    binned = (df.select(col).crossJoin(F.broadcast(stats))
              .select(F.when(F.col("_max") > F.col("_min"),
                             F.least(F.floor((F.col(col) - F.col("_min")) / width), F.lit(bins - 1)))
                      .otherwise(F.lit(0)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    frame = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
             .crossJoin(F.broadcast(stats.where(F.col("_min").isNotNull())))
             .where(F.col("bin") < nbins))
    return (frame.join(binned, "bin", "left")
            .select("bin",
                    (F.col("_min") + F.col("bin") * width).alias("lo"),
                    F.when(F.col("_max") > F.col("_min"), F.col("_min") + (F.col("bin") + 1) * width)
                    .otherwise(F.col("_max")).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, col: str = "quantity", by: str = "channel") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count.

    The per-group quartiles (one row per group) are joined back for one conditional
    aggregate; values outside the fences are exactly those beyond the whiskers.
    """
    quart = (df.groupBy(by).agg(F.percentile(col, [0.25, 0.5, 0.75]).alias("_q"))
             .select(by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    fenced = quart.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                                "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    x = F.col(col)
    stats = (df.select(by, col).join(F.broadcast(fenced.select(by, "_lo", "_hi")), by)
             .groupBy(by).agg(
                 F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
                 F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
                 F.count(F.when((x < F.col("_lo")) | (x > F.col("_hi")), True)).alias("outliers")))
    return quart.join(stats, by).select(by, "q1", "median", "q3", "lower_whisker",
                                        "upper_whisker", "outliers")


CORRELATION_VARIABLES = ["quantity", "price_base", "sum_total", "year", "month", "day",
                         "day_of_week"]


def correlation_matrix(lines: DataFrame, cols=None, trim=(0.01, 0.99)) -> DataFrame:
    """Pairwise Pearson correlations on all lines and on quantity-trimmed lines, each pair
    over the rows where both values are present; null for a constant column or fewer than
    two rows.

    One pass computes moment sums (count, sums, cross products) grouped by which variables
    are null and whether the line is kept by the trim: at most 2^(nullable + 1) groups of a
    few dozen sums, small enough for whole-stage codegen.  Values are shifted by their means
    first so the sums stay numerically stable.  Each pair then combines the groups where
    both of its variables are present.  The trim bounds and the means come from one earlier
    aggregate.
    """
    cols = cols or CORRELATION_VARIABLES
    spark = lines.sparkSession
    d = F.col("date")
    df = lines.withColumns({"year": F.year(d).cast("double"), "month": F.month(d).cast("double"),
                            "day": F.dayofmonth(d).cast("double"),
                            "day_of_week": day_of_week(d).cast("double")})
    first = df.agg(F.percentile("quantity", [trim[0], trim[1]]).alias("_cuts"),
                   *[F.avg(c).alias(f"_mu_{c}") for c in cols]).first()
    lo, hi = (first["_cuts"] or [None, None])[:2]
    shift = {c: first[f"_mu_{c}"] or 0.0 for c in cols}
    x = {c: F.col(c).cast("double") - F.lit(shift[c]) for c in cols}
    keys = [F.col(c).isNull().alias(f"_null_{c}") for c in cols] + [
        F.col("quantity").between(F.lit(lo), F.lit(hi)).alias("_kept")]
    sums = [F.count(F.lit(1)).alias("n")] + [F.sum(x[c]).alias(f"s_{c}") for c in cols]
    sums += [f(c).cast("double").alias(f"{name}_{c}") for c in cols for name, f in (("least", F.min), ("most", F.max))]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            sums.append(F.sum(x[a] * x[b]).alias(f"p_{a}_{b}"))
    groups = df.groupBy(*keys).agg(*sums).collect()

    def corr_of(a, b, trimmed):
        rows = [g for g in groups if not g[f"_null_{a}"] and not g[f"_null_{b}"]
                and (not trimmed or g["_kept"])]
        n = sum(g["n"] for g in rows)
        # Rounded sums cannot tell a constant from a nearly constant variable; its range can.
        constant = [min(g[f"least_{c}"] for g in rows) == max(g[f"most_{c}"] for g in rows) for c in (a, b) if rows]
        if n < 2 or any(constant):
            return None
        sa, sb = sum(g[f"s_{a}"] for g in rows), sum(g[f"s_{b}"] for g in rows)
        key = lambda u, v: f"p_{u}_{v}" if cols.index(u) <= cols.index(v) else f"p_{v}_{u}"
        sab = sum(g[key(a, b)] for g in rows)
        saa, sbb = sum(g[key(a, a)] for g in rows), sum(g[key(b, b)] for g in rows)
        cov, va, vb = sab - sa * sb / n, saa - sa * sa / n, sbb - sb * sb / n
        if va <= 0 or vb <= 0:
            return None
        return max(-1.0, min(1.0, cov / (va * vb) ** 0.5))

    out = [(trimmed, a, b, corr_of(a, b, trimmed)) for trimmed in (False, True)
           for a in cols for b in cols]
    schema = T.StructType([T.StructField("trimmed", T.BooleanType()),
                           T.StructField("col_a", T.StringType()),
                           T.StructField("col_b", T.StringType()),
                           T.StructField("corr", T.DoubleType())])
    return spark.createDataFrame(out, schema)


def value_range(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"),
                  F.max("date").alias("max_date"), F.min("quantity").alias("min_quantity"),
                  F.max("quantity").alias("max_quantity"))


def item_total_iqr(lines: DataFrame) -> DataFrame:
    """Quartiles and IQR of per-item total quantity."""
    totals = lines.groupBy("item_id").agg(F.sum("quantity").cast("double").alias("value"))
    return (_ranked_values(totals.select(F.lit("total").alias("column_name"), "value"))
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("items"), _percentile(0.25).alias("q1"),
                 _percentile(0.75).alias("q3"))
            .withColumn("iqr", F.col("q3") - F.col("q1")))
