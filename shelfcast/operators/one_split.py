"""A regression tree of one split over category columns, from sums per category value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


@dataclass
class OneSplitTree:
    """Rows whose ``column`` has one of the low ``values`` get ``low``, all others ``high``."""
    column: str
    values: DataFrame
    low: float
    high: float

    def transform(self, df: DataFrame) -> DataFrame:
        joined = df.join(self.values, F.col(self.column).eqNullSafe(F.col("_value")), "left")
        return joined.withColumn("prediction", F.when(F.col("_value_known"), self.low).otherwise(self.high)).drop("_value", "_value_known")


def fit_one_split(train: DataFrame, columns: list[str], label: str) -> OneSplitTree:
    """The split with the lowest squared error over all columns and all groups of their values.

    The best group of a column is always a run of its values in the order of their mean label,
    so sums per value decide, however many values there are.  Ties go to the earlier column;
    values not seen in training join the higher side.
    """
    sums = (train.groupingSets([[c] for c in columns], *columns)
            .agg(F.grouping_id().alias("_set"), F.count(label).alias("n"), F.sum(label).alias("total")))
    every = (1 << len(columns)) - 1
    place = F.coalesce(*[F.when(F.col("_set") == every ^ (1 << (len(columns) - 1 - i)), i) for i in range(len(columns))])
    means = (sums.select(place.alias("place"), F.coalesce(*columns).alias("_value"), "n", "total", (F.col("total") / F.col("n")).alias("mean"))
             .persist())
    # Values are put in order in many ranges at a time: a range's sums start from those before it.
    bounds = sorted(set(means.approxQuantile("mean", [i / RANGES for i in range(1, RANGES)], 0.5 / RANGES)))
    ordered = means.withColumn("range", sum([(F.col("mean") > b).cast("int") for b in bounds], F.lit(0)))
    ranges = ordered.groupBy("place", "range").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    before = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("place")
    starts = ranges.select("place", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")],
                          *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "total")])
    so_far = Window.partitionBy("place", "range").orderBy("mean", "_value").rowsBetween(Window.unboundedPreceding, 0)
    low_n, low_total = (F.sum(c).over(so_far) + F.col(f"{c}_before") for c in ("n", "total"))
    n, low = F.col("n_all"), F.col("low_n")
    cuts = (ordered.join(F.broadcast(starts), ["place", "range"]).withColumns({"low_n": low_n, "low_total": low_total})
            .withColumn("gain", F.when(low < n, (F.col("low_total") * n - F.col("total_all") * low) ** 2 / (low.cast("double") * (n - low) * n))))
    best = cuts.orderBy(F.desc_nulls_last("gain"), "place", "mean", "_value").first()
    if best.gain is None:
        mean = best.total_all / best.n_all
        return OneSplitTree(columns[0], ordered.select("_value", F.lit(True).alias("_value_known")).limit(0), mean, mean)
    low_values = ordered.where((F.col("place") == best.place) & (
        (F.col("mean") < best["mean"]) | (F.col("mean") == best["mean"]) & (F.col("_value").isNull() | (F.col("_value") <= F.lit(best["_value"])))))
    return OneSplitTree(columns[best.place], low_values.select("_value", F.lit(True).alias("_value_known")), best.low_total / best.low_n,
                        (best.total_all - best.low_total) / (best.n_all - best.low_n))
