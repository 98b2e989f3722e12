"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfcast.llm.scratch import Scratch
from shelfcast.session import output_path


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table below the session's shared folder, which later steps read again."""
    path = output_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id it is linked with, itself included) for all ids in a, b.

    Each round takes the smallest component among an id's neighbours and then follows it one
    step further, so the rounds grow with the logarithm of the longest path.
    """
    scratch = Scratch(links.sparkSession, "components")
    both = scratch.write(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = scratch.write(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
                           .select("id", F.least("id", "least").alias("component")))
    while True:
        known = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        near = both.join(known, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        better = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        further = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        better = scratch.write(better.join(further, "component", "left")
                               .select("id", "old", F.least("component", "further").alias("component")))
        scratch.drop(labels)
        labels = better
        if better.where("component < old").isEmpty():
            scratch.drop(both)
            return better.select("id", "component")
