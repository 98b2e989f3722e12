"""Sales lines from the till and online sources.

A line is one row of a source; rows sharing the source and ``row_idx`` are repeated
deliveries of the same line and count once.  De-duplication is an aggregate: its map-side
combine collapses copies before the shuffle, so even a line delivered millions of times
costs one row per map task.  Because copies are identical rows, the readers group on every
selected column (``channel`` and ``row_idx`` included) rather than on the id alone, which
gives the same lines and lets filters on any column be pushed below the aggregate to the
parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schemas import CHANNELS, SALES_COLUMNS
from shelfcast.sources.tables import read_table

LINE_COLUMNS = ["channel", "row_idx", "date", "item_id", "store_id", "quantity", "price_base",
                "sum_total"]


def tag_channel(df: DataFrame, channel: str) -> DataFrame:
    return df.withColumn("channel", F.lit(channel))


def union_sales(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from one side is null there."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def union_channels(store_sales: DataFrame, online_sales: DataFrame) -> DataFrame:
    """Both sources with ``channel`` set to ``offline`` or ``online``; copies are kept."""
    return union_sales(tag_channel(store_sales, "offline"), tag_channel(online_sales, "online"))


def dedupe_lines(df: DataFrame, keys: Iterable[str] = ("channel", "row_idx")) -> DataFrame:
    """One row per line id; copies of a line are identical, so any copy represents it."""
    return df.dropDuplicates(list(keys))


def read_lines(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None,
               sources: Iterable[str] = ("store_sales", "online_sales")) -> DataFrame:
    """De-duplicated lines of the given sources, with ``channel`` and the chosen columns.

    Only ``row_idx`` and the requested columns are read from storage.
    """
    wanted = list(columns) if columns is not None else SALES_COLUMNS
    cols = ["row_idx"] + [c for c in wanted if c not in ("row_idx", "channel")]
    parts = [tag_channel(read_table(spark, data_dir, name).select(*cols), CHANNELS[name])
             for name in sources]
    return union_sales(*parts).distinct()
