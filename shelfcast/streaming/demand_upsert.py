"""Daily demand kept current while sales lines stream in.

Lines of both channels are read as streams, in any order and however late.  Each micro-batch
appends its lines to a table partitioned by date, computes the days it touched again from all
their lines, and replaces those days in the daily table; other days are neither read nor
written.  Copies of a line are identical rows of one day, so they are removed there and no
state outlives a batch.  A batch replayed after a failure adds such copies and replaces the
same days again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.demand import daily_demand
from shelfcast.schemas import CHANNELS, DAY_KEY, SALES
from shelfcast.session import output_path, table_source

def sales_stream(spark: SparkSession, source_dir: str, name: str, file_glob: str | None,
                 files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SALES).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    cols = ["row_idx", "date", "item_id", "store_id", "quantity", "price_base", "loaded_at"]
    return reader.load(source_dir).select(*cols).withColumn("channel", F.lit(CHANNELS[name]))


def merge_batch(table_path: str):
    """foreachBatch writer: store the batch's lines and replace the days they belong to."""
    lines_path = f"{table_path}_lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Days are few, and as literals they leave all other partitions unread.
        days = [row.date for row in batch.select("date").distinct().collect()]
        if not days:
            return
        # Rebalanced by date, small days get one file each, and large ones are split.
        batch.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(lines_path)
        stored = batch.sparkSession.read.schema(batch.schema).parquet(lines_path)
        # Lines without a date form a group of their own, as in daily_demand.
        touched = F.col("date").isin([day for day in days if day is not None])
        if None in days:
            touched = touched | F.col("date").isNull()
        (daily_demand(stored.where(touched).distinct()).hint("rebalance", "date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path))
    return write


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily table, one row per (date, store, item)."""
    schema = "store_id string, item_id string, quantity double, price_base double, date date"
    return spark.read.schema(schema).parquet(table_path).select(*DAY_KEY, "quantity", "price_base")


def start_upsert(spark: SparkSession, sources: dict[str, tuple[str, str | None]], table_path: str,
                 checkpoint: str, files_per_batch: int | None = None):
    """Start the query; ``sources`` maps a sales table name to (folder, file glob).

    All files that wait are one batch, so a day whose lines are spread over many files is
    computed once and not again for each file; ``files_per_batch`` sets smaller batches.
    """
    streams = [sales_stream(spark, folder, name, glob, files_per_batch)
               for name, (folder, glob) in sources.items()]
    lines = streams[0]
    for s in streams[1:]:
        lines = lines.unionByName(s)
    return (lines.writeStream.foreachBatch(merge_batch(table_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_demand_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sales tables of ``data_dir`` into the daily table and return it."""
    base = output_path(spark, "streams", "daily_demand")
    sources = {name: table_source(spark, data_dir, name) for name in CHANNELS}
    query = start_upsert(spark, sources, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return current_table(spark, f"{base}/table")
