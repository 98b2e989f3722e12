"""Continuous scoring of raw requests.

The stream reads request files as they land, drops repeated deliveries by keyed state on
``request_id``, scores each request with the saved forest (loaded once when the query
starts) and appends results to a parquet table.  Requests may arrive in any order, so the
de-duplication state never expires (one small entry per request id, kept in the RocksDB
state store).  The file sink and the
checkpoint make the output exactly-once across restarts: a restarted query resumes after
the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.forest import forest_model
from shelfcast.plans.scoring import score_request_rows
from shelfcast.schemas import REQUESTS
from shelfcast.session import output_path, table_source



def request_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUESTS).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def start_scoring(spark: SparkSession, data_dir: str, source_dir: str, sink: str, checkpoint: str,
                  file_glob: str | None = None, files_per_batch: int | None = None):
    """Start the scoring query over ``source_dir`` and return it (runs until sources are
    drained, then stops)."""
    model = forest_model(spark, data_dir)
    stream = request_stream(spark, source_dir, file_glob, files_per_batch)
    unique = stream.dropDuplicates(["request_id"])
    scored = score_request_rows(model, unique)
    return (scored.writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def score_requests_stream(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                          sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Drain the request source through the streaming scorer and return the sink table.

    By default the source is the data folder's ``score_requests`` table and sink and
    checkpoint are new folders under the shared folder; pass the same ``sink`` and
    ``checkpoint`` again to resume an earlier run.
    """
    base = output_path(spark, "streams", "score_requests")
    sink = sink or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    source_dir, glob = (source_dir, None) if source_dir else table_source(spark, data_dir, "score_requests")
    query = start_scoring(spark, data_dir, source_dir, sink, checkpoint, glob)
    query.awaitTermination()
    return spark.read.parquet(sink)
