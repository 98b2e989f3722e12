"""Prepare a document table for training: identify, thin out, decontaminate, redact, encode.

Each stage reads what the one before it kept, as a Parquet table below the session's shared
folder, and its decisions take effect there: a document that is dropped or changed stays so.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfcast.llm import benchmark_overlap, language_id, near_duplicates, piece_codec, secret_scan
from shelfcast.session import output_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    model = language_id.fit_on(docs, docs)
    return language_id.identify(docs, model).where("lang_accepted").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of an evaluation item."""
    return benchmark_overlap.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; n_chars follows the new text."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.fit_on(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, and whether decoding them gives it back."""
    found = piece_codec.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return (found.withColumn("restored", F.coalesce("text", F.lit("")) == F.col("decoded")).drop("text", "decoded"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_overlap", drop_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("piece_codec", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, "pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
