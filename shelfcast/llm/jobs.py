"""Corpus jobs over a data folder: each reads its tables, runs one operator and returns a digest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfcast.llm import (benchmark_overlap, language_id, near_duplicates, near_vectors, nearest_neighbours, personal_data,
                           piece_codec, quality_classifier, repeated_spans, secret_scan, token_files, vector_codes)
from shelfcast.llm.samples import id_remainder
from shelfcast.llm.scratch import Scratch
from shelfcast.session import output_path

MOST_BROADCAST_ROWS = 100_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is kept out of the training."""
    docs = read(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language_id.fit_on(docs.select("doc_id", "text"), docs.where(~held_out))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    F.col("lang_accepted").alias("accepted")))


def quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is kept out of the training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = quality_classifier.fit_on(docs, read(spark, data_dir, "labels").where(~held_out))
    return (quality_classifier.score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                    F.col("quality_label").alias("predicted")))


def _span_digest(docs: DataFrame, spans, kinds: tuple[str, ...]) -> DataFrame:
    """doc_id, counts and digests of ``spans``, an array of (start, kind number, end) per row."""
    text = [F.lit(kind) for kind in kinds]

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(F.array(*text), s["kind"]), s["start"], s["end"])), ",")

    spans = F.sort_array(spans)
    base = F.filter(spans, lambda s: s["kind"] < len(kinds) - 1)
    def count(number: int):
        return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")

    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(kinds[:-1])]
    return docs.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))


def personal_data_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms found in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    number = F.array_position(F.array(*map(F.lit, personal_data.KINDS)), F.col("kind")).cast("int") - 1
    found = (personal_data.find_personal_data(docs).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
             .agg(F.collect_list(F.struct("start", number.alias("kind"), "end")).alias("found")))
    every = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
             .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left"))
    none = F.array().cast(found.schema["found"].dataType)
    return _span_digest(every, F.coalesce("found", none), personal_data.KINDS)


def secrets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit_on(docs))
    number = F.array(*map(F.lit, secret_scan.KINDS))
    spans = F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), (F.array_position(number, s["kind"]).cast("int") - 1).alias("kind"), s["end"].alias("end")))
    return _span_digest(found, spans, secret_scan.KINDS)


def benchmark_overlap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is made of passages of the benchmark's items."""
    found = benchmark_overlap.overlap(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def pieces_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they give its text back."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = piece_codec.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("piece_ids").alias("n_pieces"), (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"), "piece_ids")


def token_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, and describe each document as they hold it."""
    path = output_path(spark, "tokens")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.token_checksums(spark, path)


def near_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.group_near_duplicates(read(spark, data_dir, "documents"))


def nearest_neighbours_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    vectors = nearest_neighbours.usable(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours.nearest(vectors.where("id % 20 = 0"), vectors, 20).withColumnRenamed("id", "vec_id")


def repeated_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones hold."""
    return repeated_spans.cut_repeated(read(spark, data_dir, "documents"))


def vector_codes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight codebook entries for every vector, what that loses, and what it loses per label."""
    coded, books = vector_codes.encode_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    code = F.concat_ws("", F.transform("entry", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")))
    coded = Scratch(spark, "vector_codes").write(coded.select("vec_id", code.alias("code"), "error", "label"))
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    if coded.agg(F.approx_count_distinct("label")).first()[0] <= MOST_BROADCAST_ROWS:
        per_label = F.broadcast(per_label)
    return (coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")))


def near_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more; the first of each group is kept."""
    found = near_vectors.group_near_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
