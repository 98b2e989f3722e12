"""Find passages of evaluation items in training documents.

An item's windows are its runs of ten words.  One pass over the texts notes where three-word
shingles of any item occur.  A document holds a window only if it holds each of its shingles,
so it is enough to look for one of them: the one that is rarest in the corpus.  From that
shingle's place follows where the window would start; it must fit into the text, and each of
its other shingles must have been found at its own place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shelfcast.session import output_path

WINDOW, SHINGLE = 10, 3
# Digits, a to z and everything beyond ASCII form words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_SHINGLES = 500_000    # at most so many are sent to all tasks; more take further passes


def words(text: Column) -> Column:
    """Words of a text with A to Z in lower case and all other letters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _windows(items: DataFrame) -> DataFrame:
    """item_id, window (its words) and width of its shingles; short items are one window."""
    split = items.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("item_words") - WINDOW, F.lit(0)))
    return (split.select("item_id", "item_words", F.explode(starts).alias("at"))
            .select("item_id", F.slice("item_words", F.col("at") + 1, WINDOW).alias("window"))
            .distinct().withColumn("width", F.least(F.size("window"), F.lit(SHINGLE)))
            .withColumn("window_id", F.xxhash64("item_id", "window")))


def _shingles(windows: DataFrame) -> DataFrame:
    """Each window's shingles: key (hash), shingle (its words) and offset in the window."""
    places = F.sequence(F.lit(0), F.size("window") - F.col("width"))
    return (windows.select("window_id", "width", "window", F.explode(places).alias("offset"))
            .withColumn("shingle", F.slice("window", F.col("offset") + 1, F.col("width")))
            .select("window_id", "width", "offset", "shingle", _key("shingle").alias("key")))


def _key(shingle: str) -> Column:
    return F.xxhash64(*(F.get(shingle, F.lit(i)) for i in range(SHINGLE)))


def _find_shingles(docs: DataFrame, shingles: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, pos and key wherever one of ``shingles`` (key, shingle) occurs.

    An empty word closes every document.  Looked up as well, it gives each document one row
    with a null key, whose pos is the number of its words.
    """
    end = shingles.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("key"), F.array(F.lit("")).alias("shingle"))
    found_words = F.coalesce(words(F.col("text")), F.array().cast("array<string>"))
    tokens = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.array_append(found_words, "").alias("doc_words"))
              .select("doc_id", "text_hash", "doc_words", F.posexplode("doc_words").alias("pos", "word"))
              .withColumn("token", F.xxhash64("word", *(F.get("doc_words", F.col("pos") + i) for i in range(1, width)))))
    return (tokens.join(F.broadcast(shingles.select("key", "shingle").distinct().union(end)), F.col("token") == F.col("key"))
            .where(F.slice("doc_words", F.col("pos") + 1, F.size("shingle")) == F.col("shingle"))
            .select("doc_id", "text_hash", "pos", F.when(F.get("shingle", F.lit(0)) != "", F.col("key")).alias("key")))


def find_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document's length, and every window found in a document.

    The first table has doc_id, text_hash and n_words, one row per row of ``docs``; the second
    doc_id, text_hash, item_id, start and length in words.  ``text_hash`` is xxhash64 of the
    text and tells apart rows that share an id.  Null and empty texts have no words.  What the
    pass over the texts finds is written below the session's shared folder.
    """
    spark = docs.sparkSession
    windows = _windows(items)
    shingles = _shingles(windows)
    sizes = {row.width: row.n for row in shingles.groupBy("width").agg(F.count_distinct("key").alias("n")).collect()} or {SHINGLE: 0}
    lengths, found = None, []
    for width, n in sorted(sizes.items()):
        pieces = max(1, -(-n // BROADCAST_SHINGLES))
        for piece in range(pieces):
            part = shingles.where((F.col("width") == width) & (F.pmod("key", F.lit(pieces)) == piece))
            path = output_path(spark, "passages")
            _find_shingles(docs, part, width).write.parquet(path)
            rows = spark.read.parquet(path)
            lengths = lengths or rows.where("key IS NULL").select("doc_id", "text_hash", F.col("pos").cast("long").alias("n_words"))
            found.append(rows.where("key IS NOT NULL").withColumn("width", F.lit(width)).distinct())
    found = reduce(DataFrame.union, found)
    counts = found.groupBy("width", "key").count()
    every = F.sort_array(F.collect_list(F.struct("offset", "key")))
    rarest = (shingles.join(counts, ["width", "key"])       # a shingle that no document has rules its window out
              .groupBy("window_id", "width").agg(F.min_by(F.struct("key", "offset"), F.struct("count", "offset")).alias("rarest"), every.alias("parts"))
              .join(windows.select("window_id", "item_id", F.size("window").alias("length")), "window_id")
              .where(F.size("parts") == F.col("length") - F.col("width") + 1)
              .select("window_id", "width", "length", "item_id", "parts", "rarest.key", F.col("rarest.offset").alias("offset")))
    starts = (found.join(rarest, ["width", "key"]).withColumn("start", F.col("pos") - F.col("offset")).where("start >= 0")
              .select("doc_id", "text_hash", "width", "window_id", "item_id", "start", "length", "parts"))
    wanted = (starts.select("*", F.explode("parts").alias("part"))
              .select("doc_id", "text_hash", "width", "window_id", "item_id", "start", "length",
                      (F.col("start") + F.col("part.offset")).alias("pos"), "part.key"))
    place = ["text_hash", "width", "pos", "key"]
    same_id = F.col("w.doc_id").eqNullSafe(F.col("f.doc_id"))
    passages = (wanted.alias("w").join(found.alias("f"), reduce(Column.__and__, [F.col(f"w.{c}") == F.col(f"f.{c}") for c in place], same_id), "left_semi")
                .groupBy("doc_id", "text_hash", "window_id", "item_id", "start", "length", "width").agg(F.count("*").alias("n"))
                .where(F.col("n") == F.col("length") - F.col("width") + 1)
                .select("doc_id", "text_hash", "item_id", "start", "length"))
    return lengths, passages


def overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words inside any found window) and items.

    ``items`` lists the ids of the items found, as sorted text; an item without an id counts
    for n_hit only.  A document's findings are gathered in one row: they are fewer than its
    words, and its items fewer than all items.
    """
    lengths, passages = find_passages(docs, items)
    hits = passages.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate("spans", zero, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
        (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), covered.cast("long").alias("n_hit"), "items")
    return (lengths.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with all their columns."""
    _, passages = find_passages(docs, items)
    hit = passages.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("hit_hash")), "left_anti")
