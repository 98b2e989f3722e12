"""Token ids as Parquet list columns that can be read in parts.

Documents are ordered by id over all files.  Each row holds the ids of one document, closed by
an end id, with the document's id, its length and its position within the file's stream.  The
id lists are dictionary-encoded and the other columns delta-encoded; row groups and pages are
small and indexed, so lengths and positions are read without touching the ids, and a range of
documents costs only its own pages.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from shelfcast.llm.text_blocks import slices
from shelfcast.llm.word_cache import WordCache, id_lists

# A space between two other white-space characters, or before the end: there the tokenizer's
# word pattern looks at the whole run, so such texts are encoded in one piece.
SPACE_RUN = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]\x20(?:[\s\x0B\x1C-\x1F\x{85}\p{Z}]|\z)"
FILE_OPTIONS = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
                "parquet.block.size": str(16 << 20), "parquet.page.size": str(256 << 10),
                "parquet.page.row.count.limit": "1000", "compression": "zstd"}
FILE_SCHEMA = "file_no int, doc_id long, first_token long, n_tokens long, ids array<int>"


TEXTS_AT_ONCE = 64
BYTES_AT_ONCE = 4 << 20

# Letters, then perhaps marks, then perhaps a line break and the same again: the tokenizer's
# word pattern always separates these parts.
PARTS = re.compile(r"( ?[^\W\d_]+)([.,;:!?]*)(?:(\n)([^\W\d_]+)([.,;:!?]*))?")

PLAIN = re.compile(r" ?\S+")


class ByteEncoder:
    """The tokenizer of a file, with caches of words and of parts of words."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words = WordCache(self._encode_words)
        self.parts = WordCache(self._encode_parts)
        self.line_break, = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        # The library's result for a text is far larger than its ids: keep few at a time.
        return [np.asarray(e.ids, "<u4").tobytes() for at in range(0, len(texts), TEXTS_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[at:at + TEXTS_AT_ONCE], add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Parts without white space go in lines of one text: a call costs more than a part."""
        out = dict.fromkeys(parts)
        lines = [part for part in parts if PLAIN.fullmatch(part)]
        groups = [lines[at:at + 200] for at in range(0, len(lines), 200)]
        for group, encoded in zip(groups, self.encode_whole(["\n".join(group) for group in groups])):
            ids = np.frombuffer(encoded, "<u4")
            cuts = (np.flatnonzero(ids == self.line_break) * 4).tolist()
            out.update(zip(group, [encoded[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(encoded)])]))
        rest = [part for part in parts if out[part] is None]
        out.update(zip(rest, self.encode_whole(rest)))
        return list(out.values())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        words = [word[1:] if word[:1] == " " else " " + word for word in words]
        parts = [m.groups("") if (m := PARTS.fullmatch(word)) else (word,) for word in words]
        different = list(set().union(*parts) - {""})
        ids = dict(zip(different, self.parts.look_up(different))) | {"": b""}
        return [b"".join(map(ids.__getitem__, word)) for word in parts]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> ByteEncoder:
    return ByteEncoder(tokenizer_file)


def encode_texts(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and each text's range of them; null counts as empty.

    Every text gets exactly the ids that encoding it in one piece gives.
    """
    encoder = _encoder(tokenizer_file)
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, SPACE_RUN)
    # Cut at spaces, a word stands for itself after a space.  The first word follows none: it
    # is marked by a leading space, which no other word has.
    words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = np.asarray(words.offsets)
    flat = words.flatten()
    firsts = np.zeros(len(flat), bool)
    firsts[offsets[:-1] - offsets[0]] = True
    flat = pc.replace_with_mask(flat, pa.array(firsts), pc.binary_join_element_wise("", flat.filter(pa.array(firsts)), " "))
    ids, bounds = encoder.words.encode(pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), flat))
    rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    if len(rows):
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, encoded in zip(rows, encoder.encode_whole([texts[int(i)].as_py() for i in rows])):
            parts[i] = np.frombuffer(encoded, "<u4")
        ids, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(part) for part in parts])])
    return ids, bounds


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``doc_id, text`` rows and write them to ``path`` in ascending order of doc_id.

    Rows with a null id come first; rows that share an id are ordered by text.  An empty table
    gives files without rows.
    """
    def run(batches):
        file_no, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text", BYTES_AT_ONCE):
                ids, bounds = encode_texts(part.column(1), tokenizer_file)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(part.num_rows, file_no, np.int32)), part.column(0).cast(pa.int64()),
                     pa.array(position + bounds[:-1]), pa.array(np.diff(bounds)), id_lists(ids, bounds)],
                    names=["file_no", "doc_id", "first_token", "n_tokens", "ids"])
                position += int(bounds[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(path))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start and n_tokens of every document, without reading any ids."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path).select("file_no", "doc_id", "first_token", "n_tokens")
    return _with_start(spark, path, rows).select("doc_id", "start", "n_tokens")


def _with_start(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    # One row per file, so a single ordered window over them stays small.
    files = (spark.read.schema(FILE_SCHEMA).parquet(path).groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
             .select("file_no", (F.sum("n").over(Window.orderBy("file_no")) - F.col("n")).alias("before")))
    return rows.join(files, "file_no").withColumn("start", F.col("before") + F.col("first_token"))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit numbers), from the files."""
    def run(batches):
        for batch in batches:
            lists = batch.column(3)
            values, bounds = np.asarray(lists.values).astype("<u4", copy=False), np.asarray(lists.offsets)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(4), pa.array(sums, pa.int64())],
                                             names=["file_no", "doc_id", "first_token", "n_tokens", "ids_crc32"])

    rows = (spark.read.schema(FILE_SCHEMA).parquet(path).select("file_no", "doc_id", "first_token", "ids", "n_tokens")
            .mapInArrow(run, "file_no int, doc_id long, first_token long, n_tokens long, ids_crc32 long"))
    return _with_start(spark, path, rows).select("doc_id", "start", "n_tokens", "ids_crc32")
