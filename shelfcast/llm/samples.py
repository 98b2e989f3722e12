"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, functions as F


def id_remainder(doc_id, modulus: int):
    """crc32 of the id's decimal text, modulo ``modulus``: a split that no reordering changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """At most ``per_label`` different documents' (text, label) pairs of every label, as a list in memory.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label.  Ids are chosen by hash
    before any text is read, so only the chosen rows' texts move.  Null labels and texts are
    left out.  ``labels`` is read twice.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    sizes = labels.groupBy("label").count().collect()
    if not sizes:
        return []
    # Hashes spread ids evenly over 0 to 1, so a label's size tells below which value enough of
    # them lie.  No task has to sort all ids of a label.
    place = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5
    enough = per_label + 6 * per_label ** 0.5 + 10
    near = reduce(or_, ((F.col("label") == row["label"]) & (place < enough / row["count"]) for row in sizes))
    label_of, taken = {}, Counter()
    for row in sorted(labels.where(near).select("doc_id", "label", place.alias("place")).distinct().collect(), key=lambda r: (r.place, r.doc_id)):
        if taken[row.label] < per_label:
            taken[row.label] += 1
            label_of[row.doc_id] = row.label
    if not label_of:
        return []
    ids = docs.sparkSession.createDataFrame([(i,) for i in label_of], "doc_id long")
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(ids), "doc_id", "left_semi").collect())
    return [(row.text, label_of[row.doc_id]) for row in sorted(rows, key=lambda r: (r.doc_id, r.text))]
