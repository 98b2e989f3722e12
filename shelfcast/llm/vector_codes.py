"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are fitted on all vectors by repeated assignment and averaging, in whole numbers,
so results never depend on how Spark cuts the table.  Most entries stop moving early.  A part
whose own entry stayed where it was keeps its stored distance and is compared with the moved
entries only; a part whose entry moved is compared with all of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.llm.scratch import Scratch

ROWS_AT_ONCE = 4096


def is_finite(vector: Column) -> Column:
    """Whether an array column has components, all of them finite numbers."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def reassign(parts: np.ndarray, entry: np.ndarray, distance: np.ndarray, books: np.ndarray, moved: np.ndarray) -> None:
    """Give every part its nearest entry and their squared distance, in place; ties go to the lower index.

    ``parts`` is (rows, parts, length), ``books`` (parts, entries, length), ``moved`` (parts,
    entries).  ``entry`` and ``distance`` hold for the books before the marked entries moved.
    """
    for p, book in enumerate(books):
        rescan = moved[p][entry[:, p]]
        rows = np.flatnonzero(rescan)
        if len(rows):
            all_distances = np.stack([((parts[rows, p] - e) ** 2).sum(1) for e in book], axis=1)
            entry[rows, p] = all_distances.argmin(1)
            distance[rows, p] = all_distances.min(1)
        rows = np.flatnonzero(~rescan)
        for number in np.flatnonzero(moved[p]) if len(rows) else ():
            near = ((parts[rows, p] - book[number]) ** 2).sum(1)
            old = distance[rows, p]
            better = (near < old) | ((near == old) & (number < entry[rows, p]))
            entry[rows[better], p] = number
            distance[rows[better], p] = near[better]


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _batch(schema: pa.Schema, *columns: pa.Array | None) -> pa.RecordBatch:
    """Columns in the types of ``schema``; a missing one is null."""
    n_rows = max(len(column) for column in columns if column is not None)
    return pa.RecordBatch.from_arrays([pa.nulls(n_rows, field.type) if column is None else column.cast(field.type)
                                       for column, field in zip(columns, schema)], schema=schema)


def _matrix(column: pa.ListArray, n_rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n_rows, -1)


def _assign(books: np.ndarray, moved: np.ndarray):
    """Rows with their new entries and distances, then one row with the task's sums per entry."""
    n_parts, n_entries, length = books.shape

    def run(batches):
        sums = np.zeros((n_parts, n_entries, length + 1), np.int64)
        schema = None
        for whole in batches:
            schema = whole.schema
            for batch in (whole.slice(at, ROWS_AT_ONCE) for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
                parts = _matrix(batch.column(1), batch.num_rows).reshape(-1, n_parts, length)
                entry, distance = (_matrix(batch.column(i), batch.num_rows).copy() for i in (2, 3))
                reassign(parts, entry, distance, books, moved)
                for p in range(n_parts):
                    for number in range(n_entries):
                        own = entry[:, p] == number
                        sums[p, number, :length] += parts[own, p].sum(0)
                        sums[p, number, length] += own.sum()
                yield _batch(schema, batch.column(0), batch.column(1), _lists(entry), _lists(distance), None)
        if schema is not None:
            yield _batch(schema, None, None, None, None, _lists(sums.reshape(1, -1)))
    return run


def encode_vectors(vectors: DataFrame, id_column: str, vector_column: str, parts: int = 8, entries: int = 16,
                   rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Rows with ``entry`` (one entry index per part) and ``error``, and the final codebooks.

    Components become floor(scale * x).  The codebooks start as the vectors with the smallest
    ids, of which there may be fewer than ``entries``.  Rows whose vector is null, empty or holds
    null or non-finite components are left out; an empty table gives none.  Rows that share an id
    are coded each for itself.  Other columns stay, but for those named entry and error, which
    are replaced.  All vectors need the same length, a multiple of ``parts``, and components
    below 2**29 / scale in size: squared distances then fit into 64 bits.
    """
    scratch = Scratch(vectors.sparkSession, "vector_codes")
    vector = F.col(vector_column)
    kept = [name for name in vectors.columns if name not in ("entry", "error")]
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    base = vectors.where(is_finite(vector)).select(F.struct(*[F.col(name) for name in kept]).alias("row"), whole.alias("whole"))
    first = [row.whole for row in base.where(F.col(f"row.{id_column}").isNotNull()).orderBy(f"row.{id_column}", "whole").limit(entries).collect()]
    sizes = base.agg(F.min(F.size("whole")), F.max(F.size("whole")), F.max(F.greatest(F.array_max("whole"), -F.array_min("whole")))).first()
    if not first:
        empty = base.select("row.*", F.array().cast("array<long>").alias("entry"), F.lit(0).cast("long").alias("error")).where("false")
        return empty, np.zeros((parts, 0, 0), np.int64)
    if sizes[0] != sizes[1] or sizes[0] % parts or sizes[2] >= 1 << 29:
        raise ValueError(f"vectors of {sizes[0]} to {sizes[1]} components up to {sizes[2] / scale} can't be cut into {parts} equal parts of whole numbers")

    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    moved = np.ones(books.shape[:2], bool)
    start = F.array_repeat(F.lit(0).cast("long"), parts)
    state = base.select("row", "whole", start.alias("entry"), start.alias("distance"), F.lit(None).cast("array<long>").alias("sums"))
    schema = StructType([StructField(field.name, field.dataType) for field in state.schema])
    for turn in range(rounds + 1):
        table = scratch.write(state.mapInArrow(_assign(books, moved), schema))
        scratch.drop(*scratch.tables[-2:-1])        # the state before this one
        state = table.where("sums IS NULL")
        if turn == rounds:
            break
        totals = table.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        totals = np.array([row.total for row in totals], np.int64).reshape(*books.shape[:2], -1)
        count = totals[:, :, -1:]
        new = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books)
        moved = (new != books).any(2)
        books = new
        if not moved.any():
            break
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
    return state.select("row.*", "entry", error.alias("error")), books


def codebook_digest(books: np.ndarray) -> str:
    """sha256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
