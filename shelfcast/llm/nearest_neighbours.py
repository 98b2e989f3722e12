"""Exact nearest neighbours by inner product, as a matrix product in blocks.

Queries and candidates are dealt into tiles.  In a tile, vectors rounded to eight bits give
every inner product with a known error bound.  A candidate whose upper bound lies below the
k-th best lower bound cannot be among the nearest; only the others are computed again from the
original vectors in double precision.  Tiles keep k candidates per query, and these short lists
are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 2048          # queries in one tile
CANDIDATE_BLOCK = 4096      # candidates in one tile
ROWS_AT_ONCE = 256          # queries multiplied at a time, which bounds a task's memory


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id, vector (array of double) and its length, without null, zero and non-finite vectors."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return (rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists("vector", lambda x: x != 0)).withColumn("dim", F.size("vector")))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit vectors, their scales, and the sums of absolute values of both forms.

    The whole numbers are kept as float32: products of up to a thousand of them are exact there,
    and the matrix product is much faster than on int8 arrays.
    """
    scale = np.abs(vectors).max(1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    return whole.astype(np.float32), scale, np.abs(vectors).sum(1), np.abs(whole.astype(np.float64)).sum(1) * scale


def nearest_in_tile(query_ids, queries, ids, candidates, k: int) -> list[tuple[int, int, float]]:
    """(query id, candidate id, inner product) of each query's ``k`` nearest, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, candidates = ids[order], candidates[order]
    whole, scale, size, _ = _rounded(candidates)
    out = []
    for at in range(0, len(queries), ROWS_AT_ONCE):
        block, block_ids = queries[at:at + ROWS_AT_ONCE], query_ids[at:at + ROWS_AT_ONCE]
        q_whole, q_scale, _, q_rounded_size = _rounded(block)
        product = (q_whole @ whole.T).astype(np.float64) * q_scale[:, None] * scale
        # Rounding moves each component by half a step at most; a little more covers float32.
        bound = (0.5 * (q_scale[:, None] * size + q_rounded_size[:, None] * scale)) * (1 + 1e-6) + np.abs(product) * 1e-5
        own = block_ids[:, None] == ids
        lower = np.where(own, -np.inf, product - bound)
        least = np.partition(lower, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(block), -np.inf)
        survivors = (product + bound >= least[:, None]) & ~own
        for i, query_id in enumerate(block_ids):
            left = np.flatnonzero(survivors[i])
            # One sum per pair in a fixed order: a pair's result never depends on its tile.
            exact = (candidates[left] * block[i]).sum(1)
            best = heapq.nsmallest(k, zip((-exact).tolist(), ids[left].tolist()))
            out += [(int(query_id), candidate, -score) for score, candidate in best]
    return out


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), id and score of the ``k`` nearest candidates of each query.

    Both sides come from ``usable``.  A query meets only candidates of its own number of
    dimensions, and never the row with its own id.  Ties go to the smaller id; ids should be
    unique, and of rows that share one, one is used.  Empty inputs give an empty result.
    """
    queries, candidates = queries.dropDuplicates(["id"]), candidates.dropDuplicates(["id"])
    n_queries, n_candidates = queries.count(), candidates.count()
    rows, columns = -(-n_queries // QUERY_BLOCK) or 1, -(-n_candidates // CANDIDATE_BLOCK) or 1

    def tiles(side: DataFrame, own: str, n_own: int, other: str, n_other: int, is_query: bool) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
                .select("dim", "row", "column", F.lit(is_query).alias("is_query"), "id", "vector"))

    left = tiles(queries, "row", rows, "column", columns, True)
    right = tiles(candidates, "column", columns, "row", rows, False)

    def search(key, q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = nearest_in_tile(q["id"].to_numpy(), np.stack(q["vector"].to_list()), c["id"].to_numpy(), np.stack(c["vector"].to_list()), k) if len(q) and len(c) else []
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    tile = ["dim", "row", "column"]
    lists = left.groupBy(tile).cogroup(right.groupBy(tile)).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
