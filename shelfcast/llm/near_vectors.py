"""Vectors that point almost the same way: counts of such partners, and the groups they form.

Unit vectors with a cosine of c lie at a squared distance of 2 - 2c.  They are rotated and cut
into blocks of fewer dimensions.  If a distance is within its budget, at least one block's
distance is within that block's share of it.  So each block is searched on its own: k-d cuts
deal the vectors into cells, and a vector visits every cell that its block's budget can reach.
The pairs found are checked on the original vectors, each in the first block that finds it.

Crowds of near copies are found first.  Members that lie within half the angle of one leader are
near each other for certain: they are counted at once, and the largest crowd visits nobody.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfcast.llm.components import components
from shelfcast.llm.scratch import Scratch
from shelfcast.llm.vector_codes import is_finite

CELL_VECTORS = 16_384       # vectors at home in one cell, on average
SAMPLE_PER_CELL, LEAST_SAMPLE, MOST_SAMPLE = 64, 1024, 100_000
CROWD_SHARE = 0.01          # of the sample: smaller crowds are compared vector by vector
VISITORS_AT_ONCE = 256
PAIRS_AT_ONCE = 20_000
UNITS = 2.0 ** 20           # rotated components are whole numbers of this size, so block distances are exact


def matrix(column, width: int) -> np.ndarray:
    """A list column as rows of doubles; shorter lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(column.offsets))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def rotated(units: np.ndarray, blocks: int) -> np.ndarray:
    """Unit vectors after random sign changes and a Hadamard rotation, in whole numbers.

    Every component comes from the same sums whatever rows stand beside it, so a vector gets the
    same numbers in every task.
    """
    size = max(blocks, 1 << (units.shape[1] - 1).bit_length())
    out = np.zeros((len(units), size))
    out[:, :units.shape[1]] = units * np.random.default_rng(7).choice([-1.0, 1.0], units.shape[1])
    step = 1
    while step < size:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
        step *= 2
    return np.rint(out * (UNITS / size ** 0.5))


def block_budget(cosine: float, size: int, blocks: int) -> float:
    """Squared distance allowed in one block, in whole units; covers the rounding of ``rotated``."""
    return ((2 - 2 * cosine) ** 0.5 * UNITS + size ** 0.5 + 1) ** 2 / blocks


def build(points: np.ndarray, most: int, names):
    """A k-d tree of cuts: (dimension, cut, lower side, upper side), or for a leaf (name, parts).

    Points that are all alike can't be cut: their leaf is dealt into parts instead.
    """
    spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
    if len(points) <= most or not spread.any():
        return next(names), -(-len(points) // most) or 1
    d = int(points.std(0).argmax()) if points.std(0).any() else int(spread.argmax())
    cut = np.median(points[:, d])
    low = points[:, d] <= cut
    if low.all():
        cut = points[low, d][points[low, d] < cut].max()
        low = points[:, d] <= cut
    return d, float(cut), build(points[low], most, names), build(points[~low], most, names)


def visit(tree, points: np.ndarray, rows: np.ndarray, gaps: np.ndarray, budget: float):
    """Yield (leaf name, parts, rows) for every leaf within ``budget`` of the points, as squared distance.

    ``gaps`` holds each row's distance to the current box, by dimension.
    """
    if not len(rows):
        return
    if len(tree) == 2:
        yield *tree, rows
        return
    d, cut, lower, upper = tree
    away = points[rows, d] - cut
    for side, own in ((lower, away <= 0), (upper, away > 0)):
        near = gaps.copy()
        near[~own, d] = np.maximum(near[~own, d], np.abs(away[~own]))
        keep = own | ((near * near).sum(1) <= budget)
        yield from visit(side, points, rows[keep], near[keep], budget)


def leaders_of(units: np.ndarray, half: float) -> np.ndarray:
    """Vectors with many others within cosine ``half``, those with the fewest first."""
    near = units @ units.T >= half
    found, least = [], max(2, CROWD_SHARE * len(units))
    while len(near):
        sizes = near.sum(1)
        best = int(sizes.argmax())
        if sizes[best] < least:
            break
        found.append((int(sizes[best]), best))
        near[:, near[best].copy()] = False
    return units[[at for _, at in sorted(found)]]


def _crowds(leaders: np.ndarray, half: float, width: int):
    """Number the crowd of every vector, -1 if it has none."""
    def run(batches):
        for batch in batches:
            crowd = np.full(batch.num_rows, -1)
            if len(leaders) and batch.num_rows:
                near = unit(matrix(batch.column(1), width)) @ leaders.T >= half
                crowd = np.where(near.any(1), near.argmax(1), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(crowd)], names=["id", "vector", "crowd"])
    return run


def _deal(trees: list, width: int, budget: float, top: int):
    """Send every vector home, and to each cell of each block that may hold vectors near it."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = rotated(unit(matrix(batch.column(1), width)), len(trees))
            points = points.reshape(len(points), len(trees), -1)
            ids, visits = batch.column(0).to_numpy(), batch.column(2).to_numpy() != top
            for block, tree in enumerate(trees):
                own, rows = points[:, block], np.arange(len(points))
                home = np.full(len(own), -1)
                for name, _, found in visit(tree, own, rows, np.zeros_like(own), -1):
                    home[found] = name
                for name, parts, found in visit(tree, own, rows, np.zeros_like(own), budget):
                    for part in range(parts):
                        at_home = (home[found] == name) & (ids[found] % parts == part)
                        sent = found[at_home | visits[found]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(sent), x)) for x in (block, name, part)] + [pa.array(at_home[at_home | visits[found]])] +
                            [column.take(pa.array(sent)) for column in batch.columns], names=["block", "cell", "part", "home", "id", "vector", "crowd"])
    return run


def follow(group: np.ndarray) -> None:
    """Let every row name the first of its group."""
    while (group != group[group]).any():
        group[:] = group[group]


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``, pair by pair; ``group`` names a smaller or the same row for each row."""
    while len(a):
        follow(group)
        a, b = group[a], group[b]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(group, b, a)


class Cell:
    """The vectors at home in a cell of one block, and how many near ones have visited them."""

    def __init__(self, block: int, homes: pa.Table, cosine: float, blocks: int, width: int):
        self.block, self.blocks, self.cosine, self.width = block, blocks, cosine, width
        self.ids, self.crowd, self.units, self.points = self.read(homes)
        self.budget = block_budget(cosine, self.points.shape[1] * self.points.shape[2], blocks) if len(self.ids) else 0
        self.n = np.zeros(len(self.ids), np.int64)
        self.group = np.arange(len(self.ids))
        own = (self.points[:, block] / UNITS).astype(np.float32)
        self.index = np.concatenate([own, -(own * own).sum(1, keepdims=True) / 2], axis=1).T.copy()

    def read(self, rows: pa.Table):
        units = unit(matrix(rows["vector"], self.width))
        points = rotated(units, self.blocks)
        return rows["id"].to_numpy(), rows["crowd"].to_numpy(), units, points.reshape(len(points), self.blocks, -1)

    def receive(self, visitors: pa.Table) -> pa.RecordBatch:
        """id, number of near homes and one of them, for the visitors that have any."""
        ids, crowd, units, points = self.read(visitors)
        n, first = np.zeros(len(ids), np.int64), np.full(len(ids), len(self.ids))
        for at in range(0, len(ids), VISITORS_AT_ONCE):
            own = (points[at:at + VISITORS_AT_ONCE, self.block] / UNITS).astype(np.float32)
            # |x - y|^2 <= budget, written as xy - |y|^2 / 2 >= (|x|^2 - budget) / 2; a little more covers float32.
            least = ((own * own).sum(1) - self.budget / UNITS ** 2) / 2 - 1e-5
            near = np.concatenate([own, np.ones((len(own), 1), np.float32)], axis=1) @ self.index >= least[:, None].astype(np.float32)
            pairs = np.flatnonzero(near)
            for part in np.array_split(pairs, len(pairs) // PAIRS_AT_ONCE + 1):
                x, y = at + part // len(self.ids), part % len(self.ids)
                # Each pair counts once: the smaller id visits, or the member of the smaller crowd.
                once = (crowd[x] < self.crowd[y]) | ((crowd[x] == -1) & (self.crowd[y] == -1) & (ids[x] < self.ids[y]))
                x, y = x[once], y[once]
                within = ((points[x] - self.points[y]) ** 2).sum(2) <= self.budget
                real = within[:, self.block] & ~within[:, :self.block].any(1) & ((units[x] * self.units[y]).sum(1) >= self.cosine)
                x, y = x[real], y[real]
                np.add.at(n, x, 1)
                np.add.at(self.n, y, 1)
                np.minimum.at(first, x, y)
                merge(self.group, y, first[x])
        found = np.flatnonzero(n)
        return self.rows(ids[found], n[found], self.ids[first[found]])

    def close(self) -> pa.RecordBatch:
        follow(self.group)
        found = np.flatnonzero(self.n)
        return self.rows(self.ids[found], self.n[found], self.ids[self.group[found]])

    @staticmethod
    def rows(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in columns], names=["id", "n", "partner"])


def _search(cosine: float, blocks: int, width: int):
    """Rows come sorted by cell, homes first: a task holds one cell's homes and some visitors."""
    def run(batches):
        cell, key, homes = None, None, []

        def opened():
            own = pa.Table.from_batches(homes)
            return Cell(key[0], own, cosine, blocks, width), own

        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                own, rows = tuple(keys[a, :3].tolist()), batch.slice(a, b - a)
                if own != key:
                    if homes:
                        cell, table = opened()
                        yield cell.receive(table)
                    if cell:
                        yield cell.close()
                    cell, key, homes = None, own, []
                if keys[a, 3]:
                    homes.append(rows)
                    continue
                if homes:
                    cell, table = opened()
                    homes = []
                    yield cell.receive(table)
                if cell:
                    yield cell.receive(pa.Table.from_batches([rows]))
        if homes:
            cell, table = opened()
            yield cell.receive(table)
        if cell:
            yield cell.close()
    return run


def group_near_vectors(vectors: DataFrame, id_column: str, vector_column: str, cosine: float = 0.95, blocks: int = 4) -> DataFrame:
    """id, n_links and component_id (the smallest id reachable by links) of every row.

    Two vectors are linked if their cosine, in double precision, is ``cosine`` or more.  Vectors
    that are null, zero or hold null or non-finite components are linked with nothing, as are
    rows without an id; shorter vectors count as if they ended in zeros.  Rows that share an id
    count as one vector, the smallest.  An empty table gives an empty result.  ``blocks`` is a
    power of two.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "near_vectors")
    vector = F.col(vector_column)
    usable = F.col(id_column).isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    every = vectors.select(F.col(id_column).cast("long").alias("id"))
    rows = scratch.write(vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
                         .groupBy("id").agg(F.min("vector").alias("vector")))
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    wanted = min(max(LEAST_SAMPLE, total // CELL_VECTORS * SAMPLE_PER_CELL), MOST_SAMPLE)
    place = F.xxhash64("id") / 2.0 ** 64 + 0.5
    sample = rows.where((place < wanted / total) | F.lit(wanted >= total)).select("vector").toArrow()
    units = unit(matrix(sample["vector"], width)) if sample.num_rows else np.zeros((0, width))
    # A hair less than half the angle, so that rounding never links members that are just too far apart.
    half = ((1 + cosine) / 2) ** 0.5 + 1e-9
    leaders = leaders_of(units[:LEAST_SAMPLE], half)
    points = rotated(units, blocks)
    most = max(len(units) * CELL_VECTORS // total, 1)
    trees = [build(part, most, count()) for part in points.reshape(len(points), blocks, -1).transpose(1, 0, 2)]
    vector_type = rows.schema["vector"].dataType.simpleString()

    crowded = scratch.write(rows.mapInArrow(_crowds(leaders, half, width), f"id long, vector {vector_type}, crowd long"))
    scratch.drop(rows)
    budget = block_budget(cosine, points.shape[1], blocks)
    cell = ["block", "cell", "part"]
    met = scratch.write(crowded.mapInArrow(_deal(trees, width, budget, len(leaders) - 1 if len(leaders) else -2),
                                           f"block long, cell long, part long, home boolean, id long, vector {vector_type}, crowd long")
                        .repartition(*cell).sortWithinPartitions(*cell, F.desc("home"))
                        .mapInArrow(_search(cosine, blocks, width), "id long, n long, partner long"))
    members = crowded.where("crowd >= 0").select("id", "crowd")
    sizes = members.groupBy("crowd").agg(F.count("*").alias("size"), F.min("id").alias("partner"))      # a hundred rows at most
    alike = members.join(F.broadcast(sizes), "crowd").select("id", (F.col("size") - 1).alias("n"), "partner")
    met = met.union(alike)
    counts = met.groupBy("id").agg(F.sum("n").alias("n_links"))
    component = components(met.where("id != partner").select(F.col("id").alias("a"), F.col("partner").alias("b")))
    return (every.join(counts, "id", "left").join(component, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
