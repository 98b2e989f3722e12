"""Spelling variants: frequent words that differ in one letter, and the form they stand for.

A word is a point: how often each letter occurs in it.  One inserted, deleted or replaced letter
raises at most one count by one and lowers at most one.  So all words near a given one lie in a
small box around its point, and a k-d tree over the words of each length finds them: a search
enters the other side of a cut only if a change of one count leads there.  The order of the
letters is checked on the words that are left.

The upper levels of the trees deal the words to tasks, so no task holds all of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfcast.llm.scratch import Scratch

# Latin-1 bytes to word characters, with A to Z in lower case; all others separate words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
PIECE = 1 << 20             # characters of a text that are split into words at a time
WORDS_AT_ONCE = 200_000     # different words that a task counts before it hands them on
DIMENSIONS = 32             # letters share them, which never makes near words look farther apart
SAMPLE = 100_000            # words that decide where the upper cuts lie
CELL_WORDS = 16_384         # words of one length that a task searches, on average
LEAF_WORDS = 48


def _pieces(text: str) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    start = 0
    while start < len(text):
        end = start + PIECE
        data = text[start:end].encode("latin-1", "replace").translate(LETTERS)
        while end < len(text) and data[-1:] != b" ":        # go on to the end of the last word
            more = text[end:end + PIECE].encode("latin-1", "replace").translate(LETTERS)
            cut = more.find(b" ") + 1 or len(more)
            data, end = data + more[:cut], end + cut
        yield data.split()
        start = end


def _count_words(batches):
    total: Counter[bytes] = Counter()

    def counted():
        words = pa.array([word.decode("latin-1") for word in total], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            for words in _pieces(text.as_py()):
                total.update(words)
                if len(total) > WORDS_AT_ONCE:
                    yield counted()
                    total.clear()
    yield counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences in the column ``text`` of all rows; null texts have no words.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in lower case.
    """
    return (docs.select("text").where("text IS NOT NULL").mapInArrow(_count_words, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def points(letters: np.ndarray) -> np.ndarray:
    """Letter counts of words of one length, given as rows of Latin-1 bytes.

    Counts end at 60, which never makes near words look farther apart.
    """
    dimension = np.where(letters < 128, letters.astype(np.int64) - 97, 26 + letters % 6)
    row = np.arange(len(letters))[:, None] * DIMENSIONS
    found = np.bincount((row + dimension).ravel(), minlength=len(letters) * DIMENSIONS)
    return np.minimum(found, 60).astype(np.int8).reshape(-1, DIMENSIONS)


def build(at: np.ndarray, most: int, names: Iterator[int], rows: np.ndarray | None = None):
    """A k-d tree: (dimension, cut, lower side, upper side), or for a leaf (name, rows).

    Cuts are made until a leaf has at most ``most`` points, or points that are all alike.
    """
    rows = np.arange(len(at)) if rows is None else rows
    if len(rows) > most:
        own = at[rows]
        middle = np.partition(own, len(rows) // 2, axis=0)[len(rows) // 2]
        below, upto = (own < middle).sum(0), (own <= middle).sum(0)
        smaller = np.maximum(np.minimum(below, len(rows) - below), np.minimum(upto, len(rows) - upto))
        d = int(smaller.argmax())
        if smaller[d]:
            cut = int(middle[d]) - int(min(below[d], len(rows) - below[d]) >= min(upto[d], len(rows) - upto[d]))
            low = own[:, d] <= cut
            return d, cut, build(at, most, names, rows[low]), build(at, most, names, rows[~low])
    return next(names), rows


def visit(tree, at: np.ndarray, rows: np.ndarray, up: np.ndarray, down: np.ndarray):
    """Yield (leaf name, its rows, visiting rows) for the leaves that points near ``at[rows]`` can lie in.

    Near points have one count that is higher by ``up`` at most, and one lower by ``down``.
    """
    if not len(rows):
        return
    if len(tree) == 2:
        yield *tree, rows
        return
    d, cut, lower, upper = tree
    value = at[rows, d]
    low = value <= cut
    crossing = (value == cut + 1) & (down > 0)
    for side, keep, cross, budgets in ((lower, low | crossing, crossing, (up, down * ~crossing)),
                                       (upper, ~low | (rises := (value == cut) & (up > 0)), rises, (up * ~rises, down))):
        yield from visit(side, at, rows[keep], *(budget[keep] for budget in budgets))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words in the same row differ by exactly one letter; lengths differ by one at most."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= a.shape[1]


def as_letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _allowed(length: int, other: int) -> tuple[int, int]:
    """How much letter counts can rise and fall from a word to a near one of length ``other``."""
    return int(other >= length), int(other <= length)


def _deal(trees: dict[int, tuple]):
    """Every word goes to its own cell, and to each cell that may hold words near it."""
    def run(batches):
        for batch in batches:
            words = defaultdict(list)
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[len(word)].append((word, n))
            for length, own in words.items():
                texts, counts = pa.array([w for w, _ in own], pa.string()), pa.array([n for _, n in own], pa.int64())
                at, rows = points(as_letters(texts.to_pylist(), length)), np.arange(len(own))
                for other in trees.keys() & {length - 1, length, length + 1}:
                    home = np.full(len(own), -1)
                    if other == length:
                        for name, _, found in visit(trees[other], at, rows, *np.zeros((2, len(own)), int)):
                            home[found] = name
                    up, down = (np.full(len(own), most) for most in _allowed(length, other))
                    for name, _, found in visit(trees[other], at, rows, up, down):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), other)), pa.array(np.full(len(found), name)), pa.array(home[found] == name),
                             texts.take(pa.array(found)), counts.take(pa.array(found))], names=["length", "cell", "home", "word", "n"])
    return run


def near_in_cell(homes: list[str], n: np.ndarray, visitors: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (visitor, home) row numbers of near words; ``homes`` have one length."""
    letters = as_letters(homes, len(homes[0]))
    own = points(letters)
    tree = build(own, LEAF_WORDS, count())
    lengths = np.fromiter(map(len, visitors), np.int64, len(visitors))
    for length in np.unique(lengths):
        number = np.flatnonzero(lengths == length)
        other = as_letters([visitors[i] for i in number], length)
        at = points(other)
        up, down = _allowed(int(length), len(homes[0]))
        for _, leaf, rows in visit(tree, at, np.arange(len(at)), np.full(len(at), up), np.full(len(at), down)):
            for part in np.array_split(rows, len(rows) * len(leaf) // (1 << 17) + 1):
                change = own[leaf] - at[part][:, None]
                x, y = np.nonzero(np.abs(change).sum(2, dtype=np.int16) <= up + down)
                x, y = part[x], leaf[y]
                near = one_edit(other[x], letters[y])
                yield number[x[near]], y[near]


def _search(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each visiting word, how many words of the cell are near, and the most frequent of them."""
    cell = pa.Table.from_batches(batches).select(["home", "word", "n"])
    homes = cell.filter(cell["home"]).sort_by("word")
    if not homes.num_rows:
        return
    visitors, words, n = cell["word"].to_pylist(), homes["word"].to_pylist(), homes["n"].to_numpy()
    n_near, best = np.zeros(len(visitors), np.int64), np.full(len(visitors), -1)
    by_rank = np.lexsort((np.arange(len(n)), -n))       # homes are sorted, so ties go to the smaller word
    rank = np.empty(len(n), np.int64)
    rank[by_rank] = np.arange(len(n), 0, -1)
    for x, y in near_in_cell(words, n, visitors):
        np.add.at(n_near, x, 1)
        np.maximum.at(best, x, rank[y])
    found = np.flatnonzero(n_near)
    form = by_rank[len(n) - best[found]]
    yield pa.RecordBatch.from_arrays([pa.array([visitors[i] for i in found], pa.string()), pa.nulls(len(found), pa.int64()), pa.array(n_near[found]),
                                      pa.array(n[form]), pa.array([words[i] for i in form], pa.string())], names=["word", "n", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """Add n_near, form_n and form to ``word, n`` rows: the most frequent near word, ties to the smaller one.

    Words are different from each other, in lower case, and hold Latin-1 letters only.
    """
    sizes = {row.length: row["count"] for row in words.groupBy(F.length("word").alias("length")).count().collect()}
    total = sum(sizes.values())
    if not total:
        return words.selectExpr("word", "n", "0L AS n_near", "n AS form_n", "word AS form")
    share = (SAMPLE + 3 * SAMPLE ** 0.5) / total
    sample = defaultdict(list)
    for row in words.select("word").where((F.xxhash64("word") / 2.0 ** 64 + 0.5 < share) | (F.lit(share) >= 1)).collect():
        sample[len(row.word)].append(row.word)
    trees = {}
    for length, size in sizes.items():
        own = sorted(sample[length])
        most = max(len(own) * CELL_WORDS // size, 1)
        tree = build(points(as_letters(own, length)), most, count()) if own else (0, None)
        trees[length] = _without_rows(tree)
    cells = (words.select("word", "n").mapInArrow(_deal(trees), "length long, cell long, home boolean, word string, n long")
             .groupBy("length", "cell").applyInArrow(_search, "word string, n long, n_near long, form_n long, form string"))
    nothing = words.selectExpr("word", "n", "0L AS n_near", "CAST(NULL AS long) AS form_n", "CAST(NULL AS string) AS form")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return (cells.union(nothing).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form")))


def _without_rows(tree):
    return (tree[0], None) if len(tree) == 2 else (*tree[:2], _without_rows(tree[2]), _without_rows(tree[3]))


def group_variants(counts: DataFrame, least_letters: int = 6, least_n: int = 5, times: int = 5) -> DataFrame:
    """word, n, n_near, form, form_n and root of the frequent words in ``counts`` (word, n).

    Words are near if one letter is inserted, deleted or replaced.  The form of a word is its
    most frequent near word, if that is at least ``times`` as frequent; ties go to the word that
    comes first by code points.  The root is the last form that forms lead to, or the word
    itself.  Shorter and rarer words take no part.  An empty table gives none.
    """
    scratch = Scratch(counts.sparkSession, "spelling_variants")
    words = scratch.write(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_n)))
    has_form = F.col("form_n") >= times * F.col("n")
    found = scratch.write(near_words(words).select("word", "n", "n_near", F.when(has_form, F.col("form")).alias("form"),
                                                   F.when(has_form, F.col("form_n")).alias("form_n")))
    scratch.drop(words)
    # Counts rise along forms, so paths are short and free of rings.  Each turn doubles the step.
    steps = scratch.write(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = scratch.write(steps.select("word", "root").join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        scratch.drop(steps)
        steps = longer
        if steps.where("moved").isEmpty():
            break
    return (found.join(steps.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
