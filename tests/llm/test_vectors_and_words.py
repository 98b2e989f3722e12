"""Vector codes, near vectors and spelling variants against plain versions of their definitions.

All vectors and texts are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import near_vectors, spelling_variants, vector_codes

RANDOM = np.random.default_rng(5)


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], i % 3 or None, "x") for i, v in rows],
                                 "vec_id long, embedding array<double>, label int, entry string")


def plain_codes(rows, parts=8, entries=16, rounds=6):
    whole = {i: [int(np.floor(4096 * x)) for x in v] for i, v in rows}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for own in cut.values():
                members[nearest(own[p], books[p])[1]].append(own[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else old for m, old in zip(members, books[p])]
    found = {i: [nearest(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    return {i: ([n for _, n in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("n", [5, 400])
def test_vector_codes_match_plain_rounds(spark, n):
    rows = [(i * 2, v) for i, v in enumerate(np.round(RANDOM.normal(size=(n, 16)), 1))]
    rows += [(i + 1001, rows[1][1]) for i in range(0, 30, 2)]               # ties
    odd = [(3, None), (5, [float("nan")] * 16), (7, [None] * 16), (9, [float("inf")] + [0.0] * 15), (11, [])]
    found, books = vector_codes.encode_vectors(vectors(spark, rows + odd), "vec_id", "embedding")
    expected, plain_books = plain_codes(rows)
    assert {r.vec_id: (r.entry, r.error) for r in found.collect()} == expected
    assert [[tuple(e) for e in book] for book in books.tolist()] == plain_books
    assert found.columns == ["vec_id", "embedding", "label", "entry", "error"]


def test_reassigning_after_few_moves_equals_a_full_scan():
    parts = RANDOM.integers(-9, 9, (500, 2, 3))
    books = RANDOM.integers(-9, 9, (2, 16, 3))
    entry, distance = np.zeros((500, 2), np.int64), np.zeros((500, 2), np.int64)
    vector_codes.reassign(parts, entry, distance, books, np.ones((2, 16), bool))
    for _ in range(5):
        moved = RANDOM.random((2, 16)) < 0.2
        books = np.where(moved[:, :, None], RANDOM.integers(-9, 9, books.shape), books)
        vector_codes.reassign(parts, entry, distance, books, moved)
        full = ((parts[:, :, None] - books) ** 2).sum(3)
        assert (entry == full.argmin(2)).all() and (distance == full.min(2)).all()


def test_vector_codes_of_nothing(spark):
    found, books = vector_codes.encode_vectors(vectors(spark, [(1, None)]), "vec_id", "embedding")
    assert found.collect() == [] and not books.size
    with pytest.raises(ValueError):
        vector_codes.encode_vectors(vectors(spark, [(1, [1.0] * 16), (2, [1.0] * 8)]), "vec_id", "embedding")


def plain_groups(rows, cosine=0.95):
    ids = [i for i, _ in rows]
    units = np.stack([np.asarray(v, float) / np.linalg.norm(v) for _, v in rows])
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    group = dict(zip(ids, ids))
    for a, b in zip(*np.nonzero(np.triu(near))):
        old, new = max(group[ids[a]], group[ids[b]]), min(group[ids[a]], group[ids[b]])
        group = {i: new if g == old else g for i, g in group.items()}
    return {i: (int(n), group[i]) for i, n in zip(ids, near.sum(1))}


@pytest.mark.parametrize("cell_vectors", [16_384, 60])
def test_near_vectors_match_all_pairs(spark, monkeypatch, cell_vectors):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", cell_vectors)
    base = RANDOM.normal(size=(300, 20))
    crowd = base[0] + RANDOM.normal(size=(200, 20)) * 0.12              # a hot group, not all of it linked
    chain = [np.cos(a) * base[1] / np.linalg.norm(base[1]) + np.sin(a) * np.eye(20)[3] for a in np.arange(0, 1.2, 0.15)]
    some = [*base, *crowd, *chain, *[base[2]] * 100, base[3] * 1e200, base[3] * 1e-200, *(base[4:60] + RANDOM.normal(size=(56, 20)) * 0.2)]
    rows = list(zip(RANDOM.permutation(len(some)).tolist(), some))
    odd = [(900, None), (901, [0.0] * 20), (902, [float("nan")] * 20), (903, [None, 1.0]), (904, [])]
    found = near_vectors.group_near_vectors(vectors(spark, rows + odd + odd[:1]), "vec_id", "embedding").collect()
    assert len(found) == len(rows) + 6
    scaled = [(i, np.asarray(v) / np.abs(v).max()) for i, v in rows]
    assert {r.id: (r.n_links, r.component_id) for r in found} == plain_groups(scaled) | {i: (0, i) for i, _ in odd}


def test_near_vectors_of_nothing(spark):
    found = near_vectors.group_near_vectors(vectors(spark, [(1, None), (2, [0.0])]), "vec_id", "embedding")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1), (2, 0, 2)]
    assert near_vectors.group_near_vectors(vectors(spark, []), "vec_id", "embedding").collect() == []


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    partners = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(p, key=lambda v: (-words[v], v)) if p else None for w, p in partners.items()}
    form = {w: f if f and words[f] >= 5 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(partners[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


@pytest.mark.parametrize("cell_words", [16_384, 20])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    pick = random.Random(3)
    words = ["".join(pick.choices("abcé", k=pick.randint(5, 8))) for _ in range(300)] + ["straße", "STRASSE", "Ünïcode", "ünïcode", "a" * 300, "a" * 301]
    texts = [" ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=300)) for _ in range(60)]
    texts += [None, "", "1234 !", "aaaaaa,aaaaaa aaaaaabĀaaaaaab" * 9, "x" * 2_500_000 + " straße" * 9, "\U0001F600straße" * 5, " ".join(words[-2:] * 5),
              "kettle " * 200 + "kettlo " * 30 + "kettlos " * 6]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = spelling_variants.group_variants(spelling_variants.word_counts(docs))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = plain_variants(counts)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert any(f for f, *_ in expected.values()) and any(f and f != r for f, r, *_ in expected.values())


def test_spelling_variants_of_nothing(spark):
    empty = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling_variants.group_variants(spelling_variants.word_counts(empty)).collect() == []
