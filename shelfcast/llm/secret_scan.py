"""Secrets in text: fixed patterns, and a conditional random field for those without one.

Three patterns give the base findings.  A linear-chain conditional random field then tags
every white-space separated token as the begin of a secret, its inside, or outside.  It looks
at the token's shape (length, digits, capitals, signs), at the shapes and the spelling of its
neighbours, and at how rich in digits and signs the whole text is.  It learns from tokens that
the patterns mark in a bounded sample of documents, and so also finds secrets of the same look
that the patterns miss.  The patterns' values hold no white space, so every secret it learns from
is one token, a begin without an inside.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shelfcast.llm.components import written
from shelfcast.llm.samples import labelled_texts
from shelfcast.llm.text_blocks import LOWER, SPACE, blocks, prefix_hashes, range_hashes, sums, words

KINDS = ("assign", "access", "hex", "crf")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# One quick look tells whether a text can hold any finding of a kind.
ASSIGN_HINT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
ACCESS_HINT = r"AKIA[A-Z0-9]{16}"
HEX_HINT = r"[0-9a-f]{24}"

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES, SPELLINGS, TEXT_KINDS = 6 * 4 * 3 * 3, 1 << 12, 16
DIGIT, UPPER, SIGN = np.zeros((3, 256), np.int32)
DIGIT[48:58] = 1
UPPER[65:91] = 1
SIGN[33:48] = SIGN[58:65] = SIGN[91:97] = SIGN[123:127] = 1


@dataclass
class SecretModel:
    shape: np.ndarray       # weights by (previous, own, next) token's shape, then by tag
    spelling: np.ndarray    # weights by (previous, next) token's hashed spelling, then by tag
    text: np.ndarray        # weights by kind of text and tag
    follow: np.ndarray      # weights of one tag following another


def pattern_spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """(start, end, kind, value start, value end) of the fixed patterns' findings."""
    found = [(m.start(), m.end(), 0, m.start(1), m.end(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), m.end(), 1, m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if re.search(HEX_HINT, text):
        found += [(m.start(), m.end(), 2, m.start(), m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return found


def may_match(texts: pa.Array) -> np.ndarray:
    hits = [pc.match_substring_regex(texts, hint) for hint in (ASSIGN_HINT, ACCESS_HINT, HEX_HINT)]
    return np.logical_or.reduce([np.asarray(pc.fill_null(hit, False).to_numpy(zero_copy_only=False), bool) for hit in hits])


def _token_features(data: np.ndarray, offsets: np.ndarray):
    """Starts, ends, texts' ranges of tokens, and the feature numbers of each token."""
    starts, ends, ranges = words(data, offsets, SPACE)
    # One running sum for the three counts: a block is far shorter than 2**21 per part.
    parts = (DIGIT.astype(np.int64) | UPPER.astype(np.int64) << 21 | SIGN.astype(np.int64) << 42)[data]
    total = np.concatenate([[0], np.cumsum(parts)])
    count = total[ends] - total[starts]
    mask = (1 << 21) - 1
    length, digits, capitals, signs = ends - starts, count & mask, count >> 21 & mask, count >> 42
    size = np.searchsorted([4, 8, 16, 24, 40], length, side="right")
    share = np.where(digits == 0, 0, 1 + (digits * 5 >= length) + (digits * 2 >= length))
    shape = ((size * 4 + share) * 3 + np.minimum(capitals, 2)) * 3 + np.minimum(signs, 2)
    spelling = (range_hashes(prefix_hashes(LOWER[data]), starts, ends) >> np.uint64(52)).astype(np.int64)
    text_length = np.maximum(np.diff(offsets), 1)
    whole = total[offsets[1:]] - total[offsets[:-1]]
    rich = [np.searchsorted([0.002, 0.01, 0.05], x / text_length, side="right") for x in (whole & mask, whole >> 42)]
    kind = np.repeat(rich[0] * 4 + rich[1], np.diff(ranges))
    return starts, ends, ranges, shape, spelling, kind


def _neighbours(values: np.ndarray, ranges: np.ndarray, nothing: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's previous and next value within its text."""
    before, after = np.full(len(values), nothing), np.full(len(values), nothing)
    before[1:], after[:-1] = values[:-1], values[1:]
    full = np.diff(ranges) > 0
    before[ranges[:-1][full]] = nothing
    after[ranges[1:][full] - 1] = nothing
    return before, after


def _indexes(ranges, shape, spelling, kind) -> np.ndarray:
    """Columns: row of each feature table that applies to a token."""
    before, after = _neighbours(shape, ranges, SHAPES)
    word_before, word_after = _neighbours(spelling, ranges, SPELLINGS)
    return np.stack([before, shape, after, word_before, word_after, kind], 1)


def _tables(model: SecretModel) -> list[np.ndarray]:
    return [*model.shape, *model.spelling, model.text]


def _emissions(model: SecretModel, indexes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(indexes), 3), np.float32)
    for table, column in zip(_tables(model), indexes.T):
        out += table[column]
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def train(texts: list[str], epochs: int = 40, window: int = 24, rate: float = 0.05, seed: int = 5) -> SecretModel:
    """Maximise the likelihood of the patterns' tags by gradient steps over token windows.

    All windows with a secret are used, and four without for each.  The last window of a text
    is filled up with tokens that count for nothing.  Without any secret the model tags
    everything as outside.
    """
    tables = [np.zeros((SHAPES + 1, 3), np.float32) for _ in range(3)] + [np.zeros((SPELLINGS + 1, 3), np.float32) for _ in range(2)] + [np.zeros((TEXT_KINDS, 3), np.float32)]
    follow = np.zeros((3, 3), np.float32)
    rng = np.random.default_rng(seed)
    secret, plain = [], []
    for text in texts:
        data = text.encode()
        ((_, array, offsets),) = list(blocks(pa.array([text], pa.large_string()), 1 << 40))
        starts, ends, ranges, *features = _token_features(array, offsets)
        tags = np.zeros(len(starts), np.int64)
        for *_, a, b in pattern_spans(text):
            a, b = len(text[:a].encode()), len(text[:b].encode())
            first, last = np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b)
            tags[first:last] = INSIDE
            tags[first:first + 1] = BEGIN
        indexes = _indexes(ranges, *features)
        real = np.arange(-(-len(tags) // window) * window) < len(tags)
        fill = len(real) - len(tags)
        indexes, tags = np.pad(indexes, ((0, fill), (0, 0))), np.pad(tags, (0, fill))
        for at in range(0, len(tags), window):
            (secret if tags[at:at + window].any() else plain).append((indexes[at:at + window], tags[at:at + window], real[at:at + window]))
    if not secret:
        tables[5][:, OUTSIDE] = 50
        return SecretModel(np.stack(tables[:3]), np.stack(tables[3:5]), tables[5], follow)
    chosen = secret + [plain[i] for i in rng.permutation(len(plain))[:4 * len(secret)]]
    x, y, used = (np.stack(part) for part in zip(*chosen))
    squares = [np.full_like(t, 1e-6) for t in [*tables, follow]]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            idx, tags, real = x[rows], y[rows], used[rows]
            n = len(rows)
            e = sum(table[idx[:, :, k]] for k, table in enumerate(tables))
            forward, backward = np.zeros_like(e), np.zeros_like(e)
            forward[:, 0] = e[:, 0]
            for t in range(1, window):
                forward[:, t] = np.where(real[:, t, None], e[:, t] + _log_sum(forward[:, t - 1, :, None] + follow, 1), forward[:, t - 1])
            for t in range(window - 2, -1, -1):
                backward[:, t] = np.where(real[:, t + 1, None], _log_sum(follow + (e[:, t + 1] + backward[:, t + 1])[:, None], 2), 0)
            total = _log_sum(forward[:, -1], 1)
            error = np.exp(forward + backward - total[:, None, None])
            error[np.arange(n)[:, None], np.arange(window), tags] -= 1
            error[~real] = 0
            pairs = np.exp(forward[:, :-1, :, None] + follow + (e[:, 1:] + backward[:, 1:])[:, :, None] - total[:, None, None, None])[real[:, 1:]].sum(0)
            np.subtract.at(pairs, (tags[:, :-1][real[:, 1:]], tags[:, 1:][real[:, 1:]]), 1)
            grads = []
            for k, table in enumerate(tables):
                flat = idx[:, :, k].ravel()
                grads.append(np.stack([np.bincount(flat, error[:, :, tag].ravel(), len(table)) for tag in range(3)], 1) / n + 1e-4 * table)
            for table, square, g in zip([*tables, follow], squares, [*grads, pairs / n]):
                square += g * g
                table -= (rate * 4 * g / np.sqrt(square)).astype(np.float32)
    return SecretModel(np.stack(tables[:3]), np.stack(tables[3:5]), tables[5], follow)


def _decode(emissions: np.ndarray, follow: np.ndarray) -> list[int]:
    """Viterbi: the best tags of a run whose neighbours are outside."""
    score = emissions[0] + follow[OUTSIDE]
    back = []
    for e in emissions[1:]:
        paths = score[:, None] + follow
        back.append(paths.argmax(0))
        score = paths.max(0) + e
    tag = int((score + follow[:, OUTSIDE]).argmax())
    tags = [tag]
    for step in reversed(back):
        tag = int(step[tag])
        tags.append(tag)
    return tags[::-1]


def tagged_spans(model: SecretModel, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(text number, start, end) in bytes of the block for each secret that the model tags."""
    starts, ends, ranges, *features = _token_features(data, offsets)
    if not len(starts):
        return []
    emissions = _emissions(model, _indexes(ranges, *features))
    # The two links of a token can favour a secret by no more than this; where its own score
    # for "outside" is better by more, every best path is outside there and splits in two.
    most = 2 * float(model.follow.max() - model.follow.min())
    open_ = np.flatnonzero(emissions[:, OUTSIDE] - emissions[:, 1:].max(1) <= most)
    if not len(open_):
        return []
    owner = np.searchsorted(ranges, open_, side="right") - 1
    runs = np.split(open_, np.flatnonzero((np.diff(open_) > 1) | (np.diff(owner) > 0)) + 1)
    found = []
    for run in runs:
        tags = _decode(emissions[run], model.follow)
        text = int(np.searchsorted(ranges, run[0], side="right")) - 1
        for token, tag in zip(run, tags):
            if tag == INSIDE and found and found[-1][0] == text and found[-1][3] == token - 1:
                found[-1] = (text, found[-1][1], int(ends[token]), token)
            elif tag != OUTSIDE:
                found.append((text, int(starts[token]), int(ends[token]), token))
    return [f[:3] for f in found]


def scan(texts: pa.Array, model: SecretModel) -> list[list[tuple[int, int, int]]]:
    """Per text, (start, end, kind number) of all findings in characters, in order.

    A tagged token adds nothing where a pattern's finding covers all of it.
    """
    texts = pc.fill_null(texts, "")
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(may_match(texts)):
        out[i] = [f[:3] for f in pattern_spans(texts[int(i)].as_py())]
    for first, data, offsets in blocks(texts):
        for text, a, b in tagged_spans(model, data, offsets):
            start = int(offsets[text])
            before = len(data[start:a].tobytes().decode())
            token = data[a:b].tobytes().decode()
            inner = token.strip("\"'`.,;:!?()[]{}<>")
            a = before + token.index(inner)
            span = (a, a + len(inner), 3)
            if inner and not any(x <= span[0] and span[1] <= y for x, y, _ in out[first + text]):
                out[first + text].append(span)
    return [sorted(found, key=lambda f: (f[0], f[2])) for found in out]


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add secrets (array of kind, start, end, in characters, end exclusive) to every row.

    Null and empty texts have none.  A column of that name is replaced; all others stay.
    """
    docs = docs.drop("secrets")
    schema = docs.selectExpr("*", "array(named_struct('kind', '', 'start', 0L, 'end', 0L)) AS secrets").schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            found = scan(batch.column(batch.schema.get_field_index("text")), model)
            column = pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in f] for f in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, model: SecretModel, replacement: str = "[SECRET]") -> DataFrame:
    """Replace every finding in ``text``; findings that touch or overlap become one replacement."""
    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            found = scan(batch.column(at), model)
            if any(found):
                texts = batch.column(at).to_pylist()
                for i in (i for i, f in enumerate(found) if f):
                    parts, end = [], 0
                    for a, b, _ in found[i]:
                        if a > end or not parts:
                            parts += [texts[i][end:a], replacement]
                        end = max(end, b)
                    texts[i] = "".join(parts) + texts[i][end:]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def fit_on(docs: DataFrame, per_kind: int = 500) -> SecretModel:
    """Train on at most ``per_kind`` whole texts with a pattern's finding and as many without."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(may_match(batch.column(1)))], names=["doc_id", "label"])

    labels = written(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, label boolean"), "secret_labels")
    return train([text for text, _ in labelled_texts(docs, labels, per_kind)])
