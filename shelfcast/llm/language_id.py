"""Language identification from averaged subword embeddings.

Every run of three and of four bytes of a lower-cased text is hashed to an embedding; a text
is the average of its embeddings, and a linear softmax layer turns that into language
probabilities.  Both layers are trained by stochastic gradient descent.  For prediction they
are multiplied into one table of scores per hash and language, so a text costs one lookup per
subword and language.  A temperature fitted on texts kept out of the training makes the
probabilities honest, and texts below a probability that nearly all of those kept-out texts
reach are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfcast.llm.samples import labelled_texts
from shelfcast.llm.text_blocks import LOWER, blocks, sums

UNKNOWN = "und"
BUCKETS = 1 << 14
LETTER = np.zeros(256, dtype=np.float32)
LETTER[65:91] = LETTER[97:123] = 1


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray        # one row per language, one column per subword hash
    bias: np.ndarray
    temperature: float
    least_probability: float


def subword_hashes(data: np.ndarray) -> list[np.ndarray]:
    """Hashes of the runs of three and four bytes that start at each position.

    Near a text's end, runs reach over into the next text; callers clear those.
    """
    low = np.concatenate([LOWER[data], np.zeros(3, np.uint8)]).astype(np.uint32)
    n = len(data)
    three = low[:n] | (low[1:n + 1] << np.uint32(8)) | (low[2:n + 2] << np.uint32(16))
    four = three | (low[3:n + 3] << np.uint32(24))
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return [(three * np.uint32(0x9E3779B1)) >> shift, (four * np.uint32(0x85EBCA6B)) >> shift]


def _text_shares(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The hashes that occur in each text, and the share of each."""
    out = []
    for _, data, offsets in blocks(pa.array(texts, pa.large_string())):
        hashes = subword_hashes(data)
        for a, b in zip(offsets[:-1], offsets[1:]):
            counts = sum(np.bincount(h[a:max(a, b - width + 1)], minlength=BUCKETS) for width, h in zip((3, 4), hashes))
            found = np.flatnonzero(counts).astype(np.uint16)
            out.append((found, counts[found].astype(np.float32) / np.float32(max(counts.sum(), 1))))
    return out


def _matrix(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A row of all hashes' shares for each text: large, so only made for a few texts at a time."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (found, shares) in zip(out, texts):
        row[found] = shares
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def train(pairs: list[tuple[str, str]], dimensions: int = 16, epochs: int = 30, rejected_share: float = 0.001,
          seed: int = 7) -> LanguageModel:
    """Fit the embeddings, the softmax layer, the temperature and the rejection level.

    One text in five is kept out of the gradient steps and used for the last two.
    """
    languages = sorted({language for _, language in pairs})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(pairs))
    texts = _text_shares([pairs[i][0] for i in order])
    y = np.array([languages.index(pairs[i][1]) for i in order])
    kept = max(1, len(y) // 5) if len(y) > 10 else 0
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    layer = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    rows = np.arange(kept, len(y))
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            x = _matrix([texts[i] for i in batch])
            hidden = x @ embeddings
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            # Averages spread a text over hundreds of embeddings, so their steps are longer.
            embeddings -= 200 * rate * (x.T @ (error @ layer.T))
            layer -= rate * (hidden.T @ error)
            bias -= 0.1 * rate * error.sum(0)
    scores = (embeddings @ layer).T.astype(np.float32)
    temperature, least = 1.0, 0.0
    if kept:
        z = np.concatenate([_matrix(texts[i:min(i + 100, kept)]) @ scores.T for i in range(0, kept, 100)]) + bias
        loss = [(-np.log(_softmax(z / t)[np.arange(kept), y[:kept]] + 1e-12).mean(), t) for t in np.geomspace(0.2, 20, 40)]
        temperature = float(min(loss)[1])
        least = float(min(0.5, np.quantile(_softmax(z / temperature).max(1), rejected_share)))
    return LanguageModel(languages, np.ascontiguousarray(scores), bias, temperature, least)


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    names, best = [], []
    for first, data, offsets in blocks(texts):
        hashes = subword_hashes(data)
        lengths = np.diff(offsets)
        total = np.zeros((len(lengths), len(model.languages)))
        count = np.zeros(len(lengths))
        for width, h in zip((3, 4), hashes):
            valid = np.ones(len(data), bool)
            for back in range(1, width):
                valid[offsets[1:][lengths >= back] - back] = False
            count += np.maximum(lengths - width + 1, 0)
            for k, scores in enumerate(model.scores):
                total[:, k] += sums(np.where(valid, scores[h], np.float32(0)), offsets, np.float64)
        letters = sums(LETTER[data], offsets) > 0
        for i in np.flatnonzero(~letters & (lengths > 0)):  # perhaps letters beyond A to Z
            letters[i] = any(c.isalpha() for c in texts[first + int(i)].as_py())
        if model.languages:
            p = _softmax((total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature)
            names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(1), letters)]
            best.append(np.where(letters, p.max(1), 0.0))
        else:
            names += [UNKNOWN] * len(lengths)
            best.append(np.zeros(len(lengths)))
    return names, np.concatenate(best) if best else np.zeros(0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, lang_score and lang_accepted to every row; other columns stay.

    Texts that are null or without a letter get "und", score 0, and are not accepted.  A
    column that already has one of the three names is replaced.
    """
    added = ["lang_pred", "lang_score", "lang_accepted"]
    docs = docs.drop(*added)
    schema = docs.selectExpr("*", "'' AS lang_pred", "0D AS lang_score", "true AS lang_accepted").schema

    def run(batches):
        for batch in batches:
            names, scores = _predict(batch.column(batch.schema.get_field_index("text")), model)
            accepted = (scores >= model.least_probability) & (np.array(names, object) != UNKNOWN)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(accepted.astype(bool))],
                                             names=[*batch.schema.names, *added])

    return docs.mapInArrow(run, schema)


def fit_on(docs: DataFrame, labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Train on at most ``per_language`` whole texts of each language in ``labelled``."""
    return train(labelled_texts(docs, labelled.select("doc_id", F.col("lang").alias("label")), per_language))
