"""Text quality from a small convolutional network over bytes, written in numpy.

A text is cut into overlapping chunks that together cover all of it.  Filters slide over each
chunk's bytes in steps of four, each seeing eight bytes; a chunk keeps every filter's highest
response (max pooling).  The averages and the maxima of the chunks' responses feed one
logistic unit, so the result is one probability per text, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfcast.llm.samples import labelled_texts
from shelfcast.llm.text_blocks import blocks

STEP = 4            # bytes between filter positions; a filter sees two steps
HALF_CHUNK = 32     # positions in half a chunk: chunks are 256 bytes long and start every 128
DIMENSIONS = 6
FILTERS = 16


@dataclass
class QualityModel:
    bytes_: np.ndarray       # embedding of each byte value
    filters: np.ndarray      # (2 steps x STEP bytes x DIMENSIONS) by FILTERS
    filter_bias: np.ndarray
    weights: np.ndarray      # of the chunk averages, then of the chunk maxima
    bias: float


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with zeros after each text up to whole half chunks, and each text's half chunks."""
    size = HALF_CHUNK * STEP
    lengths = np.diff(offsets)
    halves = np.maximum(-(-lengths // size), 2)
    bounds = np.concatenate([[0], np.cumsum(halves)])
    out = np.zeros(int(bounds[-1]) * size + STEP, np.uint8)
    out[np.arange(len(data)) + np.repeat(bounds[:-1] * size - offsets[:-1], lengths)] = data
    return out, bounds


def _responses(model: QualityModel, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter responses at every position, and the embedded bytes they came from."""
    x = model.bytes_[padded].reshape(-1, STEP * DIMENSIONS)
    return x[:-1] @ model.filters[:STEP * DIMENSIONS] + x[1:] @ model.filters[STEP * DIMENSIONS:], x


def _pooled(responses: np.ndarray, bias: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk values, the number of chunks of each text and their bounds.

    A chunk joins two neighbouring halves of the same text.
    """
    half = responses.reshape(-1, HALF_CHUNK, FILTERS).max(1)
    first = np.ones(len(half), bool)
    first[bounds[1:] - 1] = False                     # a text's last half starts no chunk
    first = np.flatnonzero(first)
    chunks = np.maximum(np.maximum(half[first], half[first + 1]) + bias, 0)
    counts = np.diff(bounds) - 1
    return chunks, counts, np.concatenate([[0], np.cumsum(counts)])


def _features(chunks, counts, bounds):
    return np.hstack([np.add.reduceat(chunks, bounds[:-1], axis=0) / counts[:, None],
                      np.maximum.reduceat(chunks, bounds[:-1], axis=0)])


def probabilities(model: QualityModel, texts) -> np.ndarray:
    """Probability of label 1 for each text; null and empty texts count as zeros only."""
    out = []
    for _, data, offsets in blocks(texts, 1 << 19):
        padded, bounds = _padded(data, offsets)
        features = _features(*_pooled(_responses(model, padded)[0], model.filter_bias, bounds))
        out.append(1 / (1 + np.exp(-(features @ model.weights + model.bias).astype(np.float64))))
    return np.concatenate(out) if out else np.zeros(0)


def _gradients(model: QualityModel, texts: list[str], labels: np.ndarray) -> list[np.ndarray]:
    ((_, data, offsets),) = list(blocks(pa.array(texts, pa.large_string()), 1 << 40))
    padded, bounds = _padded(data, offsets)
    responses, x = _responses(model, padded)
    chunks, counts, chunk_bounds = _pooled(responses, model.filter_bias, bounds)
    features = _features(chunks, counts, chunk_bounds)
    p = 1 / (1 + np.exp(-(features @ model.weights + model.bias)))
    error = ((p - labels) / len(labels)).astype(np.float32)
    down = error[:, None] * model.weights[None]
    owner = np.repeat(np.arange(len(labels)), counts)
    back = down[owner, :FILTERS] / counts[owner, None]
    back += down[owner, FILTERS:] * (chunks == features[owner, FILTERS:])
    back *= chunks > 0
    # Each chunk value came from one position: the highest of its two halves.
    shaped = responses.reshape(-1, HALF_CHUNK, FILTERS)
    starts = np.ones(len(shaped), bool)
    starts[bounds[1:] - 1] = False
    starts = np.flatnonzero(starts)
    top = shaped.argmax(1)
    value = shaped.max(1)
    half = starts[:, None] + (value[starts + 1] > value[starts])
    column = np.broadcast_to(np.arange(FILTERS), half.shape)
    position = half * HALF_CHUNK + top[half, column]
    d_filters = np.zeros_like(model.filters)
    d_bytes = np.zeros_like(model.bytes_)
    width = STEP * DIMENSIONS
    for f in range(FILTERS):
        active = np.flatnonzero(back[:, f])
        g, at = back[active, f], position[active, f]
        for part in (0, 1):
            rows = at + part
            kernel = model.filters[part * width:(part + 1) * width, f]
            d_filters[part * width:(part + 1) * width, f] = g @ x[rows]
            for j in range(STEP):
                seen = padded[rows * STEP + j]
                weight = np.bincount(seen, g, minlength=256).astype(np.float32)
                d_bytes += weight[:, None] * kernel[j * DIMENSIONS:(j + 1) * DIMENSIONS]
    return [d_bytes, d_filters, back.sum(0), features.T @ error, error.sum()]


def train(pairs: list[tuple[str, int]], epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 3) -> QualityModel:
    """Fit all layers by Adam on cross-entropy over whole texts.

    With no pairs, the untrained network is returned; it scores every text the same.
    """
    rng = np.random.default_rng(seed)
    width = 2 * STEP * DIMENSIONS
    parts = [rng.normal(0, 0.5, (256, DIMENSIONS)).astype(np.float32),
             rng.normal(0, 1 / np.sqrt(width), (width, FILTERS)).astype(np.float32),
             np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), np.zeros((), np.float32)]
    labels = np.array([label for _, label in pairs], np.float32)
    if len(pairs):
        parts[4] = np.float32(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    mean = [np.zeros_like(p) for p in parts]
    square = [np.zeros_like(p) for p in parts]
    step, steps = 0, epochs * max(1, len(pairs) // batch)
    for _ in range(epochs if pairs else 0):
        for rows in np.array_split(rng.permutation(len(pairs)), max(1, len(pairs) // batch)):
            step += 1
            grads = _gradients(QualityModel(*parts), [pairs[i][0] for i in rows], labels[rows])
            now = rate * (1 - 0.9 * step / steps)
            for i, g in enumerate(grads):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                parts[i] = (parts[i] - now * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return QualityModel(*parts)


def fit_on(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel:
    """Train on at most ``per_label`` whole texts of either label; ``labels`` has doc_id, quality."""
    return train(labelled_texts(docs, labels.select("doc_id", F.col("quality").alias("label")), per_label))


def score_quality(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """Add quality_score (0 to 1) and quality_label (1 from ``least`` on) to every row.

    Null and empty texts are scored like a text of zero bytes.  Columns that already have one
    of the two names are replaced; all others stay.
    """
    added = ["quality_score", "quality_label"]
    docs = docs.drop(*added)
    schema = docs.selectExpr("*", "0D AS quality_score", "0 AS quality_label").schema

    def run(batches):
        for batch in batches:
            p = probabilities(model, batch.column(batch.schema.get_field_index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array((p >= least).astype(np.int32))],
                                             names=[*batch.schema.names, *added])

    return docs.mapInArrow(run, schema)
