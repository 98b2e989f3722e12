"""Encode texts word by word, remembering the ids of words seen before.

A subword tokenizer never merges across certain boundaries, so a text's ids are those of its
words, one after the other.  Words repeat: each batch looks every different word up once, and
those not seen yet go to the tokenizer together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


ENTRY_BYTES = 200           # of a dictionary entry with two short values


class WordCache:
    """Ids of words as little-endian 32-bit bytes; it keeps about ``limit`` bytes."""

    def __init__(self, encode_batch: Callable[[list[str]], list[bytes]], limit: int = 80 << 20):
        self.encode_batch = encode_batch
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.size = 0

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each word."""
        found = list(map(self.known.get, words))
        places = [i for i, ids in enumerate(found) if ids is None]
        if places:
            unseen = [words[i] for i in places]
            for i, ids in zip(places, new := self.encode_batch(unseen)):
                found[i] = ids
            size = ENTRY_BYTES * len(new) + sum(map(len, unseen)) + sum(map(len, new))
            if self.size + size <= self.limit:
                self.known.update(zip(unseen, new))
                self.size += size
        return found

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's range of them; a text is given as its words."""
        words = texts.flatten().dictionary_encode()
        # Through NumPy, Arrow makes Python strings several times faster.
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = pa.array(self.look_up(different), pa.large_binary()).take(words.indices)
        _, ends, ids = found.buffers()
        ends = np.frombuffer(ends, np.int64, len(found) + 1, found.offset * 8) // 4
        offsets = np.asarray(texts.offsets, np.int64)
        return np.frombuffer(ids or b"", "<u4", ends[-1] - ends[0], ends[0] * 4), (ends - ends[0])[offsets - offsets[0]]


def id_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Ids and ranges as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32, copy=False)))
