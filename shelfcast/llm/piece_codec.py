"""SentencePiece models run by the tokenizers library.

The model file is read field by field, and from it the library's parts are rebuilt: the
normaliser, the mark that stands for a space, the merges or unigram scores, and bytes for
characters without a piece.  ``matches_model`` compares the ids with the original library's.
"""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.text_blocks import slices
from shelfcast.llm.word_cache import WordCache, id_lists

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6    # piece types in the model file
UNIGRAM, BPE = 1, 2                                     # model types
WORDS_AT_ONCE = 1024
BYTES_AT_ONCE = 1 << 20    # of texts encoded and decoded together; a task's memory follows it


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True


def _fields(data: bytes):
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            value = varint()
        elif kind == 2:
            length = varint()
            value = data[at:at + length]
            at += length
        else:
            length = 4 if kind == 5 else 8
            value = struct.unpack("<f" if kind == 5 else "<d", data[at:at + length])[0]
            at += length
        yield key >> 3, value


def read_model(path: str) -> PieceModel:
    """Pieces, model type and normaliser settings of a SentencePiece model file."""
    model = PieceModel()
    with open(path, "rb") as file:
        data = file.read()
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: 0.0, 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), piece[2], piece[3]))
        elif number == 2:
            trainer = dict(_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normalizer = dict(_fields(value))
            model.charsmap = normalizer.get(2, b"")
            model.add_prefix = bool(normalizer.get(3, 1))
            model.trim_spaces = bool(normalizer.get(4, 1))
    return model


class PieceCodec:
    """Encodes texts to piece ids and back."""

    def __init__(self, path: str):
        from tokenizers import AddedToken, Tokenizer, models, normalizers

        self.model = model = read_model(path)
        ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        unknown = next((i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN), 0)
        if model.model_type == UNIGRAM:
            backend = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
        elif model.model_type == BPE:
            # The best-scored piece is merged first, from whichever two pieces make it up.
            merges = [(-score, i, piece[:k], piece[k:]) for i, (piece, score, kind) in enumerate(model.pieces) if kind == NORMAL
                      for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
            merges.sort(key=lambda m: m[:2])
            backend = models.BPE(ids, [m[2:] for m in merges], unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
        else:
            raise ValueError(f"model type {model.model_type} is neither unigram nor BPE")
        self.tokenizer = Tokenizer(backend)
        user = [piece for piece, _, kind in model.pieces if kind == USER]
        if user:
            self.tokenizer.add_tokens([AddedToken(piece, normalized=False) for piece in user])
        self.charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        # No piece runs on past a space mark, so texts can be cut before each run of marks.
        self.cut_at_spaces = not user and not any(re.search(f"[^{MARK}]{MARK}", piece) for piece, _, _ in model.pieces)
        self.cache = WordCache(self._encode_words)
        self.piece_bytes = [bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else
                            " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()
                            for piece, _, kind in model.pieces]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words as ``_words`` gives them: after a mark, or led by a space if after none."""
        texts = [word[1:] if word[:1] == " " else MARK + word for word in words]
        # The library's result for a word is far larger than its ids: keep few at a time.
        return [np.asarray(e.ids, "<u4").tobytes() for at in range(0, len(texts), WORDS_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[at:at + WORDS_AT_ONCE], add_special_tokens=False)]

    def normalized(self, text: str) -> str:
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.trim_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        return MARK * self.model.add_prefix + text.replace(" ", MARK) if text else ""

    def _words(self, text: str) -> list[str]:
        text = self.normalized(text)
        parts = re.findall(f"{MARK}+[^{MARK}]*|[^{MARK}]+", text) if self.cut_at_spaces else [text] if text else []
        return [part[1:] if part[0] == MARK else " " + part for part in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and each text's range of them; null counts as empty."""
        texts = pc.fill_null(texts, "")
        plain = self.cut_at_spaces and not self.charsmap and self.model.add_prefix
        if plain and not pc.any(pc.match_substring_regex(texts, f"^$|^ | $|  |{MARK}")).as_py():
            return self.cache.encode(pc.split_pattern(texts, " "))
        return self.cache.encode(pa.array([self._words(text) for text in texts.to_pylist()], pa.list_(pa.string())))

    def decode(self, ids: list[int]) -> str:
        """The text that piece ids stand for."""
        data = b"".join(map(self.piece_bytes.__getitem__, ids))
        if self.model.add_prefix and data[:1] == b" ":
            data = data[1:]
        return data.decode(errors="replace")


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def matches_model(path: str, texts: list[str]) -> list[bool]:
    """For each text, whether the original library gives the same ids."""
    import sentencepiece

    original = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, bounds = codec(path).encode(pa.array(texts, pa.string()))
    return [original.encode(text) == ids[a:b].tolist() for text, a, b in zip(texts, bounds[:-1], bounds[1:])]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add piece_ids (array of int) and decoded (the text they stand for) to every row.

    A null or empty text gets an empty array and an empty text.  Columns that already have one
    of the two names are replaced; all others stay.  ``model_file`` must be readable by every
    task, at the same path.
    """
    added = ["piece_ids", "decoded"]
    docs = docs.drop(*added)
    schema = docs.selectExpr("*", "array(0) AS piece_ids", "'' AS decoded").schema

    def run(batches):
        pieces = codec(model_file)
        try:
            for batch in batches:
                for part in slices(batch, "text", BYTES_AT_ONCE):
                    ids, bounds = pieces.encode(part.column(part.schema.get_field_index("text")))
                    decoded = pa.array([pieces.decode(ids[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
                    yield pa.RecordBatch.from_arrays([*part.columns, id_lists(ids, bounds), decoded], names=[*part.schema.names, *added])
        finally:
            pieces.cache.forget()       # the worker goes on to other steps, which need the memory

    return docs.mapInArrow(run, schema)
