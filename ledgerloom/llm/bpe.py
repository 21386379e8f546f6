"""Byte-level BPE: a rank file becomes a sentencepiece model that encodes each pre-token."""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the public byte-level vocabularies split a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PRE_TOKENS = 500_000

#: Bytes as characters that are neither white space nor changed by any normalisation.
BYTE_CHARS = {byte: chr(0x100 + byte) for byte in range(256)}


def load_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def as_pieces(text: bytes) -> str:
    return text.decode("latin-1").translate(BYTE_CHARS)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: an integer, a 32-bit float, or bytes with their length."""

    def varint(n: int) -> bytes:
        low, rest = n & 127, n >> 7
        return bytes([low | 128]) + varint(rest) if rest else bytes([low])

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ids are the ranks.

    A piece scores its negative rank, so the pair of lowest rank merges first.  The unknown piece,
    which every model must have, takes the first free id; no text can produce it, as each single
    byte is a piece.
    """
    bpe, unknown = 2, 2
    pieces = [_field(1, _field(1, as_pieces(token).encode()) + _field(2, float(-rank))) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    no_dummy_prefix, keep_white_space, no_escape = _field(3, 0), _field(4, 0), _field(5, 0)
    normalizer = _field(1, b"identity") + no_dummy_prefix + keep_white_space + no_escape
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes texts by pre-tokens, remembering the ids of the last few hundred thousand."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(PRE_TOKENS).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        pre_tokens = self.split(text)
        if len(self.known) > REMEMBERED_PRE_TOKENS:
            self.known.clear()
        new = list(set(pre_tokens).difference(self.known))
        for pre_token, ids in zip(new, self.processor.encode([as_pieces(t.encode()) for t in new], num_threads=1)):
            self.known[pre_token] = array("i", ids).tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, pre_tokens)), np.int32)


def encode(text: Column, tokens: list[bytes]) -> Column:
    """Token ids of a whole text as ``array<int>``; a null text has none."""
    model = serialize_model(tokens)

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            ids = [encoder.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode_texts(text)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            each = (x.values.to_numpy().tolist() if x.is_valid else None for x in lists)
            yield pa.array([None if i is None else b"".join(map(tokens.__getitem__, i)) for i in each], pa.binary())

    return decode_ids(ids)
