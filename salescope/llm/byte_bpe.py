"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists the byte strings of a vocabulary by merge rank. From it a
sentencepiece BPE model is serialised directly: every byte stands as one
letter of a fixed block, every piece scores its negative rank, and the
normaliser is the identity. The best-scoring merge is then the one of lowest
rank, so the model splits as the ranks ask. Texts are first cut by the split
pattern; each match is a piece of the vocabulary or is split by the model.

Token ids are kept packed, as little-endian unsigned 32-bit integers, the form
in which training shards store them. Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from salescope.llm.common import text_or_empty
from salescope.llm.word_hashes import Remembered

# How the vocabulary's texts are cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Texts that are coded before their result is passed on.
TEXTS = 256
# Byte b stands as the letter U+0100 + b.
LETTERS = {b: 0x100 + b for b in range(256)}


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the one in the folder ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_bytes()


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(LETTERS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ``i`` is ``tokens[i]``; the unknown piece comes last."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, as_letters(t).encode()) + _field(2, -float(i)) + _field(3, normal) for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(40, len(tokens))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, identity)


class ByteBpe(Remembered):
    """Packed token ids by pre-token, filled as pre-tokens occur."""

    def __init__(self, ranks: bytes):
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
        self.packed = [struct.pack("<I", rank) for rank, _ in pairs]
        self.bytes_of = dict(pairs)
        self.known = {token: packed for (_, token), packed in zip(pairs, self.packed, strict=True)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model([t for _, t in pairs]))
        self.split = regex.compile(SPLIT).findall

    def compute(self, piece: str) -> bytes:
        data = piece.encode()
        return self.known.get(data) or b"".join(map(self.packed.__getitem__, self.model.encode(as_letters(data))))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I") if ids else ()))


@lru_cache(1)
def _coder(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, n_tokens, token_ids and the text bytes decoded from them, for each row of ``docs`` (doc_id, text), null ids included."""
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            for part in (batch.slice(start, TEXTS) for start in range(0, len(batch), TEXTS)):
                packed = [coder.encode(text.as_py()) for text in part["text"]]
                yield pa.record_batch([part["doc_id"], pa.array([len(ids) // 4 for ids in packed], pa.int64()), pa.array(packed, pa.binary()),
                                       pa.array(map(coder.decode, packed), pa.binary())], ["doc_id", "n_tokens", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(code, f"doc_id {kind}, n_tokens long, token_ids binary, decoded binary")
