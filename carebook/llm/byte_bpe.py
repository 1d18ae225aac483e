"""Byte-level BPE with sentencepiece, from a table of ranks.

A sentencepiece model is written directly from the vocabulary: every byte is mapped to a
character of its own, a piece is its bytes' characters, and its score is its negative rank, so
that sentencepiece merges in the order of the ranks.  Text is not normalised.  Texts are split into
pre-tokens, which are encoded one by one; decoding looks up each id's bytes.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from carebook.llm.columns import text_slices
from carebook.llm.word_ids import TEXT_BYTES, WordIds

#: Split pattern that belongs to the published rank tables.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One CJK character for each byte: letters that no other rule of sentencepiece touches.
_FIRST_CHARACTER = 0x4E00
#: Pre-tokens that sentencepiece gets as one text.
_TOGETHER = 256


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol-buffer message: integer, 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _characters(token: bytes) -> str:
    return "".join(chr(_FIRST_CHARACTER + byte) for byte in token)


def model_bytes(tokens: Sequence[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which the piece of rank r has the id r + 1."""
    unknown, bpe = 2, 2
    pieces = [_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))]
    pieces += [_field(1, _field(1, _characters(token).encode()) + _field(2, float(-rank)))
               for rank, token in enumerate(tokens)]
    trainer = _field(2, _field(3, bpe))
    unchanged = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*pieces, trainer, _field(3, unchanged)])


class _Encoder:
    """Encodes distinct words, many pre-tokens at a time, with an unknown character between them."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.pattern = regex.compile(pattern)
        #: The byte 255 is in no UTF-8 text; it stands between pre-tokens.
        self.characters = _characters(bytes(range(255))) + " "
        #: Tokens that merging does not arrive at; as whole pre-tokens they are still one token.
        self.unmerged: dict[bytes, int] = {}
        usual = [(token, rank) for rank, token in enumerate(tokens) if b"\xff" not in token]
        ids, counts = self._merge([token for token, _ in usual])
        firsts = ids[np.cumsum(counts) - counts]
        self.unmerged = {token: rank for (token, rank), n, first in zip(usual, counts.tolist(), firsts.tolist())
                         if n != 1 or first != rank}

    def _merge(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of pre-tokens in a row, and their number for each."""
        joined = [codecs.charmap_decode(b"\xff".join([*pre_tokens[i : i + _TOGETHER], b""]), "strict", self.characters)[0]
                  for i in range(0, len(pre_tokens), _TOGETHER)]
        ids = np.fromiter(chain.from_iterable(self.processor.encode(joined, num_threads=1)), np.int32) - 1
        ends = np.flatnonzero(ids < 0)
        keep = ids >= 0
        if self.unmerged:
            for i, pre_token in enumerate(pre_tokens):
                if pre_token in self.unmerged:
                    begin = ends[i - 1] + 1 if i else 0
                    ids[begin] = self.unmerged[pre_token]
                    keep[begin + 1 : ends[i]] = False
        return ids[keep], np.diff(np.cumsum(keep)[ends], prepend=0)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of distinct words in a row, and their number for each."""
        pre_tokens, sizes = [], []
        for word in words:
            text = word.decode("utf-8", "surrogatepass")
            if text.isalpha() or text[0] == " " and text[1:].isalpha():
                pre_tokens.append(word)
                sizes.append(1)
            else:
                parts = self.pattern.findall(text)
                pre_tokens += [x.encode("utf-8", "surrogatepass") for x in parts]
                sizes.append(len(parts))
        ranks, counts = self._merge(pre_tokens)
        return ranks, np.diff(np.cumsum(counts)[np.cumsum(sizes) - 1], prepend=0)


@lru_cache(1)
def _encoder(tokens: tuple[bytes, ...], pattern: str) -> WordIds:
    """The encoder of a Python worker, which keeps what it remembers from task to task."""
    return WordIds(_Encoder(tokens, pattern))


class ByteBPE:
    """Byte-level BPE over Spark columns, for the rank table at ``path``."""

    def __init__(self, path: str | None = None, pattern: str = PATTERN) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        self.tokens, self.pattern = read_ranks(path), pattern

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text, as an array of integers; a null text counts as empty."""
        tokens, pattern = tuple(self.tokens), self.pattern

        def ids(texts: pa.Array) -> pa.Array:
            encode = _encoder(tokens, pattern)
            parts = [encode(x) for _, x in text_slices(texts, TEXT_BYTES)]
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)) for ids, bounds in parts]
            return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

        return F.arrow_udf(ids, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that token ids stand for; null ids count as none.

        An id outside the vocabulary is an error.
        """
        sizes = np.array([len(token) for token in self.tokens])
        begins, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(self.tokens), np.uint8)

        def texts(rows: pa.Array) -> pa.Array:
            counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
            flat, at, out = rows.flatten().to_numpy(zero_copy_only=False), 0, []
            for count in counts.tolist():
                ids = flat[at : at + count]
                at += count
                size = sizes[ids]
                ends = np.cumsum(size)
                places = np.repeat(begins[ids] - ends + size, size) + np.arange(ends[-1] if count else 0)
                out.append(letters[places].tobytes())
            return pa.array(out, pa.binary())

        return F.arrow_udf(texts, "binary")(ids)
