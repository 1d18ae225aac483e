"""Token ids of texts, word by word, with a memory of the words seen before.

Most words of a text are repeats.  Texts are cut into words, only distinct new words are encoded, and
their ids are put together again.  Words and ids are kept as Arrow columns, which take a tenth of the
memory of Python objects.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts encoded at a time, and what is remembered at most, in bytes.
TEXT_BYTES = 16 << 20
_MEMORY_BYTES = 96 << 20
#: Bytes searched for words, and new words encoded, at a time: what is needed meanwhile stays small.
_PIECE, _NEW_WORDS = 1 << 20, 1 << 15


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Whether a word starts at each byte but the first, judged by up to three bytes before it."""
    before, here = data[:-1], data[1:]
    space = (here == 32) | (here == 10)
    letter = (before | 32) - np.uint8(97) < 26
    starts = space & (before > 32) & (before < 128) | ((here == 44) | (here == 46)) & letter
    after = np.flatnonzero(space & (before >= 128))
    second, third = data[after - 1], data[after - 2]
    unsure = (second == 0xC2) | (third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A))
    starts[after[~unsure]] = True
    return starts


def cut_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """UTF-8 texts as words in a row, and the place of each text's first word (and of the end).

    A word starts at a space or newline after a visible character, and at a comma or full stop after a letter of
    A-Z.  Where the character before might be white space beyond ASCII, the word just goes on.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0, *map(len, texts)]).astype(np.int32)
    starts = np.zeros(len(data) + 1, bool)
    starts[begins] = True
    for begin in range(1, len(data), _PIECE):
        first = max(0, begin - 3)
        starts[begin : begin + _PIECE][: len(data) - begin] |= _word_starts(data[first : begin + _PIECE])[begin - first - 1 :]
    places = np.concatenate([np.flatnonzero(starts[i : i + _PIECE]).astype(np.int32) + np.int32(i)
                             for i in range(0, len(starts), _PIECE)])
    words = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return words, np.searchsorted(places, begins)


class WordIds:
    """Ids of texts from ``encode``, which gives the ids of distinct words: all in a row, and their number for each word."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))

    def _learn(self, words: pa.Array) -> None:
        parts = [self.ids]
        for start in range(0, len(words), _NEW_WORDS):
            ids, counts = self.encode(words.slice(start, _NEW_WORDS).to_pylist())
            bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32))))
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays(parts)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last ones end)."""
        words, firsts = cut_words(texts)
        coded = words.dictionary_encode()
        if self.words.nbytes + self.ids.nbytes > _MEMORY_BYTES:
            self._forget()
        places = pc.index_in(coded.dictionary, value_set=self.words)
        if places.null_count:
            unseen, known = places.is_null(), len(self.words)
            self._learn(coded.dictionary.filter(unseen))
            places = pc.replace_with_mask(places, unseen, pa.array(np.arange(known, len(self.words), dtype=np.int32)))
        places = places.take(coded.indices)
        del words, coded
        # Arrow keeps freed memory for itself; a Python worker outlives its task, so that would add up
        pa.default_memory_pool().release_unused()
        found = self.ids.take(places)
        return found.flatten().to_numpy(), found.offsets.to_numpy()[firsts]
