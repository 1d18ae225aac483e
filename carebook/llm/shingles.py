"""Tokens and word shingles as 64-bit hashes: the shared base of the similarity operators.

A text's words are its maximal runs of characters other than ASCII white space, with A-Z in
lower case.  Its shingle set holds every distinct run of ``WIDTH`` words; a text with fewer words
has its whole word sequence as its one shingle, and a text without words has none.

Everything works on many texts at once: a prefix sum of byte values times powers of an odd
number gives the hash of any byte range in constant time, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5

_ODD = 0x9E3779B97F4A7C15
_MIX = np.uint64(_ODD)
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (wrapping arithmetic)."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values ^= values >> _SHIFT
    values *= _MIX
    return values ^ (values >> _SHIFT)


def byte_classes(punctuation: int) -> np.ndarray:
    """Class of each byte: 0 separates tokens, and a change of class ends a token.

    White space has class 0, ASCII punctuation the given class, all else class 1.
    """
    classes = np.ones(256, np.uint8)
    for code in range(33, 127):
        if not chr(code).isalnum():
            classes[code] = punctuation
    classes[[9, 10, 11, 12, 13, 32]] = 0
    return classes


class TokenHasher:
    """Hash of every token of a list of texts."""

    def __init__(self, punctuation: int = 1) -> None:
        self.classes = byte_classes(punctuation)
        self.powers = self.inverses = np.empty(0, np.uint64)

    def _grow(self, size: int) -> None:
        def series(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.powers, self.inverses = series(_ODD), series(pow(_ODD, -1, 1 << 64))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' hashes in order, and bounds: text i has tokens bounds[i] to bounds[i + 1]."""
        data = np.frombuffer((b"\n".join(texts) + b"\n").lower(), np.uint8)
        if len(data) > len(self.powers):
            self._grow(max(len(data), 1 << 20))
        kinds = self.classes[data]
        edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(data)]
        real = kinds[starts] != 0
        starts, ends = starts[real], ends[real]
        sums = np.zeros(len(data) + 1, np.uint64)
        # a byte counts as its value and one, so that a zero byte counts too; UTF-8 has no byte 255
        np.cumsum((data + np.uint8(1)) * self.powers[: len(data)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64)
        begins = np.cumsum([0, *(len(x) + 1 for x in texts)])
        return mix(hashes), np.searchsorted(starts, begins)


def _joined(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash of the run of ``width`` tokens from each position on."""
    count = len(tokens) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * _MIX + tokens[k : k + count]
    return mix(total)


def shingles(tokens: np.ndarray, bounds: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text in order, repeats included, with bounds as for tokens."""
    sizes = np.diff(bounds)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    if not len(tokens):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keep = np.arange(len(tokens)) - bounds[owner] < counts[owner]
    values = np.zeros(len(tokens), np.uint64)
    if len(tokens) >= width:
        values[: len(tokens) - width + 1] = _joined(tokens, width)
    for i in np.flatnonzero((sizes > 0) & (sizes < width)):
        values[bounds[i]] = _joined(tokens[bounds[i] : bounds[i + 1]], int(sizes[i]))[0]
    return values[keep], np.r_[0, np.cumsum(counts)]


def shingle_sets(texts: list[bytes], hasher: TokenHasher, width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    values, bounds = shingles(*hasher(texts), width)
    return [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def shared_count(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted distinct arrays."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


def hash_functions(count: int, seed: int = 7) -> np.ndarray:
    """Odd multipliers, one for each MinHash function."""
    return np.random.default_rng(seed).integers(1, 1 << 63, count, dtype=np.uint64) | np.uint64(1)


def permuted(values: np.ndarray, function: np.uint64) -> np.ndarray:
    """Values in the order that one MinHash function gives them."""
    values = (values ^ function) * function
    return values ^ (values >> _SHIFT)
