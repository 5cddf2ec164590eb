"""Sets of word shingles of many texts at once, as arrays of 64-bit hashes.

A text's bytes are read as numbers in NumPy, and no word becomes a Python object. A word's hash is a
polynomial over its letters, taken as the difference of two running sums over the whole block.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
# Texts are read in blocks of about this many bytes, which fit into a processor's cache.
BLOCK_BYTES = 1 << 17

# The powers of an odd number and of its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix (the finaliser of MurmurHash3), so that any part of the result is evenly spread."""
    x = x ^ (x >> U(33))
    x *= U(0xFF51AFD7ED558CCD)
    x ^= x >> U(33)
    x *= U(0xC4CEB9FE1A85EC53)
    x ^= x >> U(33)
    return x


def letter_values() -> np.ndarray:
    """A number for each byte: the same for A-Z as for a-z, and 0 for space and the controls 9 to 13."""
    values = mixed(np.arange(1, 257, dtype=U))
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


LETTERS = letter_values()


@functools.cache
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base``, from 1 on."""
    return np.multiply.accumulate(np.r_[U(1), np.full((1 << bits) - 1, base, dtype=U)])


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of several texts, and where each text starts in them, with the end as the last place."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype="int64")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype="uint8")
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, side="right")) - 1)
        yield data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the number of words before each text and after the last."""
    bits = max(BLOCK_BYTES, len(data)).bit_length()
    values = LETTERS[data]
    letter = values != 0
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    opening = starts[:-1][starts[:-1] < starts[1:]]
    first[opening] = letter[opening]
    places = np.flatnonzero(first)
    values *= powers(BASE, bits)[: len(data)]
    sums = np.zeros(len(data) + 1, dtype=U)
    np.cumsum(values, out=sums[1:])
    before = sums[np.r_[places, len(data)]]
    return mixed((before[1:] - before[:-1]) * powers(INVERSE, bits)[places]), np.searchsorted(places, starts)


def sets_of_block(data: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sets of one block's texts, in the form of ``shingle_sets``."""
    hashes, bounds = word_hashes(data, starts)
    n = np.diff(bounds)
    total, padded = np.full(len(hashes), words, dtype=U), np.r_[hashes, np.zeros(words, dtype=U)]
    for i in range(words):
        total = mixed(total + padded[i : i + len(hashes)])
    short = np.flatnonzero((n > 0) & (n < words))
    whole = n[short].astype(U)
    for i in range(words - 1):
        whole = np.where(i < n[short], mixed(whole + padded[bounds[short] + i]), whole)
    total[bounds[short]] = whole
    # The last shingles of each text reach into the next one and are left out.
    sizes = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    places = np.r_[0, np.cumsum(sizes)]
    found = total[np.arange(places[-1]) + np.repeat(bounds[:-1] - places[:-1], sizes)]
    for low, high in itertools.pairwise(places.tolist()):
        found[low:high].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    new[places[:-1][sizes > 0]] = True
    return found[new], np.r_[0, np.cumsum(new)][places], n


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sets of the hashes of each whole text's shingles of ``words`` words, A-Z read as a-z.

    They come in blocks of several texts: all sets one after the other, each sorted; where each begins,
    with the end as the last place; and the number of words of each text. A text with fewer words is one shingle; one that is null
    or has no words is an empty set.
    """
    for data, starts in text_blocks(texts):
        yield sets_of_block(data, starts, words)
