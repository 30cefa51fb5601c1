"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Operators that look at every word of a corpus work on blocks of texts: a block's bytes stay in one
array, words are ranges in it, and hashes of words and of runs of words come from prefix sums. That
keeps the cost per word at some tens of nanoseconds and the memory of a task at a few blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but digits and letters.
PUNCTUATION = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Block(NamedTuple):
    """Some consecutive texts: ``data`` their bytes, text i at offsets[i]:offsets[i + 1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words as byte ranges start:stop; those of text i are first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    def text_end(self) -> np.ndarray:
        """For each word the number of the word at which the next text begins."""
        return np.repeat(self.first[1:], np.diff(self.first))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in order; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"").cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield Block(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def find_words(block: Block, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """The longest runs of bytes that aren't separators; no word crosses the end of a text."""
    data, offsets = block.data, block.offsets
    word = ~separators[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    start = np.flatnonzero(word & ~before)
    stop = np.flatnonzero(word & ~after) + 1
    return Words(LOWER[data] if lower else data, start, stop, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, 2^bits of each."""
    def table(x: int) -> np.ndarray:
        out = np.ones(1 << bits, np.uint64)
        out[1:] = np.uint64(x)
        return np.cumprod(out, dtype=np.uint64)

    return table(base), table(pow(base, -1, 1 << 64))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASES = (0x5851F42D4C957F2D, 0xD1342543DE82EF95)


def range_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each range of ``values``; equal sequences have equal hashes."""
    power, inverse = _powers(BASES[seed], max(len(values), 1).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * inverse[start] + (stop - start).astype(np.uint64))


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    return range_hashes(BYTE_VALUES[words.data], words.start, words.stop, seed)


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of the ``length`` words that begin at each word, for all but the last length - 1."""
    start = np.arange(max(0, len(hashes) - length + 1))
    return range_hashes(hashes, start, start + length, seed)


class Remembered:
    """A number for each hash seen lately. Each hash has one slot, which holds the last one that took it,
    so the memory is fixed however many there are."""

    def __init__(self, slots: int = 1 << 21):
        self.hashes, self.numbers = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers, and the places where none is known."""
        slots = (hashes % np.uint64(len(self.hashes))).astype(np.int64)
        return self.numbers[slots], np.flatnonzero(self.hashes[slots] != hashes)

    def remember(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        slots = (hashes % np.uint64(len(self.hashes))).astype(np.int64)
        self.hashes[slots], self.numbers[slots] = hashes, numbers
