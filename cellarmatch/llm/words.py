"""Split texts into words and hash words and word runs, whole batches at once.

A text column's UTF-8 bytes are one array in Arrow, so words are found and
hashed by array arithmetic, with no Python object per word.

Hashes are polynomials modulo 2**64 over a random odd base: the hash of any run
of bytes, or of words, is a difference of two running sums divided by a power of
the base. All constants come from a fixed seed, so every worker agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from cellarmatch.llm.rows import slices

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = {"byte": int(_RANDOM.integers(2**61, 2**62)) * 2 + 1, "word": int(_RANDOM.integers(2**61, 2**62)) * 2 + 1}

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)


@cache
def _powers(kind: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    base = _BASES[kind]
    inverse = pow(base, -1, 2**64)
    up, down = (np.full(size, b, dtype=np.uint64) for b in (base, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(kind: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers, or more, of the base and of its inverse."""
    return _powers(kind, 1 << max(16, (int(size) - 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive texts: those of text i are ``first[i]:first[i + 1]``."""

    data: np.ndarray   # bytes of all texts
    offset: np.ndarray  # where each text begins in data, and where the last ends
    first: np.ndarray  # per text, and one more
    start: np.ndarray  # per word, in data
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray   # running sums behind the hashes

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each ``start`` to its ``end``."""
        return mix((self.sums[end] - self.sums[start]) * powers("byte", len(self.sums))[1][start])

    def prefixes(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word, or of all of a shorter one."""
        return self.between(self.start, np.minimum(self.start + size, self.end))

    def runs(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` words that starts at each word. Runs that
        would leave their text, see ``run_starts``, have meaningless hashes."""
        return run_hashes(self.hash, length)

    def run_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Words at which a whole run starts, and the text of each."""
        number = np.maximum(self.counts() - length + 1, 0)
        text = np.repeat(np.arange(len(self)), number)
        before = np.cumsum(number) - number
        return np.arange(len(text)) - np.repeat(before - self.first[:-1], number), text


def run_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position the hash of ``length`` words from there on."""
    n = len(word_hashes)
    if n < length:
        return np.zeros(n, dtype=np.uint64)
    up, down = powers("word", n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes * up[:n], dtype=np.uint64)])
    runs = np.zeros(n, dtype=np.uint64)
    runs[:n - length + 1] = mix((sums[length:] - sums[:-length]) * down[:n - length + 1])
    return runs


def split_words(column: pa.Array, gap: np.ndarray = SPACE, fold: bool = False) -> Iterator[tuple[int, Words]]:
    """Words of every text in slices, each with the index of its first text.

    ``gap`` marks the bytes that separate words. ``fold`` treats A-Z as a-z.
    A null text has no words.
    """
    byte = _BYTE.copy()
    if fold:
        byte[UPPER] = _BYTE[np.flatnonzero(UPPER) + 32]
    for lo, hi in slices(column):
        yield lo, _words(column.slice(lo, hi - lo), gap, byte)


def _words(column: pa.Array, gap: np.ndarray, byte: np.ndarray) -> Words:
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    size = offsets[-1] - offsets[0]
    data = np.frombuffer(data, np.uint8, size, offsets[0]) if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]

    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~gap[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # a text's first byte begins a word of its own
    begins[edges] = inside[1:-1][edges]
    ends[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1

    up, down = powers("byte", size + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte[data] * up[:size], dtype=np.uint64)])
    return Words(data, offsets, np.searchsorted(start, offsets), start, end,
                 mix((sums[end] - sums[start]) * down[start]), sums)
