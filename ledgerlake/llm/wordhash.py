"""Vectorised word and word-window hashing over Arrow string columns.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and carriage
return. Texts are handled in blocks of about a megabyte, so memory does not follow the batch
size; a longer text forms a block of its own. Words and windows are identified by 64-bit hashes:
two different ones agree with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WORD_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xC2B2AE3D27D4EB4F

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64) for _ in self.bases]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for k, base in enumerate(self.bases):
                factors = np.full(max(n, BLOCK_BYTES * 5 // 4), base, np.uint64)
                factors[0] = 1
                self.tables[k] = np.multiply.accumulate(factors)
        return self.tables[0][:n], self.tables[1][:n]


_WORD_POWERS, _WINDOW_POWERS = _Powers(WORD_BASE), _Powers(WINDOW_BASE)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers = _WORD_POWERS) -> np.ndarray:
    """One hash per range [start, end) of codes, equal for equal code sequences."""
    up, down = powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class WordBlock:
    """The words of some consecutive texts; text k has words first[k] to first[k + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts
    texts: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray  # byte range of each word
    ends: np.ndarray
    first: np.ndarray
    row: int  # position of the first text in its batch

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash of each word; fold_case lower-cases A to Z."""
        return range_hashes((FOLDED_CODES if fold_case else BYTE_CODES)[self.data], self.starts, self.ends, _WORD_POWERS)

    def windows(self, width: int) -> np.ndarray:
        """The first word of every run of `width` words inside one text."""
        limit = np.repeat(self.first[1:], self.counts()) - width
        return np.flatnonzero(np.arange(len(self.starts)) <= limit)


def window_hashes(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` word hashes that begin at each given position."""
    return range_hashes(words, at, at + width, _WINDOW_POWERS)


def word_blocks(texts: pa.Array, gaps: np.ndarray = SPACES) -> Iterator[WordBlock]:
    """Split the words of a string array, null texts being empty, block by block.

    `gaps` tells for each byte value whether it separates words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield _split(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row, gaps)
        row = stop


def _split(data: np.ndarray, texts: np.ndarray, row: int, gaps: np.ndarray) -> WordBlock:
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~gaps[data]
    begins = solid[1:-1] & ~solid[:-2]
    finishes = solid[1:-1] & ~solid[2:]
    inner = texts[(texts > 0) & (texts < len(data))]  # neighbouring texts never share a word
    begins[inner] = solid[1:-1][inner]
    finishes[inner - 1] = solid[1:-1][inner - 1]
    starts = np.flatnonzero(begins)
    return WordBlock(data, texts, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, texts), row)
