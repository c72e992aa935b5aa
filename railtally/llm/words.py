"""Whole texts as flat arrays: word positions and 64-bit hashes, without a Python step per word.

Tasks get texts as Arrow columns. This module views their bytes in place, a few
megabytes at a time, and hashes words, lines and runs of words with prefix sums,
so the cost per byte is a few array operations whatever the text looks like.
A word is a maximal run of bytes other than space and the ASCII controls from
tab to carriage return; both never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All of ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_ODD, _ODD_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class Spans:
    """Hashes of any ranges of one array of 64-bit codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _powers_to(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


class TextBlock:
    """Some consecutive texts: ``first_row``, their bytes, and where each begins and ends."""

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE):
        self.first_row, self.data, self.offsets = first_row, data, offsets
        self.rows = len(offsets) - 1
        inside = ~separators[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        at = offsets[:-1][filled]
        begins[at] = inside[at]
        at = offsets[1:][filled] - 1
        ends[at] = inside[at]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        #: Index of each text's first word; one more entry ends the last text.
        self.first_word = np.searchsorted(self.starts, offsets)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def bytes_hashed(self, lower: bool = False) -> Spans:
        return Spans((LOWER_CODES if lower else BYTE_CODES)[self.data])

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.bytes_hashed(lower).hash(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Each run of ``size`` words within one text: its text's index in the block, its first word."""
        counts = np.maximum(self.n_words - size + 1, 0)
        owner = np.repeat(np.arange(self.rows), counts)
        begun = np.cumsum(counts) - counts
        return owner, np.arange(len(owner)) - begun[owner] + self.first_word[:-1][owner]


def text_blocks(texts: pa.Array, separators: np.ndarray = IS_SPACE, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's texts in order, null as empty, in blocks of about ``block_bytes``; a longer text is one block.

    ``separators`` marks the bytes that end a word, space and the ASCII controls unless told otherwise.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield TextBlock(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], separators)
        row = stop


def within(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same owner."""
    return mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as the 64-bit integers that tables hold."""
    return pa.array(hashes.view(np.int64))
