"""Words of an Arrow text column as numpy arrays: positions, 64-bit hashes and window hashes.

Texts are read as UTF-8 bytes.  A range of bytes, or a run of word hashes, is
hashed as a polynomial modulo 2**64 from running sums, so that the cost per
byte does not depend on how many ranges are asked for.  Work proceeds in pieces
of about ``PIECE_BYTES`` of text (one whole document at least), which bounds
memory however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _separators(codes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(codes)] = False
    return table


#: Words are runs of anything but space, tab, newline, vertical tab, form feed and carriage return.
BLANK_SEPARATED = _separators([0x20, *range(0x09, 0x0E)])
#: Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = _separators([c for c in range(128) if not chr(c).isalnum()])

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse; kept for the next call."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset where each text starts, plus the end; null is empty."""
    if pa.types.is_null(column.type):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


class Words:
    """The words of consecutive texts.

    ``start`` and ``end`` are byte positions in ``data``; ``first`` holds each
    text's first word, plus the total; ``text`` each word's text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = BLANK_SEPARATED):
        self.data, self.offsets = data, offsets
        inside = np.take(kind, data)
        opens, closes = inside.copy(), inside.copy()
        if len(data):
            edge = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
            opens[1:] &= ~inside[:-1]
            opens[edge] = inside[edge]
            closes[:-1] &= ~inside[1:]
            closes[edge - 1] = inside[edge - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def range_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each range of bytes; equal for equal bytes."""
        power, inverse = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(np.take(_BYTE_VALUES, self.data) * power[:-1], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.range_hashes(self.start, self.end)

    def whole(self, length: int) -> np.ndarray:
        """Whether a run of ``length`` words that starts at each word ends in the same text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self)) + length <= last


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values; one per start, none past the end."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * inverse[:n])


def pieces(column: pa.Array, kind: np.ndarray = BLANK_SEPARATED,
           size: int = PIECE_BYTES) -> Iterator[tuple[int, Words]]:
    """Runs of whole texts of about ``size`` bytes: the first text's index, and the words."""
    data, offsets = text_bytes(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, Words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], kind)
        at = to


def count_words(column: pa.Array) -> np.ndarray:
    """Number of blank-separated words of each text; null has none."""
    counts = [np.diff(words.first) for _, words in pieces(column)]
    return np.concatenate(counts) if counts else np.zeros(0, np.int64)
