"""Words of whole texts as 64-bit keys, computed a slice of an Arrow batch at a time.

The tasks that compare texts word by word see only numbers: each word becomes
a 64-bit key, and a run of words becomes the key of its words' keys.  ASCII
capitals count as small letters unless asked otherwise.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

#: Words end at ASCII white space.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Words end at every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all their bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * _ODD
    keys = (keys ^ (keys >> np.uint64(29))) * _ODD
    return keys ^ (keys >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def lowered() -> np.ndarray:
    """For each byte, the byte with ASCII capitals made small."""
    return np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, row offsets)`` of consecutive rows, about ``size`` bytes each."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


class WordKeys:
    """Turns slices of text into word keys, for words that end at ``separators``; with ``exact``, capitals are letters of their own."""

    def __init__(self, separators: np.ndarray, exact: bool = False):
        self.inside = ~separators
        keys = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
        self.values = np.where(separators, np.uint64(0), keys if exact else keys[lowered()])
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all words, and for each row the index of its first word (with the end appended)."""
        if len(data) > len(self.up):
            n = max(len(data), SLICE_BYTES)
            self.up = _powers(int(_STEP), n)
            self.down = _powers(pow(int(_STEP), -1, 1 << 64), n)
        inside = self.inside[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[rows] = inside[rows]  # a word never runs on into the next row
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        sums = np.add.reduceat(self.values[data] * self.up[:len(data)], starts)
        return mix(sums * self.down[starts]), np.searchsorted(starts, offsets)


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Key of the ``n`` words that start at each word, in one slice (the last ``n - 1`` have none)."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = out * _STEP + words[i:i + len(out)]
    return mix(out + np.uint64(n))
