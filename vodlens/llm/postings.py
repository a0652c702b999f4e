"""Postings in bulk: many small values that travel in few rows.

Comparing texts by their words sends a value for every word through a
shuffle.  Here a task sorts its values by where they go and packs them into
one row for each part, as arrays in binary columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Columns of packed postings: texts (by key, with a number each), their counts of values here, and the values.
POSTINGS = "part int, keys binary, sizes binary, counts binary, values binary"
SCHEMA = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "sizes", "counts", "values"))])


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the consecutive stretches of ``values`` between ``bounds``."""
    ends = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """A part for each 64-bit key, by its leading bits."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def dealt(part: np.ndarray, doc: np.ndarray, keys: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Values with their texts, sorted and packed into one row for each ``part``.

    ``doc`` is the index of each value's text in ``keys`` and ``sizes``.
    """
    order = np.lexsort((doc, part))
    part, doc, values = part[order], doc[order], values[order]
    new = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])]))
    rows = np.flatnonzero(np.concatenate([[True], part[new][1:] != part[new][:-1]]))
    sets, ends = np.append(rows, len(new)), np.append(new[rows], len(part))
    return pa.record_batch({
        "part": part[new[rows]].astype(np.int32), "keys": packed(keys[doc[new]], sets), "sizes": packed(sizes[doc[new]], sets),
        "counts": packed(np.diff(np.append(new, len(part))).astype(np.int32), sets), "values": packed(values, ends),
    })
