"""Vectorised hashes of bytes and words, shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

# Letters in lower case, digits and all bytes beyond ASCII make up words; the rest parts them.
_WORD = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0
                  for b in range(256)], U)

_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    x = (x ^ (x >> U(31))) * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(29))


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``; a table of 64 Ki is kept, longer ones are made anew."""
    if count > 1 << 16 or base not in _POWERS:
        table = np.full(max(count, 1 << 16), base, U)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if count > 1 << 16:
            return table
        _POWERS[base] = table
    return _POWERS[base][:count]


def spans(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, the same wherever the span stands."""
    sums = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[first]) * powers(pow(BASE, -1, 1 << 64), len(values) + 1)[first])


def words(data: np.ndarray, stems: tuple[int, ...] = ()) -> list[np.ndarray]:
    """A hash of each word of a UTF-8 text, upper and lower case ASCII letters alike.

    For each size in ``stems`` follow the hashes of the first so many bytes of every longer word.
    """
    values = _WORD[data]
    edge = np.flatnonzero(np.diff(values > 0, prepend=False, append=False))
    first, end = edge[::2], edge[1::2]
    long = [end - first > size for size in stems]
    cut = spans(values, np.concatenate([first, *(first[x] for x in long)]),
                np.concatenate([end, *(first[x] + size for x, size in zip(long, stems))]))
    return np.split(cut, np.cumsum([len(first), *(x.sum() for x in long)])[:-1])


def texts(batch: pa.RecordBatch, name: str) -> Iterator[np.ndarray]:
    """Each text of a batch as bytes; nulls are empty."""
    return column_texts(batch.column(name))


def column_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text of a column as bytes, read where they lie in the batch; nulls are empty."""
    col = column.cast(pa.large_binary())
    ends = np.frombuffer(col.buffers()[1], np.int64)[col.offset:col.offset + len(col) + 1]
    data = np.frombuffer(col.buffers()[2] or b"", np.uint8)
    for a, b, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), col.is_valid().to_pylist()):
        yield data[a:b] if ok else data[:0]
