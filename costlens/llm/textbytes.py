"""Words and their hashes, taken from whole Arrow batches of text at once.

Texts stay in Arrow's flat byte buffer: word borders come from one table lookup per
byte and word hashes from one running sum, so no Python object is made per word. The
work is cut into slices of bounded size; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_WORD_STEP = 0xD6E8FEB86659FD93


def byte_table(inside) -> np.ndarray:
    """A 256-entry table that tells which bytes belong to words."""
    return np.fromiter((inside(b) for b in range(256)), bool, 256)


#: Words of letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
#: Words of anything but ASCII blanks.
UNSPACED = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
_LOWER = np.fromiter((b + 32 if 65 <= b <= 90 else b for b in range(256)), np.uint8, 256)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it causes no collisions)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_LOWER_VALUES = _VALUES[_LOWER]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Texts(NamedTuple):
    """``data[bounds[i]:bounds[i + 1]]`` holds text ``i`` in UTF-8; nulls are empty."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte spans of words; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def flat(column: pa.Array) -> Texts:
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch into runs of texts of about ``limit`` bytes, one text at least."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield column.slice(first, last - first)
        first = last


def find_words(texts: Texts, table: np.ndarray) -> Words:
    inside = table[texts.data]
    size = len(inside)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = texts.bounds[(texts.bounds > 0) & (texts.bounds < size)]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first = np.flatnonzero(starts)
    return Words(first, np.flatnonzero(ends) + 1, np.searchsorted(first, texts.bounds))


def span_hashes(texts: Texts, starts: np.ndarray, *ends: np.ndarray, lower: bool = True) -> list[np.ndarray]:
    """64-bit hashes of byte spans that share their starts, one array for each array of ends.

    A span's hash is a sum over its bytes, weighted by position, so a running sum serves all
    spans. Case of A-Z is ignored if ``lower``. All arrays must be in ascending order.
    """
    values = _LOWER_VALUES if lower else _VALUES
    out = [np.empty(len(starts), np.uint64) for _ in ends]
    furthest = ends[-1] if len(ends) == 1 else np.maximum.reduce(ends)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(furthest, low + SLICE_BYTES, "right")))
        size = int(furthest[last - 1] - low)
        room = max(SLICE_BYTES, 1 << size.bit_length()) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[texts.data[low : low + size]] * _powers(_STEP, room)[:size], out=sums[1:])
        begin = starts[first:last] - low
        back, before = _powers(_STEP_INVERSE, room)[begin], sums[begin]
        for hashes, end in zip(out, ends, strict=True):
            hashes[first:last] = mix((sums[end[first:last] - low] - before) * back)
        first = last
    return out


def word_hashes(texts: Texts, words: Words, lower: bool = True) -> np.ndarray:
    return span_hashes(texts, words.starts, words.ends, lower=lower)[0]


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of ``width`` words; empty if there are fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, width):
        out = out * np.uint64(_WORD_STEP) + hashes[k : k + count]
    return mix(out)
