"""Array kernels over the UTF-8 bytes of many texts at once.

The functions work on one flat byte array with document offsets, so a batch
costs a few array passes and no loop over documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4_000_000
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finalizer (splitmix64)."""
    x = x + _U(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the rolling-hash base (or of its inverse), modulo 2**64."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE if kind == "base" else _BASE_INVERSE, dtype=np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.multiply.accumulate(steps)
    return have[:n]


def rolling(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span."""
    codes = mix(np.arange(256, dtype=np.uint64))[values] if values.dtype == np.uint8 \
        else mix(values.astype(np.uint64))
    codes *= _power("base", len(values))
    sums = np.empty(len(values) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(codes, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end), equal for equal content anywhere."""
    raw = (sums[ends] - sums[starts]) * _power("inverse", len(sums))[starts]
    return mix(raw ^ ((ends - starts).astype(np.uint64) << _U(40)))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES,
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into (first row, end row, bytes, offsets) of about ``limit`` bytes.

    NULL counts as empty. A text longer than the limit gets a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset
                                                           + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None \
        else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return _UPPER[data]


_GAP = np.zeros(256, dtype=bool)
_GAP[[32, *range(9, 14)]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of whitespace-separated words, and each document's first word.

    The third array has one entry more than there are documents.
    """
    if not len(data):
        none = np.empty(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    gap = _GAP[data]
    before = np.empty(len(data) + 1, dtype=bool)  # gap or document edge before a byte
    before[1:] = gap
    before[offsets] = True
    starts = np.flatnonzero(~gap & before[:-1])
    after = np.append(gap[1:], True)
    edges = offsets[1:] - 1
    after[edges[edges >= 0]] = True
    ends = np.flatnonzero(~gap & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans [start, end) as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(data[at]))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int,
             ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words per document, with each document's first run.

    A document with fewer words, but not none, has its whole word sequence as one run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    doc = np.repeat(np.arange(len(counts)), runs)
    at = first[:-1][doc] + np.arange(begin[-1]) - begin[:-1][doc]
    length = np.minimum(counts, size)[doc]
    out = np.full(len(at), 0x5851F42D4C957F2D, dtype=np.uint64)
    for i in range(size):
        inside = i < length
        word = hashes[np.minimum(at + i, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = np.where(inside, mix(out ^ word) * _U(0x2545F4914F6CDD1D), out)
    return out, begin
