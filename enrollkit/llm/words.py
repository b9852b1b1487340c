"""Words of many texts at once, as 64-bit hashes, from Arrow string columns.

Tasks that compare word sequences never need the words themselves, only values
that are equal when the words are. These helpers cut the UTF-8 bytes of a whole
Arrow column into words and hash each of them with array arithmetic. Long texts
are worked through in pieces, so the extra memory does not grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    size = 1
    while size < n:
        step = np.uint64(pow(base, size, 2**64))
        out[size : 2 * size] = out[: min(size, n - size)] * step
        size *= 2
    return out


_POWERS = _powers(_BASE, 2 * _PIECE)
_INVERSES = _powers(pow(_BASE, -1, 2**64), 2 * _PIECE)


class WordClass(NamedTuple):
    """Byte tables: 1 for bytes that belong to words, and the byte each one counts as."""

    inside: bytes
    folded: bytes | None


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACED = bytes(b not in (9, 10, 11, 12, 13, 32) for b in range(256))
_ALPHANUMERIC = bytes(b >= 128 or chr(b).isalnum() for b in range(256))

#: Words between ASCII spaces, tabs and line breaks, as they are or with A-Z lower-cased.
SPACED = WordClass(_SPACED, None)
SPACED_LOWER = WordClass(_SPACED, _LOWER)
#: Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
ALPHANUMERIC_LOWER = WordClass(_ALPHANUMERIC, _LOWER)


class Words(NamedTuple):
    """Words of several texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string array and the offsets of its texts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if buffers[2] is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, kind: WordClass) -> Words:
    """Cut texts into words and hash each word to 64 bits."""
    data, offsets = text_bytes(texts)
    n = len(data)
    raw = data.tobytes()
    inside = np.frombuffer(b"\0" + raw.translate(kind.inside) + b"\0", dtype=np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    # A word never runs on from one text into the next.
    inner = offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < n)])
    inner = inner[(inside[inner] & inside[inner + 1]) == 1]
    if len(inner):
        starts = np.insert(starts, np.searchsorted(starts, inner), inner)
        ends = np.insert(ends, np.searchsorted(ends, inner), inner)
    folded = np.frombuffer(raw.translate(kind.folded), dtype=np.uint8) if kind.folded else data
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _PIECE, side="right")))
        hashes[at:to] = _hash_piece(folded, starts[at:to], ends[at:to])
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


def _hash_piece(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    base, size = starts[0], ends[-1] - starts[0]
    if size > len(_POWERS):  # one word longer than the tables
        total, factor = 0, 1
        step = pow(_BASE, _PIECE, 2**64)
        for at in range(int(base), int(ends[-1]), _PIECE):
            piece = data[at : min(at + _PIECE, ends[-1])] + np.uint64(1)
            total += factor * int((piece * _POWERS[: len(piece)]).sum(dtype=np.uint64))
            factor = factor * step % 2**64
        return np.array([total % 2**64], dtype=np.uint64)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((data[base : base + size] + np.uint64(1)) * _POWERS[:size], out=sums[1:])
    starts = starts - base
    return (sums[ends - base] - sums[starts]) * _INVERSES[starts]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` successive words; equal runs have equal hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done = np.zeros(n, dtype=np.uint64), 0
    block, size = hashes, 1  # runs of 1, 2, 4, ... words, put together as the length needs them
    while True:
        if length & size:
            total += block[done : done + n] * np.uint64(pow(_BASE, done, 2**64))
            done += size
        if done == length:
            return mix(total)
        block = block[:-size] + block[size:] * np.uint64(pow(_BASE, size, 2**64))
        size *= 2


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most so many bytes of text each, one text at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
    total = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    at, done = 0, 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(total, done + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at, done = to, int(total[to - 1])
