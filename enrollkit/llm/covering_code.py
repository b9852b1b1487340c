"""Anchor points that cover all 64-bit fingerprints, so that near ones meet.

The anchors are the codewords of four perfect codes side by side: two Golay codes of 23
bits, which leave no word more than 3 bits from a codeword, and Hamming codes of 15 and 3
bits, which leave none more than 1 bit away. So every fingerprint has an anchor within 8 bits.

Two fingerprints at most 4 bits apart have a point between them that is at most 2 bits from
each. The anchor next to that point is known in every code: it is nearer to both than the
code's covering radius plus the bits spent there. A fingerprint therefore goes to the
anchors that exceed the covering radii by 2 bits in all, about 190 of 2 ** 36.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

#: Most bits in which linked fingerprints differ, and how many of them each side covers.
MOST_BITS = 4
HALF = MOST_BITS // 2

# Parity checks of each bit. Golay: powers of x modulo x^11+x^9+x^7+x^6+x^5+x+1.
_GOLAY = [1]
while len(_GOLAY) < 23:
    _next = _GOLAY[-1] << 1
    _GOLAY.append(_next ^ 0b101011100011 if _next >> 11 else _next)
#: Each code's parity checks and covering radius.
CODES = ((_GOLAY, 3), (_GOLAY, 3), (list(range(1, 16)), 1), (list(range(1, 4)), 1))


class Moves(NamedTuple):
    """For each syndrome of a code, the bits to flip to reach codewords, as padded rows."""

    masks: np.ndarray
    valid: np.ndarray


def _moves(checks: list[int], shift: int, weight: int) -> Moves:
    """Ways to reach a codeword by flipping exactly ``weight`` bits."""
    rows: list[list[int]] = [[] for _ in range(1 << max(checks).bit_length())]
    for bits in combinations(range(len(checks)), weight):
        syndrome = mask = 0
        for bit in bits:
            syndrome ^= checks[bit]
            mask |= 1 << (bit + shift)
        rows[syndrome].append(mask)
    width = max(map(len, rows))
    masks = np.array([r + [0] * (width - len(r)) for r in rows], dtype=np.uint64)
    return Moves(masks, np.array([[i < len(r) for i in range(width)] for r in rows]))


@cache
def _tables() -> tuple[np.ndarray, list[np.ndarray], list[list[Moves]]]:
    """Syndromes by byte of the fingerprint, the nearest codeword, and the ones 1 and 2 bits beyond the radius."""
    syndromes = np.zeros((len(CODES), 8, 256), dtype=np.int64)
    nearest, beyond, shift = [], [], 0
    for code, (checks, radius) in enumerate(CODES):
        for bit, check in enumerate(checks, shift):
            syndromes[code, bit // 8, (np.arange(256) >> (bit % 8)) & 1 == 1] ^= check
        within = [_moves(checks, shift, weight) for weight in range(radius + 1)]
        closest = np.bitwise_or.reduce([m.masks.max(axis=1) for m in within])
        nearest.append(closest)
        further = [_moves(checks, shift, radius + extra) for extra in range(1, HALF + 1) if radius + extra <= len(checks)]
        beyond.append([Moves(m.masks ^ closest[:, None], m.valid) for m in further])
        shift += len(checks)
    return syndromes, nearest, beyond


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(which, anchor)``: all anchors of each of ``points``, with the point's place in the array."""
    syndromes, nearest, beyond = _tables()
    by_byte = points.astype("<u8").view(np.uint8).reshape(-1, 8)
    found = [np.bitwise_xor.reduce([table[b][by_byte[:, b]] for b in range(8)]) for table in syndromes]
    home = points.copy()
    for table, s in zip(nearest, found):
        home ^= table[s]
    moves = [[(m.masks[s], m.valid[s]) for m in further] for further, s in zip(beyond, found)]
    columns = [(np.zeros((len(points), 1), dtype=np.uint64), np.ones((len(points), 1), dtype=bool))]
    columns += [m for further in moves for m in further]
    for (a, a_valid), (b, b_valid) in combinations([further[0] for further in moves], 2):
        both = a[:, :, None] ^ b[:, None, :], a_valid[:, :, None] & b_valid[:, None, :]
        columns.append(tuple(x.reshape(len(points), -1) for x in both))
    masks, valid = (np.concatenate(x, axis=1) for x in zip(*columns))
    which, column = np.nonzero(valid)
    return which, home[which] ^ masks[which, column]


@cache
def _flips() -> np.ndarray:
    return np.array(
        [sum(1 << b for b in bits) for n in range(HALF + 1) for bits in combinations(range(64), n)], dtype=np.uint64
    )


def midpoints(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(which, midpoint)``: everything within 2 bits of each of ``points``.

    Fingerprints share a midpoint exactly when they are at most 4 bits apart.
    """
    flips = _flips()
    return np.repeat(np.arange(len(points)), len(flips)), (points[:, None] ^ flips[None, :]).ravel()
