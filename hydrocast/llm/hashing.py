"""Vectorised hashing of texts inside a task.

A sequence of 64-bit tokens gets prefix sums of ``token * B**i`` (modulo 2**64, B odd), from which
the hash of any window follows with one subtraction and one product. Window hashes depend on the
tokens alone, not on where the window lies, so equal windows meet across documents.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Powers of the base are kept for the low and the high bits of a position, so they stay small.
_LOW_BITS = 14


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.cumprod(table)


def _power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for the low bits of an exponent and for its high bits; together they reach 2**31."""
    return _powers(base, 1 << _LOW_BITS), _powers(pow(base, 1 << _LOW_BITS, 2**64), 1 << (31 - _LOW_BITS))


_UP, _UP_HIGH = _power_tables(_BASE)
_DOWN, _DOWN_HIGH = _power_tables(pow(_BASE, -1, 2**64))


def prefix_sums(tokens: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(tokens) + 1, np.uint64)
    for block, at in enumerate(range(0, len(tokens), len(_UP))):
        part = tokens[at : at + len(_UP)]
        np.multiply(part, _UP[: len(part)] * _UP_HIGH[block], out=sums[at + 1 : at + 1 + len(part)])
    return np.cumsum(sums, out=sums)


def window_hashes(sums: np.ndarray, starts, ends) -> np.ndarray:
    """Hash of tokens[start:end] for arrays (or slices) of starts and ends."""
    at = np.arange(len(sums))[starts] if isinstance(starts, slice) else starts
    down = _DOWN[at & (len(_DOWN) - 1)]
    if len(sums) > len(_DOWN):
        down *= _DOWN_HIGH[at >> _LOW_BITS]
    return mix((sums[ends] - sums[starts]) * down)


def byte_tokens(raw: bytes) -> np.ndarray:
    return _BYTE_CODES[np.frombuffer(raw, np.uint8)]


def word_bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than space and \\x09-\\x0D."""
    space = _IS_SPACE[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edges[0::2], edges[1::2]


def word_tokens(raw: bytes) -> np.ndarray:
    """One 64-bit hash per word of the text."""
    starts, ends = word_bounds(raw)
    return window_hashes(prefix_sums(byte_tokens(raw)), starts, ends)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in linear time."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:n] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
