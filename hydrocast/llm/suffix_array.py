"""Suffix array of an integer sequence by a difference cover of period three."""

from __future__ import annotations

import numpy as np


def _pack(*columns: np.ndarray) -> np.ndarray:
    """One 64-bit key per row that sorts like the tuple of the columns."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        width = int(column.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + width > 62:
            key = np.unique(key, return_inverse=True)[1]
        key = (key << width) | column
    return key


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order; ``symbols`` are integers >= 1.

    Suffixes at positions 1 and 2 modulo 3 are sorted by their first three symbols. Where such
    triples tie, their ranks become the symbols of a shorter sequence that is sorted the same way.
    Suffixes at positions 0 modulo 3 then follow from one symbol and a known rank, and both sorted
    lists are merged by the same comparison.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(symbols[i:])), np.int64)
    s = np.zeros(n + 3, np.int64)
    s[:n] = symbols
    # With n = 1 modulo 3, the empty suffix at n separates the two halves of the shorter sequence.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names, ranks = np.unique(_pack(s[sample], s[sample + 1], s[sample + 2]), return_inverse=True)
    if len(names) < len(sample):
        order = suffix_array(ranks + 1)
    else:
        order = np.empty(len(sample), np.int64)
        order[ranks] = np.arange(len(sample))
    sampled = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]

    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(_pack(s[zeros], rank[zeros + 1]), kind="stable")]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    both = _pack(s[np.r_[zeros, first]], rank[np.r_[zeros, first] + 1])
    before = np.searchsorted(both[len(zeros):], both[: len(zeros)])
    at = np.r_[zeros, second]
    both = _pack(s[at], s[at + 1], rank[at + 2])
    before += np.searchsorted(both[len(zeros):], both[: len(zeros)])
    merged = np.empty(n, np.int64)
    slots = before + np.arange(len(zeros))
    rest = np.ones(n, bool)
    rest[slots] = False
    merged[slots], merged[rest] = zeros, sampled
    return merged
