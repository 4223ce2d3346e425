"""Bounded longest common prefix (LCP) arrays from a Burrows-Wheeler transform (BWT).

Implements the interval expansion of Beller, Gog, Ohlebusch and Schnattinger ("Computing the longest
common prefix array based on the Burrows-Wheeler transform", 2013), with each level of the
breadth-first search vectorised.
"""

import math

import numpy as np

from beatbook.llm.arrays import concat_ranges, run_offsets

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = 2**21 - 1


def transform(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and BWT of ``data`` with an end sentinel appended.

    Suffixes are sorted by at least their first ``depth`` symbols. This is equivalent to a full sort
    for backward searches of patterns up to that length.
    """
    if not 0 < len(data) <= MAX_BYTES:
        raise ValueError(f"A transform holds from 1 to {MAX_BYTES} bytes")
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
    symbols = np.append(alphabet.take(data), np.uint16(0))
    positions = np.arange(len(symbols), dtype=np.uint64)
    position_bits = len(data).bit_length()
    ranks, prefix_len = symbols.astype(np.uint64), 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(
            (64 - position_bits) // rank_bits, math.ceil(depth / prefix_len)
        )
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * prefix_len :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffixes = keys.view(np.int64) & 2**position_bits - 1
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return suffixes, symbols.take(suffixes - 1)
        keys >>= position_bits
        ranks[suffixes[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)


def bounded_lcp_lengths(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in sort order, capped at ``max_lcp``.

    Level k holds the intervals of length-k substrings. Each is extended backward by every symbol
    that precedes it. If a new interval is the first to end at a row, that row's LCP is exactly k,
    and only those intervals are expanded further. Unvisited rows have an LCP of at least the cap.
    """
    size = len(bwt)
    last_to_first = np.empty(size, np.int32)
    last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size, dtype=np.int32)
    bounds = run_offsets(bwt)
    row_to_run = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    prev_run, next_run = _find_same_symbol_neighbours(bwt[bounds[:-1]])

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low, high = np.array([0]), np.array([size])
    for level in range(max_lcp):
        first_run = row_to_run[low]
        last_run = row_to_run[high - 1]
        runs = concat_ranges(first_run, last_run - first_run + 1)
        interval = np.repeat(np.arange(len(low)), last_run - first_run + 1)
        # A symbol's first and last row in an interval map to the bounds of the extended interval.
        first_idx = np.flatnonzero(prev_run[runs] < first_run[interval])
        last_idx = np.flatnonzero(next_run[runs] > last_run[interval])
        low = np.sort(
            last_to_first[np.maximum(bounds[runs[first_idx]], low[interval[first_idx]])]
        )
        high = last_to_first[
            np.minimum(bounds[runs[last_idx] + 1], high[interval[last_idx]]) - 1
        ]
        high = np.sort(high) + 1
        new_idx = np.flatnonzero((lcp[high] == max_lcp) | (level == 0))
        low, high = low[new_idx], high[new_idx]
        if not len(low):
            break
        lcp[high] = level
    return lcp[:-1]


def _find_same_symbol_neighbours(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's previous and next same-symbol run, or an out-of-range index if none."""
    order = np.argsort(symbols, kind="stable")
    is_same_symbol = symbols[order[1:]] == symbols[order[:-1]]
    a = order[:-1][is_same_symbol]
    b = order[1:][is_same_symbol]
    prev_run = np.full(len(symbols), -1)
    next_run = np.full(len(symbols), len(symbols))
    prev_run[b], next_run[a] = a, b
    return prev_run, next_run
