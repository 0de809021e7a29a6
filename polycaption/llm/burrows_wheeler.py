"""Find duplicate substrings in one shard of text using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller et al., *Computing the longest common prefix
array based on the Burrows-Wheeler transform* (2013), but is capped at the minimum duplicate length.
"""

import numpy as np

from polycaption.llm.arrays import concat_ranges, run_starts

# A symbol is a byte value plus one; zero is the end-of-text sentinel.
_SYMBOL_BITS = 9


def repeated_windows(
    content: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Flag the offsets in ``is_window`` whose ``length``-byte window duplicates an earlier one."""
    symbols = np.append(content.astype(np.uint16) + 1, np.uint16(0))
    suffixes = suffix_array(symbols, length)
    lcp = bounded_lcp(symbols[suffixes - 1], length)
    # Suffixes that share a full-length prefix are contiguous, delimited by smaller LCP values.
    group_starts = np.flatnonzero(lcp < length)
    window_starts = np.where(
        np.append(is_window, False)[suffixes], suffixes, len(content)
    )
    is_duplicate = np.append(is_window, False)
    is_duplicate[np.minimum.reduceat(window_starts, group_starts)] = False
    return is_duplicate[:-1]


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` symbols, using prefix doubling.

    Backward extension only counts symbols between interval boundaries, so the order of deeper ties
    does not matter for strings no longer than ``depth``.
    """
    n = len(symbols)
    padded = np.append(symbols, [0, 0, 0]).astype(np.int64)
    keys = sum(padded[i : n + i] << _SYMBOL_BITS * (3 - i) for i in range(4))
    key_bits, span = 4 * _SYMBOL_BITS, 4
    while True:
        suffixes, keys = _sort_with_indices(keys, key_bits)
        if span >= depth:
            return suffixes
        ranks = np.zeros(n + span, np.int64)
        ranks[suffixes[1:]] = np.cumsum(keys[1:] != keys[:-1])
        keys = ranks[:n] << n.bit_length() | ranks[span:]
        key_bits, span = 2 * n.bit_length(), 2 * span


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    The search is breadth-first. Extending the intervals of strings of length n by one symbol to the
    left gives the intervals for length n + 1. When one ends at an unvisited boundary, the LCP at
    that boundary is n. Only those intervals are extended further.
    """
    n = len(bwt)
    index = _RunIndex(bwt)
    lcp = np.full(n + 1, limit, np.int32)
    lcp[[0, n]] = 0
    lows, highs = np.array([0]), np.array([n])
    for length in range(limit):
        lows, highs = index.extend(lows, highs)
        unvisited = lcp[highs] == limit
        lows, highs = lows[unvisited], highs[unvisited]
        lcp[highs] = length
        if not len(highs):
            break
    return lcp[:n]


class _RunIndex:
    """Run-length index of a BWT for backward extension. Repetitive text produces few runs."""

    def __init__(self, bwt: np.ndarray):
        self.starts = run_starts(bwt)
        self.stops = np.append(self.starts[1:], len(bwt))
        lengths = self.stops - self.starts
        symbols = bwt[self.starts]
        n_runs = len(lengths)
        self.run_at = np.repeat(np.arange(n_runs), lengths)
        symbol_order = np.argsort(symbols, kind="stable")
        # The last-to-first (LF) mapping shifts all rows of a run by the same offset.
        self.shift = np.empty(n_runs, np.int64)
        self.shift[symbol_order] = (
            np.cumsum(lengths[symbol_order]) - self.stops[symbol_order]
        )
        same_symbol = symbols[symbol_order[1:]] == symbols[symbol_order[:-1]]
        prev_runs = symbol_order[:-1][same_symbol]
        next_runs = symbol_order[1:][same_symbol]
        self.previous = np.full(n_runs, -1)
        self.following = np.full(n_runs, n_runs)
        self.previous[next_runs], self.following[prev_runs] = prev_runs, next_runs

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint row intervals of strings w to the sorted intervals of all extensions cw."""
        first_run = self.run_at[lows]
        last_run = self.run_at[highs - 1]
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval = np.repeat(np.arange(len(lows)), counts)
        lo_idx = np.flatnonzero(self.previous[runs] < first_run[interval])
        hi_idx = np.flatnonzero(self.following[runs] > last_run[interval])
        lo_runs, hi_runs = runs[lo_idx], runs[hi_idx]
        new_lows = (
            np.maximum(self.starts[lo_runs], lows[interval[lo_idx]])
            + self.shift[lo_runs]
        )
        new_highs = (
            np.minimum(self.stops[hi_runs], highs[interval[hi_idx]])
            + self.shift[hi_runs]
        )
        # The new intervals are also disjoint, so sorting the bounds independently pairs them up.
        return np.sort(new_lows), np.sort(new_highs)


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of the keys and the sorted keys."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits
