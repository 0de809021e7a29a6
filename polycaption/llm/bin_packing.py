"""Bin packing within one partition: a heuristic and a lower bound to evaluate it against."""

from bisect import bisect_left, insort

import numpy as np

# Maximum k to try for Fekete and Schepers' dual-feasible functions u(k).
STAIRCASES = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin, placing items longest first in the fullest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = {}
    assignments, n_bins = [], 0
    for length in lengths[order].tolist():
        idx = bisect_left(residuals, length)
        if idx == len(residuals):
            residual, bin_id = capacity, n_bins
            n_bins += 1
        else:
            residual = residuals[idx]
            bin_id = bins_by_residual[residuals[idx]].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[idx]
        assignments.append(bin_id)
        if (new_residual := residual - length) not in bins_by_residual:
            insort(residuals, new_residual)
        bins_by_residual.setdefault(new_residual, []).append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales items so that any set that fit in a bin still fits, which
    makes the rescaled volume a lower bound. Following Fekete and Schepers, *New classes of fast
    lower bounds for bin packing problems* (2001), two families are composed in exact integer
    arithmetic. The first drops items below a threshold and rounds their complements up to a full
    bin; the second rounds items down to steps of 1/k. Every threshold is tried.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    rescalings = [(sizes, capacity)]
    for k in range(1, STAIRCASES + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        rescalings.append(
            (np.where(remainder == 0, sizes * k, steps * capacity), capacity * k)
        )
    bound = min(len(lengths), 1)
    for scaled_sizes, bin_size in rescalings:
        cum_volume = np.r_[0, np.cumsum(scaled_sizes * counts)]
        medium_volume = cum_volume[capacity - thresholds + 1] - cum_volume[thresholds]
        bound = max(
            bound, int((n_large + (medium_volume + bin_size - 1) // bin_size).max())
        )
    return bound


def offsets_in_bins(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each item's offset within its bin, with items concatenated longest first."""
    order = np.lexsort((-lengths, bins))
    global_offsets = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = (
        global_offsets - global_offsets[np.searchsorted(bins[order], bins[order])]
    )
    return offsets
