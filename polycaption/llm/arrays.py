"""Arrow and NumPy helpers that keep a task's working set small."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from polycaption.session import ship_package

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values and return a new array."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``limit`` by at most their last item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each value in a string or binary array without nulls."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    _, offsets, content = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by a numeric key so that no key spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        split_idx = int(np.searchsorted(keys, keys[-1]))
        if split_idx or (buffered and keys[0] != last_key):
            yield pa.concat_batches([*buffered, batch[:split_idx]])
            buffered = []
        buffered.append(batch[split_idx:])
        last_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def sum_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Compute a vector of ``size`` counts for each batch and return their element-wise sum."""
    ship_package(df.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_fn, batches), np.zeros(size, np.int64))
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    sums = (
        df.mapInArrow(count_partition, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .collect()
    )
    totals = np.zeros(size, np.int64)
    for slot, n in sums:
        totals[slot] = n
    return totals
