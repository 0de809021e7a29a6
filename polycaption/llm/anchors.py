"""Partition text into bounded-size shards so that identical windows are co-located.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the smallest hash among
its substrings of the anchor length (a minimiser), so identical windows have the same anchor, and
adjacent windows usually share one. A window with a unique anchor cannot be a duplicate and is not
shuffled. Anchors are used only for routing: window equality is determined by comparing bytes.

A *passage* is a row ``(id, version, origin, content)``: document bytes from offset ``origin``.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, pmod, when, xxhash64

from polycaption.llm.arrays import byte_lengths, flat_bytes, mix64, slices_by_size
from polycaption.operators.joins import salted_join
from polycaption.sources.scratch import StoredTable, materialize

PASSAGE_KEY = ["id", "version", "origin"]
# Anchors with more occurrences than this are salted across multiple shards.
MAX_OCCURRENCES = 256
BYTES_AT_ONCE = 1 << 16

_SEGMENTS = "id long, version long, origin int, start int, stop int, anchor long, occurrences int"
_POSITION_MASK = np.uint64((1 << 24) - 1)


def assign_window_shards(
    passages: DataFrame, length: int, anchor_length: int, seed: int
) -> StoredTable:
    """Assign a ``shard`` to candidate duplicate windows starting in ``[start, stop)`` of a passage.

    An anchor's shard id is derived from one of the passages containing it. The anchors of a long
    duplicate therefore map to the same shard, and it is shuffled as a single range. ``is_split``
    flags ranges whose anchors were too frequent for one shard; these are co-located with only some
    of their duplicates.
    """
    segment_fn = partial(
        _segment_by_anchor, length=length, anchor_length=anchor_length, seed=seed
    )
    segments = materialize(passages.mapInArrow(segment_fn, _SEGMENTS))
    passage_hash = xxhash64(lit(seed), *PASSAGE_KEY)
    # Use powers of two so that adjacent anchors of similar frequency get the same split count.
    splits_sql = (
        f"shiftleft(1L, int(greatest(ceil(log2(total / {MAX_OCCURRENCES})), 0)))"
    )
    duplicates = materialize(
        segments.rows.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"), F.min(passage_hash).alias("home"))
        .filter("total > 1")
        .selectExpr("anchor", "home", f"{splits_sql} AS splits")
    )
    ranges_df = salted_join(
        segments.rows, duplicates.rows, "anchor", "inner", unique_right=True
    ).select(
        *PASSAGE_KEY,
        "start",
        "stop",
        xxhash64("home", "splits", pmod(passage_hash, "splits")).alias("shard"),
        expr("splits > 1 AS is_split"),
    )
    assignments = materialize(_merge_adjacent_ranges(ranges_df))
    segments.discard()
    duplicates.discard()
    return assignments


def _merge_adjacent_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge adjacent ranges of a passage that are assigned to the same shard."""
    window_spec = Window.partitionBy(*PASSAGE_KEY).orderBy("start")
    extends_previous = (lag("stop").over(window_spec) >= col("start")) & (
        lag("shard").over(window_spec) == col("shard")
    )
    return (
        ranges_df.withColumn(
            "opening", when(extends_previous, None).otherwise(col("start"))
        )
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*PASSAGE_KEY, "start", "shard", "is_split")
        .agg(F.max("stop").alias("stop"))
    )


def _segment_by_anchor(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per range of consecutive windows that share an anchor."""
    for batch in batches:
        for chunk in slices_by_size(byte_lengths(batch["content"]), BYTES_AT_ONCE):
            yield _segment_batch(batch[chunk], length, anchor_length, seed)


def _segment_batch(
    passages: pa.RecordBatch, length: int, anchor_length: int, seed: int
) -> pa.RecordBatch:
    content, offsets = flat_bytes(passages["content"])
    window_stops = offsets[1:] - length + 1
    hashes = _substring_hashes(content, anchor_length, seed)
    minimisers = _sliding_window_minima(hashes, length - anchor_length + 1)
    is_boundary = np.ones(len(minimisers), bool)
    is_boundary[1:] = minimisers[1:] != minimisers[:-1]
    is_boundary[offsets[:-1]] = True
    starts = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < window_stops[rows]
    starts, rows = starts[in_bounds], rows[in_bounds]
    anchors = hashes[minimisers[starts] & _POSITION_MASK]
    # In periodic text an anchor recurs consecutively. Merge the run into one self-repeating range.
    run_heads = np.flatnonzero(
        np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]
    )
    occurrences = np.minimum(np.diff(run_heads, append=len(starts)), 2)
    starts, rows = starts[run_heads], rows[run_heads]
    stops = np.minimum(np.append(starts[1:], len(content)), window_stops[rows])
    return pa.record_batch(
        {
            **{name: passages[name].take(rows) for name in PASSAGE_KEY},
            "start": (starts - offsets[rows]).astype(np.int32),
            "stop": (stops - offsets[rows]).astype(np.int32),
            "anchor": anchors[run_heads].view(np.int64),
            "occurrences": occurrences.astype(np.int32),
        }
    )


def _substring_hashes(content: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every offset, using prefix doubling."""
    span = 8 if length >= 8 else 1
    words = np.ndarray(len(content) - span + 1, f"<u{span}", content, strides=1)
    hashes = mix64(words + np.uint64(seed + 1))
    while span < length:
        step = min(span, length - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span = span + step
    return mix64(hashes)


def _sliding_window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` hashes, with its position in the low bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima
