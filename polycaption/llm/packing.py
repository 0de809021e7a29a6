"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. Its sequence count is then checked against a lower bound. Partitions above their bound
are paired, and the pieces of their least-filled sequences are pooled and repacked. Planning uses
only lengths; token ids are moved once, in the join with the final plan.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from polycaption.functions.columns import require_columns
from polycaption.llm.arrays import byte_lengths, concat_ranges, slices_by_size
from polycaption.llm.bin_packing import (
    best_fit_decreasing,
    lower_bound,
    offsets_in_bins,
)
from polycaption.llm.rows import valid_utf8_text, unpack_row, row_struct
from polycaption.llm.tokenization import IdEncoder
from polycaption.llm.wordwise import TOKEN_ID
from polycaption.operators.ranking import with_rank
from polycaption.session import ship_package
from polycaption.sources.scratch import StoredTable, materialize

TEXT_BYTES_PER_BATCH = 1 << 21

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_SCHEMA = (
    "serial long, length long, partition long, bin long, offset long,"
    " n_sequences long, lower_bound long"
)


@dataclass(frozen=True)
class PackingResult:
    """Piece-to-sequence assignments and per-partition optimality statistics."""

    # The input rows with their ``sequence_id`` and their ``offset`` in that sequence.
    pieces: DataFrame
    # ``n_sequences`` and ``lower_bound`` per ``partition``. Equal values mean an optimal packing.
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
        parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
        return (
            self.pieces.groupBy("sequence_id")
            .agg(parts.alias("parts"))
            .selectExpr(
                "sequence_id",
                "parts.doc_id AS doc_ids",
                "parts.length AS lengths",
                "aggregate(parts.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
            )
        )


def tokenize_into_pieces(
    docs: DataFrame, encoder: IdEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split every ``capacity`` tokens.

    Output rows have ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian uint32 values). Null or empty text yields only ``end_id``. Document ids
    are passed through without deduplication, so each duplicate row yields its own pieces.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, not {capacity}")
    require_columns(docs, "doc_id", "text")
    ship_package(docs.sparkSession)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                byte_lengths(batch["text"]), TEXT_BYTES_PER_BATCH
            ):
                yield _tokenize_and_split_batch(
                    batch[row_slice], encoder, capacity, end_id
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 50_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Bin-pack rows by ``length`` into sequences of ``capacity``, aiming for the fewest sequences.

    Every row, including duplicates, is assigned once, and offsets in a sequence are contiguous from
    0. Equal lengths are placed in input order. Null lengths count as 0; lengths below 0 or above
    the capacity raise an error. Repacking runs for up to ``max_exchanges`` rounds, stopping early
    when fewer than two partitions exceed their lower bound or the sequence count does not improve.
    """
    if min(capacity, partition_size) < 1:
        raise ValueError("the capacity and the partition size must be positive")
    require_columns(pieces, "length")
    ship_package(pieces.sparkSession)
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    # A surrogate key distinguishes duplicate rows. Materialize it so that its values stay stable.
    row_id = monotonically_increasing_id().alias("serial")
    pieces_table = materialize(pieces.select(row_id, length, row_struct()))
    n_partitions = max(1, math.ceil(pieces_table.n_rows / partition_size))
    partition = pmod(xxhash64("serial"), lit(n_partitions)).alias("partition")
    plan = materialize(
        pieces_table.rows.select("serial", "length", partition)
        .groupBy("partition")
        .applyInArrow(lambda items: _pack_partition(items, capacity), _PLAN_SCHEMA)
    )
    for seed in range(max_exchanges if n_partitions > 1 else 0):
        prev_n_sequences = _count_sequences(plan)
        plan = _repack_partition_pairs(plan, capacity, partition_size, seed)
        if _count_sequences(plan) == prev_n_sequences:
            break
    sequence_id = expr("shiftleft(partition, 32) | bin AS sequence_id")
    assigned_df = pieces_table.rows.join(
        plan.select("serial", "offset", sequence_id).for_join(), "serial"
    )
    return PackingResult(
        unpack_row(assigned_df, sequence_id=col("sequence_id"), offset=col("offset")),
        _get_partition_stats(plan),
    )


def _get_partition_stats(plan: StoredTable) -> DataFrame:
    return plan.rows.select("partition", "n_sequences", "lower_bound").distinct()


def _count_sequences(plan: StoredTable) -> int:
    return _get_partition_stats(plan).agg(F.sum("n_sequences")).first()[0]


def _repack_partition_pairs(
    plan: StoredTable, capacity: int, pool_size: int, seed: int
) -> StoredTable:
    """Randomly pair and repack partitions above their lower bound, leaving the rest unchanged."""
    candidates = materialize(
        _get_partition_stats(plan)
        .filter("n_sequences > lower_bound")
        .select("partition", xxhash64(lit(seed), "partition").alias("draw"))
    )
    if candidates.n_rows < 2:
        return plan
    # If the count is odd, the leftover partition is grouped with the last pair.
    pair_expr = f"least(position div 2, {candidates.n_rows // 2 - 1}) AS pair"
    pairs = materialize(
        with_rank(candidates.rows, ["draw", "partition"]).selectExpr(
            "partition", pair_expr
        )
    )
    paired_df = plan.rows.join(pairs.for_join(), "partition", "left")
    repacked_df = (
        paired_df.filter("pair IS NOT NULL")
        .groupBy("pair")
        .applyInArrow(
            lambda items: _repack_partitions(items, capacity, pool_size), _PLAN_SCHEMA
        )
    )
    new_plan = materialize(
        repacked_df.unionByName(paired_df.filter("pair IS NULL").drop("pair"))
    )
    plan.discard()
    return new_plan


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by("serial")
    lengths = items["length"].to_numpy()
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"every length must be from 0 to the capacity, {capacity}")
    bins = best_fit_decreasing(lengths, capacity)
    return _build_partition_plan(items, items["partition"][0].as_py(), bins, capacity)


def _repack_partitions(items: pa.Table, capacity: int, pool_size: int) -> pa.Table:
    """Repack the least-filled sequences of a partition group and redistribute them round-robin."""
    items = items.sort_by("serial")
    lengths = items["length"].to_numpy()
    partition_ids = items["partition"].to_numpy().copy()
    unique_partitions = np.unique(partition_ids)
    _, bins, n_items = np.unique(
        partition_ids << 32 | items["bin"].to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    loads = np.bincount(bins, lengths)
    bins_by_load = np.argsort(loads, kind="stable")
    bins_to_repack = bins_by_load[
        (loads[bins_by_load] < capacity)
        & (np.cumsum(n_items[bins_by_load]) <= pool_size)
    ]
    repack_mask = np.isin(bins, bins_to_repack)
    new_bins = best_fit_decreasing(lengths[repack_mask], capacity)
    if new_bins.max(initial=-1) < len(bins_to_repack):
        bins[repack_mask] = len(loads) + new_bins
        partition_ids[repack_mask] = unique_partitions[
            new_bins % len(unique_partitions)
        ]
    return pa.concat_tables(
        _build_partition_plan(
            items.filter(partition_ids == pid),
            pid,
            bins[partition_ids == pid],
            capacity,
        )
        for pid in np.unique(partition_ids)
    )


def _build_partition_plan(
    items: pa.Table, partition: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Build one partition's packing plan, including its sequence count and lower bound."""
    lengths = items["length"].to_numpy()
    unique_bins, bins = np.unique(bins, return_inverse=True)
    return pa.table(
        {
            "serial": items["serial"],
            "length": lengths,
            "partition": np.full(len(bins), partition),
            "bin": bins,
            "offset": offsets_in_bins(lengths, bins),
            "n_sequences": np.full(len(bins), len(unique_bins)),
            "lower_bound": np.full(len(bins), lower_bound(lengths, capacity)),
        }
    )


def _tokenize_and_split_batch(
    docs: pa.RecordBatch, encoder: IdEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(docs["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    n_pieces = (np.diff(offsets) + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    piece_indices = concat_ranges(np.zeros(len(docs), np.int64), n_pieces)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    buffers = [
        None,
        pa.py_buffer(piece_offsets * TOKEN_ID.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
