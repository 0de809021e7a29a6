"""Exact Hamming-distance self-join of 64-bit fingerprints by the generalised pigeonhole principle.

Based on Qin et al., *GPH: Similarity Search in Hamming Space* (2018). Split the bits into m
partitions, and give partition i a threshold t_i >= -1 such that the thresholds sum to d - m + 1.
Two fingerprints within distance d then differ by at most t_i bits in some partition i. Any such
allocation is exact, so each fingerprint uses the one with the fewest estimated candidates. It
skips partitions where its value is frequent (t_i = -1) and probes a larger radius in the others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, xxhash64

from polycaption.llm.arrays import run_starts, sum_counts, rebatch_by_key
from polycaption.llm.components import spanning_forest
from polycaption.operators.joins import lookup_join
from polycaption.session import get_shuffle_partitions
from polycaption.sources.scratch import StoredTable, materialize

# Chunk width in bits. Value counts are exact within a chunk; chunks are assumed independent.
CHUNK_BITS = 11
# Approximate cost of shuffling one probe, measured in candidate verifications.
PROBE_COST = 200
# Cells with more indexed or probe fingerprints than this are split into tiles for verification.
TILE_ROWS = 32_768
QUERIES_AT_ONCE = 2048
LINKS_AT_ONCE = 1 << 19


def find_hamming_edges(fingerprints: StoredTable, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values within ``max_distance`` bits.

    Every matching pair is found, but each task emits only a spanning forest of its pairs. This
    preserves connected components without producing n * n rows for a dense cluster of size n.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"the distance must be from 0 to 63 bits, not {max_distance}")
    plan = plan_search(fingerprints, max_distance)
    repartitioned_df = fingerprints.rows.repartition(
        get_shuffle_partitions(fingerprints.rows.sparkSession), "fingerprint"
    )
    entries = repartitioned_df.mapInArrow(
        plan.entries, "cell long, fingerprint long, is_probe boolean"
    )
    return (
        _tile_skewed_cells(entries)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_probe")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance), "a long, b long"
        )
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and their value statistics. The plan's size is independent of row count."""

    max_distance: int
    n_fingerprints: int
    partitions: list[np.ndarray]
    # Per partition and chunk: the fraction of fingerprints at each distance from each chunk value.
    spectra: list[list[np.ndarray]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's lowest-cost per-partition thresholds for an exact search."""
        costs = []
        for bits, distributions in zip(self.partitions, self.spectra):
            values = (
                _extract_bits(fingerprints, chunk) for chunk in _split_into_chunks(bits)
            )
            probabilities = reduce(
                _convolve, (pmf[value] for pmf, value in zip(distributions, values))
            )
            probe_counts = [
                len(_bit_flip_masks(len(bits), radius))
                for radius in range(probabilities.shape[1])
            ]
            cost = self.n_fingerprints * probabilities.cumsum(
                axis=1
            ) + PROBE_COST * np.array(probe_counts)
            costs.append(np.pad(cost, ((0, 0), (1, 0))))
        return allocate_thresholds(costs, self.max_distance)

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per fingerprint and partition, and a probe entry per probed cell."""
        for batch in batches:
            for start in range(0, len(batch), QUERIES_AT_ONCE):
                fingerprints = batch["fingerprint"][
                    start : start + QUERIES_AT_ONCE
                ].to_numpy()
                thresholds = self.thresholds(fingerprints)
                for partition_id, (bits, radii) in enumerate(
                    zip(self.partitions, thresholds.T)
                ):
                    cells = _extract_bits(fingerprints, bits) | partition_id << 24
                    yield _build_entry_batch(cells[:, None], fingerprints, False)
                    for radius in np.unique(radii[radii >= 0]).tolist():
                        has_radius = radii == radius
                        probe_cells = cells[has_radius, None] ^ _bit_flip_masks(
                            len(bits), radius
                        )
                        yield _build_entry_batch(
                            probe_cells, fingerprints[has_radius], True
                        )


def plan_search(fingerprints: StoredTable, max_distance: int) -> SearchPlan:
    """Partition the bits and compute their value histograms in two passes over the fingerprints."""
    n = max(fingerprints.n_rows, 1)
    # Three partitions keep cells small with billions of rows; larger distances need more partitions
    # to keep the cost down.
    n_partitions = max(3, max_distance // 2 + 1)
    cooccurrence = (
        sum_counts(fingerprints.rows, _count_bit_pairs, 64 * 64).reshape(64, 64) / n
    )
    partitions = group_correlated_bits(cooccurrence, n_partitions)
    chunks = [chunk for bits in partitions for chunk in _split_into_chunks(bits)]

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        chunk_values = (
            _extract_bits(batch["fingerprint"].to_numpy(), chunk) for chunk in chunks
        )
        return np.concatenate(
            [np.bincount(values, minlength=1 << CHUNK_BITS) for values in chunk_values]
        )

    counts = sum_counts(fingerprints.rows, count_values, len(chunks) << CHUNK_BITS)
    # The probe count grows rapidly with the radius, so cap thresholds at one above an even split.
    radius = min(max_distance, max_distance // n_partitions + 1)
    distributions = (
        _distance_distribution(freqs, radius)
        for freqs in counts.reshape(len(chunks), -1) / n
    )
    partition_distributions = [
        [next(distributions) for _ in _split_into_chunks(bits)] for bits in partitions
    ]
    return SearchPlan(max_distance, n, partitions, partition_distributions)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Greedily group correlated bits into partitions of near-equal width.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Grouping correlated
    bits confines skew to a few partitions, which the threshold allocation can then avoid.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, partitions = list(range(64)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        partition_bits: list[int] = []
        while len(partition_bits) < width:
            affinity = correlation[
                np.ix_(unassigned, partition_bits or unassigned)
            ].sum(axis=1)
            partition_bits.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(np.array(partition_bits))
    return partitions


def allocate_thresholds(costs: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Find each query's minimum-cost thresholds by dynamic programming over the partitions.

    ``costs[i][q, t + 1]`` is the cost of threshold t in partition i for query q. The values
    ``t + 1`` must sum to ``max_distance + 1`` across partitions.
    """
    n_queries = len(costs[0])
    budget = max_distance + 1
    min_costs = np.full((n_queries, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        candidate_costs = np.full((cost.shape[1], *min_costs.shape), np.inf)
        for allocated in range(cost.shape[1]):
            candidate_costs[allocated, :, allocated:] = (
                min_costs[:, : budget + 1 - allocated] + cost[:, [allocated]]
            )
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))
    remaining = np.full(n_queries, budget)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(n_queries), remaining]
        thresholds.insert(0, allocated - 1)
        remaining = remaining - allocated
    return np.column_stack(thresholds)


def _tile_skewed_cells(entries: DataFrame) -> DataFrame:
    """Salt skewed cells into a grid where each probe/indexed pair shares exactly one tile."""
    skewed_cells = (
        entries.groupBy("cell")
        .agg(
            expr(f"ceil(count_if(NOT is_probe) / {TILE_ROWS}) AS height"),
            expr(f"ceil(count_if(is_probe) / {TILE_ROWS}) AS width"),
        )
        .filter("height > 1 OR width > 1")
    )
    tiles_expr = """
        CASE WHEN height IS NULL THEN array(0L)
             WHEN height * width = 0 THEN array()
             WHEN is_probe THEN sequence(pmod(draw, width), height * width - 1, width)
             ELSE sequence(pmod(draw, height) * width, (pmod(draw, height) + 1) * width - 1)
        END"""
    return (
        lookup_join(entries, materialize(skewed_cells), "cell")
        .withColumn("draw", xxhash64("fingerprint"))
        .withColumn("place", explode(expr(tiles_expr)))
        .selectExpr("shiftleft(place, 30) | cell AS tile", "fingerprint", "is_probe")
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs within ``max_distance`` per batch of complete tiles."""
    for tiles in rebatch_by_key(batches, "tile"):
        edge_buffer = [np.empty((2, 0), np.int64)]
        n_buffered = 0
        for pairs in _find_close_pairs(tiles, max_distance):
            edge_buffer.append(pairs)
            n_buffered += pairs.shape[1]
            if n_buffered > LINKS_AT_ONCE:
                edge_buffer = [np.stack(spanning_forest(*np.hstack(edge_buffer)))]
                n_buffered = 0
        yield pa.record_batch(
            list(spanning_forest(*np.hstack(edge_buffer))), names=["a", "b"]
        )


def _find_close_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield matching pairs, comparing all probes with their tile's i-th indexed value in step i."""
    values = tiles["fingerprint"].to_numpy().view(np.uint64)
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    starts = run_starts(tiles["tile"].to_numpy())
    n_indexed = np.add.reduceat(~is_probe, starts, dtype=np.int64)
    probe_tiles = np.searchsorted(starts, np.flatnonzero(is_probe), "right") - 1
    order = np.argsort(n_indexed[probe_tiles], kind="stable")
    probes = values[is_probe][order]
    offsets = starts[probe_tiles[order]]
    counts = n_indexed[probe_tiles[order]]
    for step in range(counts.max(initial=0)):
        n_exhausted = np.searchsorted(counts, step, "right")
        queries = probes[n_exhausted:]
        candidates = values[step:][offsets[n_exhausted:]]
        matches = np.flatnonzero(
            (np.bitwise_count(queries ^ candidates) <= max_distance)
            & (queries > candidates)
        )
        if len(matches):
            yield np.stack([queries[matches], candidates[matches]]).view(np.int64)


def _build_entry_batch(
    cells: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "cell": cells.ravel(),
            "fingerprint": fingerprints.repeat(cells.shape[1]),
            "is_probe": np.full(cells.size, is_probe),
        }
    )


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    bits = (batch["fingerprint"].to_numpy()[:, None] >> np.arange(64) & 1).astype(
        np.float64
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _split_into_chunks(bits: np.ndarray) -> list[np.ndarray]:
    return [
        bits[start : start + CHUNK_BITS] for start in range(0, len(bits), CHUNK_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bit positions from each fingerprint and pack them into an integer."""
    return (fingerprints[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return every mask of ``width`` bits with at most ``radius`` bits set."""
    bit_subsets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets])


def _distance_distribution(freqs: np.ndarray, radius: int) -> np.ndarray:
    """Return the fraction of fingerprints at distances 0 to ``radius`` from each chunk value."""
    masks = _bit_flip_masks(CHUNK_BITS, radius)
    at_distance = np.bitwise_count(masks)[:, None] == np.arange(radius + 1)
    return freqs[np.arange(len(freqs))[:, None] ^ masks] @ at_distance


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Convolve row-wise to get the distribution of the sum of two independent distances."""
    sums = (
        (left[:, : d + 1] * right[:, d::-1]).sum(axis=1) for d in range(left.shape[1])
    )
    return np.column_stack(list(sums))
