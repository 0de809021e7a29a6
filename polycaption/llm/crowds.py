"""Find and count edges in large clusters of similar vectors without materializing every pair.

By the triangle inequality, any two vectors within half the threshold angle of their cluster's
centroid are neighbours. Edges within this *core* are counted with a sum, so a tight cluster takes
linear time at any size. Only the remaining vectors, the *rim*, are compared with the others, in
tiles of bounded size distributed across all tasks.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    count,
    expr,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from polycaption.llm.components import spanning_forest
from polycaption.operators.joins import lookup_join
from polycaption.sources.scratch import StoredTable, materialize

# Clusters are hash-partitioned into slices of about this many vectors; a tile is a pair of slices.
SLICE_ROWS = 4096
ROWS_AT_ONCE = 512
# Prevents rounding errors from wrongly assigning a vector to the core.
_MARGIN = 1e-9


def count_neighbours(members: StoredTable, threshold: float) -> DataFrame:
    """Sum the ``copies`` of each ``node``'s neighbours with the same ``root``, as ``counted``."""
    core_threshold = math.cos(math.acos(threshold) / 2) + _MARGIN
    centroid_cosine = try_divide(
        _dot("embedding", "mean"), _norm("embedding") * _norm("mean")
    )
    flagged = materialize(
        lookup_join(members.rows, _compute_centroids(members.rows), "root")
        .withColumn(
            "in_core", coalesce(centroid_cosine.between(core_threshold, 2), lit(False))
        )
        .drop("mean")
    ).rows
    cluster_stats = flagged.groupBy("root").agg(
        expr(f"ceil(count_if(NOT in_core) / {SLICE_ROWS}) AS rim"),
        expr(f"ceil(count_if(in_core) / {SLICE_ROWS}) AS core"),
        expr("sum(if(in_core, copies, 0)) AS core_copies"),
    )
    with_stats = lookup_join(flagged, materialize(cluster_stats), "root")
    tile_counts = _group_into_tiles(with_stats, "root", "copies").applyInArrow(
        lambda tile: _count_tile(tile, threshold), "node long, counted long"
    )
    core_counts = with_stats.filter("in_core").selectExpr(
        "node", "core_copies - copies"
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("counted").alias("counted"))
    )


def find_multi_component_runs(members: DataFrame, window: int) -> StoredTable:
    """Return each ``run`` that is longer than ``window`` and contains more than one ``root``.

    If a run spans several slices, its largest component is used as the core because it is already
    connected.
    """
    return materialize(
        members.groupBy("run", "root")
        .agg(count("*").alias("n"))
        .groupBy("run")
        .agg(F.sum("n").alias("n"), F.max(struct("n", "root")).alias("largest"))
        .filter(f"n > {window} AND n > largest.n")
        .selectExpr("run", "n", f"if(n > {SLICE_ROWS}, largest, NULL) AS largest")
        .selectExpr(
            "run",
            "largest.root AS core_root",
            f"ceil((n - nvl(largest.n, 0)) / {SLICE_ROWS}) AS rim",
            f"ceil(nvl(largest.n, 0) / {SLICE_ROWS}) AS core",
        )
    )


def find_cross_component_edges(
    members: DataFrame, runs: StoredTable, threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` between roots that connect all components adjacent within a run."""
    with_stats = lookup_join(members, runs, "run", "inner").selectExpr(
        "*", "root <=> core_root AS in_core"
    )
    return _group_into_tiles(with_stats, "run", "root").applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold), "a long, b long"
    )


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares of extreme doubles finite.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_centroids(members: DataFrame) -> StoredTable:
    """Compute each cluster's ``mean``. Any centre is correct, but the mean gives a large core."""
    return materialize(
        members.select("root", posexplode("embedding").alias("axis", "value"))
        .groupBy("root", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("root")
        .agg(expr("sort_array(collect_list(struct(axis, value))).value AS mean"))
    )


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _norm(vector_col: str) -> Column:
    return sqrt(_dot(vector_col, vector_col))


def _group_into_tiles(
    members: DataFrame, group_col: str, payload_col: str
) -> GroupedData:
    """Split each group into tiles that cover every pair of rows except pairs within the core."""
    # Rim slices are numbered first and pair with every slice; core slices pair only with the rim.
    slice_expr = (
        "if(in_core, rim + pmod(xxhash64(node), core), pmod(xxhash64(node), rim))"
    )
    return (
        members.filter("rim > 0")
        .selectExpr("*", f"{slice_expr} AS own")
        .selectExpr(
            "*", "explode(sequence(0, rim + if(in_core, 0, core) - 1)) AS other"
        )
        .selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
        .select(group_col, "low", "high", "own", "node", payload_col, "embedding")
        .groupBy(group_col, "low", "high")
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of the roots connected across two slices, or within one."""
    slice_ids = tile["own"].to_numpy()
    roots = tile["root"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(slice_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    unit_vectors = normalize_vectors(tile["embedding"])
    high_vectors, (a, b) = unit_vectors[high_idx].T, np.empty((2, 0), np.int64)
    for start in range(0, len(low_idx), ROWS_AT_ONCE):
        batch_idx = low_idx[start : start + ROWS_AT_ONCE]
        is_edge = (unit_vectors[batch_idx] @ high_vectors >= threshold) & (
            roots[batch_idx, None] != roots[high_idx]
        )
        if is_edge.any():
            left, right = np.nonzero(is_edge)
            a, b = spanning_forest(
                np.append(a, roots[batch_idx[left]]),
                np.append(b, roots[high_idx[right]]),
            )
    return pa.table({"a": a, "b": b})


def _count_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Count each node's neighbours across two slices, or within one, weighted by ``copies``."""
    slice_ids = tile["own"].to_numpy()
    copies = tile["copies"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(slice_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    unit_vectors = normalize_vectors(tile["embedding"])
    high_vectors = unit_vectors[high_idx].T
    counts = np.zeros(len(tile), np.int64)
    for start in range(0, len(low_idx), ROWS_AT_ONCE):
        batch_idx = low_idx[start : start + ROWS_AT_ONCE]
        is_edge = unit_vectors[batch_idx] @ high_vectors >= threshold
        if np.array_equal(low_idx, high_idx):
            is_edge &= batch_idx[:, None] < high_idx
        counts[batch_idx] += is_edge @ copies[high_idx]
        counts[high_idx] += copies[batch_idx] @ is_edge
    return pa.table({"node": tile["node"], "counted": counts})
