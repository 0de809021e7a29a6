"""Find near-duplicate embeddings by sorting on random hyperplane hashes.

Based on Charikar, *Similarity Estimation Techniques from Rounding Algorithms* (2002). Each pass
gives a vector a sort key whose bits record which side of 63 random hyperplanes it lies on. Vectors
at a small angle share long prefixes, so after a lexicographic sort each is compared only with the
next few. The verified pairs from all passes are unioned.

A *run* is a group of vectors with the same key prefix (an LSH bucket). The sliding window can miss
pairs in a run that is longer than the window. Such runs are compared exhaustively, so recall does
not depend on local density. The ``crowds`` module does this, and then computes exact neighbour
counts within each component.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
)
from pyspark.sql.pandas.types import from_arrow_schema

from polycaption.functions.columns import require_columns
from polycaption.llm.arrays import run_starts
from polycaption.llm.components import (
    connected_components,
    spanning_forest,
    with_component_roots,
)
from polycaption.llm.crowds import (
    count_neighbours,
    find_multi_component_runs,
    find_cross_component_edges,
    normalize_vectors,
)
from polycaption.operators.joins import lookup_join
from polycaption.operators.ranking import with_running_total
from polycaption.session import ship_package
from polycaption.sources.scratch import StoredTable, materialize

KEY_BITS = 63
# Maximum probability that two vectors exactly at the threshold never share a run in any pass.
MISS_CHANCE = 1e-6
# Rows at the boundaries of sorted partitions are compared in tiles of this many positions.
TILE_ROWS = 1024
# Each pass shuffles every vector, so only this many passes are on disk at a time.
PASSES_AT_ONCE = 2

_PAIR = pa.schema([(name, pa.int64()) for name in ("a", "b")])
# A row at the start or end of a partition; ``step`` is the distance in rows to the next such row.
_SEAM = pa.schema([(name, pa.int64()) for name in ("position", "step", "node")])
_FINDINGS = pa.schema({"pair": pa.struct(_PAIR), "seam": pa.struct(_SEAM)})


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    passes: int = 16,
    window: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows share an edge if their ``label`` is equal and not null, and their ``embedding`` vectors
    have the same dimension and a cosine similarity of at least ``threshold`` in double precision.
    ``n_links`` counts a row's direct neighbours. ``component_id`` is the smallest id in the
    connected component, and the row with that id is marked ``kept``.

    An edge is missed with probability at most ``MISS_CHANCE``, regardless of vector density.
    Comparing a run takes time quadratic in its length; more ``passes`` make the runs shorter.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no edges.
    Exact duplicates are always neighbours, and are deduplicated before the search. Rows with a null
    or duplicate id keep their own result row; a component with only null ids has a null
    ``component_id``.
    """
    if min(passes, window) < 1 or window > TILE_ROWS:
        raise ValueError(
            f"passes must be positive, and the window from 1 to {TILE_ROWS}"
        )
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    require_columns(vectors, "vec_id", "embedding", "label")
    ship_package(vectors.sparkSession)
    keyed = materialize(_with_vector_keys(vectors))
    id_to_point = materialize(keyed.rows.select("vec_id", "point"))
    points = materialize(
        keyed.rows.where("point IS NOT NULL")
        .groupBy("point", "space", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    keyed.discard()
    edges = _find_sorted_neighbourhood_edges(
        points.rows, threshold, passes, window, seed
    )
    sparse_edges = edges.rows.mapInArrow(_sparsify_edges, "a long, b long")
    with_roots = materialize(with_component_roots(points.rows, sparse_edges))
    points.discard()
    edges.discard()
    merged = _merge_components_in_long_runs(
        with_roots.rows, threshold, passes, window, seed
    )
    summary = materialize(_summarise_components(merged, threshold))
    return (
        lookup_join(id_to_point.rows, summary, "point")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _with_vector_keys(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and the deduplication key ``point`` (null if invalid)."""
    is_valid_expr = """
        space IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"""
    # Use two hashes, because a single 64-bit hash would collide among billions of vectors.
    point_expr = (
        "concat(xxhash64(1, space, embedding), ':', xxhash64(2, space, embedding))"
    )
    return vectors.selectExpr(
        "vec_id", "embedding", "concat(size(embedding), ':', string(label)) AS space"
    ).selectExpr("*", f"if({is_valid_expr}, {point_expr}, NULL) AS point")


def _find_sorted_neighbourhood_edges(
    points: DataFrame, threshold: float, passes: int, window: int, seed: int
) -> StoredTable:
    """Return the distinct edges ``a < b`` between points at most ``window`` rows apart in any pass.

    Each pass is a range-partitioned sort, so partitions stay balanced even with skewed keys. Each
    task slides the window over its partition. Windows that cross partitions are handled afterwards.
    """
    scan_partition = partial(_scan_sorted_partition, threshold=threshold, window=window)
    pass_results = []
    for first_pass in range(0, passes, PASSES_AT_ONCE):
        keys = _sort_keys(
            range(first_pass, min(first_pass + PASSES_AT_ONCE, passes)), seed
        )
        scanned = (
            points.select("*", posexplode(keys).alias("pass", "key"))
            .drop("point", "first_id", "copies")
            .orderBy("pass", "space", "key", "node")
            .withColumn("position", monotonically_increasing_id())
            .select("position", "node", "space", "embedding")
            .mapInArrow(scan_partition, from_arrow_schema(_FINDINGS))
        )
        pass_results.append(materialize(scanned.withColumn("sort", lit(first_pass))))
    all_results = reduce(DataFrame.union, (table.rows for table in pass_results))
    boundary_rows = materialize(
        all_results.where("seam IS NOT NULL").select("sort", "seam.*")
    )
    local_edges = all_results.where("pair IS NOT NULL").select("pair.*")
    edges = materialize(
        local_edges.union(
            _find_partition_boundary_edges(boundary_rows, points, threshold, window)
        ).distinct()
    )
    for table in [*pass_results, boundary_rows]:
        table.discard()
    return edges


def _find_partition_boundary_edges(
    boundary_rows: StoredTable, points: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Find edges among partition boundary rows, using their positions in the global sort order.

    The first ``window`` rows of each tile are also replicated to the previous tile.
    """
    running_totals = with_running_total(boundary_rows, ["sort", "position"], "step")
    global_positions = materialize(
        running_totals.selectExpr("node", "_before AS position")
    )
    tile_expr = f"position div {TILE_ROWS}"
    target_tiles_expr = f"if(position % {TILE_ROWS} < {window}, array({tile_expr}, {tile_expr} - 1), array({tile_expr}))"
    return (
        points.join(global_positions.for_join(), "node")
        .withColumn("tile", explode(expr(target_tiles_expr)))
        .select("tile", "position", "node", "space", "embedding")
        .groupBy("tile")
        .applyInArrow(
            lambda rows: _find_window_edges(
                rows.sort_by("position"), threshold, window
            ),
            from_arrow_schema(_PAIR),
        )
    )


def _merge_components_in_long_runs(
    points: DataFrame, threshold: float, passes: int, window: int, seed: int
) -> DataFrame:
    """Update ``root`` to merge components that share an edge within a run of any pass."""
    prefix_bits = _prefix_bits(threshold, passes)
    # Without a prefix, all passes have the same runs.
    all_pass_ids = range(passes if prefix_bits else 1)

    def assign_runs(pass_ids: range) -> DataFrame:
        run_expr = f"concat_ws(':', pass + {pass_ids.start}, shiftright(key, {KEY_BITS - prefix_bits}), space)"
        keyed = points.select(
            "*", posexplode_outer(_sort_keys(pass_ids, seed)).alias("pass", "key")
        )
        return keyed.selectExpr(f"{run_expr} AS run", "node", "root", "embedding")

    runs = find_multi_component_runs(assign_runs(all_pass_ids), window)
    if not runs.n_rows:
        return points
    edge_tables = [
        materialize(
            find_cross_component_edges(
                assign_runs(all_pass_ids[first_pass:][:PASSES_AT_ONCE]), runs, threshold
            )
        )
        for first_pass in all_pass_ids[::PASSES_AT_ONCE]
    ]
    merged = connected_components(
        reduce(DataFrame.union, (table.rows for table in edge_tables))
    )
    for table in [*edge_tables, runs]:
        table.discard()
    root_mapping = merged.select(col("node").alias("root"), col("root").alias("above"))
    joined = lookup_join(points, root_mapping, "root")
    return joined.withColumn("root", coalesce("above", "root")).drop("above")


def _prefix_bits(threshold: float, passes: int) -> int:
    """Return the longest key prefix length with a false negative rate within ``MISS_CHANCE``."""
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    return max(
        n
        for n in range(KEY_BITS + 1)
        if (1 - bit_match_prob**n) ** passes <= MISS_CHANCE
    )


def _summarise_components(points: DataFrame, threshold: float) -> DataFrame:
    """Return each ``point`` with its ``component_id`` and per-row neighbour count, ``n_links``."""
    component_stats = points.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        count("*").alias("n_points"),
        F.sum("copies").alias("n_rows"),
    )
    members = lookup_join(points, materialize(component_stats), "root")
    # In a component of one or two points, every row is a neighbour of all the others.
    large_component_members = members.where("n_points > 2")
    clusters = materialize(
        large_component_members.select("root", "node", "copies", "embedding")
    )
    if not clusters.n_rows:
        return members.selectExpr("point", "component_id", "n_rows - 1 AS n_links")
    return members.join(
        count_neighbours(clusters, threshold), "node", "left"
    ).selectExpr(
        "point", "component_id", "coalesce(counted + copies, n_rows) - 1 AS n_links"
    )


def _sort_keys(pass_ids: range, seed: int) -> Column:
    """Return an array column with the ``embedding``'s sort key for each of the given passes."""

    @arrow_udf("array<long>")
    def sort_keys(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        keys = np.empty((len(lengths), len(pass_ids)), np.int64)
        for length in np.unique(lengths).tolist():
            unit_vectors = normalize_vectors(embeddings.filter(lengths == length))
            for i, pass_id in enumerate(pass_ids):
                sign_bits = (
                    unit_vectors @ _random_hyperplanes(seed, pass_id, length) > 0
                )
                keys[lengths == length, i] = sign_bits @ (1 << np.arange(KEY_BITS))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * len(pass_ids), keys.ravel()
        )

    return sort_keys("embedding")


def _scan_sorted_partition(
    batches: Iterable[pa.RecordBatch], threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within a sorted partition, then its first and last ``window`` rows."""
    head = tail = None
    for batch in filter(len, batches):
        rows = batch if tail is None else pa.concat_batches([tail, batch])
        if head is None or len(head) < window:
            head = rows[:window]
        tail = rows[-window:]
        yield _build_scan_result(
            "pair", _find_window_edges(pa.table(rows), threshold, window)
        )
    if head is not None:
        boundary_rows = pa.concat_batches([head, tail])
        positions, unique_idx = np.unique(
            boundary_rows["position"].to_numpy(), return_index=True
        )
        steps = np.diff(positions, append=positions[-1] + 1)
        boundary_columns = {
            "position": positions,
            "step": steps,
            "node": boundary_rows["node"].take(unique_idx),
        }
        yield _build_scan_result("seam", pa.table(boundary_columns))


def _build_scan_result(kind: str, rows: pa.Table) -> pa.RecordBatch:
    """Pack ``rows`` into the struct column named by ``kind``, leaving the other column null."""
    columns = {field.name: pa.nulls(len(rows), field.type) for field in _FINDINGS}
    fields = [column.combine_chunks() for column in rows.columns]
    return pa.record_batch(
        columns | {kind: pa.StructArray.from_arrays(fields, rows.column_names)}
    )


def _sparsify_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to a spanning forest; dense clusters have hundreds of edges per point."""
    for batch in batches:
        edges = spanning_forest(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield pa.record_batch(list(edges), names=["a", "b"])


def _find_window_edges(rows: pa.Table, threshold: float, window: int) -> pa.Table:
    """Find edges spanning at most ``window`` positions. ``rows`` must be sorted by ``position``."""
    positions, nodes = (rows[name].to_numpy() for name in ("position", "node"))
    pair_chunks = [np.empty((2, 0), np.int64)]
    for start, stop in pairwise([*run_starts(rows["space"].to_numpy()), len(rows)]):
        unit_vectors = normalize_vectors(rows["embedding"][start:stop])
        for offset in range(1, min(window + 1, len(unit_vectors))):
            match_idx = start + np.flatnonzero(
                np.vecdot(unit_vectors[:-offset], unit_vectors[offset:]) >= threshold
            )
            pair_chunks.append(np.stack([match_idx, match_idx + offset]))
    pairs = np.hstack(pair_chunks)
    pairs = pairs[:, positions[pairs[1]] - positions[pairs[0]] <= window]
    # Drop self-loops: a point can be adjacent to itself where one pass ends and the next begins.
    pairs = pairs[:, nodes[pairs[0]] != nodes[pairs[1]]]
    a, b = np.where(nodes[pairs[0]] < nodes[pairs[1]], pairs, pairs[::-1])
    return pa.table({"a": nodes[a], "b": nodes[b]})


@lru_cache(maxsize=32)
def _random_hyperplanes(seed: int, number: int, length: int) -> np.ndarray:
    return np.random.default_rng([seed, number]).standard_normal((length, KEY_BITS))
