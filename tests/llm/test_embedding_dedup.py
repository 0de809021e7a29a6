"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from polycaption.llm import crowds, embedding_dedup
from polycaption.llm.embedding_dedup import find_near_duplicate_vectors
from polycaption.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import with_internal_name_columns
from tests.support import rows_of, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def as_table(spark, vectors, labels):
    return table(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )


def test_counts_are_exact_for_cluster_larger_than_window(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 64)
    monkeypatch.setattr(crowds, "SLICE_ROWS", 40)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 32))
    cluster = base[0] + rng.uniform(0.01, 0.15, (250, 1)) * rng.normal(size=(250, 32))
    neighbours = base[1:60] + 0.19 * rng.normal(size=(59, 32))
    vectors = rng.permutation(
        np.vstack([base, cluster, cluster[:40], neighbours, neighbours[:9]])
    )
    vectors, labels = vectors.astype(np.float32), rng.choice(
        2, len(vectors), p=[0.8, 0.2]
    )
    result_df = find_near_duplicate_vectors(
        as_table(spark, vectors, labels), passes=12, window=16
    )
    assert rows_of(result_df) == brute_force.vector_groups(
        np.arange(len(labels)), vectors, labels
    )


def test_finds_edges_in_loose_cluster_that_saturates_windows(
    spark, without_broadcasts, monkeypatch
):
    # Typical cosine similarity is 0.95, so nearly all neighbours are below the match threshold.
    monkeypatch.setattr(crowds, "SLICE_ROWS", 300)
    rng = np.random.default_rng(3)
    vectors = (1 + 0.23 * rng.normal(size=(1500, 32))).astype(np.float32)
    labels = rng.choice(2, len(vectors), p=[0.85, 0.15])
    result_df = find_near_duplicate_vectors(
        as_table(spark, vectors, labels), passes=6, window=4
    )
    assert rows_of(result_df) == brute_force.vector_groups(
        np.arange(len(labels)), vectors, labels
    )


@pytest.mark.parametrize("window", [3, 20])
def test_windows_span_batch_and_partition_boundaries(
    spark, without_broadcasts, configure, monkeypatch, window
):
    # Each partition has about 15 rows, in batches of 4. A threshold of -1 matches all neighbours.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 25)
    vectors_df = as_table(
        spark, np.random.default_rng(2).normal(size=(120, 32)), np.zeros(120, int)
    )
    points_df = vectors_df.selectExpr(
        "vec_id AS node", "1L AS copies", "'' AS space", "embedding"
    )
    sort_keys = embedding_dedup._sort_keys(range(1), seed=0)
    order = [node for _, node in sorted(points_df.select(sort_keys, "node").collect())]
    expected = [
        sorted((a, b)) for n, a in enumerate(order, 1) for b in order[n : n + window]
    ]
    edges = embedding_dedup._find_sorted_neighbourhood_edges(
        points_df, -1, passes=1, window=window, seed=0
    )
    assert sorted(map(list, edges.rows.select("a", "b").collect())) == sorted(expected)


def test_tight_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_count_tile", None)
    members_df = spark.range(50_000).selectExpr(
        "0 AS root",
        "id AS node",
        "2L AS copies",
        "array(1D, 2D, id / 1e6) AS embedding",
    )
    counts_df = crowds.count_neighbours(materialize(members_df), 0.98)
    assert rows_of(counts_df.groupBy("counted").count()) == [(99_998, 50_000)]


def test_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    n = 10_000
    base, noise = rng.normal(size=(2, n, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise -= base * np.vecdot(base, noise)[:, None]
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosines = np.where(np.arange(n) % 2, 0.9799, 0.9801)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * noise])
    result_df = find_near_duplicate_vectors(
        as_table(spark, vectors, np.zeros(2 * n, int))
    )
    duplicates = result_df.filter("NOT kept").collect()
    assert all(
        row.component_id == row.vec_id - n and row.vec_id % 2 == 0 for row in duplicates
    )
    assert len(duplicates) >= 0.999 * n / 2


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [(n, [1.0, 0.0], None) for n in (200, 201)] + [(202, [1.0, 0.0, 0.0], 0)]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (3, [1.0, 0.0], 0),
        (3, [1.0, -0.0], 0),
        (None, [3e38, 1.0], 0),
        (4, [1e-40, 0.0], 0),
    ]
    duplicates = [
        (3, 3, 3, True),
        (3, 3, 3, True),
        (None, 3, 3, False),
        (4, 3, 3, False),
    ]
    result_df = find_near_duplicate_vectors(
        with_internal_name_columns(table(spark, rows, VECTORS_SCHEMA)), passes=2
    )
    assert rows_of(result_df) == rows_of(singletons + duplicates)


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            table(spark, [], VECTORS_SCHEMA), passes=1
        ).collect()
        == []
    )
