"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from polycaption.operators.joins import lookup_join
from polycaption.sources.scratch import RowCounter, StoredTable, materialize


def connected_components(input_edges: DataFrame) -> StoredTable:
    """Map each ``node`` to its component's ``root``, given edges ``(a, b)`` between long ids.

    The root is the component's smallest node and has no row of its own. Each iteration points every
    node at its grandparent and moves its other edges up to the parents (Liu and Tarjan, *Simple
    Concurrent Connected Components Algorithms*), so even a chain converges in O(log n) iterations.
    High-degree nodes only go through partial aggregates and skew-safe joins, and each iteration is
    materialized to shared storage.
    """
    edges = materialize(_orient_edges(input_edges, col("a"), col("b")).distinct())
    while edges.n_rows:
        parents = materialize(
            edges.rows.groupBy("node").agg(F.min("root").alias("own"))
        )
        grandparents = parents.select(
            col("node").alias("root"), col("own").alias("above")
        )
        joined = lookup_join(
            lookup_join(edges.rows.select("node", "root"), parents, "node"),
            grandparents,
            "root",
        )
        moved = expr("own != root OR above IS NOT NULL AS moved")
        rewired = _orient_edges(
            joined, expr("if(own = root, node, own)"), coalesce("above", "root"), moved
        )
        n_moved = RowCounter("int(moved)")
        deduplicated = rewired.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        previous_edges = edges
        edges = materialize(n_moved.watch(deduplicated))
        previous_edges.discard()
        parents.discard()
        if not n_moved.value():
            break
    return edges.select("node", "root")


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``. An isolated node is its own root."""
    with_roots = lookup_join(nodes, connected_components(edges), "node")
    return with_roots.withColumn("root", coalesce("root", "node"))


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(a, b)`` to one edge per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[children], nodes[parent[children]]


def _orient_edges(
    edges: DataFrame, a: Column, b: Column, *extra_cols: Column
) -> DataFrame:
    """Orient each edge from the larger id (``node``) to the smaller (``root``); drop self-loops."""
    return edges.filter(a != b).select(
        greatest(a, b).alias("node"), least(a, b).alias("root"), *extra_cols
    )
