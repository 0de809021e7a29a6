"""Test connected components against a reference union-find implementation."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from polycaption.llm.components import spanning_forest, with_component_roots
from tests.llm.brute_force import connected_components
from tests.support import table


def test_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-200, 100), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        *((rng.randrange(100, 600), rng.randrange(100, 600)) for _ in range(260)),
        (650, 650),
    ]
    nodes_df = spark.range(-200, 1000).toDF("node")
    result_df = with_component_roots(
        nodes_df, table(spark, edges * 2, "a bigint, b bigint")
    )
    assert dict(result_df.collect()) == connected_components(range(-200, 1000), edges)


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=40))
def test_spanning_forest_preserves_components(edges):
    children, roots = spanning_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = connected_components(range(-9, 21), edges)
    assert dict(zip(children, roots)) == {
        n: root for n, root in expected.items() if n != root
    }
