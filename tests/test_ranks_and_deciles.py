"""Test distributed ranks and deciles against an in-memory sort."""

import random
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polycaption.operators import quantiles
from polycaption.operators.quantiles import approx_deciles, exact_deciles
from polycaption.operators.ranking import (
    assign_range_buckets,
    with_rank,
    with_running_total,
)
from polycaption.sources import scratch
from tests import brute_force
from tests.support import assert_same_rows, rows_of, table

SCHEMA = "g string, x double, id int"


def make_skewed_rows(n_rows=3000):
    """Generate rows in three groups (one null), with about a third sharing the same value."""
    rng = random.Random(1)
    groups = rng.choices(["big", "small", None], [20, 1, 4], k=n_rows)
    values = [rng.choice([0.25, rng.random(), rng.gauss()]) for _ in range(n_rows - 4)]
    return list(zip(groups, [*values, nan, nan, inf, -inf], range(n_rows)))


@pytest.mark.parametrize(
    ("n", "expected"),
    [(25, range(2, 20, 2)), (30, range(3, 30, 3)), (9, [0] * 9), (0, [])],
)
def test_decile_step_is_row_count_floor_divided_by_ten(spark, n, expected):
    assert [row[2] for row in rows_of(exact_deciles(spark.range(n), "id"))] == list(
        expected
    )


def test_deciles_use_per_group_row_counts(spark, like_big_data):
    rows = make_skewed_rows()
    expected = [
        (group, *decile_row)
        for group in ("big", "small", None)
        for decile_row in brute_force.deciles(x for g, x, _ in rows if g == group)
    ]
    df = table(spark, [*rows, ("big", None, -1), ("only null", None, -2)], SCHEMA)
    assert_same_rows(exact_deciles(df, "x", ["g"]), expected)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.floats(), st.integers(0, 50)), min_size=1, max_size=30))
def test_weights_are_equivalent_to_repeated_rows(spark, weighted_rows):
    expected = brute_force.deciles(
        x for x, weight in weighted_rows for _ in range(weight)
    )
    df = table(spark, weighted_rows, "x double, w bigint")
    assert_same_rows(exact_deciles(df, "x", weight="w"), expected)


def test_oversized_bucket_is_split_before_sorting(spark, monkeypatch, writes):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", 20)
    values = (
        [1 + n * 1e-13 for n in range(2000)]
        + [1.0] * 1000
        + [1.001, -0.0, 5e-324, -inf]
    )
    deciles_df = exact_deciles(table(spark, zip(values), "x double"), "x")
    assert rows_of(deciles_df) == rows_of(brute_force.deciles(values))
    assert writes[-1].filter("_rows > 20 AND _low < _high").isEmpty()


@pytest.mark.parametrize("limit", [0, 1000])
def test_running_totals_of_small_and_large_tables(
    spark, like_big_data, monkeypatch, limit
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", limit)
    totals_df = with_running_total(scratch.materialize(spark.range(300)), ["id"], "id")
    assert rows_of(totals_df) == [(n, sum(range(n))) for n in range(300)]


def test_ranks_continue_across_buckets(spark, like_big_data):
    rows = make_skewed_rows()
    expected = [
        (*row, position)
        for group in ("big", "small", None)
        for position, row in enumerate(rows_of(row for row in rows if row[0] == group))
    ]
    assert_same_rows(
        with_rank(table(spark, rows, SCHEMA), ["x", "id"], ["g"]), expected
    )


def test_range_buckets_stay_balanced_with_skewed_groups_and_values(
    spark, like_big_data
):
    bucketed_df = assign_range_buckets(
        table(spark, make_skewed_rows(), SCHEMA), ["g", "x", "id"]
    )
    assert (
        max(size for _, size in bucketed_df.groupBy("_bucket").count().collect()) < 600
    )


@pytest.mark.parametrize("per_merge", [2, 256])
def test_approx_deciles_stay_within_error_bound_on_large_input(
    spark, monkeypatch, per_merge
):
    monkeypatch.setattr(quantiles, "SKETCHES_PER_MERGE", per_merge)
    df = spark.range(300_000, numPartitions=7).selectExpr("id * 7919 % 300000 AS x")
    brute_force.assert_near_deciles(rows_of(approx_deciles(df, "x")), range(300_000))
