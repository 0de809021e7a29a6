"""Test SimHash grouping and pigeonhole search against brute-force pairwise comparison."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from polycaption.llm import pigeonhole
from polycaption.llm.simhash import drop_near_duplicates, simhash, simhash_groups
from polycaption.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.brute_force import pairs_within_hamming_distance, connected_components
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_internal_name_columns_preserved,
    make_documents_df,
    generate_text,
    with_internal_name_columns,
)
from tests.support import rows_of, table


@given(st.text("abAÉé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=40))
def test_fingerprints_match_reference(text):
    assert simhash(text.encode()) == brute_force.simhash(text)


def test_long_text_is_not_truncated():
    text = "one more time " * 12_000 + generate_text(1, 34_000)
    assert simhash(text.encode()) == brute_force.simhash(text)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 1000), (4, 1000), (4, 7), (7, 1000)]
)
def test_components_match_brute_force_on_skewed_fingerprints(
    spark, monkeypatch, distance, tile_rows
):
    monkeypatch.setattr(pigeonhole, "TILE_ROWS", tile_rows)
    rng, values = random.Random(distance), set()
    for n in range(900):
        # Two thirds share 30 bits. Each has a neighbour at the Hamming threshold or one bit beyond.
        value = rng.getrandbits(34 if n % 3 else 64)
        values |= {
            value,
            value ^ sum(1 << bit for bit in rng.sample(range(64), distance + n % 2)),
        }
    values = [value - (1 << 63) for value in values]
    fingerprints = materialize(table(spark, zip(values), "fingerprint bigint"))
    actual = pigeonhole.find_hamming_edges(fingerprints, distance).collect()
    expected = [
        (values[a], values[b])
        for a, b in pairs_within_hamming_distance(values, distance)
    ]
    assert connected_components(values, actual) == connected_components(
        values, expected
    )


def test_plan_groups_correlated_bits_into_one_skipped_partition(spark):
    # Bits 10 to 31 are all set or all clear, with enough rows to make wider probes cheaper.
    correlated_mask = (1 << 32) - (1 << 10)
    fingerprint_expr = f"xxhash64(id) & ~{correlated_mask} | id % 2 * {correlated_mask}"
    fingerprints_df = spark.range(400_000).selectExpr(
        f"{fingerprint_expr} AS fingerprint"
    )
    plan = pigeonhole.plan_search(materialize(fingerprints_df), 4)
    assert sorted(plan.partitions[0]) == list(range(10, 32))
    thresholds = plan.thresholds(
        np.array([value for (value,) in fingerprints_df.take(50)])
    )
    assert set(thresholds[:, 0]) == {-1} and set(thresholds.sum(axis=1)) == {4 - 3 + 1}


def test_threshold_allocation_minimizes_exact_search_cost():
    costs = list(np.random.default_rng(0).random((3, 50, 4)).cumsum(axis=2))
    for query, actual in enumerate(pigeonhole.allocate_thresholds(costs, 4)):
        candidates = (
            alloc for alloc in product(range(-1, 3), repeat=3) if sum(alloc) == 2
        )
        expected = min(
            candidates,
            key=lambda alloc: sum(c[query, t + 1] for c, t in zip(costs, alloc)),
        )
        assert tuple(actual) == expected


def test_groups_exact_and_near_duplicates(spark, without_broadcasts):
    base = generate_text(0, 600)
    texts = [*(generate_text(n, 80) for n in range(1, 60)), None, "", " "]
    texts += [base] * 30 + [f"{base} {generate_text(n, n % 12)}" for n in range(40)]
    random.Random(0).shuffle(texts)
    expected = brute_force.simhash_groups(dict(enumerate(texts)))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert rows_of(simhash_groups(make_documents_df(spark, texts))) == expected


def test_dedup_keeps_one_complete_row_per_group(spark):
    a, b, c = (generate_text(n, 50) for n in range(3))
    rows = [(5, a), (2, a), (2, a), (None, a), (None, b), (2, c), (7, None), (8, "")]
    deduped_df = drop_near_duplicates(
        with_internal_name_columns(table(spark, rows, DOCS_SCHEMA))
    )
    assert rows_of(deduped_df.select("doc_id", "text")) == rows_of(
        [(2, a), (None, b), (2, c), (7, None)]
    )
    assert_internal_name_columns_preserved(deduped_df)


def test_empty_input(spark):
    assert simhash_groups(make_documents_df(spark, [])).collect() == []
