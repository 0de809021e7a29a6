"""Test source targets against reference water-filling, and sample sizes against those targets."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from polycaption.llm import mixing
from polycaption.llm.mixing import cyclic_weights, mix_sources, explode_epochs
from tests.llm import brute_force
from tests.llm.support import (
    assert_internal_name_columns_preserved,
    with_internal_name_columns,
)
from tests.support import physical_plan, rows_of, table

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    sources = rng.choices([None, *"aBcDé"], [30, 3, 900, 200, 1, 60], k=4000)
    rows = [(n, source, rng.randrange(200)) for n, source in enumerate(sources)]
    return table(spark, rows, "doc_id bigint, source string, words bigint")


@pytest.mark.parametrize("band_bits", [2, 12])
def test_sampled_size_is_close_to_target_for_each_source(
    sized, without_broadcasts, monkeypatch, band_bits
):
    monkeypatch.setattr(mixing, "BAND_BITS", band_bits)
    weights_df = cyclic_weights(sized, [5, 2, 1])
    assert dict(weights_df.collect()) == {
        "B": 5,
        "D": 2,
        "a": 1,
        "c": 5,
        "é": 2,
        None: 1,
    }
    mixed_rows = mix_sources(sized, weights_df, size=col("words")).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    copies = defaultdict(set)
    for row in mixed_rows:
        source_sizes[row.source] += row.words
        sampled_sizes[row.source] += row.words * row.copies
        copies[row.source].add(row.copies)
    targets = brute_force.target_sizes(source_sizes, dict(weights_df.collect()))
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in mixed_rows} == source_sizes
    assert sampled_sizes == pytest.approx(targets, abs=10)
    assert copies["D"] == {3} and copies["B"] == {0, 1} and copies["c"] == {2, 3}


def test_sample_depends_on_seed_but_not_partitioning(spark, sized):
    weights_df = table(spark, [("B", 1.0), ("c", 1.0)], WEIGHTS_SCHEMA)

    def sample_rows(df, seed):
        return rows_of(
            mix_sources(df, weights_df, 50_000, size=col("words"), seed=seed)
        )

    assert (
        sample_rows(sized, 0)
        == sample_rows(sized.repartition(7), 0)
        != sample_rows(sized, 1)
    )


def test_edge_case_rows_with_budget_exceeding_epoch_caps(spark):
    rows = [
        (1, "a", "one\xa0word\x0btwo"),
        (1, "a", "one\xa0word\x0btwo"),
        (None, None, "long " * 200_000),
        (2, "blank", None),
        (3, "blank", " "),
        (4, "unweighted", "left out"),
    ]
    weights_df = table(
        spark, [("a", 1.0), ("a", None), (None, 2.0), ("blank", 9.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_sources(
        with_internal_name_columns(table(spark, rows, SOURCE_DOCS_SCHEMA)),
        weights_df,
        1e9,
        2,
    )
    assert rows_of(
        mixed_df.select("doc_id", "size", "source_size", "target", "copies")
    ) == [
        (None, 200_000, 200_000, 400_000, 2),
        (1, 2, 4, 8, 2),
        (1, 2, 4, 8, 2),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
        (4, 2, 2, 0, 0),
    ]
    epoch_rows = rows_of(explode_epochs(mixed_df).select("doc_id", "epoch"))
    assert epoch_rows == [(None, 0), (None, 1), (1, 0), (1, 0), (1, 1), (1, 1)]
    assert_internal_name_columns_preserved(mixed_df)
    assert "Python" not in physical_plan(mixed_df)


def test_empty_input(spark):
    docs_df = table(spark, [], SOURCE_DOCS_SCHEMA)
    assert mix_sources(docs_df, cyclic_weights(docs_df, [1])).collect() == []
