"""Test the union, deduplication, shuffle, projection, profiling and similarity operators."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from polycaption.functions.columns import SchemaError
from polycaption.operators import (
    combine,
    dedup,
    duplicates,
    profile,
    projection,
    similarity,
)
from polycaption.operators.shuffle import shuffle_rows
from polycaption.sources.catalog import CORPUS_SCHEMA, SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, rows_of, table


def test_unions_match_by_position_or_by_name(spark):
    left_df = table(spark, [(1, 2)], "WIDTH int, HEIGHT int")
    right_df = table(spark, [(2, 1)], "height int, width int")
    assert rows_of(combine.union_by_position(left_df, right_df)) == [(1, 2), (2, 1)]
    assert rows_of(combine.union_same_columns(left_df, right_df)) == [(1, 2), (1, 2)]
    assert rows_of(combine.union_by_name([left_df, right_df.drop("width")])) == [
        (None, 2),
        (1, 2),
    ]
    for union in (combine.union_by_position, combine.union_same_columns):
        with pytest.raises(SchemaError):
            union(left_df, right_df.drop("width"))


def test_dedup_is_null_safe_case_sensitive_and_distinguishes_null_from_empty(spark):
    distinct_rows = [
        (None, "a"),
        ("", "a"),
        ("u", None),
        ("u", "A"),
        ("u", "a"),
        ("ua", ""),
    ]
    assert_same_rows(
        dedup.deduplicate(table(spark, distinct_rows * 2, "URL string, TEXT string")),
        distinct_rows,
    )


def test_dedup_handles_table_with_only_key_columns(spark):
    df = table(spark, [("u", "t"), ("u", "t"), ("v", "t")], "url string, text string")
    assert rows_of(dedup.deduplicate_deterministic(df)) == [("u", "t"), ("v", "t")]
    assert rows_of(dedup.deduplicate_new_keys(df, df.filter("url = 'v'"))) == [
        ("u", "t")
    ]
    assert rows_of(duplicates.find_conflicting_duplicates(df)) == []


def test_deterministic_dedup_orders_by_code_point_with_nulls_last(spark):
    rows = [
        ("u", "t", None, 1),
        ("u", "t", "📷", 2),
        ("u", "t", "ｚ", None),
        ("u", "t", "ｚ", 9),
    ]
    df = table(spark, rows, "url string, text string, `ENG TEXT` string, `a.b` int")
    deduped_df = dedup.deduplicate_deterministic(df)
    assert deduped_df.columns == df.columns
    assert rows_of(deduped_df) == [("u", "t", "ｚ", 9)]


def test_dedup_preserves_non_orderable_columns(spark):
    df = spark.range(4).selectExpr(
        "'u' AS url", "'t' AS text", "id", "map('n', id) AS extra"
    )
    deduped_df = dedup.deduplicate(df, prefer=["id"], count_as="n")
    assert deduped_df.collect() == [("u", "t", 0, {"n": 0}, 4)]


def test_overlap_and_distinct_counts_are_zero_for_empty_corpora(spark):
    empty_df = table(spark, [], CORPUS_SCHEMA)
    assert [
        row[1:] for row in rows_of(duplicates.overlap_report(empty_df, empty_df))
    ] == [(0,) * 4] * 3
    assert rows_of(duplicates.approx_distinct_keys({"main": empty_df})) == [
        ("main", 0, 0),
        ("merged", 0, 0),
    ]


def test_approx_distinct_keys_is_accurate_at_high_cardinality(spark):
    def make_pairs(start, end):
        return spark.range(start, end).selectExpr(
            "string(id div 2) AS url", "'t' AS text"
        )

    estimates = duplicates.approx_distinct_keys(
        {"a": make_pairs(0, 400_000), "b": make_pairs(300_000, 600_000)}
    )
    for row, exact_count in zip(
        rows_of(estimates), (200_000, 150_000, 300_000), strict=True
    ):
        brute_force.assert_near_count(row[2], exact_count)


def test_shuffle_order_depends_only_on_seed(spark):
    def get_shuffled_ids(n_input_partitions, n_output_partitions, seed):
        df = spark.range(500).repartition(n_input_partitions)
        return [
            row.id
            for row in shuffle_rows(df, ["id"], n_output_partitions, seed).collect()
        ]

    baseline = get_shuffled_ids(1, 4, seed=1)
    assert baseline == get_shuffled_ids(7, 5, seed=1)
    assert baseline != get_shuffled_ids(1, 4, seed=2)
    assert baseline != sorted(baseline) == list(range(500))


def test_shuffle_produces_balanced_partitions(spark):
    shuffled = shuffle_rows(spark.range(60_000), ["id"], 6)
    sizes = [n for _, n in shuffled.groupBy(spark_partition_id()).count().collect()]
    assert len(sizes) == 6
    assert 9_500 < min(sizes) <= max(sizes) < 10_500


def test_swapping_twice_restores_dimensions(spark):
    df = table(spark, [(100, 0, 600)], "WIDTH int, h int, HEIGHT int")
    swapped = projection.swap_dimensions(df)
    assert swapped.first().asDict() == {"WIDTH": 600, "HEIGHT": 100}
    assert_same_rows(projection.swap_dimensions(swapped), df.drop("h"))


def test_length_counts_code_points(spark):
    texts = table(
        spark, [("é",), ("é",), ("📷",), ("",), (None,)], "`ENG TEXT` string"
    )
    assert [row[1] for row in projection.with_text_length(texts).collect()] == [
        1,
        2,
        1,
        0,
        None,
    ]


def test_histogram_counts_inner_edges_in_both_bins_and_excludes_negatives(spark):
    df = table(spark, [(x,) for x in (-1, 0, 128, 256, 512, 1024, None)], "x int")
    field = profile.HistogramField("it's x", col("x"), profile.SIZE_EDGES)
    counts = profile.range_histogram(df, [field], with_total=True).collect()
    assert [row.n_rows for row in counts] == [7, 2, 2, 2, 2, 1]
    assert counts[-1] == ("it's x", 1024, None, 1)


def test_histogram_accepts_fractional_edges_and_rejects_unsorted_edges(spark):
    df = table(spark, [(0.25,), (0.5,), (7.0,)], "x double")
    counts = profile.range_histogram(
        df, [profile.HistogramField("x", col("x"), (-1, 0.5))]
    )
    assert counts.collect() == [("x", -1.0, 0.5, 2), ("x", 0.5, None, 2)]
    with pytest.raises(ValueError, match="ascend"):
        profile.range_histogram(df, [profile.HistogramField("x", col("x"), (2, 1))])


def test_report_counts_are_zero_for_empty_corpus(spark):
    report = profile.corpus_report(table(spark, [], CORPUS_SCHEMA))
    assert [row.n_rows for row in report.collect()] == [0] * 16


def test_vector_length_mismatch_raises_only_in_strict_mode(spark):
    images = table(spark, [(0, 3, "original", [1.0, 2.0])], SCHEMAS["image_embeddings"])
    texts = table(spark, [(0, 3, "original", [1.0])], SCHEMAS["image_embeddings"])
    assert similarity.compute_similarities(images, texts).first().similarity is None
    assert (
        similarity.compute_similarities(images, images, strict=True).first().similarity
        == 5
    )
    with pytest.raises(
        PySparkException, match="unequal length: original, file 0, row 3"
    ):
        similarity.compute_similarities(images, texts, strict=True).collect()
