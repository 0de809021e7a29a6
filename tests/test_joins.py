"""Test the salted join against Spark's built-in join, and the score operators that use it."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from polycaption.functions.columns import SchemaError
from polycaption.operators import joins, scores
from polycaption.sources import scratch
from polycaption.sources.catalog import SCHEMAS
from tests.support import assert_same_rows, rows_of, table

SCORES_SCHEMA = SCHEMAS["aesthetic_scores"]


def make_keyed_df(spark, n_rows, key_sql, value_col):
    return spark.range(n_rows, numPartitions=24).selectExpr(
        f"{key_sql} AS k", f"id AS {value_col}"
    )


def collect_hot_keys(df):
    return {int(key) for key, _ in joins.hot_keys(df, "k").rows.collect()}


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_salted_join_matches_builtin_join(spark, like_big_data, monkeypatch, how, kind):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    # Key -1 is hot on both sides, -2 on the left only and unmatched, and 700 on the right only.
    left_keys = "if(id < 60, -1, if(id < 300, -2, if(id > 400, id, NULL)))"
    right_keys = "if(id < 70, -1, if(id < 300, 700, if(id > 400, id div 2 * 3, NULL)))"
    left = make_keyed_df(spark, 900, f"CAST({left_keys} AS {kind})", "a")
    right = make_keyed_df(spark, 800, f"CAST({right_keys} AS {kind})", "b")
    assert collect_hot_keys(left) == {-1, -2}
    assert collect_hot_keys(right) == {-1, 700}
    assert_same_rows(
        joins.salted_join(left, right, "k", how), left.join(right, "k", how)
    )


@pytest.mark.parametrize(
    ("left_keys", "right_keys"),
    [
        ("if(id % 2 = 0, 0, id)", "id"),
        ("if(id % 2 = 0, NULL, id)", "id"),
        ("id", "if(id % 4 > 0, 0, id)"),
    ],
)
def test_salted_join_reduces_partition_skew(
    spark, like_big_data, left_keys, right_keys
):
    left = make_keyed_df(spark, 60_000, left_keys, "a")
    right = make_keyed_df(spark, 60_000, right_keys, "b")

    def get_max_partition_fraction(joined_df):
        sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    assert get_max_partition_fraction(left.join(right, "k", "left")) > 0.45
    assert get_max_partition_fraction(joins.salted_join(left, right, "k")) < 0.3


def test_number_of_detected_hot_keys_is_not_capped(spark, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "PIECES_PER_TASK", 1000)
    assert collect_hot_keys(make_keyed_df(spark, 30_000, "id % 1500", "a")) == set(
        range(1500)
    )


def test_salted_join_skips_sampling_when_one_side_is_broadcast(spark, monkeypatch):
    monkeypatch.delattr(joins, "hot_keys")
    left = make_keyed_df(spark, 900, "id % 2", "a")
    right = make_keyed_df(spark, 10, "id", "b")
    assert_same_rows(joins.salted_join(left, right, "k"), left.join(right, "k", "left"))


@pytest.mark.parametrize("limit", [0, 1000])
def test_lookup_join_with_and_without_broadcast(
    spark, like_big_data, monkeypatch, limit
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", limit)
    df = make_keyed_df(spark, 900, "if(id < 400, 3, nullif(id, 500))", "a")
    lookup = scratch.materialize(make_keyed_df(spark, 600, "id", "b"))
    assert_same_rows(
        joins.lookup_join(df, lookup, "k"), df.join(lookup.rows, "k", "left")
    )


def test_salted_join_handles_mixed_int_and_bigint_keys(
    spark, like_big_data, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    int_df = make_keyed_df(spark, 100, "int(if(id < 50, 7, id))", "a")
    bigint_df = make_keyed_df(spark, 100, "if(id < 30, 7, shiftleft(id, 40))", "b")
    assert_same_rows(
        joins.salted_join(int_df, bigint_df, "k"), int_df.join(bigint_df, "k", "left")
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_range_join_handles_any_range_width(spark, like_big_data, monkeypatch, limit):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", limit)
    max_long = 2**63 - 1
    spans = [("a", 3**n, 2 * 3**n - 1) for n in range(39)] + [
        ("a", -99, -1),
        ("b", -max_long - 1, max_long),
    ]
    values = {
        bound + delta
        for _, *bounds in spans[:-1]
        for bound in bounds
        for delta in (-1, 0, 1)
    }
    rows = [
        (key, value) for key in "abc" for value in [*values, max_long, -max_long - 1]
    ]
    ranges = scratch.materialize(
        table(spark, spans, "k string, _low bigint, _high bigint")
    )
    assert_same_rows(
        joins.range_join(table(spark, rows, "k string, v bigint"), ranges, "k", "v"),
        [
            (k, v, lo, hi)
            for k, v in rows
            for key, lo, hi in spans
            if k == key and lo <= v <= hi
        ],
    )


def test_prefilter_keeps_matches_and_is_skipped_above_broadcast_limit(
    spark, monkeypatch
):
    large_df = table(spark, [(1,), (2,), (2,), (None,)], "k bigint")
    keys_df = table(spark, [(2,), (3,), (None,)], "K int")
    assert rows_of(joins.prefilter_by_join_keys(large_df, keys_df, ["k"])) == [
        (None,),
        (2,),
        (2,),
    ]
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 2)
    assert joins.prefilter_by_join_keys(large_df, keys_df, ["k"]) is large_df


def test_join_scores_fans_out_on_duplicates_and_never_matches_null_keys(spark):
    corpus_df = table(
        spark, [("a", 1), ("b", 2), ("c", None)], "URL string, hash bigint"
    )
    scores_df = table(
        spark, [(1, 5.0, None), (1, 5.0, None), (None, 9.0, None)], SCORES_SCHEMA
    )
    joined_df = scores.join_scores(corpus_df, scores_df)
    assert joined_df.columns == ["hash", "URL", "prediction"]
    assert rows_of(joined_df) == [
        (None, "c", None),
        (1, "a", 5.0),
        (1, "a", 5.0),
        (2, "b", None),
    ]
    with pytest.raises(SchemaError, match="prediction"):
        scores.join_scores(corpus_df, scores_df.drop("prediction"))


def test_existing_score_is_replaced_only_by_newer_score(spark):
    older = datetime(2024, 3, 1)
    newer = datetime(2024, 3, 2)
    corpus_df = spark.range(1, 6).toDF("hash")
    initial_df = table(
        spark, [(1, 9.0, older), (2, 2.0, newer), (3, 3.0, None)], SCORES_SCHEMA
    )
    batch_df = table(
        spark, [(1, 1.0, newer), (2, 8.0, older), (4, 4.0, None)], SCORES_SCHEMA
    )
    updated_df = scores.apply_score_batch(
        scores.attach_latest_score(corpus_df, initial_df), batch_df
    )
    assert rows_of(updated_df.drop("scored_at")) == [
        (1, 1.0, "replaced"),
        (2, 2.0, "kept"),
        (3, 3.0, "kept"),
        (4, 4.0, "filled"),
        (5, None, "unscored"),
    ]
    assert_same_rows(
        scores.apply_score_batch(updated_df, batch_df).drop("action"),
        updated_df.drop("action"),
    )
