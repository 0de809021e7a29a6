"""Test column expressions against hand-computed expected values."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from polycaption.functions import keys, numeric, shards, text
from polycaption.functions.columns import (
    SchemaError,
    resolve_english_column,
    require_columns,
)
from tests.support import assert_same_rows, table


def evaluate(spark, values, schema, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [row[0] for row in table(spark, rows, schema).select(expression).collect()]


def test_format_millions_truncates(spark):
    counts = [0, 999_999, 1_999_999, 2**53 + 1]
    assert evaluate(spark, counts, "n bigint", text.format_millions(col("n"))) == [
        "0M (0)",
        "0M (999999)",
        "1M (1999999)",
        "9007199254M (9007199254740993)",
    ]


def test_range_and_decile_labels(spark):
    ranges = [(None, None, None), ("WIDTH", 0, 128), ("WIDTH", 1024, None)]
    label = text.range_label(col("f"), col("lo"), col("hi"))
    assert evaluate(spark, ranges, "f string, lo int, hi int", label) == [
        "Number of uniques",
        "Number with WIDTH >= 0 and WIDTH <= 128",
        "Number with WIDTH >= 1024",
    ]
    assert evaluate(spark, [9], "d int", text.decile_label(col("d"))) == [
        "90% quantile"
    ]


def test_piece_count_splits_only_on_ascii_spaces(spark):
    texts = [None, "", " ", "a  b", "a\tb c　d"]
    assert evaluate(spark, texts, "t string", text.piece_count(col("t"))) == [
        0,
        0,
        2,
        3,
        1,
    ]


def test_dot_product_edge_cases(spark):
    cases = [
        ([1.0, 2.0], [3.0, 4.0], 11.0),
        ([], [], 0.0),
        ([1.0, 2.0], [1.0], None),
        ([nan, None], [1.0, 1.0], None),
        ([nan], [0.0], nan),
        ([2.0**100], [2.0**100], 2.0**200),
        ([2.0**60, 1.0, -(2.0**60)], [1.0, 1.0, 1.0], 0.0),
    ]
    vectors = table(
        spark, [case[:2] for case in cases], "a array<float>, b array<float>"
    )
    assert_same_rows(vectors.select("*", numeric.dot_product("a", "b")), cases)


def test_is_finite(spark):
    values = [0.0, -1e308, None, nan, inf, -inf]
    assert (
        evaluate(spark, values, "x double", numeric.is_finite("x"))
        == [True] * 2 + [False] * 4
    )


@pytest.mark.parametrize("hash_of", [keys.fingerprint, keys.digest])
def test_hashes_of_similar_keys_do_not_collide(spark, hash_of):
    values = [None, "", "-", "a", "b", "ab", "1:a", "A"]
    pairs = [(url, caption) for url in values for caption in values]
    hashes = evaluate(
        spark, pairs, "url string, text string", F.hex(hash_of(keys.PAIR_KEY))
    )
    assert len(set(hashes)) == len(pairs)


def test_shard_names_round_trip(spark):
    shard_keys = [
        ("a_1.parquet", 0),
        ("b.parquet_2.parquet", 359),
        ("c:1.parquet", 999_999_999),
    ]
    df = table(spark, shard_keys, "source_file string, shard_id int")
    assert_same_rows(
        df.select(*shards.parse_request_shard(shards.request_name())), shard_keys
    )
    assert_same_rows(
        df.select(*shards.parse_listing_shard(shards.output_name())), shard_keys
    )


@pytest.mark.parametrize("rule", [shards.FixedCount, shards.TargetSize])
def test_shard_count_and_size_must_be_positive(rule):
    with pytest.raises(ValueError, match="positive"):
        rule(0)


def test_column_resolution_is_case_insensitive(spark):
    df = table(spark, [], "URL string, `ENG TEXT` string")
    require_columns(df, "url")
    assert resolve_english_column(df) == "ENG TEXT"
    with pytest.raises(SchemaError, match="'text', 'hash'"):
        require_columns(df, "text", "url", "hash")
    with pytest.raises(SchemaError):
        resolve_english_column(df.select("url"))
