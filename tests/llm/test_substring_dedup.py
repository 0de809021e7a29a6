"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from polycaption.llm import anchors, burrows_wheeler, substring_dedup
from polycaption.llm.substring_dedup import (
    mark_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm import brute_force
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_internal_name_columns_preserved,
    make_documents_df,
    generate_text,
    with_internal_name_columns,
)
from tests.support import rows_of, table


def assert_matches_brute_force(spark, texts, length):
    actual = sorted(
        mark_duplicate_substrings(
            make_documents_df(spark, texts).repartition(3), length
        ).collect()
    )
    assert [(row.repeats, row.kept_bytes) for row in actual] == brute_force.repeats(
        texts, length
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60), st.integers(1, 12)
)
def test_bounded_lcp_is_exact_up_to_limit(content, limit):
    symbols = np.array([*(byte + 1 for byte in content), 0], np.uint16)
    suffix_array = burrows_wheeler.suffix_array(symbols, limit)
    prefixes = [symbols[start : start + limit].tolist() for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert (
        burrows_wheeler.bounded_lcp(symbols[suffix_array - 1], limit).tolist()
        == expected
    )


def test_shard_too_large_for_packed_sort_keys():
    content = np.random.default_rng(0).integers(0, 256, 2_200_000, np.uint8)
    content[-500:] = content[100:600]
    is_window_start = np.arange(len(content)) <= len(content) - 8
    actual = np.flatnonzero(
        burrows_wheeler.repeated_windows(content, is_window_start, 8)
    )
    assert actual.tolist() == list(range(len(content) - 500, len(content) - 7))


def test_duplicates_shared_passages_and_periodic_text(spark):
    passage = generate_text(100, 60)
    base = generate_text(101, 2000)
    texts = [
        f"{generate_text(n, n % 30)} {passage} {generate_text(-n, 9)}"
        for n in range(1, 330)
    ]
    texts += [
        base,
        base,
        base.replace("ta", "at", 9),
        base[700:],
        generate_text(102, 40_000) + base,
    ]
    texts += [
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "\0c" * 9000,
        "é" * 50,
        "é" * 51,
        None,
        "",
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, 100)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 200).encode("ascii", "ignore").decode()
    assert_matches_brute_force(
        spark, [text[:300], text[300:600], text[240:360], text[200:399]], 100
    )


@pytest.mark.parametrize("length", [5, 40])
def test_frequent_substrings_requiring_multiple_passes(
    spark, without_broadcasts, monkeypatch, length
):
    monkeypatch.setattr(anchors, "MAX_OCCURRENCES", 12)
    monkeypatch.setattr(substring_dedup, "PASSAGE_WINDOWS", 50)
    assert_matches_brute_force(
        spark, [generate_text(n % 70, 60, vocabulary=5) for n in range(120)], length
    )


def test_partial_utf8_characters_are_dropped_from_text_but_kept_in_bytes(spark):
    # In UTF-8, é and è share their first byte, and ä and Ĥ share their last.
    marked_df = mark_duplicate_substrings(
        make_documents_df(spark, ["ä12345678é", "<Ĥ12345678è>"]), 8
    )
    second_doc = marked_df.filter("doc_id = 1").first()
    assert (second_doc.kept_bytes, second_doc.kept_text) == (b"<\xc4\xa8>", "<>")


def test_edge_case_rows(spark):
    text = generate_text(1, 50)
    rows = [
        (1, text),
        (1, text),
        (1, "other"),
        (2, text),
        (None, f"{text}!"),
        (3, None),
        (4, ""),
    ]
    deduped_df = remove_duplicate_substrings(
        with_internal_name_columns(table(spark, rows, DOCS_SCHEMA))
    )
    expected = [(1, text), (1, text), (1, "other"), (None, "!"), (3, None), (4, "")]
    assert rows_of(deduped_df.select("doc_id", "text")) == rows_of(expected)
    assert_internal_name_columns_preserved(deduped_df)


def test_identical_rows_exceeding_max_occurrences_are_preserved(spark):
    rows = [(1, generate_text(1, 50))] * (anchors.MAX_OCCURRENCES + 1)
    assert rows_of(remove_duplicate_substrings(table(spark, rows, DOCS_SCHEMA))) == rows


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
