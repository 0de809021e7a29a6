"""Test importance resampling: term hashing, sampling distribution and accuracy on unlabelled data."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polycaption.llm.importance import ImportanceModel, resample, select_by_quality
from polycaption.llm.terms import hashed_terms
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_internal_name_columns_preserved,
    make_documents_df,
    generate_text,
    with_internal_name_columns,
)
from tests.support import rows_of, table

LABELS_SCHEMA = "doc_id bigint, quality int"
# This model gives a text of n terms a weight of 2 ** (2n - 1).
DOUBLING_MODEL = ImportanceModel(np.full(8, np.log(2)))


def make_low_quality_text(seed: int) -> str:
    """Generate low-quality text: menus, symbol noise, all caps or keyword stuffing."""
    words = generate_text(seed, 60).split()
    variants = [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        f"buy{seed} " * 60,
    ]
    return variants[seed % 4]


def assert_terms_match(texts):
    chunks = hashed_terms(pa.array(texts))
    actual = [
        hashes[doc_indices == n]
        for hashes, doc_indices, size in chunks
        for n in range(size)
    ]
    expected = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = {
        pair
        for hashes_and_terms in zip(actual, expected)
        for pair in zip(*hashes_and_terms)
    }
    assert len(pairs) == len(dict(pairs)) == len({term for _, term in pairs})


@settings(deadline=None)
@given(st.lists(st.text("abÉ7漢 \n\xa0.|😀“", max_size=12), min_size=1))
def test_hashes_match_iff_terms_are_equal(texts):
    assert_terms_match(texts)


def test_long_text_is_not_split_mid_term():
    assert_terms_match(["short", generate_text(1, 150_000), "", "x" * 400_000 + " end"])


def test_rejects_only_low_quality_unlabelled_documents(spark, without_broadcasts):
    texts = [
        make_low_quality_text(n) if n % 7 == 0 else generate_text(n, 1 + n % 150)
        for n in range(1400)
    ]
    labels_df = table(spark, [(n, int(n % 7 > 0)) for n in range(400)], LABELS_SCHEMA)
    result_df = select_by_quality(make_documents_df(spark, texts), labels_df).filter(
        "doc_id >= 400"
    )
    assert {row.doc_id for row in result_df.collect() if not row.selected} == set(
        range(406, 1400, 7)
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'a b') AS text"
    )
    result_df = resample(docs_df, DOUBLING_MODEL, k=1000)
    selected = result_df.filter("selected").collect()
    assert len(selected) == 1000
    assert sum(row.text == "a b" for row in selected) == pytest.approx(800, abs=40)
    assert sorted(selected) == sorted(
        result_df.orderBy("gumbel_key", ascending=False).take(1000)
    )
    repartitioned_df = resample(docs_df.repartition(5), DOUBLING_MODEL, k=1000).filter(
        "selected"
    )
    assert rows_of(repartitioned_df) == rows_of(selected)


@pytest.mark.parametrize(("k", "expected"), [(0, 0), (1, 2), (9, 4)])
def test_edge_case_rows_and_ties(spark, k, expected):
    rows = [(1, "word " * 30), (1, "word " * 30), (None, None), (2, "")]
    result_df = resample(
        with_internal_name_columns(table(spark, rows, DOCS_SCHEMA)), DOUBLING_MODEL, k
    )
    log_weights = sorted(row.log_weight for row in result_df.collect())
    assert log_weights == pytest.approx([0, 0, 59 * np.log(2), 59 * np.log(2)])
    assert result_df.filter("selected").count() == expected
    assert_internal_name_columns_preserved(result_df)


@pytest.mark.parametrize("texts", [[], ["fine", make_low_quality_text(0), None]])
def test_selects_all_documents_when_labels_are_empty(spark, texts):
    result_df = select_by_quality(
        make_documents_df(spark, texts), table(spark, [], LABELS_SCHEMA)
    )
    assert [row.selected for row in result_df.collect()] == [True] * len(texts)
