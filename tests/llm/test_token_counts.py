"""Check token attribution against offsets from the Hugging Face tokenizers library."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from polycaption.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    count_section_tokens,
    concat_fields,
    infer_sections,
)
from polycaption.llm.tokenization import SpanEncoder, vocabulary_path
from tests.llm.support import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_text,
    with_internal_name_columns,
)
from tests.support import physical_plan, rows_of, table

SECTIONED_DOCS_SCHEMA = (
    f"{DOCS_SCHEMA}, sections array<struct<name: string, start: int, stop: int>>"
)


@pytest.fixture(scope="module")
def encoder():
    return SpanEncoder.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def offsets_of():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
@settings(deadline=None)
@given(
    text=st.lists(st.sampled_from([*"aé漢😀. \n", " language", "model"])).map("".join),
    bounds=st.lists(st.integers(0, 25), min_size=2, max_size=2).map(sorted),
)
def test_attribution_rules_match_brute_force(encoder, offsets_of, rule, text, bounds):
    section = range(*bounds)
    tokens = [range(*span) for span in offsets_of(text)]
    shares = [
        sum(offset in section for offset in token) / len(token) for token in tokens
    ]
    expected = {
        "first": sum(token[0] in section for token in tokens),
        "middle": sum(token[(len(token) - 1) // 2] in section for token in tokens),
        "last": sum(token[-1] in section for token in tokens),
        "share": sum(shares),
    }
    counts, crossing_counts = attribute_tokens(
        encoder.spans(text), np.array(bounds)[:, None], rule
    )
    assert counts[0] == pytest.approx(expected[rule])
    assert crossing_counts[0] == sum(0 < share < 1 for share in shares)


def test_inferred_section_counts_sum_to_document_total(spark, encoder, offsets_of):
    texts = [
        "One. Two. Three\n\nFour\nFive",
        "<|endoftext|>",
        "",
        None,
        "\n",
        generate_text(1, 50_000),
    ]
    docs = make_documents_df(spark, texts).withColumn(
        "sections", infer_sections(col("text"))
    )
    counts = count_section_tokens(docs, encoder)
    first_doc = counts.filter("doc_id = 0").select(
        "start", "stop", "name", "n_tokens", "n_crossing"
    )
    assert rows_of(first_doc) == [
        (0, 5, "title", 2, 1),
        (5, 17, "lead", 5, 1),
        (17, 26, "body", 3, 0),
    ]
    totals = counts.groupBy("doc_id", "document_tokens").sum("n_tokens")
    assert rows_of(totals) == [
        (n, *[len(offsets_of(text))] * 2) for n, text in enumerate(texts)
    ]
    assert "Exchange" not in physical_plan(counts)


def test_token_spanning_two_fields_is_counted_once(spark, encoder):
    df = table(
        spark,
        [(1, "lan", None, "guage")],
        "doc_id int, a string, b string, text string",
    )
    docs = concat_fields(df, ["a", "b", "text"], separator="")
    shares = count_section_tokens(docs, encoder, "share").select("name", "n_tokens")
    assert rows_of(shares) == [("a", 3 / 8), ("b", 0), ("text", 5 / 8)]


def test_handles_invalid_bounds_missing_sections_and_empty_input(spark, encoder):
    sections = [("open", None, None), ("beyond", -3, 99), ("reversed", 5, 2), None]
    rows = [(None, "one two", sections), (1, "one", None), (1, "one", [])]
    counts = count_section_tokens(
        with_internal_name_columns(table(spark, rows, SECTIONED_DOCS_SCHEMA)), encoder
    )
    assert rows_of(counts.drop("n_crossing", "document_tokens")) == [
        (None, 0, "open", 0, 7, 2),
        (None, 1, "beyond", 0, 7, 2),
        (None, 2, "reversed", 5, 5, 0),
        (None, 3, None, 0, 7, 2),
        (1, 0, None, 0, 3, 1),
        (1, 0, None, 0, 3, 1),
    ]
    assert (
        count_section_tokens(table(spark, [], SECTIONED_DOCS_SCHEMA), encoder).collect()
        == []
    )


def test_encoder_handles_millions_of_consecutive_spaces(encoder):
    starts, stops = encoder.spans("a" + " " * 2_000_000 + "b")
    assert (len(starts), stops[-1]) == (2_000_001, 2_000_002)
