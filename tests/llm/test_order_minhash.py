"""Test Order MinHash against a pure-Python reference that computes each slot separately."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from polycaption.llm.order_minhash import (
    signature_similarity,
    order_minhash,
    with_signatures,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_internal_name_columns_preserved,
    make_documents_df,
    generate_text,
    with_internal_name_columns,
)
from tests.support import physical_plan, table


def chained_hash(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` of multiple values as an unsigned integer."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state


def selected_kmers(text: str, k: int, tuple_length: int, slots: int) -> list[list[int]]:
    """Return the hashes of each slot's lowest-ranked occurrence-numbered k-mers, in text order."""
    mask = (1 << 32) - 1 << 31
    word_hashes = [
        chained_hash(bytes(4), w).to_bytes(8, "little") for w in text.encode().split()
    ]
    kmers = [
        chained_hash(*word_hashes[i : i + k])
        for i in range(max(len(word_hashes) - k + 1, 1))
    ]
    counts, keys = Counter(), []
    for i, kmer in enumerate(kmers):
        repeat_hash = chained_hash(
            (kmer & mask).to_bytes(8, "little"), counts[kmer].to_bytes(4, "little")
        )
        keys.append((repeat_hash if counts[kmer] else kmer) & mask | i)
        counts[kmer] += 1
    tuples = []
    for slot in range(slots):
        offset = slot * (((1 << 63) - 1) // slots)
        ranked = sorted(range(len(keys)), key=lambda i: (keys[i] - offset) % (1 << 63))
        tuples.append(
            [kmers[i] - (kmers[i] >> 63 << 64) for i in sorted(ranked[:tuple_length])]
        )
    return tuples


def compute_pair_similarities(spark, pairs, **options) -> list[float]:
    pairs_df = table(spark, pairs, "a string, b string")
    a, b = (order_minhash(col(name), **options) for name in "ab")
    return [value for (value,) in pairs_df.select(signature_similarity(a, b)).collect()]


@pytest.mark.parametrize(("k", "tuple_length"), [(5, 2), (1, 3)])
def test_signatures_match_hashed_reference_tuples(spark, k, tuple_length):
    texts = [
        "",
        "one",
        "a b c d e",
        "a b c d e\tf\n",
        "x y " * 130,
        generate_text(1, 512),
        generate_text(2, 90, 4),
    ]
    rows = [(text, selected_kmers(text, k, tuple_length, 16)) for text in texts]
    comparison_df = table(
        spark, rows, "text string, tuples array<array<bigint>>"
    ).select(
        order_minhash(col("text"), k, tuple_length, 16),
        expr("transform(tuples, t -> hash(t))"),
    )
    for actual, expected in comparison_df.collect():
        assert actual == expected


def test_similarity_decreases_with_edit_count(spark):
    words = generate_text(3, 1000).split()
    edited = [
        [w if i % step else "edit" for i, w in enumerate(words)]
        for step in (200, 25, 4)
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in [words, *edited]]
    no_edits, few_edits, some_edits, many_edits = compute_pair_similarities(
        spark, pairs, slots=256
    )
    assert 1 == no_edits > few_edits > 0.8 > some_edits > 0.2 > many_edits


def test_order_and_repetition_affect_similarity_of_equal_kmer_sets(spark):
    first, second = (" ".join(f"{prefix}{n}" for n in range(2000)) for prefix in "ab")
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")]
    swapped, doubled = compute_pair_similarities(spark, pairs, k=1, slots=256)
    assert swapped == pytest.approx(0.5, abs=0.1)
    assert doubled == pytest.approx(0.25, abs=0.1)


def test_long_text_is_not_truncated(spark):
    prefix = "the same again " * 20_000
    (similarity,) = compute_pair_similarities(
        spark,
        [(prefix + generate_text(1, 60_000), prefix + generate_text(2, 60_000))],
        slots=256,
    )
    assert similarity == pytest.approx(1 / 9, abs=0.06)


def test_supports_character_tokens(spark):
    text = generate_text(4, 300).replace(" ", "")
    (similarity,) = compute_pair_similarities(
        spark, [(text, text[:500] + "?" + text[500:])], k=8, token="(?s)."
    )
    assert similarity > 0.85


def test_edge_case_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, " \n"), (3, "word")]
    result_df = with_signatures(
        with_internal_name_columns(table(spark, rows, DOCS_SCHEMA))
    )
    *blank_hashes, word_hash = [row.fingerprint for row in result_df.collect()]
    assert (
        blank_hashes == [blank_hashes[0]] * 4
        and word_hash != blank_hashes[0]
        and len(bytes.fromhex(word_hash)) == 256
    )
    assert_internal_name_columns_preserved(result_df)
    assert with_signatures(make_documents_df(spark, [])).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        with_signatures(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
