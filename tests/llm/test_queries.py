"""Test the predefined queries on generated tables against Python references or labels."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from polycaption.llm import queries
from tests.llm import brute_force
from tests.llm.support import tokenizer
from tests.support import data_dir, rows_of, stored_rows


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in stored_rows(tables, "documents"))
    )


def read_labels(tables: str, label_col: str) -> dict:
    return {row["doc_id"]: row[label_col] for row in stored_rows(tables, "labels")}


def test_repeated_substrings(spark, tables, texts):
    expected = []
    for doc_id, (spans, kept_bytes) in zip(
        texts, brute_force.repeats(texts.values(), 100)
    ):
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert rows_of(queries.repeated_substrings(spark, tables)) == expected


def test_simhash_duplicates(spark, tables, texts):
    assert rows_of(
        queries.simhash_duplicates(spark, tables)
    ) == brute_force.simhash_groups(texts)


def test_embedding_duplicates(spark, tables):
    rows = sorted(tuple(row.values()) for row in stored_rows(tables, "embeddings"))
    expected = brute_force.vector_groups(*map(np.array, zip(*rows)))
    assert rows_of(queries.embedding_duplicates(spark, tables)) == expected


def test_source_mix(spark, tables, texts):
    mixed_rows = queries.source_mix(spark, tables).collect()
    word_counts = [
        (doc_id, len(text.encode().split())) for doc_id, text in texts.items()
    ]
    assert sorted(row[:2] for row in mixed_rows) == word_counts
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        assert row.taken <= 3 * row.size
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.target_sizes(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    )
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_packed_pieces(spark, tables, texts):
    pieces = queries.packed_pieces(spark, tables).collect()
    expected = []
    for doc_id, text in texts.items():
        for *metadata, ids in brute_force.pieces(
            text, tokenizer(queries.PACKING_VOCABULARY), 4096
        ):
            expected.append((doc_id, *metadata, zlib.crc32(ids)))
    assert sorted(row[:5] for row in pieces) == expected
    min_sequences = sum(row.length for row in pieces) / 4096
    assert brute_force.count_gapless_sequences(pieces, 4096) < min_sequences + 2


def test_section_token_counts(spark, tables, texts):
    totals_df = (
        queries.section_token_counts(spark, tables).groupBy("doc_id").sum("n_tokens")
    )
    encoded = tokenizer("byte_bpe_50k.json").encode_batch(list(texts.values()))
    assert rows_of(totals_df) == list(zip(texts, map(len, encoded)))


def test_toxicity_scores_of_held_out_documents(spark):
    tables = data_dir("sf0.1")
    scored = queries.toxicity_scores(spark, tables).collect()
    labels = read_labels(tables, "toxic")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_quality_selection(spark, tables):
    labels = read_labels(tables, "quality")
    result_rows = queries.quality_selection(spark, tables).collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in result_rows
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
