"""Test built-in queries that have multiple valid results, are approximate or lack a SQL form."""

import math

import numpy as np

from polycaption.plans import corpus, files, languages, profile, similarity, sql
from tests import brute_force
from tests.support import assert_same_rows, rows_of, run_sql, stored_rows


def read_matrix_files(folder):
    return {
        row["path"]: row["content"] for row in stored_rows(folder, "embedding_files")
    }


def test_merge_keeps_one_source_row_per_pair(spark, folder):
    source_rows = run_sql(folder, f"FROM {sql.COMBINED_CORPORA}")
    brute_force.assert_one_row_per_pair(
        rows_of(corpus.job_merge(spark, folder)), source_rows
    )


def test_merge_into_corpus_prefers_existing_row(spark, folder):
    main_rows = run_sql(folder, "SELECT *, 'main' FROM corpus_main")
    existing_keys = {row[:2] for row in main_rows}
    additional_rows = run_sql(folder, "SELECT *, 'additional' FROM corpus_additional")
    allowed = main_rows + [
        row for row in additional_rows if row[:2] not in existing_keys
    ]
    brute_force.assert_one_row_per_pair(
        rows_of(corpus.merge_into_corpus(spark, folder)), allowed
    )


def test_shuffle_is_permutation_uncorrelated_with_ids(spark, folder):
    rows = rows_of(corpus.shuffle_rows(spark, folder))
    assert_same_rows(
        (r[:3] for r in rows), run_sql(folder, "SELECT row_id, url, text FROM captions")
    )
    positions = [row[3] for row in rows]
    assert sorted(positions) == list(range(len(rows)))
    assert abs(np.corrcoef(positions, range(len(rows)))[0, 1]) <= 5 / math.sqrt(
        len(rows)
    )


def test_repartition_balances_partitions(spark, folder):
    n = len(stored_rows(folder, "corpus_main"))
    partition_ids, sizes = zip(*rows_of(files.repartition_even(spark, folder)))
    assert partition_ids == tuple(range(128))
    assert sum(sizes) == n
    assert max(abs(size - n / 128) for size in sizes) <= 10 + 5 * math.sqrt(n / 128)


def test_approx_unique_pairs_within_tolerance(spark, folder):
    tables = {
        "main": "corpus_main",
        "additional": "corpus_additional",
        "merged": sql.COMBINED_CORPORA,
    }
    for scope, n_rows, estimate in corpus.approx_unique_pairs(spark, folder).collect():
        pairs = run_sql(folder, f"SELECT url, text FROM {tables.pop(scope)}")
        assert n_rows == len(pairs)
        brute_force.assert_near_count(estimate, len(set(pairs)))
    assert not tables


def test_approx_distinct_texts_within_tolerance(spark, folder):
    statement = f"""SELECT language, count(*), count(DISTINCT text) FROM {sql.SUPPORTED_CAPTIONS}
        WHERE text <> '' GROUP BY ALL"""
    estimates = rows_of(languages.approx_distinct_texts(spark, folder))
    for estimate, exact in zip(
        estimates, rows_of(run_sql(folder, statement)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        brute_force.assert_near_count(estimate[2], exact[2])


def test_approx_profile_deciles_within_tolerance(spark, folder):
    rows = rows_of(profile.approx_profile_deciles(spark, folder))
    assert len(rows) == 27
    for field, expr in (
        ("WIDTH", "height"),
        ("HEIGHT", "width"),
        (
            "lenengtext",
            "length(eng_text)",
        ),
    ):
        values = [
            v
            for (v,) in run_sql(folder, f"SELECT {expr} FROM corpus_main")
            if v is not None
        ]
        brute_force.assert_near_deciles(
            [row[1:] for row in rows if row[0] == field], values
        )


def test_approx_similarity_deciles_within_tolerance(spark, folder):
    rows = rows_of(similarity.similarity_deciles_approx(spark, folder))
    similarity_rows = run_sql(
        folder,
        f"FROM ({similarity.EMBEDDING_SIMILARITY_SQL}) WHERE isfinite(similarity)",
    )
    assert len(rows) == 18
    for variant in ("original", "translated"):
        values = [row[-1] for row in similarity_rows if row[0] == variant]
        brute_force.assert_near_deciles(
            [row[1:] for row in rows if row[0] == variant], values
        )


def test_matrix_scan_matches_numpy(spark, folder):
    expected = brute_force.matrix_vectors(read_matrix_files(folder))
    assert_same_rows(similarity.scan_npy_embeddings(spark, folder), expected)


def test_matrix_validation_matches_numpy(spark, folder):
    expected = brute_force.matrix_statuses(read_matrix_files(folder))
    assert_same_rows(similarity.validate_embedding_files(spark, folder), expected)


def test_similarity_comparison_matches_numpy(spark, folder):
    expected = [
        (variant, decile, f"{decile}0% quantile", n, value)
        for variant, values in brute_force.matrix_similarities(
            read_matrix_files(folder)
        ).items()
        for decile, n, value in brute_force.deciles(values)
    ]
    assert_same_rows(similarity.job_compare_similarity(spark, folder), expected)
