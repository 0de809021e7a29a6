"""Test the toxicity model's held-out accuracy. All insults and group names are fictional."""

import random

import numpy as np
import pytest

from polycaption.llm.factorization import FactorizationMachine
from polycaption.llm.labelled import sample_labelled_docs
from polycaption.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_internal_name_columns_preserved,
    make_documents_df,
    generate_text,
    with_internal_name_columns,
)
from tests.support import physical_plan, rows_of, table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    terms, doc_indices, labels = map(
        np.array, ([0, 2, 4, 2, 3], [0, 0, 0, 2, 2], [1, 0, 0])
    )
    model = FactorizationMachine(-1.0, weights, factors)
    pairwise_sum = sum(factors[a] @ factors[b] for a, b in [(0, 2), (0, 4), (2, 4)])
    log_odds = np.array([-1 + weights[[0, 2, 4]].sum() + pairwise_sum / np.sqrt(3), -1])
    assert model.probabilities(terms, doc_indices, 3)[:2] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - model.probabilities(terms, doc_indices, 3))
        ).sum()

    _, weight_grads, factor_grads = model.gradient(terms, doc_indices, labels)
    for params, index, grad in (
        (weights, 2, weight_grads[2]),
        (factors, (2, 1), factor_grads[2, 1]),
    ):
        base_loss = compute_loss()
        params[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(grad, rel=1e-4)


def test_learns_interaction_that_linear_model_misses(spark):
    # Each adjective insults one group and is harmless for the other.
    rng = random.Random(0)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(3000)]
    texts = [
        f"{generate_text(n, 5)} {('Florpy', 'snazzled')[a]} {generate_text(-n, 4)} {('zorbs', 'quibs')[b]}"
        for n, (a, b) in enumerate(cases)
    ]
    ground_truth = [(n, int(a == b)) for n, (a, b) in enumerate(cases)]
    docs = make_documents_df(spark, texts)
    labels = table(spark, ground_truth[500:], LABELS_SCHEMA)

    def compute_accuracy(rank):
        scored = score_toxicity(
            docs.filter("doc_id < 500"), fit_toxicity(docs, labels, rank=rank)
        )
        return (
            len(set(rows_of(scored.select("doc_id", "predicted"))) & set(ground_truth))
            / 500
        )

    assert compute_accuracy(rank=4) > 0.97
    assert compute_accuracy(rank=0) < 0.8


def test_learns_interactions_for_rare_groups_without_dedicated_buckets(spark):
    # Each group appears in 5% of the texts, and exactly half of those are toxic.
    groups = [f"{letter}orbs" for letter in "abcdefghijklmnopqrst"]
    cases = [(n % 2, n // 2 % len(groups)) for n in range(3000)]
    texts = [
        f"{generate_text(n, 9, vocabulary=40)} {('florpy', 'snazzled')[a]} {groups[b]}"
        for n, (a, b) in enumerate(cases)
    ]
    ground_truth = [(n, int(a == b % 2)) for n, (a, b) in enumerate(cases)]
    docs = make_documents_df(spark, texts)
    labels = table(spark, ground_truth[400:], LABELS_SCHEMA)
    scored = score_toxicity(
        docs.filter("doc_id < 400"), fit_toxicity(docs, labels, max_buckets=64)
    )
    assert (
        len(set(rows_of(scored.select("doc_id", "predicted"))) & set(ground_truth))
        / 400
        > 0.97
    )


def test_scores_edge_case_rows_and_unseen_inflection_at_end_of_long_text(spark):
    texts = [
        f"{generate_text(n, 30)} {'' if n % 4 else f'grumblewort{n}'}"
        for n in range(400)
    ]
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(400)], LABELS_SCHEMA)
    model = fit_toxicity(
        make_documents_df(spark, texts), labels, max_rows=300, max_terms=20_000
    )
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, long_text),
        (3, f"{long_text} “GRUMBLEWORTS”"),
    ]
    scored = score_toxicity(
        with_internal_name_columns(table(spark, rows, DOCS_SCHEMA)), model
    )
    assert [row.predicted for row in scored.collect()] == [0, 0, 0, 0, 1]
    assert_internal_name_columns_preserved(scored)
    assert "Exchange" not in physical_plan(scored)


def train_and_predict(spark, train_texts, labels, test_texts):
    model = fit_toxicity(
        make_documents_df(spark, train_texts),
        table(spark, enumerate(map(int, labels)), LABELS_SCHEMA),
    )
    return [
        row.predicted
        for row in score_toxicity(make_documents_df(spark, test_texts), model).collect()
    ]


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    texts = [generate_text(n, 30) + " blorp" * (1 if n % 4 else 3) for n in range(200)]
    test_texts = [
        f"{generate_text(999, 30)} blorp",
        f"Blorp {generate_text(999, 30)} blorp",
    ]
    assert train_and_predict(
        spark, texts, [n % 4 == 0 for n in range(200)], test_texts
    ) == [0, 1]


def test_duplicate_toxic_texts_do_not_cause_false_positives(spark):
    harmless_text = "the ferry leaves at noon from pier nine"
    texts = [f"{generate_text(n, 30)} {'' if n % 4 else 'blorp'}" for n in range(200)]
    texts += [f"{harmless_text} blorp"] * 100
    labels = ["blorp" in text for text in texts]
    assert train_and_predict(spark, texts, labels, [harmless_text, "blorp"]) == [0, 1]


def test_sample_respects_row_limit_and_ignores_null_or_unmatched_labels(spark):
    docs = table(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")], DOCS_SCHEMA
    )
    labels = table(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)], LABELS_SCHEMA
    )
    sample = sample_labelled_docs(
        with_internal_name_columns(docs), with_internal_name_columns(labels), "toxic", 9
    )
    assert rows_of(sample.select("text", "label")) == [("", False), ("b", True)]
    assert sample_labelled_docs(docs, labels, "toxic", 1).count() == 1


def test_empty_tables(spark):
    model = fit_toxicity(make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert score_toxicity(
        make_documents_df(spark, ["x"]), model
    ).first().score == pytest.approx(1 / 3)
