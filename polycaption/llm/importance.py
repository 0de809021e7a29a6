"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., *Data Selection for Language Models via Importance Resampling* (2023). Two
generative models over hashed unigrams and bigrams are fitted, one on target text and one on the
whole raw corpus. A document's importance weight is the ratio of its likelihoods under them. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log, shiftrightunsigned, xxhash64

from polycaption.functions.columns import require_columns
from polycaption.llm.arrays import mix64, sum_counts
from polycaption.llm.labelled import sample_labelled_docs
from polycaption.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    valid_utf8_text,
    unpack_row,
    row_struct,
)
from polycaption.llm.terms import Terms, hashed_terms
from polycaption.operators.ranking import with_rank
from polycaption.session import ship_package
from polycaption.sources.scratch import materialize

# Weight of the raw model mixed into the target model, so no single n-gram can rule a document out.
SMOOTHING = 0.01
# Standard deviations by which a target count must differ from its expected value to be significant.
SIGNIFICANCE = 5.0


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weight(self) -> Column:
        """Return the log importance weight of the whole ``text``, or 0 if it has no terms."""

        @arrow_udf("double")
        def log_weight(texts: pa.Array) -> pa.Array:
            weights = [
                np.bincount(text_ids, self.log_ratios[buckets], n_texts)
                for buckets, text_ids, n_texts in _ngram_buckets(
                    texts, len(self.log_ratios)
                )
            ]
            return pa.array(np.concatenate([np.empty(0), *weights]))

        return log_weight(valid_utf8_text())


def fit_importance(
    target: DataFrame, raw: DataFrame, n_buckets: int = 10_000
) -> ImportanceModel:
    """Fit a model on the ``text`` n-grams of both tables. An empty target makes every weight 1."""
    target_counts = _count_ngrams(target, n_buckets)
    raw_counts = _count_ngrams(raw, n_buckets)
    return ImportanceModel(log_ratios(target_counts, raw_counts))


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute the per-bucket log probability ratio of two multinomial models from their counts.

    The target corpus is small, so its counts are noisy and the noise would accumulate over long
    texts. The target model therefore backs off to the raw model in every bucket where the two do
    not differ significantly.
    """
    smoothed_raw = raw_counts + 1.0
    median_rate = np.quantile(
        target_counts / smoothed_raw, 0.5, weights=smoothed_raw, method="inverted_cdf"
    )
    expected = smoothed_raw * max(median_rate, 1 / smoothed_raw.sum())
    is_significant = np.abs(target_counts - expected) > SIGNIFICANCE * np.sqrt(expected)
    smoothed_target = np.where(
        is_significant, target_counts + SMOOTHING * expected, expected
    )
    return np.log(smoothed_target / smoothed_target.sum()) - np.log(
        smoothed_raw / smoothed_raw.sum()
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    threshold: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, ``gumbel_key``, and a ``selected`` flag for the top ``k`` rows by key.

    By default ``k`` is the number of rows whose log weight is at least ``threshold``. The noise is
    a function of seed, id and text, so results are reproducible. Rows with the same id and text
    tie, and are selected together even if that exceeds ``k``. Null and empty texts have a log
    weight of 0.
    """
    require_columns(docs, "doc_id", "text")
    ship_package(docs.sparkSession)
    random_bits = shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEY), 12)
    gumbel_noise = -log(-log((random_bits + 0.5) / float(1 << 52)))
    weights = docs.select(*document_key(), model.log_weight().alias("log_weight"))
    scores = materialize(
        weights.withColumn("gumbel_key", col("log_weight") + gumbel_noise)
    )
    if k is None:
        k = scores.rows.filter(col("log_weight") >= threshold).count()
    if k <= 0 or k >= scores.n_rows:
        selected = lit(k > 0)
    else:
        ranked = with_rank(scores.rows.select("gumbel_key"), ["gumbel_key"])
        cutoff_row = ranked.filter(col("position") == scores.n_rows - k).first()
        selected = col("gumbel_key") >= cutoff_row["gumbel_key"]
    unique_scores = materialize(scores.rows.dropDuplicates(DOCUMENT_KEY))
    scores.discard()
    return unpack_row(
        docs.select(*document_key(), row_struct()).join(
            unique_scores.for_join(), DOCUMENT_KEY
        ),
        log_weight=col("log_weight"),
        gumbel_key=col("gumbel_key"),
        selected=selected,
    )


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labelled: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Run ``resample`` with the documents whose ``quality`` in ``labels`` is 1 as the target.

    The target model is fitted on a sample of at most ``max_labelled`` labelled rows, and the raw
    model on all documents. By default ``k`` is the number of documents that reach the log weight
    threshold that best separates positives from negatives in that sample. If the sample lacks
    either class, that default selects all documents. See ``sample_labelled_docs`` for how null,
    conflicting and unmatched labels are handled.
    """
    sample = materialize(
        sample_labelled_docs(docs, labels, "quality", max_labelled, seed)
    )
    model = fit_importance(sample.rows.filter("label"), docs)
    scored = sample.rows.select(model.log_weight(), "label").collect()
    sample.discard()
    positives, negatives = (
        [weight for weight, label in scored if label is class_label]
        for class_label in (True, False)
    )
    return resample(
        docs,
        model,
        k,
        find_optimal_threshold(np.array(positives), np.array(negatives)),
        seed,
    )


def find_optimal_threshold(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Return the threshold with the fewest misclassifications, choosing the lowest on ties."""
    if not len(positives) or not len(negatives):
        return -np.inf
    values = np.unique(np.concatenate([positives, negatives]))
    thresholds = np.r_[-np.inf, (values[:-1] + values[1:]) / 2]
    errors = np.searchsorted(np.sort(positives), thresholds) - np.searchsorted(
        np.sort(negatives), thresholds
    )
    return float(thresholds[errors.argmin()])


def _count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        chunks = _ngram_buckets(batch["text"], n_buckets)
        return sum(np.bincount(chunk.hashes, minlength=n_buckets) for chunk in chunks)

    return sum_counts(
        docs.select(valid_utf8_text().alias("text")), count_batch, n_buckets
    )


def _ngram_buckets(texts: pa.Array, n_buckets: int) -> Iterator[Terms]:
    """Hash unigrams and bigrams into buckets, preserving case and symbols as quality signals."""
    for hashes, text_ids, n_texts in hashed_terms(texts):
        same_text = text_ids[1:] == text_ids[:-1]
        first = hashes[:-1][same_text]
        second = hashes[1:][same_text]
        # Repeated-term bigrams share a bucket: each is rare, but together they mark keyword stuffing.
        bigrams = np.where(first == second, np.uint64(0), mix64(first) + second)
        top_bits = mix64(np.concatenate([hashes, bigrams])) >> np.uint64(32)
        buckets = top_bits.view(np.int64) * n_buckets >> 32
        yield Terms(
            buckets, np.concatenate([text_ids, text_ids[1:][same_text]]), n_texts
        )
