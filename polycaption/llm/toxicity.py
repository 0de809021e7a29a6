"""Document toxicity scoring with a factorization machine over hashed terms.

The model is trained on a bounded sample of labelled texts and has a bounded size. Scoring is a
single pass over the corpus, with no shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    log,
    size,
    when,
)

from polycaption.functions.columns import require_columns
from polycaption.llm.arrays import run_starts
from polycaption.llm.factorization import (
    FACTOR_PENALTY,
    FactorizationMachine,
    fit_factorization_machine,
)
from polycaption.llm.labelled import sample_labelled_docs
from polycaption.llm.rows import valid_utf8_text
from polycaption.llm.terms import Terms, hashed_terms
from polycaption.session import ship_package
from polycaption.sources.scratch import StoredTable, materialize
from polycaption.sources.storage import Storage

HASH_BITS = 40
# Number of shared parameter slots for terms without dedicated parameters. The number is odd
# because most bucket ids are even.
SHARED_SLOTS = 2**15 - 1
# Word prefixes of these lengths also count as terms, so that inflected forms share features.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Log-likelihood ratio above which a term's association with the label is considered significant.
MIN_EVIDENCE = 4.0
# Regularization per unit of weight for terms with no significant association, in summed log loss.
WEIGHT_PENALTY = 8.0
# Shared factors need stronger regularization, or a text's many rare terms would overfit its label.
SHARED_FACTOR_PENALTY = 32.0
# The buckets of this text are saved with the model to detect changes in term hashing on load.
_PROBE_TEXT = "Wording, words and WORDS: 1 größeres Wort."


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over all terms, and the sorted buckets with dedicated parameters."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text, taken as a whole, is toxic."""
        scores = [
            self.machine.probabilities(*_to_feature_indices(terms, self.buckets))
            for terms in _extract_term_buckets(texts)
        ]
        return np.concatenate([np.empty(0), *scores])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so that later deliveries are scored consistently."""
        payload = {
            "probe": _probe_buckets(),
            "buckets": self.buckets,
            **vars(self.machine),
        }
        Storage(spark).create(
            path, json.dumps(payload, default=lambda x: x.tolist()).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model. Raise ``ValueError`` if it used different tokenization or hashing."""
        payload = json.loads(Storage(spark).read_text(path))
        n_shared = len(payload.get("weights", ())) - len(payload.get("buckets", ()))
        if payload.get("probe") != _probe_buckets() or n_shared != SHARED_SLOTS:
            raise ValueError(
                f"{path} is not a toxicity model of this version; fit it again"
            )
        weights = np.array(payload["weights"])
        factors = np.array(payload["factors"])
        machine = FactorizationMachine(payload["bias"], weights, factors)
        return cls(np.array(payload["buckets"], np.int64), machine)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 8_000_000,
    max_buckets: int = 4096,
    rank: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict the ``toxic`` label from the text alone.

    Spark counts the terms in a sample of at most ``max_rows`` full texts and selects at most
    ``max_buckets`` hash buckets, each of which gets a dedicated weight and ``rank`` factors. All
    other terms are hashed into a table of shared weights and factors. The model is then trained on
    all terms of as many texts as fit a total budget of ``max_terms`` selected terms. Rank 0 gives a
    linear model. Texts are deduplicated, or every word of a repeated text would look predictive.
    See ``sample_labelled_docs`` for label edge cases. With no labels, every text scores one third.
    """
    ship_package(docs.sparkSession)
    sampled_df = sample_labelled_docs(docs, labels, "toxic", max_rows, seed)
    sample = materialize(
        sampled_df.groupBy("text", "label").agg(F.min("draw").alias("draw"))
    )
    selected = _select_feature_buckets(sample, max_buckets)
    buckets = selected["bucket"].to_numpy()
    features = materialize(sample.rows.select("draw", "label", _terms_column(buckets)))
    sample.discard()
    n_selected = size(F.filter("terms", lambda index: index < len(buckets)))
    sizes = np.array(
        sorted(features.rows.select("draw", n_selected).collect())
    ).reshape(-1, 2)
    train_draws = sizes[np.cumsum(sizes[:, 1]) <= max_terms, 0].tolist()
    within_budget = col("draw") <= train_draws[-1] if train_draws else lit(False)
    train_table = features.rows.filter(within_budget).toArrow().sort_by("draw")
    features.discard()
    machine = fit_factorization_machine(
        pc.list_flatten(train_table["terms"]).to_numpy(),
        pc.list_parent_indices(train_table["terms"]).to_numpy(),
        train_table["label"].to_numpy(),
        np.append(
            selected["penalty"].to_numpy(), np.full(SHARED_SLOTS, WEIGHT_PENALTY)
        ),
        rank,
        seed,
        np.repeat(
            [FACTOR_PENALTY, SHARED_FACTOR_PENALTY], [len(buckets), SHARED_SLOTS]
        ),
    )
    return ToxicityModel(buckets, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 per full text, and ``predicted``: 1 if ``score >= threshold``.

    The score depends only on the text and is case-insensitive, so identical texts score the same.
    Duplicate rows are preserved. A null or empty text gets the model's base rate.
    """
    require_columns(docs, "text")
    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    scored_df = docs.withColumn("score", predict_toxicity(valid_utf8_text()))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _select_feature_buckets(sample: StoredTable, limit: int) -> pa.Table:
    """Select the most predictive and the most frequent buckets, up to half of ``limit`` each.

    Frequent buckets are included because a term that is toxic only in combination with others
    looks harmless alone. The more a term shifts the log odds, the lower its weight ``penalty``.
    """
    rate = (sample.rows.filter("label").count() + 0.5) / (sample.n_rows + 1)
    toxic = col("toxic") + rate
    clean = col("n") - col("toxic") + (1 - rate)
    toxic_lift = log(toxic / (toxic + clean) / rate)
    clean_lift = log(clean / (toxic + clean) / (1 - rate))
    evidence = toxic * toxic_lift + clean * clean_lift
    log_odds_shift = when(
        evidence > MIN_EVIDENCE, F.abs(toxic_lift - clean_lift)
    ).otherwise(0.0)
    counts = materialize(
        sample.rows.select("label", _terms_column())
        .select("label", explode_outer("terms").alias("bucket"))
        .groupBy("bucket")
        .agg(count("bucket").alias("n"), count_if("label").alias("toxic"))
        .filter("n > 2")
    )
    predictive_df = counts.rows.filter(evidence > MIN_EVIDENCE).orderBy(
        evidence.desc(), "bucket"
    )
    frequent_df = counts.rows.orderBy(desc("n"), "bucket")
    selected_df = (
        predictive_df.limit(limit // 2).union(frequent_df.limit(limit // 2)).distinct()
    )
    penalty = WEIGHT_PENALTY / (1 + log_odds_shift) ** 3
    return (
        selected_df.select("bucket", penalty.alias("penalty"))
        .toArrow()
        .sort_by("bucket")
    )


def _extract_term_buckets(texts: pa.Array) -> Iterator[Terms]:
    """Yield the distinct hash buckets of each text's lowercased terms.

    A term maps to an even bucket, and also to the next odd bucket if it repeats in the text. A stem
    may occur once by chance, in a harmless word, but rarely twice.
    """
    for hashes, text_indices, n_texts in hashed_terms(
        pc.utf8_lower(texts), STEM_LENGTHS
    ):
        buckets = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64) & ~1
        keys = np.sort(text_indices << HASH_BITS | buckets)
        keys[1:] |= keys[1:] == keys[:-1]
        keys = keys[run_starts(keys)]
        yield Terms(keys & (1 << HASH_BITS) - 1, keys >> HASH_BITS, n_texts)


def _probe_buckets() -> list[int]:
    return next(_extract_term_buckets(pa.array([_PROBE_TEXT]))).hashes.tolist()


def _terms_column(buckets: np.ndarray | None = None) -> Column:
    """Build the ``terms`` column: hash buckets, or feature indices if ``buckets`` is given."""
    spark_type, arrow_type = (
        ("long", pa.int64()) if buckets is None else ("int", pa.int32())
    )

    @arrow_udf(f"array<{spark_type}>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        chunks = []
        for terms in _extract_term_buckets(texts):
            values, text_indices, n_texts = (
                terms if buckets is None else _to_feature_indices(terms, buckets)
            )
            offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))
            chunks.append(
                pa.ListArray.from_arrays(offsets, pa.array(values, arrow_type))
            )
        return pa.chunked_array(chunks, pa.list_(arrow_type)).combine_chunks()

    return extract_terms("text").alias("terms")


def _to_feature_indices(terms: Terms, buckets: np.ndarray) -> Terms:
    """Map each term to its index in ``buckets``, falling back to a shared slot after them."""
    indices = (
        pc.index_in(terms.hashes, value_set=pa.array(buckets)).fill_null(-1).to_numpy()
    )
    shared_indices = len(buckets) + terms.hashes % SHARED_SLOTS
    return Terms(
        np.where(indices >= 0, indices, shared_indices), terms.owners, terms.n_texts
    )
