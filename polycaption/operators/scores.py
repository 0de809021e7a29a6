"""Join aesthetic scores to a corpus on ``hash`` and report on the result.

The score table grows with the corpus, so it is never explicitly broadcast. Row-level joins are
salted; reports pre-aggregate one side to one row per hash and never build the enriched corpus.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide

from polycaption.functions.columns import (
    columns_except,
    quote_identifiers,
    require_columns,
)
from polycaption.functions.numeric import finite_or_null, is_finite
from polycaption.operators.joins import salted_join
from polycaption.operators.profile import SIZE_EDGES, HistogramField, range_histogram
from polycaption.operators.projection import select_columns
from polycaption.operators.quantiles import exact_deciles


def join_scores(
    corpus: DataFrame, scores: DataFrame, columns: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Left join score columns to the corpus on ``hash``, which becomes the first column.

    A hash with multiple scores produces one row per score; null hashes never match.
    """
    require_columns(corpus, "hash")
    return salted_join(corpus, select_columns(scores, "hash", *columns), "hash")


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score per hash by ``scored_at``, breaking ties by highest prediction.

    A null ``scored_at`` is treated as oldest. Rows without a hash or a finite prediction are
    ignored. Using a max aggregate makes the result independent of order and duplicates, so partial
    results can be merged by applying this function again.
    """
    return (
        select_columns(scores, "hash", "prediction", "scored_at")
        .filter(col("hash").isNotNull() & is_finite("prediction"))
        .groupBy("hash")
        .agg(expr("max(struct(scored_at, prediction)) AS best"))
        .select("hash", "best.prediction", "best.scored_at")
    )


def attach_latest_score(corpus: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the latest ``prediction`` and its ``scored_at``, preserving the row count."""
    joined_df = salted_join(
        corpus, get_latest_scores(scores), "hash", unique_right=True
    )
    return joined_df.select(
        *quote_identifiers(corpus.columns), "prediction", "scored_at"
    )


def apply_score_batch(enriched: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of scores into the output of ``attach_latest_score``.

    An existing score is only replaced by a newer one, so late or replayed batches are safe.
    ``action`` records the outcome per row: ``replaced``, ``filled``, ``kept`` or ``unscored``.
    """
    require_columns(enriched, "hash", "prediction", "scored_at")
    updates = get_latest_scores(batch).selectExpr(
        "hash", "struct(scored_at, prediction) AS _offer"
    )
    action = (
        "CASE WHEN _offer > _stored THEN if(prediction IS NULL, 'filled', 'replaced')"
        " ELSE if(prediction IS NULL, 'unscored', 'kept') END AS action"
    )
    return (
        salted_join(enriched, updates, "hash", unique_right=True)
        .selectExpr("*", "struct(scored_at, prediction) AS _stored")
        .selectExpr(
            *quote_identifiers(
                columns_except(enriched, ["prediction", "scored_at", "action"])
            ),
            "greatest(_offer, _stored).prediction AS prediction",
            "greatest(_offer, _stored).scored_at AS scored_at",
            action,
        )
    )


def audit_score_join(corpus: DataFrame, scores: DataFrame) -> DataFrame:
    """Return a one-row summary of score coverage and the join's output row count."""
    hash_counts = (
        corpus.selectExpr("hash", "true AS in_corpus")
        .union(scores.selectExpr("hash", "false AS in_corpus"))
        .groupBy("hash")
        .agg(
            expr("count_if(in_corpus) AS n"),
            expr("count_if(NOT in_corpus) AS n_scores"),
        )
        .selectExpr("*", "if(hash IS NULL, 0, n_scores) AS n_matches")
    )
    metrics = {
        "n_corpus_rows": "n",
        "n_null_hash": "if(hash IS NULL, n, 0)",
        "n_unmatched": "if(hash IS NOT NULL AND n_matches = 0, n, 0)",
        "n_matched_once": "if(n_matches = 1, n, 0)",
        "n_matched_many": "if(n_matches > 1, n, 0)",
        "n_joined_rows": "n * greatest(n_matches, 1)",
        "n_unused_scores": "if(hash IS NULL OR n = 0, n_scores, 0)",
    }
    return hash_counts.selectExpr(
        *(f"nvl(sum({sql}), 0) AS {name}" for name, sql in metrics.items())
    )


def score_deciles(corpus: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute exact deciles of the finite predictions in ``join_scores(corpus, scores)``.

    Each score is weighted by the number of corpus rows that share its hash.
    """
    weights = corpus.groupBy("hash").agg(expr("count(*) AS n_rows"))
    finite_scores = scores.select("hash", "prediction").filter(is_finite("prediction"))
    weighted_scores = salted_join(
        finite_scores, weights, "hash", "inner", unique_right=True
    )
    return exact_deciles(weighted_scores, "prediction", weight="n_rows")


def scores_by_size(corpus: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the enriched corpus's row count, scored row count and mean score per size bin.

    Width and height are used as stored, without swapping.
    """
    hash_stats = (
        scores.select("hash", finite_or_null("prediction").alias("finite"))
        .groupBy("hash")
        .agg(
            expr("count(*) AS n_matches"),
            expr("count(finite) AS n_finite"),
            expr("sum(finite) AS total"),
        )
    )
    joined_df = salted_join(
        corpus.select("hash", "width", "height"), hash_stats, "hash", unique_right=True
    )
    fields = [
        HistogramField(name, col(name), SIZE_EDGES) for name in ("width", "height")
    ]
    measures = {
        "n_rows": "sum(nvl(n_matches, 1))",
        "n_scored": "sum(n_finite)",
        "total": "sum(total)",
    }
    histogram = range_histogram(joined_df, fields, measures=measures)
    return histogram.withColumn(
        "mean_prediction", try_divide("total", "n_scored")
    ).drop("total")
