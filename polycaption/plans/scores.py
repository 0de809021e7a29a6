"""Queries that join aesthetic scores to the main corpus and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from polycaption.jobs import maintenance
from polycaption.jobs.corpus import enrich_corpus
from polycaption.operators import scores
from polycaption.plans import sql
from polycaption.sources.catalog import load, table_path
from polycaption.sources.scratch import create_scratch_path
from polycaption.sources.versioned import VersionedTable

# Scores at or after this timestamp form the incremental batch in ``refresh_scores``.
LATER_BATCH_FROM = "2024-03-15 00:00:00"


def latest_scores_sql(condition: str = "true") -> str:
    """Build a subquery for the latest finite score per hash among rows matching ``condition``."""
    return f"""(
    SELECT * FROM aesthetic_scores WHERE hash IS NOT NULL AND isfinite(prediction) AND ({condition})
    QUALIFY row_number() OVER (
        PARTITION BY hash ORDER BY scored_at DESC NULLS LAST, prediction DESC) = 1)"""


def join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all scores to the corpus on ``hash``; unmatched rows get a null prediction."""
    return scores.join_scores(*_load_corpus_and_scores(spark, data_dir))


JOIN_SCORES_SQL = f"SELECT * FROM {sql.enriched('corpus_main')}"


def job_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the corpus with scores and write it as 128 evenly sized files."""
    corpus_path = table_path(data_dir, "corpus_main")
    scores_path = table_path(data_dir, "aesthetic_scores")
    return enrich_corpus(
        spark, corpus_path, scores_path, create_scratch_path(spark, "enriched")
    )


JOB_ENRICH_SQL = JOIN_SCORES_SQL


def enrich_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only the latest score per hash to avoid join fan-out on rescored images."""
    return scores.attach_latest_score(*_load_corpus_and_scores(spark, data_dir)).drop(
        "scored_at"
    )


ENRICH_LATEST_SCORE_SQL = f"""
    SELECT corpus_main.*, prediction
    FROM corpus_main LEFT JOIN {latest_scores_sql()} USING (hash)"""


def refresh_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus with scores from before the cutoff, then apply the rest incrementally."""
    corpus, all_scores = _load_corpus_and_scores(spark, data_dir)
    is_incremental = expr(
        f"nvl(scored_at >= TIMESTAMP_NTZ '{LATER_BATCH_FROM}', false)"
    )
    enriched_table = VersionedTable(spark, create_scratch_path(spark, "enriched"))
    enriched_table.replace(
        scores.attach_latest_score(corpus, all_scores.filter(~is_incremental))
    )
    maintenance.refresh_scores(enriched_table, all_scores.filter(is_incremental))
    return enriched_table.read().drop("scored_at")


REFRESH_SCORES_SQL = f"""
    WITH old AS {latest_scores_sql(f"scored_at IS NULL OR scored_at < '{LATER_BATCH_FROM}'")},
    new AS {latest_scores_sql(f"scored_at >= '{LATER_BATCH_FROM}'")}
    SELECT c.*, coalesce(new.prediction, old.prediction) AS prediction,
        CASE WHEN new.hash IS NOT NULL THEN if(old.hash IS NULL, 'filled', 'replaced')
            ELSE if(old.hash IS NULL, 'unscored', 'kept') END AS action
    FROM corpus_main AS c LEFT JOIN old ON c.hash = old.hash LEFT JOIN new ON c.hash = new.hash"""


def score_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match coverage and fan-out of the join between the corpus and the scores."""
    return scores.audit_score_join(*_load_corpus_and_scores(spark, data_dir))


SCORE_JOIN_AUDIT_SQL = """
    SELECT count(*) AS n_corpus_rows, count(*) - count(hash) AS n_null_hash,
        count(hash) FILTER (WHERE n = 0) AS n_unmatched,
        count(*) FILTER (WHERE n = 1) AS n_matched_once,
        count(*) FILTER (WHERE n > 1) AS n_matched_many,
        (SELECT count(*) FROM corpus_main LEFT JOIN aesthetic_scores USING (hash)) AS n_joined_rows,
        (SELECT count(*) FROM aesthetic_scores ANTI JOIN corpus_main USING (hash))
            AS n_unused_scores
    FROM (
        SELECT hash, (SELECT count(*) FROM aesthetic_scores AS s WHERE s.hash = c.hash) AS n
        FROM corpus_main AS c)"""


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact deciles of the score over the enriched corpus."""
    return scores.score_deciles(*_load_corpus_and_scores(spark, data_dir))


SCORE_DECILES_SQL = f"""
    WITH scored AS (SELECT * FROM {sql.enriched("corpus_main")} WHERE isfinite(prediction))
    SELECT * FROM {sql.deciles_sql("scored", "prediction")}"""


def score_by_size_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report score coverage and the mean score per image size bin."""
    return scores.scores_by_size(*_load_corpus_and_scores(spark, data_dir))


SCORE_BY_SIZE_RANGE_SQL = f"""
    WITH ranges AS (SELECT unnest(['width', 'height']) AS field, * FROM {sql.SIZE_RANGES}),
    sizes AS (
        SELECT unnest(['width', 'height']) AS name, unnest([width, height]) AS size,
            if(isfinite(prediction), prediction, NULL) AS finite
        FROM {sql.enriched("corpus_main")})
    SELECT field, lo, hi, count(size) AS n_rows, count(finite) AS n_scored,
        avg(finite) AS mean_prediction
    FROM ranges LEFT JOIN sizes ON name = field AND size BETWEEN lo AND coalesce(hi, size)
    GROUP BY ALL"""


def _load_corpus_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "corpus_main"), load(
        spark, data_dir, "aesthetic_scores"
    )
