"""Queries on language labels and translation workload."""

from pyspark.sql import DataFrame, SparkSession

from polycaption.jobs.maintenance import quarantine_unsupported
from polycaption.operators import languages
from polycaption.plans import inputs, sql
from polycaption.sources.catalog import load
from polycaption.sources.scratch import create_scratch_path
from polycaption.translators import TranslationSettings


def distinct_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language with its row count, character count and whether it is supported."""
    captions = load(spark, data_dir, "captions")
    return languages.language_summary(captions, inputs.languages(spark, data_dir))


DISTINCT_LANGUAGES_SQL = f"""
    SELECT language, count(*) AS n_rows, coalesce(sum(length(text)), 0)::BIGINT AS n_chars,
        {sql.IS_SUPPORTED_LANGUAGE} AS supported
    FROM captions GROUP BY language"""


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captions whose language is French or null."""
    return languages.filter_language(load(spark, data_dir, "captions"), "fr", None)


FILTER_LANGUAGE_SQL = "SELECT * FROM captions WHERE language = 'fr' OR language IS NULL"


def filter_supported_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine captions with a null or unsupported language and return them with a reason."""
    return quarantine_unsupported(
        load(spark, data_dir, "captions"),
        inputs.languages(spark, data_dir),
        accepted=create_scratch_path(spark, "accepted"),
        rejected=create_scratch_path(spark, "quarantine"),
    )


FILTER_SUPPORTED_LANGUAGES_SQL = f"""
    SELECT *, if(language IS NULL, 'no_language', 'unsupported') AS reason
    FROM captions WHERE NOT {sql.IS_SUPPORTED_LANGUAGE}"""


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct texts to translate per language."""
    captions = load(spark, data_dir, "captions")
    return languages.approx_distinct_texts(captions, inputs.languages(spark, data_dir))


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text the 30-token limit truncates in each unlabelled file."""
    captions = load(spark, data_dir, "captions_unlabelled")
    return languages.truncation_report(
        captions, TranslationSettings().unlabelled_max_tokens
    )


TRUNCATION_REPORT_SQL = """
    SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE n > 30) AS n_cut,
        sum(n)::BIGINT AS n_pieces, sum(greatest(n - 30, 0))::BIGINT AS n_pieces_lost,
        max(n)::INT AS max_pieces
    FROM (
        SELECT source_file, if(text <> '', len(string_split(text, ' ')), 0) AS n
        FROM captions_unlabelled)
    GROUP BY source_file"""


def length_change_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare caption lengths before and after translation, and count failed translations."""
    return languages.length_change(load(spark, data_dir, "corpus_main"))


LENGTH_CHANGE_BY_LANGUAGE_SQL = """
    SELECT language, count(*) AS n_rows,
        count(*) FILTER (WHERE eng_text IS NULL OR eng_text = '') AS n_missing,
        count(*) FILTER (WHERE eng_text = text) AS n_unchanged,
        avg(length(text)) FILTER (WHERE eng_text <> '') AS mean_text_length,
        avg(length(eng_text)) FILTER (WHERE eng_text <> '') AS mean_eng_length
    FROM corpus_main WHERE text <> '' GROUP BY language"""
