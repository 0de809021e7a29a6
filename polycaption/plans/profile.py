"""Queries that profile image sizes and caption lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from polycaption.functions.text import range_label
from polycaption.jobs.reports import dataset_stats
from polycaption.operators import dedup, profile, projection, translate
from polycaption.operators.profile import LENGTH_EDGES, SIZE_EDGES, HistogramField
from polycaption.plans import inputs, sql
from polycaption.sources.catalog import load, table_path


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the main corpus, including duplicates."""
    return profile.count_rows(load(spark, data_dir, "corpus_main"))


COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM corpus_main"


def format_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per labelled file and format each count in millions, as in reports."""
    row_counts = profile.count_rows(load(spark, data_dir, "captions"), ["source_file"])
    return profile.with_count_text(row_counts)


_COUNT_TEXT = "(n_rows // 1000000) || 'M (' || n_rows || ')' AS count_text"

FORMAT_MILLIONS_SQL = f"""
    SELECT source_file, count(*) AS n_rows, {_COUNT_TEXT} FROM captions GROUP BY source_file"""


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the length of the English caption, in code points, to every corpus row."""
    return projection.with_text_length(load(spark, data_dir, "corpus_main"))


TEXT_LENGTH_SQL = "SELECT *, length(eng_text)::INT AS lenengtext FROM corpus_main"


def swap_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix a corpus whose width and height columns are swapped."""
    return projection.swap_dimensions(load(spark, data_dir, "corpus_main"))


SWAP_DIMENSIONS_SQL = (
    "SELECT * REPLACE (height AS width, width AS height) FROM corpus_main"
)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the corpus to rows with a medium-sized image and a short English caption."""
    bounds = {"width": (256, 512), "height": (256, None), "lenengtext": (25, 50)}
    return projection.filter_ranges(text_length(spark, data_dir), bounds)


FILTER_RANGE_SQL = f"""
    {TEXT_LENGTH_SQL}
    WHERE width BETWEEN 256 AND 512 AND height >= 256 AND lenengtext BETWEEN 25 AND 50"""


def range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw captions per inclusive bin of stored width, height and source text length."""
    fields = [
        HistogramField("width", col("width"), SIZE_EDGES),
        HistogramField("height", col("height"), SIZE_EDGES),
        HistogramField("text_length", length("text"), LENGTH_EDGES),
    ]
    return profile.range_histogram(load(spark, data_dir, "captions"), fields)


_CAPTION_RANGES = f"""(
    {sql.range_counts_sql("captions", "width", "width", sql.SIZE_RANGES)}
    UNION ALL {sql.range_counts_sql("captions", "height", "height", sql.SIZE_RANGES)}
    UNION ALL {sql.range_counts_sql("captions", "text_length", "length(text)", sql.LENGTH_RANGES)})"""

RANGE_HISTOGRAM_SQL = f"SELECT field, lo, hi, n_rows FROM {_CAPTION_RANGES}"


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw caption histogram with a report label for each bin."""
    label = range_label(col("field"), col("lo"), col("hi"))
    return range_histogram(spark, data_dir).select(label.alias("label"), "n_rows")


REPORT_LABELS_SQL = f"SELECT label, n_rows FROM {_CAPTION_RANGES}"


def job_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the main corpus's row count and its 15 histogram bin counts."""
    return dataset_stats(spark, table_path(data_dir, "corpus_main"))


JOB_DATASET_STATS_SQL = f"SELECT *, {_COUNT_TEXT} FROM {sql.report('corpus_main')}"


def job_translate_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the labelled captions after translation and deduplication.

    Deduplicating first gives the same result and avoids translating duplicates.
    """
    translator = inputs.load_translator(spark, data_dir)
    captions = load(spark, data_dir, "captions").drop(
        "source_file", "hash", "crawled_at"
    )
    deduplicated = dedup.deduplicate(
        translate.filter_supported_rows(captions, translator), prefer=["row_id"]
    )
    return profile.corpus_report(translate.translate_labelled(deduplicated, translator))


JOB_TRANSLATE_DEDUP_STATS_SQL = f"""
    WITH kept AS (
        SELECT * FROM {sql.translation_sql(sql.SUPPORTED_CAPTIONS)}
        QUALIFY row_id = min(row_id) OVER (PARTITION BY url, text))
    SELECT * FROM {sql.report("kept")}"""


def stats_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus report for each source language."""
    return profile.corpus_report(load(spark, data_dir, "corpus_main"), ["language"])


STATS_BY_LANGUAGE_SQL = f"""
    SELECT code AS language, label, n_rows
    FROM (SELECT DISTINCT language AS code FROM corpus_main),
        LATERAL {sql.report("corpus_main WHERE language IS NOT DISTINCT FROM code")}"""


def stats_before_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reports for the main, additional and merged corpora."""
    main, additional = inputs.load_corpora(spark, data_dir)
    merged = dedup.deduplicate_deterministic(main.unionByName(additional))
    return profile.compare_reports(
        {"n_main": main, "n_additional": additional, "n_merged": merged}
    )


STATS_BEFORE_AFTER_MERGE_SQL = f"""
    SELECT label, m.n_rows AS n_main, a.n_rows AS n_additional, merged.n_rows AS n_merged
    FROM {sql.report("corpus_main")} AS m
    JOIN {sql.report("corpus_additional")} AS a USING (label)
    JOIN {sql.report(sql.DEDUPLICATED_CORPORA)} AS merged USING (label)"""


def range_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, negative and bin-edge values to reconcile bin counts with the report total."""
    corpus = load(spark, data_dir, "corpus_main")
    return profile.range_coverage(corpus, profile.report_fields(corpus))


RANGE_COVERAGE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, count(*) AS n_rows, count(*) - count({value}) AS n_null,
        count(*) FILTER (WHERE {value} < 0) AS n_negative,
        count(*) FILTER (WHERE {value} IN {shared_edges}) AS n_on_edge,
        min({value})::INT AS min_value, max({value})::INT AS max_value
    FROM corpus_main"""
    for field, value, shared_edges in (
        ("WIDTH", "height", (128, 256, 512, 1024)),
        ("HEIGHT", "width", (128, 256, 512, 1024)),
        ("lenengtext", "length(eng_text)", (25, 50, 100, 150)),
    )
)


def approx_profile_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of the report's three fields to help choose histogram bin edges."""
    corpus = load(spark, data_dir, "corpus_main")
    return profile.field_deciles(corpus, profile.report_fields(corpus))
