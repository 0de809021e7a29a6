"""Language label filters and per-language text statistics.

Labels are matched exactly (``FR`` is not ``fr``), and no language detection is performed.
"""

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from polycaption.functions.columns import (
    column,
    resolve_english_column,
    quote_identifiers,
    quote_identifier,
)
from polycaption.functions.text import piece_count
from polycaption.operators.duplicates import SKETCH_PRECISION


def is_supported(language: Column, supported: Collection[str]) -> Column:
    """Check if the label is in ``supported``; false for null. Allows Parquet predicate pushdown."""
    return language.isNotNull() & language.isin(sorted(supported))


def rejection_reason(language: Column, supported: Collection[str]) -> Column:
    """Return ``no_language`` or ``unsupported``, or null if the label is supported."""
    return when(language.isNull(), "no_language").when(
        ~language.isin(sorted(supported)), "unsupported"
    )


def filter_language(
    df: DataFrame, *codes: str | None, language_col: str = "language"
) -> DataFrame:
    """Filter to one or more languages in a single scan. ``None`` matches rows with a null label."""
    conditions = [column(language_col).eqNullSafe(code) for code in codes]
    return df.filter(reduce(operator.or_, conditions, lit(False)))


def split_by_support(
    df: DataFrame, supported: Collection[str], language_col: str = "language"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that the translator supports and rejected rows with a ``reason``."""
    is_accepted = is_supported(column(language_col), supported)
    reason = rejection_reason(column(language_col), supported)
    return df.filter(is_accepted), df.filter(~is_accepted).withColumn("reason", reason)


def language_summary(df: DataFrame, supported: Collection[str]) -> DataFrame:
    """Report each label's row count, total text length in code points and ``supported`` flag."""
    return (
        df.groupBy("language")
        .agg(expr("count(*) AS n_rows"), expr("nvl(sum(length(text)), 0) AS n_chars"))
        .withColumn("supported", is_supported(col("language"), supported))
    )


def approx_distinct_texts(df: DataFrame, supported: Collection[str]) -> DataFrame:
    """Count the non-empty texts per supported language, and estimate how many are distinct."""
    estimate = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(text), {SKETCH_PRECISION}))"
    )
    return (
        df.filter(is_supported(col("language"), supported))
        .filter("text <> ''")
        .groupBy("language")
        .agg(expr("count(*) AS n_rows"), expr(f"{estimate} AS approx_texts"))
    )


def truncation_report(
    df: DataFrame, max_pieces: int, group_by: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Report how much text would be lost by truncating to ``max_pieces`` space-separated tokens."""
    return (
        df.withColumn("_pieces", piece_count(col("text")))
        .groupBy(*quote_identifiers(group_by))
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count_if(_pieces > {max_pieces:d}) AS n_cut"),
            expr("sum(_pieces) AS n_pieces"),
            expr(f"sum(greatest(_pieces - {max_pieces:d}, 0)) AS n_pieces_lost"),
            expr("max(_pieces) AS max_pieces"),
        )
    )


def length_change(corpus: DataFrame) -> DataFrame:
    """Report missing and unchanged translations per language, and mean lengths before and after.

    Rows without source text are excluded; the means cover only rows that have a translation.
    """
    english_col = quote_identifier(resolve_english_column(corpus))
    translated_filter = f"FILTER (WHERE {english_col} <> '')"
    return (
        corpus.filter("text <> ''")
        .groupBy("language")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count(*) - count(*) {translated_filter} AS n_missing"),
            expr(f"count_if({english_col} = text) AS n_unchanged"),
            expr(f"avg(length(text)) {translated_filter} AS mean_text_length"),
            expr(f"avg(length({english_col})) {translated_filter} AS mean_eng_length"),
        )
    )
