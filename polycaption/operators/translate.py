"""Row selection and routing for translation, using a caller-supplied translator."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    when,
)

from polycaption.functions.columns import column, require_columns
from polycaption.functions.text import has_text
from polycaption.operators.dedup import deduplicate_new_keys
from polycaption.operators.languages import is_supported, rejection_reason
from polycaption.translators.base import TranslationSettings, Translator


class UnsupportedLanguagePolicy(StrEnum):
    """How to handle rows whose language is missing or not supported by the translator."""

    DROP = "drop"
    KEEP = "keep"
    ERROR = "error"
    FALLBACK = "fallback"


def translate_labelled(
    rows: DataFrame,
    translator: Translator,
    settings: TranslationSettings = TranslationSettings(),
    on_unsupported: UnsupportedLanguagePolicy | str = UnsupportedLanguagePolicy.DROP,
) -> DataFrame:
    """Translate each row from its labelled language, even if that is the target language.

    Rows with a missing or unsupported language are dropped unless ``on_unsupported`` is:

    - ``keep``: leave them untranslated and add a ``status`` column;
    - ``error``: fail the job on the first such row;
    - ``fallback``: translate them as unlabelled rows and add a ``route`` column.
    """
    require_columns(rows, settings.text_col, settings.language_col)
    text = column(settings.text_col)
    language = column(settings.language_col)
    supported = is_supported(language, translator.languages)
    match UnsupportedLanguagePolicy(on_unsupported):
        case UnsupportedLanguagePolicy.DROP:
            return translator.add_translation(
                rows.filter(supported), text, language, settings
            )
        case UnsupportedLanguagePolicy.KEEP:
            masked_cols = when(supported, text), when(supported, language)
            translated = translator.add_translation(rows, *masked_cols, settings)
            reason = rejection_reason(language, translator.languages)
            return translated.withColumn("status", coalesce(reason, lit("translated")))
        case UnsupportedLanguagePolicy.ERROR:
            error_expr = raise_error(
                format_string("unsupported language: '%s'", language)
            )
            validated = rows.filter(when(supported, True).otherwise(error_expr))
            return translator.add_translation(validated, text, language, settings)
        case UnsupportedLanguagePolicy.FALLBACK:
            routed = translator.add_translation(
                rows, text, when(supported, language), settings
            )
            return routed.withColumn(
                "route", when(supported, "labelled").otherwise("unlabelled")
            )


def translate_unlabelled(
    rows: DataFrame,
    translator: Translator,
    settings: TranslationSettings = TranslationSettings(),
) -> DataFrame:
    """Translate all rows without specifying a source language, capping the output length."""
    require_columns(rows, settings.text_col)
    null_language = lit(None).cast("string")
    return translator.add_translation(
        rows, column(settings.text_col), null_language, settings
    )


def filter_supported_rows(
    rows: DataFrame,
    translator: Translator,
    settings: TranslationSettings = TranslationSettings(),
) -> DataFrame:
    """Return the rows whose language the translator supports."""
    return rows.filter(
        is_supported(column(settings.language_col), translator.languages)
    )


def translate_distinct(
    rows: DataFrame,
    translator: Translator,
    settings: TranslationSettings = TranslationSettings(),
) -> DataFrame:
    """Translate each distinct (language, non-empty text) pair once; ``n_rows`` is its row count."""
    text = column(settings.text_col)
    language = column(settings.language_col)
    text_counts = (
        rows.filter(text != "").groupBy(language, text).agg(expr("count(*) AS n_rows"))
    )
    translated = translate_labelled(text_counts, translator, settings)
    return translated.select(language, text, column(settings.output_col), "n_rows")


def translate_new_pairs(
    captions: DataFrame,
    corpus: DataFrame,
    translator: Translator,
    settings: TranslationSettings = TranslationSettings(),
) -> DataFrame:
    """Translate the (url, text) pairs that are not yet in the corpus.

    Captions in supported languages are deduplicated by pair, keeping the lowest ``row_id``.
    """
    candidates = filter_supported_rows(captions, translator, settings)
    new_rows = deduplicate_new_keys(
        candidates, corpus, ("url", settings.text_col), prefer=["row_id"]
    )
    text = column(settings.text_col)
    language = column(settings.language_col)
    return translator.add_translation(new_rows, text, language, settings)


def backfill_missing_translations(
    corpus: DataFrame,
    translator: Translator,
    settings: TranslationSettings = TranslationSettings(),
) -> DataFrame:
    """Translate the rows whose translation is null or empty, and flag them as ``backfilled``.

    The input text of all other rows is masked with null, so the corpus is processed in a single
    pass and the translator only receives text that needs backfilling.
    """
    require_columns(
        corpus, settings.text_col, settings.language_col, settings.output_col
    )
    text = column(settings.text_col)
    language = column(settings.language_col)
    output = column(settings.output_col)
    needs_backfill = (
        ~has_text(output)
        & has_text(text)
        & is_supported(language, translator.languages)
    )
    flagged = corpus.withColumns({"backfilled": needs_backfill, "_stored": output})
    translated = translator.add_translation(
        flagged, when(col("backfilled"), text), language, settings
    )
    return translated.withColumn(settings.output_col, coalesce(output, "_stored")).drop(
        "_stored"
    )
