"""Translators that deduplicate texts across the whole DataFrame before translating."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from polycaption.functions.columns import column, quote_identifiers
from polycaption.functions.keys import digest
from polycaption.operators.joins import salted_join
from polycaption.sources.scratch import materialize
from polycaption.translators.base import TranslationSettings, Translator


class DistinctTextTranslator(Translator):
    """Translates the distinct (language, text) pairs and joins the results back to the input."""

    @abstractmethod
    def translate_distinct(
        self, texts_df: DataFrame, settings: TranslationSettings
    ) -> DataFrame:
        """Map ``(_text_key, _source, _text)`` rows to ``(_text_key, _translation)`` rows."""

    def add_translation(
        self, df: DataFrame, text: Column, source: Column, settings: TranslationSettings
    ) -> DataFrame:
        """Materialize the translations to avoid recomputation after a failure, then join them back.

        The join is salted because placeholder captions are hot keys.
        """
        if df.isStreaming:
            raise ValueError(
                "finding all repeats needs a bounded table; do it in foreachBatch"
            )
        join_key = digest(["_source", "_text"])
        input_df = df.withColumns({"_source": source, "_text": text})
        texts_df = (
            input_df.select("_source", "_text")
            .distinct()
            .withColumn("_text_key", join_key)
        )
        translations_df = materialize(self.translate_distinct(texts_df, settings)).rows
        keyed_df = input_df.withColumn("_text_key", join_key)
        return (
            salted_join(keyed_df, translations_df, "_text_key", unique_right=True)
            .select(*quote_identifiers(df.columns), "_translation")
            .withColumn(settings.output_col, col("_translation"))
            .drop("_translation")
        )


class OncePerText(DistinctTextTranslator):
    """Sends each distinct (language, text) pair to the wrapped translator exactly once.

    On its own, a batch translator deduplicates only within an Arrow batch. Global deduplication
    costs two shuffles, which is cheap compared with neural model inference.
    """

    def __init__(self, translator: Translator):
        self.languages = translator.languages
        self._translator = translator

    @property
    def identity(self) -> str:
        """The wrapped translator's identity, since the output is the same."""
        return self._translator.identity

    def translate_distinct(
        self, texts_df: DataFrame, settings: TranslationSettings
    ) -> DataFrame:
        """Delegate to the wrapped translator."""
        df = self._translator.add_translation(
            texts_df, col("_text"), col("_source"), settings
        )
        return df.select("_text_key", column(settings.output_col).alias("_translation"))
