"""The translator interface and a base class for batched model inference on Spark."""

from abc import ABC, abstractmethod
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from polycaption.functions.columns import ENGLISH_COLUMN
from polycaption.operators.batches import apply_in_batches, python_strings
from polycaption.session import ship_package


@dataclass(frozen=True)
class TranslationSettings:
    """Column names, target language and batch sizes for translation.

    Texts with a language label are translated in full. For unlabelled texts, the output is limited
    to ``unlabelled_max_tokens``; tokenization depends on the translator.
    """

    text_col: str = "text"
    language_col: str = "language"
    output_col: str = ENGLISH_COLUMN
    target: str = "en"
    labelled_batch_size: int = 10
    unlabelled_batch_size: int = 25
    unlabelled_max_tokens: int = 30

    def __post_init__(self) -> None:
        sizes = (
            self.labelled_batch_size,
            self.unlabelled_batch_size,
            self.unlabelled_max_tokens,
        )
        if min(sizes) < 1:
            raise ValueError("batch sizes and the token cap must be positive")


class Translator(ABC):
    """Adds a translated column to a DataFrame. ``languages`` lists supported source languages."""

    languages: frozenset[str]

    @property
    def identity(self) -> str:
        """Identifier stored with resumable output so a restart cannot mix translators' results.

        Defaults to the class name. Override it to include anything else that affects the output.
        """
        return type(self).__qualname__

    def recipe(
        self, settings: TranslationSettings, labelled: bool
    ) -> dict[str, str | int]:
        """Return the settings that determine labelled or unlabelled output (batch sizes do not)."""
        common_config = {
            "translator": self.identity,
            "target": settings.target,
            "text_col": settings.text_col.lower(),
            "output_col": settings.output_col,
        }
        if labelled:
            return common_config | {"language_col": settings.language_col.lower()}
        return common_config | {"max_tokens": settings.unlabelled_max_tokens}

    @abstractmethod
    def add_translation(
        self, df: DataFrame, text: Column, source: Column, settings: TranslationSettings
    ) -> DataFrame:
        """Return ``df`` with ``settings.output_col`` set to the translation of ``text``.

        ``source`` is a supported language, or null for unlabelled text. Null and empty texts are
        returned unchanged.
        """


class BatchTranslator(Translator):
    """A translator that processes small batches of texts in the executors' Python workers.

    To plug in a model, set ``languages`` and implement ``translate``. The object is pickled into
    each task, so keep it small and load weights lazily. Any exception fails the task.
    """

    @abstractmethod
    def translate(
        self, texts: list[str], source: str | None, target: str, max_tokens: int | None
    ) -> list[str]:
        """Return one translation per text, in order. Inputs are non-empty and share a language."""

    def add_translation(
        self, df: DataFrame, text: Column, source: Column, settings: TranslationSettings
    ) -> DataFrame:
        """Translate rows within their existing partitions.

        Texts are grouped by language within each Arrow batch of a few thousand rows. This fills the
        model's batches without a shuffle, which would skew a dominant language into one task.
        """
        ship_package(df.sparkSession)

        @arrow_udf("string")
        def translate(texts: pa.Array, sources: pa.Array) -> pa.Array:
            pairs = list(zip(python_strings(sources), python_strings(texts)))
            return pa.array(self._translate_mixed(pairs, settings), pa.string())

        return df.withColumn(
            settings.output_col, translate(make_valid_utf8(text), source)
        )

    def _translate_mixed(
        self, pairs: list[tuple[str | None, str | None]], settings: TranslationSettings
    ) -> list[str | None]:
        texts_by_source = defaultdict(list)
        for source, text in pairs:
            texts_by_source[source].append(text)
        translations = {}
        for source, texts in texts_by_source.items():
            if source is None:
                batch_size = settings.unlabelled_batch_size
                limit = settings.unlabelled_max_tokens
            else:
                batch_size = settings.labelled_batch_size
                limit = None
            func = partial(
                self.translate, source=source, target=settings.target, max_tokens=limit
            )
            translations[source] = apply_in_batches(func, texts, batch_size)
        return [translations[source][text] for source, text in pairs]
