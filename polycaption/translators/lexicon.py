"""Deterministic word-for-word translation from a lexicon table, with no model required.

The table has ``source_lang``, ``target_lang``, ``source_word`` and ``target_word``; the first
three form a unique key. Text is split into tokens on each ASCII space, tokens found in the lexicon
are replaced, and the tokens are rejoined. Without a source language, entries from all languages
apply and the smallest language code takes precedence. Token limits count these same tokens.
"""

from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, octet_length, when

from polycaption.functions.keys import fingerprint, composite_key
from polycaption.operators.batches import python_strings
from polycaption.operators.joins import salted_join
from polycaption.sources.scratch import materialize
from polycaption.translators.base import (
    BatchTranslator,
    TranslationSettings,
    Translator,
)
from polycaption.translators.distinct import DistinctTextTranslator

LEXICON_COLUMNS = ("source_lang", "target_lang", "source_word", "target_word")

# A lexicon within both limits is broadcast to every Python worker; a larger one is joined.
MAX_BROADCAST_ENTRIES = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def lexicon_languages(lexicon: DataFrame) -> frozenset[str]:
    """Return the distinct source languages in the lexicon, across all target languages."""
    return frozenset(
        code for (code,) in lexicon.select("source_lang").distinct().collect()
    )


def lexicon_translator(
    lexicon: DataFrame, max_entries: int = MAX_BROADCAST_ENTRIES
) -> Translator:
    """Return a broadcast translator if the lexicon is small enough, otherwise a join-based one.

    Both accept the same input, produce the same rows and have the same identity.
    """
    n_bytes = F.sum(octet_length(concat_ws("", *LEXICON_COLUMNS)))
    ((n_entries, n_bytes),) = lexicon.agg(count("*"), n_bytes).collect()
    can_broadcast = n_entries <= max_entries and (n_bytes or 0) <= MAX_BROADCAST_BYTES
    return BroadcastLexicon(lexicon) if can_broadcast else JoinedLexicon(lexicon)


class _BaseLexicon(Translator):
    """Base class that holds the lexicon DataFrame and excludes it when pickled for a task."""

    def __init__(self, lexicon: DataFrame):
        self._lexicon = lexicon.select(*LEXICON_COLUMNS)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_lexicon"}

    @cached_property
    def identity(self) -> str:
        """An order-independent checksum of the lexicon entries."""
        checksum = F.sum(fingerprint(LEXICON_COLUMNS).cast("decimal(20)"))
        return f"lexicon {self._lexicon.agg(checksum).collect()[0][0]}"


class BroadcastLexicon(_BaseLexicon, BatchTranslator):
    """Looks up words in dictionaries that are broadcast once to each Python worker."""

    def __init__(self, lexicon: DataFrame):
        super().__init__(lexicon)
        entries = list(zip(*map(python_strings, self._lexicon.toArrow().columns)))
        lookups: dict[tuple[str | None, str], dict[str, str]] = defaultdict(dict)
        for source, target, word, translation in sorted(entries):
            lookups[source, target].setdefault(word, translation)
            lookups[None, target].setdefault(word, translation)
        self.languages = frozenset(entry[0] for entry in entries)
        self._words = lexicon.sparkSession.sparkContext.broadcast(dict(lookups))

    def translate(
        self, texts: list[str], source: str | None, target: str, max_tokens: int | None
    ) -> list[str]:
        """Replace tokens found in the lexicon, leaving unknown tokens unchanged."""
        lookup = self._words.value.get((source, target), {}).get
        tokenized_texts = (text.split(" ")[:max_tokens] for text in texts)
        return [" ".join(map(lookup, tokens, tokens)) for tokens in tokenized_texts]


class JoinedLexicon(_BaseLexicon, DistinctTextTranslator):
    """A join-based equivalent of ``BroadcastLexicon`` that supports lexicons of any size."""

    def __init__(self, lexicon: DataFrame):
        super().__init__(lexicon)
        self.languages = lexicon_languages(lexicon)

    def translate_distinct(
        self, texts_df: DataFrame, settings: TranslationSettings
    ) -> DataFrame:
        """Explode texts into tokens, join them to the lexicon, and reassemble them in order.

        The join is salted because common words are hot keys.
        """
        token_limit = (
            f"if(_source IS NULL, {settings.unlabelled_max_tokens:d}, size(pieces))"
        )
        materialized_df = materialize(texts_df).rows
        # Empty texts skip the lookup, but empty tokens within a longer text do not.
        word_key = when(col("_text") != "", composite_key(["_source", "word"]))
        tokens_df = (
            materialized_df.selectExpr("*", "split(_text, ' ', -1) AS pieces")
            .selectExpr(
                "*", f"posexplode(slice(pieces, 1, {token_limit})) AS (i, word)"
            )
            .select("_text_key", "i", "word", word_key.alias("_word_key"))
        )
        sorted_tokens = (
            "sort_array(collect_list(struct(i, nvl(translation, word) AS word)))"
        )
        return (
            salted_join(
                tokens_df,
                self._entries(settings.target),
                "_word_key",
                unique_right=True,
            )
            .groupBy("_text_key")
            .agg(expr(f"array_join({sorted_tokens}.word, ' ') AS _translation"))
        )

    def _entries(self, target: str) -> DataFrame:
        """Return one translation per (language, word), plus one per word for unlabelled text."""
        return (
            self._lexicon.filter(col("target_lang") == target)
            .selectExpr(
                "*",
                "source_word AS word",
                "explode(array(source_lang, NULL)) AS _source",
            )
            .groupBy(composite_key(["_source", "word"]).alias("_word_key"))
            .agg(
                expr("min(struct(source_lang, target_word)).target_word AS translation")
            )
        )
