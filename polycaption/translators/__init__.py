"""Pluggable translators: a lexicon, a pretrained neural model, or a custom implementation."""

from polycaption.translators.base import (
    BatchTranslator,
    TranslationSettings,
    Translator,
)
from polycaption.translators.distinct import OncePerText
from polycaption.translators.lexicon import lexicon_languages, lexicon_translator
from polycaption.translators.neural import NeuralTranslator

__all__ = [
    "BatchTranslator",
    "NeuralTranslator",
    "OncePerText",
    "TranslationSettings",
    "Translator",
    "lexicon_languages",
    "lexicon_translator",
]
