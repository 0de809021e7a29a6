"""Helpers for declaring subcommands, and shared command-line options."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from polycaption.functions.shards import FixedCount
from polycaption.jobs.publishing import BatchSizing
from polycaption.jobs.translation import PUBLISHED_SETTINGS
from polycaption.sources.parquet import read_parquet
from polycaption.translators import (
    NeuralTranslator,
    OncePerText,
    TranslationSettings,
    Translator,
    lexicon_translator,
)
from polycaption.translators.neural import DEFAULT_MODEL

CommandHandler = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict]


class Command(NamedTuple):
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: CommandHandler
    arguments: tuple[Argument, ...]


def command(*arguments: Argument) -> Callable[[CommandHandler], Command]:
    """Return a decorator that declares a ``(spark, args)`` handler as a subcommand."""
    return lambda handler: Command(handler, arguments)


def argument(name: str, description: str, **kwargs) -> Argument:
    """Return the name and keyword arguments to pass to ``ArgumentParser.add_argument``."""
    return name, {"help": description, **kwargs}


def positive(text: str) -> int:
    """Parse a count or size argument as a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError(f"{text} is not positive")
    return int(text)


SHARDS_OPTION = argument(
    "--shards", "shards per file", type=positive, default=FixedCount.count
)

TRANSLATOR_OPTIONS = (
    argument("--model", "name or folder of the neural model", default=DEFAULT_MODEL),
    argument("--lexicon", "Parquet word list to translate with, instead of the model"),
    argument(
        "--once-per-text",
        "shuffle so that no text is translated twice",
        action="store_true",
    ),
)

TRANSLATION_OPTIONS = (
    *TRANSLATOR_OPTIONS,
    argument("--target", "language to translate to", default=PUBLISHED_SETTINGS.target),
    argument("--text-col", "column to translate", default=PUBLISHED_SETTINGS.text_col),
    argument(
        "--language-col",
        "column with its language",
        default=PUBLISHED_SETTINGS.language_col,
    ),
    argument(
        "--output-col",
        "column for the translation",
        default=PUBLISHED_SETTINGS.output_col,
    ),
    argument(
        "--batch-size", "texts per model call, instead of 10 or 25", type=positive
    ),
    argument(
        "--max-tokens",
        "cap on the translation of a text that has no language label",
        type=positive,
        default=PUBLISHED_SETTINGS.unlabelled_max_tokens,
    ),
)

BATCH_SIZING_OPTIONS = (
    argument(
        "--rows-per-commit", "about how many rows a restart may redo", type=positive
    ),
    argument(
        "--rows-per-task",
        "rows per task",
        type=positive,
        default=BatchSizing.rows_per_task,
    ),
)


def translator_from_args(spark: SparkSession, args: Namespace) -> Translator:
    """Build a translator from the parsed ``TRANSLATOR_OPTIONS``."""
    if args.lexicon:
        translator = lexicon_translator(read_parquet(spark, args.lexicon))
    else:
        translator = NeuralTranslator(args.model)
    return OncePerText(translator) if args.once_per_text else translator


def settings_from_args(args: Namespace) -> TranslationSettings:
    """Build translation settings from the parsed ``TRANSLATION_OPTIONS``."""
    return TranslationSettings(
        text_col=args.text_col,
        language_col=args.language_col,
        output_col=args.output_col,
        target=args.target,
        labelled_batch_size=args.batch_size or PUBLISHED_SETTINGS.labelled_batch_size,
        unlabelled_batch_size=args.batch_size
        or PUBLISHED_SETTINGS.unlabelled_batch_size,
        unlabelled_max_tokens=args.max_tokens,
    )
