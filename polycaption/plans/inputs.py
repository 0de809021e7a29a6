"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from polycaption.operators.positions import OrderedFiles
from polycaption.sources.catalog import load
from polycaption.translators import Translator, lexicon_languages, lexicon_translator


def load_labelled_files(spark: SparkSession, data_dir: str) -> OrderedFiles:
    """Load the labelled captions, ordered by ``row_id`` within each ``source_file``."""
    return OrderedFiles(load(spark, data_dir, "captions"))


def load_unlabelled_files(spark: SparkSession, data_dir: str) -> OrderedFiles:
    """Load the unlabelled captions, ordered by ``row_id`` within each ``source_file``."""
    return OrderedFiles(load(spark, data_dir, "captions_unlabelled"))


def load_corpora(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the main and additional corpora."""
    return load(spark, data_dir, "corpus_main"), load(
        spark, data_dir, "corpus_additional"
    )


def load_combined_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of both corpora, including duplicates."""
    main, additional = load_corpora(spark, data_dir)
    return main.unionByName(additional)


def load_translator(spark: SparkSession, data_dir: str) -> Translator:
    """Build a translator from the ``lexicon`` table."""
    return lexicon_translator(load(spark, data_dir, "lexicon"))


def languages(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Return the languages supported by the lexicon translator."""
    return lexicon_languages(load(spark, data_dir, "lexicon"))
