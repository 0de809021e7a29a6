"""Queries that read, union and write tables."""

from pyspark.sql import DataFrame, SparkSession

from polycaption.operators import combine, projection
from polycaption.operators.languages import split_by_support
from polycaption.plans import inputs, sql
from polycaption.sources import parquet, sinks
from polycaption.sources.catalog import load, table_path
from polycaption.sources.scratch import create_scratch_path


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both corpora into one DataFrame from a list of Parquet paths."""
    paths = [
        table_path(data_dir, name) for name in ("corpus_main", "corpus_additional")
    ]
    return parquet.read_parquet(spark, paths)


SCAN_PARQUET_SQL = f"SELECT * FROM {sql.COMBINED_CORPORA}"


def scan_dataset_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a single file from a dataset directory by name."""
    return parquet.read_file_by_name(spark, data_dir, "captions.parquet")


SCAN_DATASET_FILE_SQL = "SELECT * FROM captions"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two score columns needed for enrichment; the rest are pruned from the scan."""
    scores = load(spark, data_dir, "aesthetic_scores")
    return projection.select_columns(scores, "prediction", "hash")


SELECT_COLUMNS_SQL = "SELECT prediction, hash FROM aesthetic_scores"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the crawl metadata columns from the captions, ignoring any that do not exist."""
    captions = load(spark, data_dir, "captions")
    return captions.drop(
        "row_id", "source_file", "crawled_at", *projection.SWAP_TEMP_COLUMNS
    )


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (row_id, source_file, crawled_at) FROM captions"


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main and additional corpora, matching columns by position."""
    return combine.union_by_position(*inputs.load_corpora(spark, data_dir))


UNION_ALL_SQL = f"SELECT * FROM {sql.COMBINED_CORPORA}"


def concat_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three tables with different schemas by column name, labelling each row's source."""
    table_names = ("captions", "captions_unlabelled", "corpus_additional")
    return combine.union_with_source_label(
        {name: load(spark, data_dir, name) for name in table_names}
    )


CONCAT_BY_NAME_SQL = """
    SELECT 'captions' AS origin, * FROM captions
    UNION ALL BY NAME SELECT 'captions_unlabelled' AS origin, * FROM captions_unlabelled
    UNION ALL BY NAME SELECT 'corpus_additional' AS origin, * FROM corpus_additional"""


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main corpus to a new directory."""
    return sinks.write_table(
        load(spark, data_dir, "corpus_main"), create_scratch_path(spark, "corpus")
    )


WRITE_PARQUET_SQL = "SELECT * FROM corpus_main"


def write_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled captions in supported languages, partitioned by language."""
    captions = load(spark, data_dir, "captions")
    supported, _ = split_by_support(captions, inputs.languages(spark, data_dir))
    return sinks.write_by_language(supported, create_scratch_path(spark, "by_language"))


WRITE_BY_LANGUAGE_SQL = f"SELECT * FROM {sql.SUPPORTED_CAPTIONS}"


def repartition_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the main corpus evenly into 128 files and return the row count per file."""
    output_dir = create_scratch_path(spark, "even")
    sinks.write_even(load(spark, data_dir, "corpus_main"), output_dir)
    return parquet.count_rows_per_part(spark, output_dir, sinks.DEFAULT_FILE_COUNT)
