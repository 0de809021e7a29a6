"""Catalog of a data directory's tables, each stored as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from polycaption.sources.storage import join_path

CORPUS_SCHEMA = "url string, text string, eng_text string, language string, width int, height int, hash bigint"

SCHEMAS = {
    "captions": (
        "row_id bigint, source_file string, url string, text string, language string,"
        " width int, height int, hash bigint, crawled_at timestamp_ntz"
    ),
    "captions_unlabelled": (
        "row_id bigint, source_file string, url string, text string,"
        " width int, height int, hash bigint, crawled_at timestamp_ntz"
    ),
    "corpus_main": CORPUS_SCHEMA,
    "corpus_additional": CORPUS_SCHEMA,
    "aesthetic_scores": "hash bigint, prediction double, scored_at timestamp_ntz",
    "image_embeddings": "file_id bigint, row_idx bigint, variant string, embedding array<float>",
    "text_embeddings": (
        "file_id bigint, row_idx bigint, variant string, caption_id bigint, embedding array<float>"
    ),
    "embedding_files": "path string, content binary",
    "lexicon": "source_lang string, target_lang string, source_word string, target_word string",
    "shard_requests": "request string",
    "output_listing": "line string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return join_path(data_dir, f"{table_name}.parquet")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
