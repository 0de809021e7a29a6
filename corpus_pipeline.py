"""Convert raw documents into packed training sequences using the ``polycaption.llm`` operators.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is written to Parquet and read
back as the next stage's input. Every stage except the last preserves its input columns, regardless
of their names. All stages process texts without truncation and return an empty DataFrame for empty
input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage writes to its own directory under OUTPUT. After a failure, rerun the same command to
resume from the first incomplete stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from polycaption.functions.columns import has_column
from polycaption.llm.importance import select_by_quality
from polycaption.llm.mixing import cyclic_weights, mix_sources, explode_epochs
from polycaption.llm.packing import pack_pieces
from polycaption.llm.queries import (
    MAX_EPOCHS,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_table,
    training_pieces,
)
from polycaption.llm.rows import unpack_row, row_struct
from polycaption.llm.simhash import drop_near_duplicates
from polycaption.llm.substring_dedup import remove_duplicate_substrings
from polycaption.session import build_session
from polycaption.sources.scratch import create_scratch_path, scratch_scope
from polycaption.sources.sinks import write_stage
from polycaption.sources.storage import join_path


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target.

    Null and empty texts get a neutral weight. Rows with tied keys, such as duplicates, are kept or
    dropped together. All rows are kept unless both label classes are present.
    """
    labels_df = read_table(spark, data_dir, "labels")
    selection_df = select_by_quality(
        docs.select("doc_id", "text", row_struct()), labels_df
    )
    return unpack_row(selection_df.filter("selected"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash over 4-word shingles and a maximum Hamming distance of 4.

    Each group keeps one row with the smallest id (nulls last), even if that row has exact
    duplicates. Null, empty and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings and drop documents that become empty.

    Null, empty and short texts are unchanged. Null ids sort last. Duplicate rows get the same edits
    and are not deduplicated against each other. ``n_chars`` is recomputed if present.
    """
    deduped_df = remove_duplicate_substrings(docs, min_length=100)
    if has_column(docs, "n_chars"):
        return deduped_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))
    return deduped_df


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1, emitting a row each time a document is sampled.

    The null source sorts last, and null and empty texts have size zero. Rows with the same source
    and id are sampled the same number of times.
    """
    input_df = docs.select("doc_id", "source", "text", row_struct())
    mixed_df = mix_sources(
        input_df, cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return unpack_row(explode_epochs(mixed_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each row and pack the resulting pieces, with their ids, into sequences.

    A null or empty text yields only the end token. Texts are split only if they exceed the sequence
    length. Duplicate rows are each packed, and pieces of equal length are placed in input order.
    """
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS).pieces


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def build_corpus(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write each stage under ``output``, skipping completed stages, and return the final result.

    Fails if an existing stage directory was produced from different data or by different stages.
    """
    docs = read_table(spark, data_dir, "documents")
    applied_stages = []
    for name, stage in STAGES:
        applied_stages.append(name)
        stage_dir = join_path(output, name)
        lineage = {"data": data_dir, "stages": applied_stages}
        # Intermediate tables are no longer needed once the stage output is written.
        with scratch_scope():
            write_stage(
                spark, stage_dir, lineage, partial(stage, spark, docs, data_dir)
            )
        docs = spark.read.parquet(stage_dir)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    return build_corpus(spark, sf_dir, create_scratch_path(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the results of all stages")
    arguments = parser.parse_args()
    build_corpus(build_session(), arguments.data_dir, arguments.output)
