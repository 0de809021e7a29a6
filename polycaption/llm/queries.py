"""Predefined ``(spark, data_dir)`` queries that run the operators on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, octet_length, sha2, size

from polycaption.llm.embedding_dedup import find_near_duplicate_vectors
from polycaption.llm.importance import select_by_quality
from polycaption.llm.mixing import cyclic_weights, mix_sources, word_count
from polycaption.llm.packing import tokenize_into_pieces, pack_pieces
from polycaption.llm.rows import text_or_empty
from polycaption.llm.simhash import simhash_groups
from polycaption.llm.substring_dedup import mark_duplicate_substrings
from polycaption.llm.token_counts import count_section_tokens, infer_sections
from polycaption.llm.tokenization import IdEncoder, SpanEncoder, vocabulary_path
from polycaption.llm.toxicity import fit_toxicity, score_toxicity
from polycaption.operators.batches import ensure_parallelism
from polycaption.sources.catalog import table_path
from polycaption.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEQUENCE_TOKENS = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.98 within each label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 100-byte substrings and hash the remaining bytes."""
    n_removed = aggregate(
        "repeats", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return mark_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document adds to a mix with round-robin source weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    sized_df = materialize(
        docs.select("doc_id", "source", word_count().alias("size"))
    ).rows
    weights = cyclic_weights(sized_df, SOURCE_WEIGHTS)
    return mix_sources(
        sized_df, weights, max_epochs=MAX_EPOCHS, size=col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, replacing each piece's token ids with a CRC32."""
    pieces = training_pieces(_read_documents(spark, data_dir))
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed_df, SEQUENCE_TOKENS).pieces


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality and flag the sampled ones."""
    selection_df = select_by_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return selection_df.select(
        "doc_id", "log_weight", "gumbel_key", col("selected").alias("kept")
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's title, lead and body."""
    docs = _read_documents(spark, data_dir).withColumn(
        "sections", infer_sections(col("text"))
    )
    return count_section_tokens(
        docs, SpanEncoder.from_file(vocabulary_path(COUNTING_VOCABULARY))
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 4."""
    return simhash_groups(_read_documents(spark, data_dir))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the packing vocabulary and split them to fit the sequence length."""
    encoder = IdEncoder.from_file(vocabulary_path(PACKING_VOCABULARY))
    return tokenize_into_pieces(docs, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
