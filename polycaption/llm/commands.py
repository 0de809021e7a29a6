"""CLI jobs that prepare LLM training data. Each reads Parquet tables and writes to a new path."""

from argparse import Namespace
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from polycaption.cli.options import Argument, Command, argument, command, positive
from polycaption.llm import (
    embedding_dedup,
    importance,
    mixing,
    order_minhash,
    packing,
    quotations,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from polycaption.llm.tokenization import IdEncoder, SpanEncoder
from polycaption.sources.parquet import read_parquet
from polycaption.sources.scratch import scratch_scope
from polycaption.sources.sinks import require_absent, write_table

Transform = Callable[[DataFrame, Namespace], DataFrame]

DOCUMENTS = argument("input", "documents with doc_id and text")
SEED = argument("--seed", "seed of all random choices", type=int, default=0)


def _table_job(*arguments: Argument) -> Callable[[Transform], Command]:
    """Wrap a DataFrame transform as a subcommand that reads ``input`` and writes ``output``."""

    def decorator(transform: Transform) -> Command:
        @wraps(transform)
        def run(spark: SparkSession, args: Namespace) -> None:
            require_absent(spark, args.output)
            with scratch_scope():
                write_table(
                    transform(read_parquet(spark, args.input), args), args.output
                )

        return Command(
            run, (*arguments, argument("output", "new folder for the result"))
        )

    return decorator


@_table_job(
    DOCUMENTS, argument("--slots", "hashes per text", type=positive, default=64), SEED
)
def fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a MinHash signature that is sensitive to word order to each document."""
    return order_minhash.with_signatures(docs, slots=args.slots, seed=args.seed)


@_table_job(
    DOCUMENTS,
    argument("--shingle-words", "words per shingle", type=positive, default=4),
    argument(
        "--max-distance", "bits in which near copies may differ", type=int, default=4
    ),
)
def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop exact and near duplicates, keeping one document per group."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


@_table_job(
    argument("input", "vectors with vec_id, embedding and label"),
    argument(
        "--threshold", "cosine from which two vectors link", type=float, default=0.98
    ),
    SEED,
)
def group_vectors(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Cluster near-duplicate vectors within each label."""
    return embedding_dedup.find_near_duplicate_vectors(
        vectors, args.threshold, seed=args.seed
    )


@_table_job(
    DOCUMENTS, argument("--min-bytes", "shortest repeat", type=positive, default=100)
)
def cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence."""
    return substring_dedup.remove_duplicate_substrings(docs, args.min_bytes)


@_table_job(
    DOCUMENTS,
    argument("labels", "doc_id and quality (0 or 1) of some of them"),
    argument(
        "--keep", "how many to draw, instead of all that look good", type=positive
    ),
    SEED,
)
def select_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Sample documents that resemble those labelled high quality."""
    labels = read_parquet(docs.sparkSession, args.labels)
    resampled = importance.select_by_quality(docs, labels, args.keep, seed=args.seed)
    return resampled.filter("selected").drop("selected")


@command(
    DOCUMENTS,
    argument("labels", "doc_id and toxic (0 or 1) of some of them"),
    argument("model", "new file for the model"),
    SEED,
)
def fit_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Fit a toxicity model on labelled documents, and save it."""
    require_absent(spark, args.model)
    docs = read_parquet(spark, args.input)
    labels = read_parquet(spark, args.labels)
    toxicity.fit_toxicity(docs, labels, seed=args.seed).save(spark, args.model)


@_table_job(DOCUMENTS, argument("model", "file written by fit-toxicity"))
def score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a toxicity probability to each document."""
    return toxicity.score_toxicity(
        docs, toxicity.ToxicityModel.load(docs.sparkSession, args.model)
    )


@_table_job(
    argument("input", "messages with message_id, sent, role and text"),
    argument("--scope", "column, such as a forum, that linked messages must agree in"),
)
def link_replies(messages: DataFrame, args: Namespace) -> DataFrame:
    """Reconstruct conversations from quoted text, and format them with the quotes removed."""
    return quotations.format_conversations(
        quotations.link_replies(messages, args.scope)
    )


@_table_job(
    DOCUMENTS,
    argument(
        "vocabulary", "local rank file of a byte-level BPE, in the format of tiktoken"
    ),
    argument(
        "--fields", "columns that make up the text, instead of its outline", nargs="+"
    ),
    argument(
        "--rule",
        "for tokens on a border",
        choices=token_counts.ATTRIBUTION_RULES,
        default="middle",
    ),
)
def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the tokens of each document by section or by field."""
    if args.fields:
        docs = token_counts.concat_fields(docs, args.fields)
    else:
        docs = docs.withColumn("sections", token_counts.infer_sections(col("text")))
    encoder = SpanEncoder.from_file(args.vocabulary)
    return token_counts.count_section_tokens(docs, encoder, args.rule)


@_table_job(
    argument("input", "documents with doc_id, source and text"),
    argument("weights", "table of source and weight"),
    argument("--words", "size of the mix, instead of that of the input", type=positive),
    argument(
        "--max-epochs", "how often a source may be repeated", type=float, default=3.0
    ),
    SEED,
)
def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Upsample and downsample documents to match the given source weights."""
    weights = read_parquet(docs.sparkSession, args.weights)
    mixed = mixing.mix_sources(
        docs, weights, args.words, args.max_epochs, seed=args.seed
    )
    return mixing.explode_epochs(mixed)


@_table_job(
    DOCUMENTS,
    argument("vocabulary", "local tokenizer file, in the JSON format of tokenizers"),
    argument("--end-id", "token that ends a document", type=int, required=True),
    argument("--tokens", "length of a sequence", type=positive, default=4096),
)
def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and write one row per training sequence."""
    encoder = IdEncoder.from_file(args.vocabulary)
    pieces = packing.tokenize_into_pieces(docs, encoder, args.tokens, args.end_id)
    return packing.pack_pieces(pieces, args.tokens).sequences()
