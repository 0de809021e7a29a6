"""Subcommands for streaming jobs that watch a directory for new Parquet files."""

from argparse import Namespace

from pyspark.sql import SparkSession

from polycaption.cli import options
from polycaption.cli.options import (
    argument,
    command,
    positive,
    settings_from_args,
    translator_from_args,
)
from polycaption.functions.shards import FixedCount
from polycaption.jobs.maintenance import consolidate_scores
from polycaption.sources.catalog import CORPUS_SCHEMA, SCHEMAS
from polycaption.sources.versioned import VersionedTable
from polycaption.streaming import corpus, similarity, translation
from polycaption.streaming.runtime import StreamSettings

INBOX = argument("inbox", "folder into which files arrive")
CORPUS_COLUMNS = argument(
    "--schema", "columns of the files, in DDL", default=CORPUS_SCHEMA
)
STREAM = (
    argument("output", "folder to create or continue"),
    argument(
        "checkpoint", "folder on shared storage that records the stream's progress"
    ),
    argument(
        "--interval", "keep running and look for files this often, such as '5 minutes'"
    ),
    argument(
        "--files-per-batch",
        "most files per batch",
        type=positive,
        default=StreamSettings.files_per_batch,
    ),
)


@command(
    INBOX,
    *STREAM,
    argument(
        "--unlabelled", "the captions have no language label", action="store_true"
    ),
    argument(
        "--schema",
        "columns of the files in DDL, if not those of the usual caption table",
    ),
    *options.TRANSLATION_OPTIONS,
)
def stream_translate(spark: SparkSession, args: Namespace) -> None:
    """Translate caption files as they arrive."""
    start_stream = (
        translation.stream_unlabelled
        if args.unlabelled
        else translation.stream_labelled
    )
    schema = (
        args.schema or SCHEMAS["captions_unlabelled" if args.unlabelled else "captions"]
    )
    translator = translator_from_args(spark, args)
    settings = settings_from_args(args)
    query = start_stream(
        spark,
        args.inbox,
        args.output,
        translator,
        _stream_settings_from_args(args),
        schema,
        settings,
    )
    query.awaitTermination()


@command(
    INBOX,
    argument("dataset", "folder of labelled caption files"),
    *STREAM,
    options.SHARDS_OPTION,
    *options.TRANSLATION_OPTIONS,
)
def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Consume a stream of shard requests, translating each requested shard once."""
    translation.stream_requests(
        spark,
        args.inbox,
        args.dataset,
        args.output,
        translator_from_args(spark, args),
        _stream_settings_from_args(args),
        settings_from_args(args),
        FixedCount(args.shards),
    ).awaitTermination()


@command(
    argument("inboxes", "folders into which files arrive", nargs="+"),
    *STREAM,
    CORPUS_COLUMNS,
)
def stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge incoming files into a deduplicated corpus."""
    query = corpus.stream_merge(
        spark, args.inboxes, args.output, _stream_settings_from_args(args), args.schema
    )
    query.awaitTermination()


@command(
    INBOX, argument("scores", "table with hash and prediction"), *STREAM, CORPUS_COLUMNS
)
def stream_enrich(spark: SparkSession, args: Namespace) -> None:
    """Join aesthetic scores to corpus rows as they arrive."""
    paths = (args.inbox, args.scores, args.output)
    corpus.stream_enrich(
        spark, *paths, _stream_settings_from_args(args), args.schema
    ).awaitTermination()


@command(INBOX, *STREAM)
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain a versioned table of the latest score per hash."""
    table = VersionedTable(spark, args.output)
    corpus.stream_scores(
        spark, args.inbox, table, _stream_settings_from_args(args)
    ).awaitTermination()
    consolidate_scores(table)


@command(INBOX, *STREAM, CORPUS_COLUMNS)
def stream_stats(spark: SparkSession, args: Namespace) -> None:
    """Maintain a versioned table of cumulative statistics for all ingested corpus files."""
    report_table = VersionedTable(spark, args.output)
    corpus.stream_report(
        spark, args.inbox, report_table, _stream_settings_from_args(args), args.schema
    ).awaitTermination()


@command(
    argument("images", "folder into which image vectors arrive"),
    argument("texts", "folder into which text vectors arrive"),
    *STREAM,
)
def stream_similarity(spark: SparkSession, args: Namespace) -> None:
    """Compute image-text similarity from separate streams of image and text embeddings."""
    query = similarity.stream_similarity(
        spark, args.images, args.texts, args.output, _stream_settings_from_args(args)
    )
    query.awaitTermination()


def _stream_settings_from_args(args: Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.files_per_batch, args.interval)
