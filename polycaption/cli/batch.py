"""Subcommands for batch jobs."""

import pkgutil
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from polycaption.cli import options
from polycaption.cli.options import (
    argument,
    command,
    positive,
    settings_from_args,
    translator_from_args,
)
from polycaption.functions.shards import FixedCount, TargetSize
from polycaption.jobs import corpus, maintenance, reports, store_checks, translation
from polycaption.jobs.publishing import BatchSizing
from polycaption.operators.shuffle import DEFAULT_SEED
from polycaption.sources import matrices, parquet, sinks
from polycaption.sources.files import list_or_read_files
from polycaption.sources.shard_store import NamedStore, ShardStore
from polycaption.sources.versioned import VersionedTable

DATASET = argument("dataset", "folder of caption files")
STORE = argument("output", "shard store to create or resume")
CORPORA = (argument("main", "first corpus"), argument("additional", "second corpus"))
SCORES = argument("scores", "table with hash and prediction")
OUTPUT = argument("output", "folder to write; it must not exist")
TABLE = argument("table", "folder of the versioned table")
MATRICES = (
    argument("embeddings", "folder with VARIANT/img_emb and VARIANT/text_emb"),
    argument("skipped", "new folder for the list of files that cannot be used"),
)
REQUESTS = argument(
    "requests", "work queue: a .txt file, or Parquet with a request column"
)
FILES = (
    argument(
        "--files", "files to write", type=positive, default=sinks.DEFAULT_FILE_COUNT
    ),
    argument(
        "--file-mb", "write one file per so many MiB of input instead", type=positive
    ),
)
SEED = argument("--seed", "seed of the row order", type=int, default=DEFAULT_SEED)


def _resolve_num_files(spark: SparkSession, args: Namespace, *inputs: str) -> int:
    """Resolve the output file count from the ``FILES`` options."""
    return (
        sinks.estimate_file_count(spark, args.file_mb << 20, *inputs)
        if args.file_mb
        else args.files
    )


@command(
    DATASET,
    REQUESTS,
    STORE,
    options.SHARDS_OPTION,
    *options.TRANSLATION_OPTIONS,
    *options.BATCH_SIZING_OPTIONS,
)
def translate_requests(spark: SparkSession, args: Namespace) -> None:
    """Translate the shards of a labelled dataset that are requested in a work queue."""
    report = translation.translate_requests(
        spark,
        args.dataset,
        args.requests,
        args.output,
        translator_from_args(spark, args),
        settings_from_args(args),
        FixedCount(args.shards),
        BatchSizing(args.rows_per_commit, args.rows_per_task),
    )
    print(report)


@command(
    DATASET,
    STORE,
    argument("--listing", "listing of another store, whose shards are to be skipped"),
    argument("--shard-size", "rows per shard", type=positive, default=TargetSize.size),
    argument(
        "--by-file", "commit, and read the listing again, per file", action="store_true"
    ),
    argument(
        "--named",
        "write each shard as one file FILE_SHARD.parquet",
        action="store_true",
    ),
    *options.TRANSLATION_OPTIONS,
    *options.BATCH_SIZING_OPTIONS,
)
def translate_backlog(spark: SparkSession, args: Namespace) -> None:
    """Translate all unpublished shards of a dataset that has no language labels."""
    report = translation.translate_backlog(
        spark,
        args.dataset,
        args.listing,
        args.output,
        translator_from_args(spark, args),
        settings_from_args(args),
        TargetSize(args.shard_size),
        BatchSizing(args.rows_per_commit, args.rows_per_task),
        args.by_file,
        NamedStore if args.named else ShardStore,
    )
    print(report)


@command(DATASET, argument("store", "shard store to look at"), OUTPUT)
def progress(spark: SparkSession, args: Namespace) -> None:
    """Write a report of a shard store's publishing progress for each dataset file."""
    sinks.write_table(
        store_checks.get_store_progress(spark, args.dataset, args.store), args.output
    )


@command(
    DATASET,
    REQUESTS,
    argument("store", "shard store to check and repair"),
    argument("report", "new folder for the table of faults"),
    *options.TRANSLATION_OPTIONS,
    *options.BATCH_SIZING_OPTIONS,
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Find and reprocess requested shards that have missing, misplaced or duplicate rows."""
    sinks.require_absent(spark, args.report)
    issues_df = store_checks.repair_shards(
        spark,
        args.dataset,
        args.requests,
        args.store,
        translator_from_args(spark, args),
        settings_from_args(args),
        BatchSizing(args.rows_per_commit, args.rows_per_task),
    )
    sinks.write_table(issues_df, args.report)


@command(
    DATASET,
    argument("file", "name of one file of the dataset"),
    argument("start", "first row, counted from 0", type=int),
    argument("end", "row after the last", type=int),
    argument("output", "folder that gets a subfolder per file and range"),
    *options.TRANSLATION_OPTIONS,
)
def translate_range(spark: SparkSession, args: Namespace) -> None:
    """Translate a row range from a single labelled dataset file."""
    row_range = (args.dataset, args.file, args.start, args.end)
    translator = translator_from_args(spark, args)
    translation.translate_row_range(
        spark, *row_range, args.output, translator, settings_from_args(args)
    )


@command(
    *CORPORA,
    OUTPUT,
    argument(
        "--by-position",
        "match columns by their order, not their names",
        action="store_true",
    ),
    *FILES,
    SEED,
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge two corpora into one deduplicated, shuffled corpus."""
    input_paths = (args.main, args.additional)
    n_files = _resolve_num_files(spark, args, *input_paths)
    corpus.merge_corpora(
        spark, *input_paths, args.output, n_files, args.seed, args.by_position
    )


@command(argument("stores", "shard stores", nargs="+"), OUTPUT, *FILES, SEED)
def merge_stores(spark: SparkSession, args: Namespace) -> None:
    """Merge completed shards from the given stores into one deduplicated, shuffled corpus."""
    n_files = _resolve_num_files(spark, args, *args.stores)
    corpus.merge_stores(spark, args.stores, args.output, n_files, args.seed)


@command(argument("corpus", "corpus with a hash column"), SCORES, OUTPUT, *FILES)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Join aesthetic scores to a corpus."""
    n_files = _resolve_num_files(spark, args, args.corpus)
    corpus.enrich_corpus(spark, args.corpus, args.scores, args.output, n_files)


@command(
    *CORPORA,
    SCORES,
    argument("merged", "folder for the merged corpus"),
    argument("enriched", "folder for the enriched corpus"),
    *FILES,
    SEED,
)
def assemble(spark: SparkSession, args: Namespace) -> None:
    """Merge and enrich two corpora deterministically, resuming an interrupted run."""
    paths = (args.main, args.additional, args.scores, args.merged, args.enriched)
    corpus.assemble_corpus(
        spark, *paths, _resolve_num_files(spark, args, *paths[:2]), args.seed
    )


@command(
    argument("labelled", "captions with a language column"),
    argument("unlabelled", "captions without one"),
    SCORES,
    argument("release", "folder that gets a subfolder per stage"),
    *FILES,
    SEED,
    *options.TRANSLATOR_OPTIONS,
)
def release(spark: SparkSession, args: Namespace) -> None:
    """Translate, merge and score raw captions, resuming an interrupted run."""
    paths = (args.labelled, args.unlabelled, args.scores, args.release)
    n_files = _resolve_num_files(spark, args, args.labelled, args.unlabelled)
    corpus.build_release(
        spark, *paths, translator_from_args(spark, args), n_files, args.seed
    )


@command(
    argument("corpus", "corpus to profile"),
    argument("--as-stored", "do not exchange width and height", action="store_true"),
)
def stats(spark: SparkSession, args: Namespace) -> None:
    """Print a corpus's total row count and its counts by image size and caption length range."""
    reports.dataset_stats(spark, args.corpus, swap=not args.as_stored)


@command(*MATRICES)
def similarity(spark: SparkSession, args: Namespace) -> None:
    """Print the image-text similarity deciles of each variant in a directory of .npy matrices."""
    reports.compare_similarity(list_or_read_files(spark, args.embeddings), args.skipped)


@command(*MATRICES, OUTPUT)
def vectors(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory of .npy matrices to a Parquet table with one row per vector."""
    files = list_or_read_files(spark, args.embeddings)
    reports.report_skipped(files, args.skipped, need_partner=False)
    sinks.write_table(matrices.read_vectors(files), args.output)


@command(argument("folder", "folder of Parquet files"), OUTPUT)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Write a report identifying unreadable or corrupt files in a directory."""
    sinks.write_table(parquet.audit_files(spark, args.folder), args.output)


@command(
    argument("source", "folder of small files"),
    OUTPUT,
    argument("--files", "files to write", type=positive, required=True),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of small Parquet files as fewer, evenly sized files."""
    sinks.compact_files(spark, args.source, args.output, args.files)


@command(
    TABLE,
    argument("delivery", "corpus to add"),
    argument("origin", "name of the delivery"),
)
def insert(spark: SparkSession, args: Namespace) -> None:
    """Insert new pairs from an incoming batch into a versioned corpus, creating it if needed."""
    incoming_df = parquet.read_parquet(spark, args.delivery, skip_corrupt=True)
    maintenance.insert_new_pairs(
        VersionedTable(spark, args.table), incoming_df, args.origin
    )


@command(TABLE, *options.TRANSLATOR_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing English captions in a versioned corpus."""
    maintenance.backfill_translations(
        VersionedTable(spark, args.table), translator_from_args(spark, args)
    )


@command(TABLE, argument("scores", "table with hash, prediction and scored_at"))
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Update each row of a versioned corpus with the latest of its stored and incoming scores."""
    scores_df = parquet.read_parquet(spark, args.scores, skip_corrupt=True)
    maintenance.refresh_scores(VersionedTable(spark, args.table), scores_df)


def ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Resolve a ``MODULE.NAME`` argument to a query function in ``polycaption.plans``."""
    try:
        return pkgutil.resolve_name(f"polycaption.plans.{name}")
    except (AttributeError, ImportError) as error:
        raise ArgumentTypeError(f"polycaption.plans has no {name}") from error


@command(
    argument("plan", "such as shards.pending_shards", type=ready_made_query),
    argument("data_dir", "folder with the tables that the query reads"),
    OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result."""
    sinks.require_absent(spark, args.output)
    sinks.write_table(args.plan(spark, args.data_dir), args.output)
