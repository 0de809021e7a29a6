"""Translation jobs for requested shards, a full backlog, or a single row range."""

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from polycaption.functions.columns import PUBLISHED_ENGLISH_COLUMN, require_columns
from polycaption.functions.shards import FixedCount, ShardRule, TargetSize
from polycaption.jobs.publishing import (
    BatchSizing,
    RunReport,
    ShardPublisher,
    Transform,
)
from polycaption.operators import backlog
from polycaption.operators.positions import OrderedFiles
from polycaption.operators.translate import translate_labelled, translate_unlabelled
from polycaption.session import get_shuffle_partitions
from polycaption.sources.parquet import (
    Paths,
    read_dataset,
    read_dataset_file,
    read_lines,
)
from polycaption.sources.scratch import scratch_scope
from polycaption.sources.shard_store import ShardStore
from polycaption.sources.sinks import write_stage
from polycaption.sources.storage import join_path
from polycaption.translators.base import (
    BatchTranslator,
    TranslationSettings,
    Translator,
)

log = logging.getLogger(__name__)

PUBLISHED_SETTINGS = TranslationSettings(output_col=PUBLISHED_ENGLISH_COLUMN)

# Maximum number of malformed requests to log; all of them are still counted.
MAX_LOGGED_REQUESTS = 20

# Fewer rows than this do not justify the overhead of a separate task and output file.
MIN_ROWS_PER_TASK = 256


def translate_requests(
    spark: SparkSession,
    dataset: Paths,
    requests_path: str,
    output: str,
    translator: Translator,
    settings: TranslationSettings = PUBLISHED_SETTINGS,
    rule: ShardRule = FixedCount(),
    pacing: BatchSizing = BatchSizing(),
) -> RunReport:
    """Translate the shards of a labelled dataset that are requested in a work queue.

    ``output`` is the path of a ``ShardStore``. Shards are assigned before rows in unsupported
    languages are dropped. A restart skips completed shards.
    """
    queue_df = read_lines(spark, requests_path, "request")
    files = read_dataset(spark, dataset)
    return process_requests(queue_df, files, output, translator, settings, rule, pacing)


def translate_backlog(
    spark: SparkSession,
    dataset: Paths,
    listing: str | None,
    output: str,
    translator: Translator,
    settings: TranslationSettings = PUBLISHED_SETTINGS,
    rule: ShardRule = TargetSize(),
    pacing: BatchSizing = BatchSizing(),
    by_file: bool = False,
    kind: type[ShardStore] = ShardStore,
) -> RunReport:
    """Translate all unpublished shards of an unlabelled dataset.

    A shard counts as published if it is in the ``ShardStore`` at ``output`` or in ``listing``, the
    file listing of another store. With ``by_file``, each file is one commit, and the store and
    listing are reread between commits. With ``kind=NamedStore``, each shard is written to a
    single ``FILE_SHARD.parquet`` file.
    """

    def exclude_listed_shards(shards_df: DataFrame) -> DataFrame:
        if listing is None:
            return shards_df
        listed_df = backlog.parse_listing(read_lines(spark, listing, "line"))
        return backlog.exclude_shards(shards_df, listed_df)

    with scratch_scope():
        files = read_dataset(spark, dataset)
        publisher = build_unlabelled_publisher(
            files, output, translator, settings, rule, pacing, kind
        )
        if by_file:
            publisher.publish_by_file(exclude_listed_shards)
        else:
            publisher.publish(exclude_listed_shards(publisher.dataset.plan()))
        return publisher.report


def translate_row_range(
    spark: SparkSession,
    dataset: Paths,
    file_name: str,
    start: int,
    end: int,
    output: str,
    translator: Translator,
    settings: TranslationSettings = PUBLISHED_SETTINGS,
) -> DataFrame:
    """Translate the labelled rows at ``start <= position < end`` of one dataset file.

    The result is written to ``OUTPUT/FILE/START-END``, unless already complete, and read back.
    Existing output produced with a different translator or different settings is rejected.
    """
    files = read_dataset_file(spark, dataset, file_name)
    range_path = join_path(output, quote(file_name, safe=""), f"{start}-{end}")

    def translate_range() -> DataFrame:
        range_df = files.slice(start, end)
        n_tasks = min(
            get_shuffle_partitions(spark), (end - start) // MIN_ROWS_PER_TASK + 1
        )
        return translate_labelled(range_df.repartition(n_tasks), translator, settings)

    recipe = {"dataset": dataset, **translator.recipe(settings, labelled=True)}
    write_stage(spark, range_path, recipe, translate_range)
    return spark.read.parquet(range_path)


def build_labelled_publisher(
    files: OrderedFiles,
    output: str,
    translator: Translator,
    settings: TranslationSettings = PUBLISHED_SETTINGS,
    rule: ShardRule = FixedCount(),
    pacing: BatchSizing = BatchSizing(),
) -> ShardPublisher:
    """Build a publisher that translates rows by source language and drops unsupported ones."""
    require_columns(files.rows, settings.text_col, settings.language_col)
    transform = _build_translation_transform(translator, settings, labelled=True)
    return ShardPublisher(files, rule, output, transform, pacing)


def build_unlabelled_publisher(
    files: OrderedFiles,
    output: str,
    translator: Translator,
    settings: TranslationSettings = PUBLISHED_SETTINGS,
    rule: ShardRule = TargetSize(),
    pacing: BatchSizing = BatchSizing(),
    kind: type[ShardStore] = ShardStore,
) -> ShardPublisher:
    """Build a publisher that translates all rows without specifying a source language."""
    require_columns(files.rows, settings.text_col)
    transform = _build_translation_transform(translator, settings, labelled=False)
    return ShardPublisher(files, rule, output, transform, pacing, kind)


def process_requests(
    queue_df: DataFrame,
    files: OrderedFiles,
    output: str,
    translator: Translator,
    settings: TranslationSettings = PUBLISHED_SETTINGS,
    rule: ShardRule = FixedCount(),
    pacing: BatchSizing = BatchSizing(),
) -> RunReport:
    """Publish the shards requested in the queue and report malformed requests.

    Files not referenced by any request are neither indexed nor read.
    """
    requests_df = backlog.parse_requests(queue_df)
    with scratch_scope():
        input_files = files.narrowed_to(requests_df)
        publisher = build_labelled_publisher(
            input_files, output, translator, settings, rule, pacing
        )
        invalid_df = requests_df.filter("NOT valid").select("request")
        if examples := [request for (request,) in invalid_df.take(MAX_LOGGED_REQUESTS)]:
            n_invalid = (
                len(examples)
                if len(examples) < MAX_LOGGED_REQUESTS
                else invalid_df.count()
            )
            log.warning(
                "ignoring %d malformed requests, such as %s", n_invalid, examples
            )
            publisher.report.n_invalid_requests = n_invalid
        publisher.publish(
            backlog.filter_to_shards(publisher.dataset.plan(), requests_df)
        )
        return publisher.report


def _build_translation_transform(
    translator: Translator, settings: TranslationSettings, labelled: bool
) -> Transform:
    translate_fn = translate_labelled if labelled else translate_unlabelled
    return Transform(
        lambda df: translate_fn(df, translator, settings),
        translator.recipe(settings, labelled),
        shuffles=not isinstance(translator, BatchTranslator),
    )
