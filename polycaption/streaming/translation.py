"""Streaming translation of incoming caption files and shard requests.

Each micro-batch is translated as a static DataFrame, so all translators are supported, including
those that use joins.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from polycaption.functions.shards import FixedCount, ShardRule
from polycaption.jobs.translation import PUBLISHED_SETTINGS, process_requests
from polycaption.operators.translate import translate_labelled, translate_unlabelled
from polycaption.sources.catalog import SCHEMAS
from polycaption.sources.parquet import Paths, read_dataset
from polycaption.streaming.runtime import Schema, StreamSettings
from polycaption.translators.base import TranslationSettings, Translator


def stream_labelled(
    spark: SparkSession,
    inbox: str,
    output: str,
    translator: Translator,
    stream: StreamSettings,
    schema: Schema = SCHEMAS["captions"],
    settings: TranslationSettings = TranslationSettings(),
) -> StreamingQuery:
    """Append the translations of arriving labelled captions; unsupported languages are dropped."""
    translate = partial(translate_labelled, translator=translator, settings=settings)
    return stream.append_batches(
        stream.arrivals(spark, inbox, schema), translate, output
    )


def stream_unlabelled(
    spark: SparkSession,
    inbox: str,
    output: str,
    translator: Translator,
    stream: StreamSettings,
    schema: Schema = SCHEMAS["captions_unlabelled"],
    settings: TranslationSettings = TranslationSettings(),
) -> StreamingQuery:
    """Append the translations of incoming captions that have no language label."""
    translate = partial(translate_unlabelled, translator=translator, settings=settings)
    return stream.append_batches(
        stream.arrivals(spark, inbox, schema), translate, output
    )


def stream_requests(
    spark: SparkSession,
    inbox: str,
    dataset: Paths,
    output: str,
    translator: Translator,
    stream: StreamSettings,
    settings: TranslationSettings = PUBLISHED_SETTINGS,
    rule: ShardRule = FixedCount(),
) -> StreamingQuery:
    """Process a stream of shard requests against a static dataset, writing to a ``ShardStore``.

    The store's ledger is the only state: it makes duplicate requests and batches replayed after a
    failure idempotent. Each batch reads only the files referenced by its requests.
    """
    files = read_dataset(spark, dataset)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_requests(batch_df, files, output, translator, settings, rule)

    requests_df = stream.arrivals(spark, inbox, SCHEMAS["shard_requests"])
    return stream.start(requests_df.writeStream.foreachBatch(process_batch))
