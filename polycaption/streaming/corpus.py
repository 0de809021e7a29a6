"""Streaming queries that incrementally update a corpus, its scores and its report."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from polycaption.functions.keys import PAIR_KEY, digest
from polycaption.jobs.maintenance import upsert_scores
from polycaption.operators.joins import prefilter_by_join_keys
from polycaption.operators.profile import corpus_report
from polycaption.operators.projection import select_columns
from polycaption.operators.scores import join_scores
from polycaption.session import ship_package
from polycaption.sources.catalog import CORPUS_SCHEMA, SCHEMAS
from polycaption.sources.parquet import Paths, read_parquet
from polycaption.sources.scratch import materialize
from polycaption.sources.versioned import VersionedTable
from polycaption.streaming.runtime import Schema, StreamSettings


def stream_merge(
    spark: SparkSession,
    input_dirs: Sequence[str],
    output_dir: str,
    stream: StreamSettings,
    schema: Schema = CORPUS_SCHEMA,
) -> StreamingQuery:
    """Union the input streams and append the first occurrence of each URL and caption pair.

    Duplicates can arrive arbitrarily late, so state cannot be expired with a watermark. The state
    store holds a 32-byte digest per pair instead of the two strings.
    """
    ship_package(spark)
    df = reduce(
        DataFrame.union, (stream.arrivals(spark, path, schema) for path in input_dirs)
    )
    keyed_df = df.withColumn("_pair", digest(PAIR_KEY))
    prededuped_df = keyed_df.filter(
        arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()("_pair")
    )
    return stream.append_stateful(
        prededuped_df.dropDuplicates(["_pair"]).drop("_pair"), output_dir
    )


def _is_first_occurrence(pairs: pa.Array) -> pa.Array:
    """Flag the first occurrence of each pair in an Arrow batch. Only digests are sent to Python.

    Streaming deduplication has no map-side partial aggregation, so it would otherwise shuffle every
    duplicate of a placeholder to the same task.
    """
    return pc.equal(pc.index_in(pairs, pairs), pa.array(range(len(pairs)), pa.int32()))


def stream_enrich(
    spark: SparkSession,
    input_dir: str,
    score_paths: Paths,
    output_dir: str,
    stream: StreamSettings,
    schema: Schema = CORPUS_SCHEMA,
) -> StreamingQuery:
    """Join incoming corpus rows with their scores and write each micro-batch to ``batch=N``.

    Each micro-batch scans the scores once and materializes those matching its hashes, so a small
    batch does not shuffle the entire score table.
    """
    scores_df = select_columns(
        read_parquet(spark, score_paths, skip_corrupt=True), "hash", "prediction"
    )

    def enrich_batch(df: DataFrame) -> DataFrame:
        return join_scores(
            df, materialize(prefilter_by_join_keys(scores_df, df, ["hash"])).rows
        )

    return stream.append_batches(
        stream.arrivals(spark, input_dir, schema), enrich_batch, output_dir
    )


def stream_scores(
    spark: SparkSession,
    input_dir: str,
    table: VersionedTable,
    stream: StreamSettings,
    schema: Schema = SCHEMAS["aesthetic_scores"],
) -> StreamingQuery:
    """Upsert incoming scores into a table holding the latest score for each hash.

    The latest score is kept regardless of arrival order, so late data and batch replays are safe.
    """

    def upsert_batch(scores_df: DataFrame, _batch_id: int) -> None:
        upsert_scores(table, scores_df)

    return stream.start(
        stream.arrivals(spark, input_dir, schema).writeStream.foreachBatch(upsert_batch)
    )


def stream_report(
    spark: SparkSession,
    input_dir: str,
    report_table: VersionedTable,
    stream: StreamSettings,
    schema: Schema = CORPUS_SCHEMA,
) -> StreamingQuery:
    """Write the cumulative corpus report after each micro-batch.

    The aggregation state is a single row of sixteen counters.
    """

    def write_report(batch_df: DataFrame, _batch_id: int) -> None:
        report_table.replace(batch_df)

    report_df = corpus_report(stream.arrivals(spark, input_dir, schema))
    return stream.start(
        report_df.writeStream.outputMode("complete").foreachBatch(write_report)
    )
