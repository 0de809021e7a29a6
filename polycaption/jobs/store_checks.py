"""Reconcile a shard store with its source dataset to check progress and correctness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct

from polycaption.functions.shards import SHARD_KEY, output_name
from polycaption.jobs.publishing import BatchSizing
from polycaption.jobs.translation import PUBLISHED_SETTINGS, build_labelled_publisher
from polycaption.operators.backlog import filter_to_shards, requested_shards
from polycaption.operators.translate import filter_supported_rows
from polycaption.sources.parquet import Paths, read_dataset, read_lines
from polycaption.sources.scratch import materialize
from polycaption.sources.shard_store import ShardStore, open_existing_store
from polycaption.translators.base import TranslationSettings, Translator


def get_store_progress(spark: SparkSession, dataset: Paths, output: str) -> DataFrame:
    """Return a snapshot of ``n_shards`` and the published row count for each dataset file.

    ``output_names`` lists the published shards in order; ``share_done`` is 1 for a finished file.
    """
    store = open_existing_store(spark, output)
    shard_struct = struct("shard_id", output_name().alias("name"))
    published_df = (
        store.published()
        .groupBy("source_file")
        .agg(
            sort_array(collect_list(shard_struct)).alias("shards"),
            F.sum("n_rows").alias("done"),
        )
    )
    # Materialize, as Spark treats two scans of a folder as identical regardless of listing time.
    return materialize(
        read_dataset(spark, dataset)
        .file_sizes()
        .join(published_df, "source_file", "left")
        .select(
            "source_file",
            store.rule.n_shards().alias("n_shards"),
            expr("nvl(shards.name, array()) AS output_names"),
            expr("nvl(done, 0) AS n_published_rows"),
            expr("nvl(done, 0) / file_rows AS share_done"),
        )
    ).rows


def repair_shards(
    spark: SparkSession,
    dataset: Paths,
    requests_path: str,
    output: str,
    translator: Translator,
    settings: TranslationSettings = PUBLISHED_SETTINGS,
    pacing: BatchSizing = BatchSizing(),
) -> DataFrame:
    """Compare the requested shards of a labelled store to the dataset and republish mismatches.

    The check uses the stored row ids rather than the commit log; a missing shard counts as empty.
    For each shard with expected or stored rows, the result has the ``find_shard_discrepancies``
    counts, a ``repaired`` flag, and ``n_rows`` after the repair. If the repair fails, the previous
    rows remain readable.
    """
    requested = materialize(
        requested_shards(read_lines(spark, requests_path, "request"))
    )
    files = read_dataset(spark, dataset).narrowed_to(requested.rows)
    store = ShardStore(spark, output)
    publisher = build_labelled_publisher(
        files, output, translator, settings, store.rule, pacing
    )
    expected_df = filter_supported_rows(
        publisher.dataset.select(requested), translator, settings
    )
    diff_df = find_shard_discrepancies(
        expected_df, filter_to_shards(store.read(), requested.for_join())
    )
    needs_repair = expr("n_missing + n_foreign + n_repeated > 0")
    report = materialize(diff_df.withColumn("repaired", needs_repair))
    invalid_shards_df = filter_to_shards(
        publisher.dataset.plan(), report.rows.filter("repaired")
    )
    publisher.publish(invalid_shards_df, again=True)
    counts_df = store.read().groupBy(*SHARD_KEY).agg(count("*").alias("n_rows"))
    return report.rows.join(counts_df, list(SHARD_KEY), "left").fillna({"n_rows": 0})


def find_shard_discrepancies(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Count the missing, unexpected and duplicate rows in each shard, matching on ``row_id``."""
    return (
        expected_df.selectExpr(*SHARD_KEY, "row_id", "true AS is_due")
        .union(actual_df.selectExpr(*SHARD_KEY, "row_id", "false"))
        .groupBy(*SHARD_KEY, "row_id")
        .agg(expr("bool_or(is_due) AS is_due"), expr("count_if(NOT is_due) AS copies"))
        .groupBy(*SHARD_KEY)
        .agg(
            expr("count_if(copies = 0) AS n_missing"),
            expr("sum(if(is_due, 0, copies)) AS n_foreign"),
            expr("sum(greatest(copies - 1, 0)) AS n_repeated"),
        )
    )
