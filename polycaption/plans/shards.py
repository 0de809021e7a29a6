"""Queries that plan shards and reconcile the plan with the work queue and the output store."""

from pyspark.sql import DataFrame, SparkSession

from polycaption.functions.shards import (
    SHARD_KEY,
    FixedCount,
    TargetSize,
    output_name,
    request_name,
)
from polycaption.jobs.publishing import ShardPublisher
from polycaption.operators import backlog, sharding
from polycaption.plans import inputs, sql
from polycaption.sources.catalog import load
from polycaption.sources.scratch import materialize, create_scratch_path
from polycaption.translators import TranslationSettings

_ROW_BOUNDS = (
    "count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id"
)
_OUTPUT_NAME = "source_file || '_' || shard_id || '.parquet' AS output_name"


def shard_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled caption a position within its file and one of 360 shard IDs."""
    sharded = sharding.assign_shards(
        inputs.load_labelled_files(spark, data_dir), FixedCount()
    )
    return sharded.select("row_id", "source_file", "position", "shard_id")


SHARD_BY_COUNT_SQL = (
    f"SELECT row_id, source_file, position, shard_id FROM {sql.LABELLED_SHARDS}"
)


def shard_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the shards of the unlabelled files for target sizes of 50,000 and 100 rows."""
    return sharding.compare_target_sizes(
        inputs.load_unlabelled_files(spark, data_dir), (50_000, 100)
    )


SHARD_BY_SIZE_SQL = f"""
    SELECT target_size, source_file, shard_id, {_ROW_BOUNDS}, {_OUTPUT_NAME}
    FROM (
        SELECT 50000 AS target_size, * FROM {sql.unlabelled_shards_sql(50_000)}
        UNION ALL SELECT 100, * FROM {sql.unlabelled_shards_sql(100)})
    GROUP BY target_size, source_file, shard_id"""


def split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each unlabelled shard into 16 named row ranges, with any remainder in the last."""
    return sharding.split_ranges(
        inputs.load_unlabelled_files(spark, data_dir), TargetSize()
    )


SPLIT_RANGES_SQL = f"""
    SELECT source_file, shard_id, least(p // greatest(1, m // 16), 15)::INT AS range_no,
        min(p) || '-' || (max(p) + 1) AS part_name, {_ROW_BOUNDS}
    FROM (
        SELECT *, row_number() OVER (shard ORDER BY row_id) - 1 AS p, count(*) OVER shard AS m
        FROM {sql.unlabelled_shards_sql()} WINDOW shard AS (PARTITION BY source_file, shard_id))
    GROUP BY ALL"""


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rows at positions [100, 1100) of each labelled file."""
    return inputs.load_labelled_files(spark, data_dir).slice(100, 1100)


SLICE_ROWS_SQL = f"""
    SELECT * EXCLUDE (shard_id) FROM {sql.LABELLED_SHARDS}
    WHERE position >= 100 AND position < 1100"""


def shard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work queue request name and output file name of each labelled shard."""
    plan = sharding.plan_shards(
        inputs.load_labelled_files(spark, data_dir).file_sizes(), FixedCount()
    )
    return plan.select(
        *SHARD_KEY, request_name().alias("request"), output_name().alias("output_name")
    )


SHARD_NAMES_SQL = f"""
    SELECT DISTINCT source_file, shard_id, source_file || ':' || shard_id AS request, {_OUTPUT_NAME}
    FROM {sql.LABELLED_SHARDS}"""


def select_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the labelled captions belonging to the shards requested in the work queue."""
    requested = materialize(
        backlog.requested_shards(load(spark, data_dir, "shard_requests"))
    )
    files = inputs.load_labelled_files(spark, data_dir).narrowed_to(requested.rows)
    return sharding.ShardedDataset(files, FixedCount()).select(requested)


SELECT_SHARDS_SQL = f"SELECT * FROM {sql.REQUESTED_CAPTIONS}"


def write_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unlabelled captions unchanged, as one output per file and shard."""
    files = inputs.load_unlabelled_files(spark, data_dir)
    publisher = ShardPublisher(
        files, TargetSize(), create_scratch_path(spark, "shards")
    )
    publisher.publish(publisher.dataset.plan())
    return publisher.store.read()


WRITE_SHARDS_SQL = f"SELECT * FROM {sql.unlabelled_shards_sql()}"


def parse_shard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw work queue into file names and shard IDs, flagging malformed requests."""
    return backlog.parse_requests(load(spark, data_dir, "shard_requests"))


PARSE_SHARD_REQUESTS_SQL = f"SELECT * FROM {sql.PARSED_REQUESTS}"


def parse_output_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published shards from a raw listing of the output store."""
    return backlog.listed_shards(load(spark, data_dir, "output_listing"))


PARSE_OUTPUT_LISTING_SQL = f"SELECT * FROM {sql.LISTED_SHARDS}"


def audit_shard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each requested shard and flag requests that match no rows."""
    queue = load(spark, data_dir, "shard_requests")
    return backlog.audit_requests(
        queue, inputs.load_labelled_files(spark, data_dir), FixedCount()
    )


AUDIT_SHARD_REQUESTS_SQL = f"""
    SELECT source_file, shard_id, n_requests, coalesce(n, 0) AS n_rows,
        CASE WHEN source_file NOT IN (SELECT source_file FROM captions) THEN 'unknown_file'
            WHEN shard_id > 359 THEN 'out_of_range'
            WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status
    FROM (
        SELECT source_file, shard_id, count(*) AS n_requests
        FROM {sql.PARSED_REQUESTS} WHERE valid GROUP BY ALL)
    LEFT JOIN (SELECT source_file, shard_id, count(*) AS n FROM {sql.LABELLED_SHARDS} GROUP BY ALL)
        USING (source_file, shard_id)"""


def plan_missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build queue entries for all labelled shards that have not been requested yet."""
    queue = load(spark, data_dir, "shard_requests")
    return backlog.missing_requests(
        queue, inputs.load_labelled_files(spark, data_dir), FixedCount()
    )


PLAN_MISSING_REQUESTS_SQL = f"""
    SELECT source_file, shard_id, source_file || ':' || shard_id AS request, count(*) AS n_rows
    FROM {sql.LABELLED_SHARDS} ANTI JOIN {sql.PARSED_REQUESTS} USING (source_file, shard_id)
    GROUP BY ALL"""


def pending_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unlabelled shards that are pending translation."""
    listing = load(spark, data_dir, "output_listing")
    return backlog.pending_shards(
        listing, inputs.load_unlabelled_files(spark, data_dir), TargetSize()
    )


PENDING_SHARDS_SQL = f"""
    SELECT source_file, shard_id, {_ROW_BOUNDS}, {_OUTPUT_NAME}
    FROM {sql.PENDING_CAPTIONS} GROUP BY ALL"""


def translation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publishing progress and the number of stale outputs per unlabelled file."""
    listing = load(spark, data_dir, "output_listing")
    return backlog.summarise_progress(
        listing, inputs.load_unlabelled_files(spark, data_dir), TargetSize()
    )


TRANSLATION_PROGRESS_SQL = f"""
    WITH listed AS {sql.LISTED_SHARDS},
    files AS (
        SELECT source_file, count(DISTINCT shard_id) AS n_shards, count(*) AS n_rows,
            count(DISTINCT shard_id) FILTER (WHERE n_lines > 0) AS n_published_shards,
            count(n_lines) AS n_published_rows, count(n_lines) / count(*) AS share_done
        FROM {sql.unlabelled_shards_sql()} LEFT JOIN listed USING (source_file, shard_id)
        GROUP BY source_file)
    SELECT *, (
        SELECT count(*) FROM listed
        WHERE listed.source_file = files.source_file AND shard_id >= n_shards) AS n_stale
    FROM files"""


def shard_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected output row count and translation batch count per labelled shard."""
    return sharding.shard_yield(
        inputs.load_labelled_files(spark, data_dir),
        FixedCount(),
        inputs.languages(spark, data_dir),
        TranslationSettings().labelled_batch_size,
    )


SHARD_YIELD_REPORT_SQL = f"""
    SELECT source_file, shard_id, sum(n)::BIGINT AS n_rows,
        sum(if(kept, n, 0))::BIGINT AS n_kept, sum(if(kept, 0, n))::BIGINT AS n_dropped,
        count(*) FILTER (WHERE kept) AS n_languages,
        sum(if(kept, ceil(n_texts / 10), 0))::BIGINT AS n_batches
    FROM (
        SELECT source_file, shard_id, language, {sql.IS_SUPPORTED_LANGUAGE} AS kept, count(*) AS n,
            count(*) FILTER (WHERE text <> '') AS n_texts
        FROM {sql.LABELLED_SHARDS} GROUP BY source_file, shard_id, language)
    GROUP BY ALL"""
