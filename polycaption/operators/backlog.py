"""Track requested, published and pending shards. Queues and listings are tables of raw strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from polycaption.functions.shards import (
    SHARD_KEY,
    FixedCount,
    ShardRule,
    parse_listing_shard,
    request_name,
    parse_request_shard,
)
from polycaption.operators.positions import OrderedFiles
from polycaption.operators.sharding import shard_bounds, plan_shards


def parse_requests(queue: DataFrame) -> DataFrame:
    """Parse each ``request`` into ``source_file`` and ``shard_id``, and add a ``valid`` flag."""
    parsed_df = queue.select("request", *parse_request_shard(col("request")))
    return parsed_df.selectExpr("*", "shard_id IS NOT NULL AS valid")


def requested_shards(queue: DataFrame) -> DataFrame:
    """Return the distinct shards referenced by valid requests, with ``n_requests``."""
    valid_df = parse_requests(queue).filter("valid")
    return valid_df.groupBy(*SHARD_KEY).agg(expr("count(*) AS n_requests"))


def parse_listing(listing: DataFrame) -> DataFrame:
    """Parse each listing ``line`` that references a shard into ``source_file`` and ``shard_id``."""
    return listing.select(*parse_listing_shard(col("line"))).filter(
        "shard_id IS NOT NULL"
    )


def listed_shards(listing: DataFrame) -> DataFrame:
    """Return the distinct shards in a storage listing, with ``n_lines``."""
    return parse_listing(listing).groupBy(*SHARD_KEY).agg(expr("count(*) AS n_lines"))


def filter_to_shards(df: DataFrame, shards: DataFrame) -> DataFrame:
    """Keep the rows in the given shards. Duplicates in ``shards`` do not duplicate rows."""
    return df.join(shards, list(SHARD_KEY), "left_semi")


def exclude_shards(df: DataFrame, shards: DataFrame) -> DataFrame:
    """Drop the rows in the given shards, using an exact match on the full name."""
    return df.join(shards, list(SHARD_KEY), "left_anti")


def audit_requests(
    queue: DataFrame, files: OrderedFiles, rule: FixedCount
) -> DataFrame:
    """Report each requested shard's row count, with a ``status`` that explains a zero count."""
    status = (
        "CASE WHEN file_rows IS NULL THEN 'unknown_file'"
        f" WHEN shard_id >= {rule.count:d} THEN 'out_of_range'"
        " WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status"
    )
    return (
        requested_shards(queue)
        .join(files.file_sizes(), "source_file", "left")
        .withColumn("n_rows", coalesce(rule.shard_rows(), lit(0)))
        .selectExpr(*SHARD_KEY, "n_requests", "n_rows", status)
    )


def missing_requests(
    queue: DataFrame, files: OrderedFiles, rule: ShardRule
) -> DataFrame:
    """Return a queue entry for every non-empty shard that has no valid request."""
    unrequested_df = exclude_shards(
        plan_shards(files.file_sizes(), rule), requested_shards(queue)
    )
    return unrequested_df.select(*SHARD_KEY, request_name().alias("request"), "n_rows")


def pending_shards(
    listing: DataFrame, files: OrderedFiles, rule: ShardRule
) -> DataFrame:
    """Return the shards missing from the listing, with their row bounds and output names."""
    return exclude_shards(shard_bounds(files, rule), listed_shards(listing))


def summarise_progress(
    listing: DataFrame, files: OrderedFiles, rule: ShardRule
) -> DataFrame:
    """Report publishing progress per file, and count stale outputs matching none of its shards."""
    return (
        files.file_sizes()
        .withColumn("n_shards", rule.n_shards())
        .join(listed_shards(listing), "source_file", "left")
        .groupBy("source_file", "n_shards", col("file_rows").alias("n_rows"))
        .agg(
            expr("count_if(shard_id < n_shards) AS n_published_shards"),
            F.sum(rule.shard_rows()).alias("n_published_rows"),
            (F.sum(rule.shard_rows()) / col("file_rows")).alias("share_done"),
            expr("count_if(shard_id >= n_shards) AS n_stale"),
        )
    )
