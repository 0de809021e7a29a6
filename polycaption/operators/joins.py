"""Joins between potentially large tables, with salting for skew and broadcasts for small sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from polycaption.functions.columns import column, quote_identifiers, quote_identifier
from polycaption.functions.keys import fingerprint
from polycaption.session import get_shuffle_partitions
from polycaption.sources.scratch import StoredTable, materialize

# Hot keys are detected from a sample. This affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# A hot key is split so that each salt bucket is about a quarter the size of an average partition.
PIECES_PER_TASK = 4


def prefilter_by_join_keys(
    large_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Before a join, drop rows of ``large_df`` whose join key is definitely not in ``other_df``.

    If the key hashes of ``other_df`` are small enough to broadcast, this takes one scan and avoids
    shuffling the whole corpus for a small delivery. Otherwise ``large_df`` is returned unfiltered.
    """
    key_hash = fingerprint(keys)
    # Equal values have equal hashes only if they have the same type.
    key_schema = large_df.select(*quote_identifiers(keys)).schema.toNullable()
    other_hashes = materialize(
        other_df.to(key_schema).select(key_hash.alias("_partner")).distinct()
    )
    if not other_hashes.is_small():
        return large_df
    return large_df.join(
        other_hashes.for_join(), key_hash == col("_partner"), "left_semi"
    )


def hot_keys(rows: DataFrame, key: str) -> StoredTable:
    """Find each non-null ``_hot_key`` too frequent for one task, and its salt count ``_pieces``."""
    key_counts = (
        rows.select(column(key).alias("_hot_key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("_hot_key")
        .count()
    )
    total_buckets = PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    n_salts = ceil(
        col("count") * total_buckets / key_counts.agg(F.sum("count")).scalar()
    )
    return materialize(
        key_counts.filter(f"_hot_key IS NOT NULL AND count >= {MIN_SAMPLED_ROWS}")
        .select("_hot_key", n_salts.cast("int").alias("_pieces"))
        .filter("_pieces > 1")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    unique_right: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, key, how)`` with salted hot keys, for an inner or a left join.

    Rows with a hot key are spread across several tasks, and matching rows from the other side are
    replicated to each. Left rows with a null key are also spread. Set ``unique_right`` if the key
    is unique on the right, to skip sampling that side. If the right side is small enough for Spark
    to broadcast, nothing is shuffled or sampled.

    Adaptive query execution (AQE) does not cover this: it cannot split the right side of a left
    join, or any join that is fed by an aggregation.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    key_col = column(key)
    right = right.filter(key_col.isNotNull())
    if _is_broadcast_by_spark(right):
        return left.join(right, key, how)
    if how == "inner":
        left = left.filter(key_col.isNotNull())
    right_hot_keys = None if unique_right else hot_keys(right, key)
    left, right = _salt_hot_keys(
        left, right, key_col, hot_keys(left, key), "_left_salt"
    )
    right = right.drop("_pieces")
    if right_hot_keys is None or not right_hot_keys.n_rows:
        return left.join(right, [key, "_left_salt"], how).drop("_left_salt")
    right, left = _salt_hot_keys(right, left, key_col, right_hot_keys, "_right_salt")
    salt_cols = ["_left_salt", "_right_salt"]
    joined_df = left.join(
        right.withColumn("_matched", lit(True)), [key, *salt_cols], how
    )
    # Drop replicated left rows whose salt bucket has no right rows; their key is known to match.
    return joined_df.filter("_matched OR _pieces IS NULL").drop(
        *salt_cols, "_matched", "_pieces"
    )


def lookup_join(
    rows: DataFrame, lookup: StoredTable, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table with unique keys: broadcast if its measured size is small, else salt."""
    if lookup.is_small():
        return rows.join(broadcast(lookup.rows), key, how)
    return salted_join(rows, lookup.rows, key, how, unique_right=True)


def range_join(
    rows: DataFrame, ranges: StoredTable, key: str, value_col: str
) -> DataFrame:
    """Join each row to the range ``[_low, _high]`` that has the same key and contains its value.

    Values must be integers, and a key's ranges must not overlap. Bin widths grow by a factor of 16
    per level, and each range uses the finest level at which it spans at most two bins. A bin then
    holds at most 17 ranges, so this is an equi-join with few candidates regardless of value skew.
    """
    width = f"nvl(try_subtract(_high, _low), {2**63 - 1}L)"
    with_level = ranges.select(
        "*", expr(f"least((length(bin({width})) + 3) div 4 * 4, 63) AS _grid")
    )
    levels = [
        level for (level,) in with_level.rows.select("_grid").distinct().collect()
    ]
    bins_expr = (
        "explode(sequence(shiftright(_low, int(_grid)), shiftright(_high, int(_grid))))"
    )
    probe_df = rows.withColumn(
        "_grid", explode(lit(levels).cast("array<bigint>"))
    ).withColumn(
        "_cell", expr(f"shiftright(bigint({quote_identifier(value_col)}), int(_grid))")
    )
    binned_ranges = with_level.select("*", expr(f"{bins_expr} AS _cell"))
    return (
        probe_df.join(binned_ranges.for_join(), [key, "_grid", "_cell"])
        .filter(column(value_col).between(col("_low"), col("_high")))
        .drop("_grid", "_cell")
    )


def _is_broadcast_by_spark(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: Column,
    hot_key_table: StoredTable,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each row of ``skewed_df``, and replicate each ``other_df`` row per salt of its key.

    The salt is derived from the input partition id. Unlike a row hash, this separates identical
    rows, and unlike a random number, it is stable across task retries. Replicated rows also get
    their key's salt count in ``_pieces``, which is null unless the key is hot.
    """

    def with_salt_count(rows: DataFrame) -> DataFrame:
        if not hot_key_table.n_rows:
            return rows.withColumn("_pieces", lit(None).cast("int"))
        return rows.join(hot_key_table.for_join(), key == col("_hot_key"), "left").drop(
            "_hot_key"
        )

    n_salts = coalesce("_pieces", lit(1))
    row_salt = when(key.isNull(), col(salt_col)).otherwise(pmod(salt_col, n_salts))
    skewed_df = with_salt_count(skewed_df.withColumn(salt_col, spark_partition_id()))
    return (
        skewed_df.withColumn(salt_col, row_salt).drop("_pieces"),
        with_salt_count(other_df).withColumn(
            salt_col, explode(sequence(lit(0), n_salts - 1))
        ),
    )
