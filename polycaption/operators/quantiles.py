"""Exact and approximate deciles.

Decile ``d`` of ``n`` values is the value at 0-based ascending position ``d * floor(n / 10)``.
There is no interpolation, and with fewer than ten values every decile is the minimum. No built-in
percentile function matches this definition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, split

from polycaption.functions.columns import column, quote_identifiers, quote_identifier
from polycaption.sources.scratch import RowCounter, StoredTable, materialize

# A bucket containing a decile is sorted in a single task; buckets above this size are split first.
MAX_SORTED_ROWS = 1_000_000
DIVISIONS = 4096
# Maximum number of per-partition sketches merged by a single task.
SKETCHES_PER_MERGE = 256

# Order-preserving log-scale buckets with data-independent boundaries: 256 per power of two.
_BUCKET_SQL = """
    CASE WHEN isnan(_value) THEN 2000000 WHEN _value = 0 THEN 0
    ELSE int(signum(_value) * least((log2(abs(double(_value))) + 1075) * 256, 1000000)) END"""
_TARGET = ("_group", "_bucket", "decile", "n", "_offset")


def exact_deciles(
    rows: DataFrame,
    value_col: str,
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return nine rows per group with ``decile``, the value count ``n`` and the exact value.

    Nulls are ignored; NaN is counted and sorts last. ``weight`` names a column of frequency
    weights. The values are materialized once and counted per bucket. Only values in buckets that
    contain a decile are shuffled and sorted.
    """
    group_aliases = [f"_group{i}" for i in range(len(group_by))]
    materialized = materialize(
        rows.select(
            *(
                column(name).alias(alias)
                for name, alias in zip(group_by, group_aliases)
            ),
            column(value_col).alias("_value"),
            (column(weight) if weight else lit(1)).alias("_weight"),
        )
    )
    values = materialized.rows.filter("_value IS NOT NULL AND _weight > 0").selectExpr(
        f"struct({', '.join([*group_aliases, '0 AS _all'])}) AS _group",
        f"{_BUCKET_SQL} AS _bucket",
        "_value",
        "_weight",
    )
    value_counts = (
        _filter_to_ranges(values, _find_decile_ranges(values))
        .groupBy("_group", "decile", "n", "_offset", "_value")
        .agg(F.sum("_weight").alias("_size"))
    )
    group_exprs = (
        f"_group.{alias} AS {name}"
        for alias, name in zip(group_aliases, quote_identifiers(group_by))
    )
    deciles = _find_part_at_offset(value_counts, "_value")
    return deciles.selectExpr(
        *group_exprs, "decile", "n", f"_value AS {quote_identifier(value_col)}"
    )


def approx_deciles(
    rows: DataFrame,
    value_col: str,
    group_by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate ``exact_deciles`` in one pass, shuffling and materializing only sketches.

    The output schema is the same. Each estimate is an input value within ``rank_error * n + 10``
    positions of the exact decile. Adjacent partitions share a sketch (Greenwald and Khanna, 2001),
    whose evenly spaced quantiles form a weighted summary of their rows. This avoids merging all
    sketches in a single task.
    """
    group_cols = quote_identifiers(group_by)
    quoted_col = quote_identifier(value_col)
    n_points = round(4 / rank_error)
    # Weight each quantile point by the number of rows between its rank and the next point's.
    weight = f"(_index + 1) * _n div {n_points} - _index * _n div {n_points}"
    summary = (
        rows.withColumn("_part", expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}"))
        .groupBy(*group_cols, "_part")
        .agg(
            F.count(quoted_col).alias("_n"),
            percentile_approx(
                quoted_col, _quantile_fractions(n_points), n_points
            ).alias("_points"),
        )
        .selectExpr(*group_cols, "_n", f"posexplode(_points) AS (_index, {quoted_col})")
        .selectExpr(*group_cols, quoted_col, f"{weight} AS _stands_for")
    )
    return exact_deciles(
        summary.filter("_stands_for > 0"), value_col, group_by, "_stands_for"
    )


def _quantile_fractions(count: int) -> Column:
    """Build the array ``[0, 1/count, 2/count, ...]`` from one literal instead of thousands."""
    return split(lit(" ".join(str(i / count) for i in range(count))), " ").cast(
        "array<double>"
    )


def _find_decile_ranges(values: DataFrame) -> StoredTable:
    """Find a value range that one task can sort, and the ``_offset`` in it, per group and decile."""
    range_aggs = [
        F.sum("_weight").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_rows"),
    ]
    buckets = (
        values.groupBy("_group", "_bucket")
        .agg(*range_aggs)
        .selectExpr("*", "sum(_size) OVER (PARTITION BY _group) AS n")
        .selectExpr("*", "explode(sequence(1, 9)) AS decile")
        .selectExpr("*", "decile * (n div 10) AS _offset")
    )
    ranges = _find_part_at_offset(buckets, "_bucket")
    while True:
        oversized_counter = RowCounter(
            f"int(_rows > {MAX_SORTED_ROWS} AND double(_low) < double(_high))"
        )
        target_ranges = materialize(oversized_counter.watch(ranges))
        if not oversized_counter.value():
            return target_ranges
        sub_bucket = expr(f"width_bucket(_value, _low, _high, {DIVISIONS}) AS _part")
        grouped = _filter_to_ranges(values, target_ranges).groupBy(*_TARGET, sub_bucket)
        ranges = _find_part_at_offset(grouped.agg(*range_aggs), "_part")


def _filter_to_ranges(values: DataFrame, target_ranges: StoredTable) -> DataFrame:
    bounds = target_ranges.select(*_TARGET, "_low", "_high")
    joined_df = values.join(bounds.for_join(), ["_group", "_bucket"])
    return joined_df.filter("_value >= _low AND _value <= _high")


def _find_part_at_offset(ranges: DataFrame, order: str) -> DataFrame:
    """Select the range containing each decile's ``_offset``, and make the offset relative to it."""
    window = Window.partitionBy("_group", "decile").orderBy(order)
    range_start = F.sum("_size").over(window) - col("_size")
    return ranges.withColumn("_offset", col("_offset") - range_start).filter(
        "_offset >= 0 AND _offset < _size"
    )
