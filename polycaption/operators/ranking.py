"""Exact ranks within groups of any size.

A window partitioned by group would sort each group in a single task. Instead, rows are
range-partitioned into sorted buckets. A row's rank is its offset within its bucket plus the number
of rows in its group's preceding buckets.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from polycaption.functions.columns import column, quote_identifiers
from polycaption.sources.scratch import StoredTable, materialize


def assign_range_buckets(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort the rows, adding a range partition id ``_bucket`` and a sequential ``_serial`` in each.

    Spark resamples the partition boundaries every time it runs a sort, so the result is
    materialized to keep buckets stable downstream. Sampling also runs the last stage of ``df``
    twice; materialize the input first if that stage is expensive.
    """
    bucketed_df = df.orderBy(*quote_identifiers(sort_cols)).selectExpr(
        "*",
        "spark_partition_id() AS _bucket",
        "monotonically_increasing_id() AS _serial",
    )
    return materialize(bucketed_df).rows


def bucket_spans(
    bucketed_df: DataFrame, group_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute the minimum serial (``_first``), size and offset for each group and bucket.

    ``_size``, ``_before`` and ``_total`` sum the SQL expression ``weight`` over the bucket, the
    group's preceding buckets and the whole group. The window processes only one row per bucket.
    """
    window = Window.partitionBy(*quote_identifiers(group_by))
    return (
        bucketed_df.groupBy(*quote_identifiers(group_by), "_bucket")
        .agg(expr("min(_serial) AS _first"), expr(f"sum({weight}) AS _size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(window.orderBy("_bucket"))
                - col("_size"),
                "_total": F.sum("_size").over(window),
            }
        )
    )


def join_spans(
    bucketed_df: DataFrame, spans: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join rows to their spans on group and bucket, using null-safe equality.

    The spans are materialized to measure their size, so they can usually be broadcast to avoid
    reshuffling the rows.
    """
    aliases = {name: f"_key{i}" for i, name in enumerate([*group_by, "_bucket"])}
    join_conditions = (
        column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    lookup_df = materialize(spans.withColumnsRenamed(aliases)).for_join()
    return bucketed_df.join(lookup_df, reduce(operator.and_, join_conditions)).drop(
        *aliases.values()
    )


def with_rank(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, ascending: nulls first, NaN last.

    End ``order_by`` with a unique tiebreaker. This makes the result deterministic and allows equal
    values to be split across buckets.
    """
    bucketed_df = assign_range_buckets(df, [*group_by, *order_by])
    return join_spans(
        bucketed_df, bucket_spans(bucketed_df, group_by), group_by
    ).selectExpr(
        *quote_identifiers(df.columns), "_before + _serial - _first AS position"
    )


def with_running_total(
    table: StoredTable, order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add ``_before``, the running total of the SQL ``weight``, excluding the current row.

    ``order_by`` must be a unique key. A table small enough to broadcast is processed in one task.
    """
    columns = quote_identifiers(table.rows.columns)
    order_sql = ", ".join(quote_identifiers(order_by))
    if table.is_small():
        prefix_sum = (
            f"sum({weight}) OVER (PARTITION BY _task ORDER BY {order_sql}) - {weight}"
        )
        coalesced_df = table.rows.coalesce(1).withColumn("_task", spark_partition_id())
        return coalesced_df.selectExpr(*columns, f"{prefix_sum} AS _before")
    bucketed_df = assign_range_buckets(table.rows, order_by)
    prefix_sum = f"_before + sum({weight}) OVER (PARTITION BY _bucket ORDER BY _serial) - {weight}"
    joined_df = join_spans(bucketed_df, bucket_spans(bucketed_df, (), weight), ())
    return joined_df.selectExpr(*columns, f"{prefix_sum} AS _before")
