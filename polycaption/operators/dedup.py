"""Exact deduplication. Key comparison is byte for byte and null-safe.

Every operator here is an aggregation, so each task reduces a key's duplicates to one row before the
shuffle. Even a placeholder image that fills a third of the table shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from polycaption.functions.columns import (
    columns_except,
    quote_identifiers,
    require_columns,
)
from polycaption.functions.keys import PAIR_KEY, fingerprint
from polycaption.operators.combine import union_by_name


def group_by_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by long string keys, optimized for sort-based aggregation.

    Spark's sort is fast only when the first eight bytes differ, and URLs all start with
    ``https://``. A leading hash restores that speed; the keys follow it, so grouping stays exact.
    """
    require_columns(df, *keys)
    return df.groupBy(fingerprint(keys).alias("_fingerprint"), *quote_identifiers(keys))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = PAIR_KEY,
    prefer: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep one full row per key: the first by ``prefer`` (ascending, nulls last), or else any.

    ``count_as`` adds a column with the number of input rows for each key.
    """
    deduped_df = group_by_key(df, keys).agg(
        _survivor_struct(df, keys, prefer), expr("count(*) AS _n")
    )
    count_cols = [col("_n").alias(count_as)] if count_as else []
    return deduped_df.select(*_unpack_survivor(df, keys), *count_cols)


def deduplicate_deterministic(
    df: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Keep the first row per key, ordered by all other columns. Deterministic without a row id."""
    return deduplicate(df, keys, columns_except(df, keys))


def deduplicate_new_keys(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str] = PAIR_KEY,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Like ``deduplicate``, but keep only the keys that are not in ``existing_df``.

    Both inputs feed one aggregation. Deduplicating each and then joining would shuffle both twice.
    """
    combined_df = union_by_name(
        [
            df.selectExpr("*", "false AS _known"),
            existing_df.selectExpr(*quote_identifiers(keys), "true AS _known"),
        ]
    )
    return (
        group_by_key(combined_df, keys)
        .agg(_survivor_struct(df, keys, prefer), expr("bool_or(_known) AS _known"))
        .filter("NOT _known")
        .select(*_unpack_survivor(df, keys))
    )


def _survivor_struct(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str]
) -> Column:
    """Aggregate the non-key columns as one struct, so they all come from the same surviving row."""
    row_struct = f"struct({', '.join(quote_identifiers(columns_except(df, keys)))})"
    if not prefer:
        return expr(f"first({row_struct}) AS _row")
    sort_keys = ", ".join(
        f"isnull({name}), {name}" for name in quote_identifiers(prefer)
    )
    return expr(f"min_by({row_struct}, struct({sort_keys})) AS _row")


def _unpack_survivor(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Restore the original columns from the grouping keys and the surviving row's struct."""
    non_key_cols = quote_identifiers(columns_except(df, keys))
    return [
        expr(f"_row.{name} AS {name}" if name in non_key_cols else f"{name} AS {name}")
        for name in quote_identifiers(df.columns)
    ]
