"""Row-level projections and filters. They need no shuffle, and Spark pushes them to the scan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from polycaption.functions.columns import (
    column,
    resolve_english_column,
    quote_identifiers,
    require_columns,
)
from polycaption.functions.numeric import in_range

# Temporary columns often left over from manually swapping width and height.
SWAP_TEMP_COLUMNS = ("h", "w")


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns in order. All missing columns are reported in a single error."""
    require_columns(df, *names)
    return df.select(*quote_identifiers(names))


def swap_dimensions(
    df: DataFrame, width_col: str = "width", height_col: str = "height"
) -> DataFrame:
    """Swap the width and height values, dropping any leftover temporary swap columns."""
    require_columns(df, width_col, height_col)
    swap_map = {width_col.lower(): height_col, height_col.lower(): width_col}
    output_cols = [
        column(swap_map.get(name.lower(), name)).alias(name)
        for name in df.columns
        if name.lower() in swap_map or name.lower() not in SWAP_TEMP_COLUMNS
    ]
    return df.select(*output_cols)


def with_text_length(
    df: DataFrame, text_col: str | None = None, output_col: str = "lenengtext"
) -> DataFrame:
    """Add the length in code points of a text column, which defaults to the English caption."""
    return df.withColumn(
        output_col, length(column(text_col or resolve_english_column(df)))
    )


def filter_ranges(
    df: DataFrame, bounds: Mapping[str, tuple[float, float | None]]
) -> DataFrame:
    """Keep rows where ``lo <= value <= hi`` in every named column. Nulls are filtered out.

    An upper bound of None means the range is unbounded above.
    """
    for name, (lo, hi) in bounds.items():
        df = df.filter(in_range(column(name), lo, hi))
    return df
