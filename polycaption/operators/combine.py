"""DataFrame union helpers. None of them deduplicate or shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from polycaption.functions.columns import SchemaError


def union_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames by column position, using the column names of ``first``."""
    if len(first.columns) != len(second.columns):
        raise SchemaError(
            f"different numbers of columns: {first.columns} and {second.columns}"
        )
    return first.union(second)


def require_same_columns(first: DataFrame, second: DataFrame) -> None:
    """Raise ``SchemaError`` unless two DataFrames have the same column names, in any order."""
    mismatched = {name.lower() for name in first.columns} ^ {
        name.lower() for name in second.columns
    }
    if mismatched:
        raise SchemaError(
            f"columns {sorted(mismatched)} are in only one of the two tables"
        )


def union_same_columns(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, requiring both to have the same columns."""
    require_same_columns(first, second)
    return first.unionByName(second)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str = "origin"
) -> DataFrame:
    """Apply ``union_by_name``, prepending a column with the name of each row's source table."""
    return union_by_name(
        [df.select(lit(name).alias(label_col), "*") for name, df in tables.items()]
    )
