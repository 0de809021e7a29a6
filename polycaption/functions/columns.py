"""Case-insensitive column lookup. As in Spark, ``URL`` and ``url`` name the same column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Names of the English caption column in corpus tables and published shards, respectively.
ENGLISH_COLUMN = "eng_text"
PUBLISHED_ENGLISH_COLUMN = "ENG TEXT"


class SchemaError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Sequence[str]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    """Return a top-level column by its literal name, without treating dots as struct access."""
    return col(quote_identifier(name))


def has_column(rows: DataFrame, name: str) -> bool:
    """Return whether the DataFrame has the named column, ignoring case."""
    return name.lower() in (col_name.lower() for col_name in rows.columns)


def require_columns(rows: DataFrame, *names: str) -> None:
    """Fail fast with ``SchemaError`` if any of the named columns is missing."""
    missing = [name for name in names if not has_column(rows, name)]
    if missing:
        raise SchemaError(f"missing columns {missing}; the table has {rows.columns}")


def columns_except(rows: DataFrame, names: Sequence[str]) -> list[str]:
    """Return all column names except ``names``, in schema order."""
    excluded = {name.lower() for name in names}
    return [name for name in rows.columns if name.lower() not in excluded]


def resolve_english_column(rows: DataFrame) -> str:
    """Return the name of the DataFrame's English caption column."""
    for name in (ENGLISH_COLUMN, PUBLISHED_ENGLISH_COLUMN):
        if has_column(rows, name):
            return name
    raise SchemaError(
        f"missing column {ENGLISH_COLUMN!r} or {PUBLISHED_ENGLISH_COLUMN!r}; "
        f"the table has {rows.columns}"
    )


def with_corpus_spelling(rows: DataFrame) -> DataFrame:
    """Rename ``ENG TEXT`` to ``eng_text`` unless ``eng_text`` already exists."""
    if has_column(rows, ENGLISH_COLUMN):
        return rows
    return rows.withColumnRenamed(PUBLISHED_ENGLISH_COLUMN, ENGLISH_COLUMN)
