"""Carrying a caller's rows through an operator without mixing their columns with its own."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from polycaption.functions.columns import columns_except

DOCUMENT_KEY = ["id", "version"]
_LAST_ID = (1 << 63) - 1


def document_key() -> list[Column]:
    """A key that is never null: the ``id``, with null last, and the text's hash as ``version``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_LAST_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("version"),
    ]


def row_struct() -> Column:
    """All columns as one struct named ``row``, beside which any working name is free."""
    return struct("*").alias("row")


def unpack_row(working: DataFrame, **added: Column) -> DataFrame:
    """The columns inside ``row``, followed by the added ones, which replace their namesakes."""
    kept = columns_except(working.select("row.*"), list(added))
    return working.select(
        *(col("row")[name].alias(name) for name in kept),
        *(value.alias(name) for name, value in added.items()),
    )


def text_or_empty() -> Column:
    """The ``text`` column, with null as empty."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """The text as Python can decode it: bytes that are not UTF-8 become U+FFFD."""
    return make_valid_utf8(text_or_empty())


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once per row.

    An expression that a lambda merely refers to is computed again for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
