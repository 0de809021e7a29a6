"""Column expressions for caption text and report formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    octet_length,
    replace,
    when,
)

from polycaption.functions.numeric import int_div

# Report line templates. The total is a plain row count because it is computed after deduplication.
TOTAL_LABEL = "Number of uniques"
CLOSED_RANGE_LABEL = "Number with %1$s >= %2$s and %1$s <= %3$s"
OPEN_RANGE_LABEL = "Number with %1$s >= %2$s"
MILLIONS_FORMAT = "%dM (%d)"
DECILE_LABEL = "%d%% quantile"


def piece_count(text: Column) -> Column:
    """Count tokens delimited by ASCII spaces, including empty tokens; 0 for null or empty text."""
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return when(text != "", n_spaces + 1).otherwise(0)


def has_text(text: Column) -> Column:
    """Test that the text is neither null nor empty. The result is never null."""
    return coalesce(text != "", lit(False))


def format_millions(count: Column) -> Column:
    """Format a count as whole millions plus its exact value: 1999999 becomes ``1M (1999999)``."""
    return format_string(MILLIONS_FORMAT, int_div(count, 1_000_000), count)


def range_label(field: Column, lo: Column, hi: Column) -> Column:
    """Format a range label. A null ``hi`` is open-ended; a null ``field`` gives the total label."""
    return (
        when(field.isNull(), TOTAL_LABEL)
        .when(hi.isNull(), format_string(OPEN_RANGE_LABEL, field, lo))
        .otherwise(format_string(CLOSED_RANGE_LABEL, field, lo, hi))
    )


def decile_label(decile: Column) -> Column:
    """Format a decile label: 1 becomes ``10% quantile``."""
    return format_string(DECILE_LABEL, decile * 10)
