"""Profile image sizes and caption lengths, each with one scan and one small aggregation."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, length, lit

from polycaption.functions.columns import (
    column,
    resolve_english_column,
    quote_identifiers,
    require_columns,
)
from polycaption.functions.text import format_millions, range_label
from polycaption.operators.quantiles import approx_deciles

# Bin edges for the corpus report: pixels for image sizes, code points for caption lengths.
SIZE_EDGES = (0, 128, 256, 512, 1024)
LENGTH_EDGES = (0, 25, 50, 100, 150)


class HistogramField(NamedTuple):
    """A numeric expression to profile and its ascending bin edges.

    Bins include both edges, and the last bin has no upper bound. A value on an inner edge is
    therefore counted twice; nulls and values below the first edge are not counted.
    """

    name: str
    value: Column
    edges: Sequence[float]


def report_fields(corpus: DataFrame, swap: bool = True) -> list[HistogramField]:
    """Return the histogram fields for the corpus report.

    The crawl data has its width and height columns swapped, so by default the report swaps them
    back.
    """
    require_columns(corpus, "width", "height")
    width_col, height_col = ("height", "width") if swap else ("width", "height")
    return [
        HistogramField("WIDTH", col(width_col), SIZE_EDGES),
        HistogramField("HEIGHT", col(height_col), SIZE_EDGES),
        HistogramField(
            "lenengtext", length(column(resolve_english_column(corpus))), LENGTH_EDGES
        ),
    ]


def range_histogram(
    df: DataFrame,
    fields: Sequence[HistogramField],
    group_by: Sequence[str] = (),
    measures: Mapping[str, str] | None = None,
    with_total: bool = False,
) -> DataFrame:
    """Compute ``n_rows`` per group, ``field`` and bin ``[lo, hi]``. Supports streaming input.

    ``measures`` replaces the count with named SQL aggregates. Empty bins return 0.
    ``with_total`` prepends a total row with a null ``field``.
    """
    measures = measures or {"n_rows": "count(*)"}

    def build_bin_struct(
        field_index: int | None, lo: float | None, hi: float | None, predicate: str
    ) -> str:
        agg_exprs = (
            f"nvl({sql} FILTER (WHERE {predicate}), 0) AS {name}"
            for name, sql in measures.items()
        )
        bounds = (
            f"{_number(field_index)} AS field, {_number(lo)} AS lo, {_number(hi)} AS hi"
        )
        return f"struct({bounds}, {', '.join(agg_exprs)})"

    struct_exprs = [build_bin_struct(None, None, None, "true")] if with_total else []
    for i, field in enumerate(fields):
        if not field.edges or sorted(set(field.edges)) != list(field.edges):
            raise ValueError(f"the edges of {field.name} must ascend: {field.edges}")
        for lo, hi in zip_longest(field.edges, field.edges[1:]):
            upper_clause = "" if hi is None else f" AND _value{i} <= {_number(hi)}"
            struct_exprs.append(
                build_bin_struct(i, lo, hi, f"_value{i} >= {_number(lo)}{upper_clause}")
            )
    return _aggregate_lines(df, fields, group_by, struct_exprs)


def range_coverage(df: DataFrame, fields: Sequence[HistogramField]) -> DataFrame:
    """Report each field's excluded and double-counted values, to reconcile bins with the total."""
    struct_exprs = []
    for i, field in enumerate(fields):
        on_inner_edge = (
            " OR ".join(f"_value{i} = {_number(edge)}" for edge in field.edges[1:])
            or "false"
        )
        struct_exprs.append(
            f"struct({i} AS field, count(*) AS n_rows, count_if(_value{i} IS NULL) AS n_null,"
            f" count_if(_value{i} < 0) AS n_negative, count_if({on_inner_edge}) AS n_on_edge,"
            f" min(_value{i}) AS min_value, max(_value{i}) AS max_value)"
        )
    return _aggregate_lines(df, fields, (), struct_exprs)


def _aggregate_lines(
    df: DataFrame,
    fields: Sequence[HistogramField],
    group_by: Sequence[str],
    struct_exprs: Sequence[str],
) -> DataFrame:
    """Evaluate SQL structs of aggregates in a single aggregation, then explode them into rows."""
    group_cols = quote_identifiers(group_by)
    return (
        df.withColumns({f"_value{i}": field.value for i, field in enumerate(fields)})
        .groupBy(*group_cols)
        .agg(expr(f"array({', '.join(struct_exprs)}) AS _lines"))
        .selectExpr(*group_cols, "inline(_lines)")
        .withColumn("field", get(lit([field.name for field in fields]), "field"))
    )


def _number(value: float | None) -> str:
    if value is None:
        return "NULL"
    return f"{float(value)!r}D" if isinstance(value, float) else f"{value:d}"


def corpus_report(
    corpus: DataFrame, group_by: Sequence[str] = (), swap: bool = True
) -> DataFrame:
    """Return 16 rows of ``label`` and ``n_rows`` per group: the total, then each field's bins."""
    counts = range_histogram(
        corpus, report_fields(corpus, swap), group_by, with_total=True
    )
    label = range_label(col("field"), col("lo"), col("hi"))
    return counts.select(*quote_identifiers(group_by), label.alias("label"), "n_rows")


def with_count_text(report: DataFrame) -> DataFrame:
    """Add ``count_text``, which is ``n_rows`` formatted for display."""
    return report.withColumn("count_text", format_millions(col("n_rows")))


def compare_reports(corpora: Mapping[str, DataFrame], swap: bool = True) -> DataFrame:
    """Join the reports of several corpora on ``label``, with one count column per corpus name."""
    reports = [
        corpus_report(corpus, swap=swap).withColumnRenamed("n_rows", name)
        for name, corpus in corpora.items()
    ]
    return reduce(lambda left, right: left.join(right, "label"), reports)


def count_rows(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n_rows``, including duplicates, overall or per group."""
    return df.groupBy(*quote_identifiers(group_by)).agg(expr("count(*) AS n_rows"))


def field_deciles(df: DataFrame, fields: Sequence[HistogramField]) -> DataFrame:
    """Compute approximate deciles for each field, to help choose bin edges."""
    values = df.select(*(field.value.alias(field.name) for field in fields))
    return approx_deciles(
        values.unpivot([], None, "field", "estimate"), "estimate", ["field"]
    )
