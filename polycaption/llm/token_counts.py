"""Count tokens per field or section, consistently with the tokenization of the whole document.

Encoding sections separately gives wrong counts because tokens can cross section boundaries.
Instead, the whole text is encoded once and the token character spans are joined to the section
spans. Both are in the same row, so the join is a binary search and needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from polycaption.functions.columns import column, require_columns
from polycaption.llm.rows import let_bind, valid_utf8_text
from polycaption.llm.tokenization import SpanEncoder
from polycaption.session import ship_package

ATTRIBUTION_RULES = ("first", "middle", "last", "share")

_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, stop long,"
    " n_tokens double, n_crossing long, document_tokens long"
)


def count_section_tokens(
    docs: DataFrame, encoder: SpanEncoder, rule: str = "middle"
) -> DataFrame:
    """Return one row per document section with its token count.

    ``sections`` is an array of ``(name, start, stop)`` in characters, as produced by
    ``infer_sections`` or ``concat_fields``. ``rule`` assigns a token that crosses a boundary to the
    section containing its ``first``, ``middle`` (rounded down) or ``last`` character; ``share``
    prorates it by character overlap. If the sections cover the text without gaps or overlaps, their
    counts sum to the document total.

    The columns are ``doc_id``, ``section`` (zero-based), ``name``, ``start``, ``stop``,
    ``n_tokens`` (fractional only with ``share``), ``n_crossing`` (tokens partly inside the section)
    and ``document_tokens``.

    Sections may overlap or leave gaps; each is counted independently. Bounds are clipped to the
    text, a null bound defaults to that end of the text, and a reversed section is empty. A document
    without sections gets one unnamed section. Null texts have no tokens, and duplicate rows are
    counted separately.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    require_columns(docs, "doc_id", "text", "sections")
    ship_package(docs.sparkSession)

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_count_batch(batch, encoder, rule) for batch in batches if len(batch))

    inputs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        valid_utf8_text().alias("text"),
        let_bind(F.length(valid_utf8_text()), _clipped_sections).alias("sections"),
    )
    counts = inputs.mapInArrow(count_tokens, _COUNTS_SCHEMA)
    return (
        counts
        if rule == "share"
        else counts.withColumn("n_tokens", expr("bigint(n_tokens)"))
    )


def infer_sections(text: Column) -> Column:
    """Split prose into sections: the first sentence, the rest of the first line, and the remainder.

    They are named ``title``, ``lead`` and ``body``. Each includes its trailing whitespace.
    """
    text = coalesce(text, lit(""))
    first_line = regexp_extract(text, r"\A[^\n]*+\n*+", 0)
    title = regexp_extract(text, r"\A[^\n]*?(?:[.!?] ++|\n++|\z)", 0)
    stops = [F.length(title), F.length(first_line), F.length(text)]
    return array(
        *map(_section_struct, ("title", "lead", "body"), [lit(0), *stops], stops)
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate the given columns into ``text`` and add their spans as ``sections``.

    Each section includes its trailing separator. Null fields are treated as empty strings.
    """
    require_columns(df, *fields)
    values = [coalesce(column(name).cast("string"), lit("")) for name in fields]
    parts = [*(concat(value, lit(separator)) for value in values[:-1]), values[-1]]
    bounds = reduce(lambda acc, part: [*acc, acc[-1] + F.length(part)], parts, [lit(0)])
    sections = array(*map(_section_struct, fields, bounds, bounds[1:]))
    return df.withColumns({"text": concat(*parts), "sections": sections})


def attribute_tokens(
    token_spans: tuple[np.ndarray, np.ndarray],
    section_spans: tuple[np.ndarray, np.ndarray],
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's token count under ``rule`` and its count of boundary-crossing tokens.

    Both span arguments are ``(starts, stops)`` pairs. Token offsets must be in ascending order.
    """
    (starts, stops), (section_starts, section_stops) = token_spans, section_spans
    first_overlap = np.searchsorted(stops, section_starts, "right")
    end_overlap = np.where(
        section_stops > section_starts,
        np.searchsorted(starts, section_stops),
        first_overlap,
    )
    n_inside = np.maximum(
        np.searchsorted(stops, section_stops, "right")
        - np.searchsorted(starts, section_starts),
        0,
    )
    n_crossing = end_overlap - first_overlap - n_inside
    if rule == "share":
        shares = np.zeros(len(section_starts))
        for i, token_slice in enumerate(map(slice, first_overlap, end_overlap)):
            token_starts = starts[token_slice]
            token_stops = stops[token_slice]
            overlaps = np.minimum(token_stops, section_stops[i]) - np.maximum(
                token_starts, section_starts[i]
            )
            shares[i] = (overlaps / (token_stops - token_starts)).sum()
        return shares, n_crossing
    if rule == "middle":
        positions = (starts + stops - 1) >> 1
    else:
        positions = starts if rule == "first" else stops - 1
    return (
        np.searchsorted(positions, section_stops)
        - np.searchsorted(positions, section_starts),
        n_crossing,
    )


def _section_struct(name: str | Column, start: Column, stop: Column) -> Column:
    return struct(
        lit(name).cast("string").alias("name"),
        start.cast("long").alias("start"),
        stop.cast("long").alias("stop"),
    )


def _clipped_sections(length: Column) -> Column:
    def clip(section: Column) -> Column:
        start = least(greatest(section["start"], lit(0)), length)
        return _section_struct(
            section["name"], start, greatest(least(section["stop"], length), start)
        )

    default_sections = array(_section_struct(lit(None), lit(0), length))
    return when(size("sections") > 0, transform("sections", clip)).otherwise(
        default_sections
    )


def _count_batch(
    batch: pa.RecordBatch, encoder: SpanEncoder, rule: str
) -> pa.RecordBatch:
    sections = batch["sections"].flatten()
    starts = sections.field("start").to_numpy()
    stops = sections.field("stop").to_numpy()
    offsets = np.r_[0, np.cumsum(batch["sections"].value_lengths().to_numpy())]
    doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    n_tokens = np.zeros(len(sections))
    n_crossing, document_tokens = np.zeros((2, len(sections)), np.int64)
    for text, doc_slice in zip(batch["text"], map(slice, offsets, offsets[1:])):
        token_spans = encoder.spans(text.as_py())
        n_tokens[doc_slice], n_crossing[doc_slice] = attribute_tokens(
            token_spans, (starts[doc_slice], stops[doc_slice]), rule
        )
        document_tokens[doc_slice] = len(token_spans[0])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section": (np.arange(len(doc_indices)) - offsets[doc_indices]).astype(
                np.int32
            ),
            "name": sections.field("name"),
            "start": starts,
            "stop": stops,
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "document_tokens": document_tokens,
        }
    )
