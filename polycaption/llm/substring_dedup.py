"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

A suffix array of the whole corpus would not fit on one machine. Instead, ``anchors`` partitions
candidate text into small shards, and ``burrows_wheeler`` finds the exact duplicates in each shard.

Text that is too frequent for one shard is split across many. Each shard removes all but its local
first occurrence, and the remaining occurrences go through another pass with the whole window as
the anchor. Each pass reduces their number by a factor of at least 100.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from polycaption.functions.columns import require_columns
from polycaption.llm.anchors import PASSAGE_KEY, assign_window_shards
from polycaption.llm.arrays import (
    byte_lengths,
    flat_bytes,
    concat_ranges,
    run_starts,
    slices_by_size,
    rebatch_by_key,
)
from polycaption.llm.burrows_wheeler import repeated_windows
from polycaption.llm.rows import (
    DOCUMENT_KEY,
    let_bind,
    document_key,
    text_or_empty,
    unpack_row,
    row_struct,
)
from polycaption.session import ship_package, get_shuffle_partitions
from polycaption.sources.scratch import materialize

ANCHOR_BYTES = 32
# Documents are split into overlapping passages of this many windows to bound row and shard sizes.
PASSAGE_WINDOWS = 4096
# Small shards are indexed together, up to a size that fits in the CPU cache.
INDEX_BYTES = 1 << 17
MAX_LENGTH = 1 << 16

# A duplicate span covers bytes [origin, stop). A row with content is a passage for the next pass.
_FINDINGS = "id long, version long, origin int, stop int, content binary"


def mark_duplicate_substrings(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Add each document's duplicate spans and the text that remains after removing them.

    A byte is removed if it is in a substring of ``min_length`` UTF-8 bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Occurrences may overlap, never span documents, and are matched against the original input. The
    added columns are:

    - ``repeats``: the maximal removed byte ranges ``[start, stop)``, in order;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the same, excluding partial UTF-8 characters left at range boundaries.

    Null and short texts have no duplicate spans. Null ids sort last. Rows with the same id and text
    count as one document and get the same result; texts that share an id are ordered by hash.
    """
    if not 2 <= min_length <= MAX_LENGTH:
        raise ValueError(
            f"the length must be from 2 to {MAX_LENGTH} bytes, not {min_length}"
        )
    require_columns(docs, "doc_id", "text")
    ship_package(docs.sparkSession)
    spans = materialize(
        _merge_spans(
            _find_duplicate_spans(_split_into_passages(docs, min_length), min_length)
        )
    )
    # The spans are small relative to the texts, and a hash join avoids sorting the texts.
    marked = (
        docs.select(*document_key(), row_struct())
        .join(spans.rows.hint("shuffle_hash"), DOCUMENT_KEY, "left")
        .select("row", col("row.text"), coalesce("repeats", array()).alias("repeats"))
    )
    content = text_or_empty().cast("binary")
    repeats = col("repeats")
    return unpack_row(
        marked,
        repeats=repeats,
        kept_bytes=let_bind(content, lambda data: _remove_spans(data, repeats)).cast(
            "binary"
        ),
        kept_text=let_bind(
            content,
            lambda data: _remove_spans(data, _align_to_utf8_boundaries(data, repeats)),
        ),
    )


def remove_duplicate_substrings(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove ``mark_duplicate_substrings`` spans from ``text`` and drop rows that become empty."""
    marked = mark_duplicate_substrings(
        docs.select("doc_id", "text", row_struct()), min_length
    )
    deduplicated = marked.select(
        col("row").withField("text", expr("nvl2(text, kept_text, NULL)")).alias("row"),
        expr("size(repeats) > 0 AS was_cut"),
    )
    return unpack_row(deduplicated.filter("NOT was_cut OR row.text != ''"))


def _split_into_passages(docs: DataFrame, length: int) -> DataFrame:
    """Split documents into overlapping passages so that each window is in exactly one passage."""
    split_expr = f"""inline(transform(
        sequence(0, length(whole) - {length}, {PASSAGE_WINDOWS}),
        origin -> named_struct(
            'id', id, 'version', version, 'origin', origin,
            'content', substring(whole, origin + 1, {PASSAGE_WINDOWS + length - 1}))))"""
    return (
        docs.filter(octet_length(text_or_empty()) >= length)
        .select(*document_key(), text_or_empty().cast("binary").alias("whole"))
        .selectExpr(split_expr)
    )


def _find_duplicate_spans(passages: DataFrame, length: int) -> DataFrame:
    """Return byte ranges whose union covers exactly the duplicate windows."""
    spans = []
    for iteration in count():
        anchor_length = length if iteration else min(ANCHOR_BYTES, length)
        shard_assignments = assign_window_shards(
            passages, length, anchor_length, seed=iteration
        )
        shards = (
            passages.join(shard_assignments.rows, PASSAGE_KEY)
            .selectExpr(
                "shard",
                "is_split",
                "id",
                "version",
                "origin + start AS origin",
                f"substring(content, start + 1, stop - start + {length - 1}) AS content",
            )
            .repartition(get_shuffle_partitions(passages.sparkSession), "shard")
            .dropDuplicates(["shard", *PASSAGE_KEY])
            .sortWithinPartitions("shard")
        )
        results = materialize(
            shards.mapInArrow(partial(_search_shards, length=length), _FINDINGS)
        ).rows
        shard_assignments.discard()
        spans.append(results.filter("stop IS NOT NULL").drop("content"))
        passages = results.filter("stop IS NULL").drop("stop")
        if passages.isEmpty():
            return reduce(DataFrame.union, spans)


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards for duplicates, indexing a few shards at a time."""
    for shards in rebatch_by_key(batches, "shard"):
        starts = run_starts(shards["shard"].to_numpy())
        sizes = np.add.reduceat(byte_lengths(shards["content"]), starts)
        bounds = np.append(starts, len(shards))
        for shard_slice in slices_by_size(sizes, INDEX_BYTES):
            passages = shards[bounds[shard_slice.start] : bounds[shard_slice.stop]]
            sorted_passages = passages.sort_by(
                [(name, "ascending") for name in PASSAGE_KEY]
            )
            yield from _search_passages(sorted_passages, length)


def _search_passages(passages: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, then the windows that may still have duplicates in another shard."""
    content, offsets = flat_bytes(passages["content"])
    is_window = np.ones(len(content), bool)
    is_window[
        concat_ranges(offsets[1:] - length + 1, np.full(len(passages), length - 1))
    ] = False
    is_duplicate = repeated_windows(content, is_window, length)
    is_split = np.repeat(
        passages["is_split"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    for mask, is_final in (
        (is_duplicate, True),
        (is_window & is_split & ~is_duplicate, False),
    ):
        run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        starts, stops = run_bounds[::2], run_bounds[1::2] + length - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = passages["origin"].to_numpy()[rows] - offsets[rows]
        chunks = (
            None if is_final else content[a:b].tobytes() for a, b in zip(starts, stops)
        )
        yield pa.record_batch(
            {
                "id": passages["id"].take(rows),
                "version": passages["version"].take(rows),
                "origin": pa.array(starts + shift, pa.int32()),
                "stop": pa.array(
                    stops + shift, pa.int32(), mask=np.full(len(rows), not is_final)
                ),
                "content": pa.array(chunks, pa.binary()),
            }
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("origin")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(prev_max_stop >= col("origin"), None).otherwise(col("origin"))
    return (
        spans.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("repeats"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the given sorted byte spans and return the remainder as a string."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(F.length(content)))
    gaps = zip_with(
        starts, stops, lambda a, b: substring(content, a + 1, b - a).cast("string")
    )
    return array_join(gaps, "")


def _align_to_utf8_boundaries(content: Column, spans: Column) -> Column:
    """Expand each span outward to the nearest UTF-8 character boundaries."""

    def find_boundary(position: Column, direction: int) -> Column:
        def advance(offset: Column, _: Column) -> Column:
            is_continuation = substring(content, offset + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            return when(is_continuation & (offset > 0), offset + direction).otherwise(
                offset
            )

        return aggregate(sequence(lit(1), lit(3)), position, advance)

    return transform(
        spans,
        lambda span: struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["stop"], 1).alias("stop"),
        ),
    )
