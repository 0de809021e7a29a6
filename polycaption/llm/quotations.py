"""Reconstruct conversation threads from e-mail or forum messages by matching quoted text.

A line's quote level is its number of leading ``>`` markers. Passages are normalized and hashed, and
each quoted passage is joined to the latest earlier message that contains it unquoted. The matches
at the lowest quote level determine a reply's parent. Texts are parsed once and shuffled only for
the final join to the reply links. Only DataFrame operations are used; no Python runs on executors.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    get,
    inline,
    last,
    lit,
    lower,
    ltrim,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from polycaption.functions.columns import column, require_columns
from polycaption.llm.rows import let_bind, text_or_empty
from polycaption.operators.joins import lookup_join, prefilter_by_join_keys
from polycaption.operators.ranking import assign_range_buckets, with_rank
from polycaption.sources.scratch import RowCounter, materialize

CHAT_TEMPLATE = "<|%s|>\n%s\n"

# Inline whitespace, which is ignored when comparing passages.
_SPACES = (" ", "\t", "\xa0")
# "On Monday, Kim wrote:" directly above a quote belongs to the quote, not to the reply.
_ATTRIBUTION = r"(?md)^((?:[ \t]*+>)*+)[^\n]*wrote:[ \t]*+\n(?=\n*+\1[ \t]*+>)"


def link_replies(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Assign each message ``(message_id, sent, role, text)`` to a conversation and strip quotes.

    The result has ``conversation_id`` (the root message's id), ``turn`` (zero-based, in send order,
    so a reply always follows its parent), ``message_id``, ``parent_id``, ``depth``, ``role``,
    ``text``, and a ``thread`` digest that identifies the conversation even with duplicate ids.
    If ``scope`` is given, only messages with the same value in that column are linked.

    A quote may match individual lines or a rewrapped paragraph, ignoring case and whitespace. The
    parent is the message with the most quoted text at the lowest quote level that has a match, so
    a reply to a missing message attaches to its grandparent. Ties go to the later message.

    Equal timestamps are ordered by id, and null timestamps sort first. A message with no matched
    quotes starts a conversation. Null texts become empty strings. Rows that are equal in all these
    columns are deduplicated; rows that only share an id, or have a null id, remain distinct.
    """
    require_columns(
        messages, "message_id", "sent", "role", "text", *filter(None, [scope])
    )
    inputs = messages.select(
        "message_id",
        "sent",
        "role",
        text_or_empty().alias("text"),
        (column(scope) if scope else lit("")).alias("scope"),
    )
    dedup_key = struct(
        "message_id", "sent", "role", "scope", xxhash64("text").alias("hash")
    )
    parsed = materialize(
        inputs.select(
            unhex(md5(to_json(dedup_key))).alias("node"),
            "message_id",
            "sent",
            "role",
            "scope",
            _normalize_lines(col("text")).alias("plain"),
        )
        .withColumn("text", _strip_quoted_lines(col("plain")))
        .withColumn("passages", _extract_passages(col("plain"), col("scope")))
        .withColumn("serial", monotonically_increasing_id())
        .drop("plain", "scope")
    ).rows
    message = struct("sent", "message_id", "node").alias("message")
    quotes = _find_quote_sources(parsed.select(message, inline("passages")))
    parents = materialize(_choose_parents(quotes))
    threaded = (
        parsed.groupBy("node", "message_id", "sent")
        .agg(F.min("serial").alias("serial"))
        .join(parents.rows, "node", "left")
        .join(_find_roots(parents.rows), "node", "left")
        .selectExpr(
            "node",
            "serial",
            "sent",
            "message_id",
            "parent_id",
            "coalesce(root, node) AS root",
            "nvl2(root, root_id, message_id) AS conversation_id",
            "coalesce(depth, 0) AS depth",
        )
    )
    turns = materialize(with_rank(threaded, ["sent", "message_id", "node"], ["root"]))
    # Joining on the materialized serial deduplicates messages without sorting their text.
    return (
        parsed.select("serial", "role", "text")
        .join(turns.for_join(), "serial")
        .selectExpr(
            "conversation_id",
            "position AS turn",
            "message_id",
            "parent_id",
            "depth",
            "role",
            "text",
            "lower(hex(root)) AS thread",
        )
    )


def format_conversations(
    turns: DataFrame, template: str = CHAT_TEMPLATE, turns_per_part: int = 256
) -> DataFrame:
    """Group ``link_replies`` output into ``conversation_id``, ``part``, ``messages`` and ``text``.

    ``text`` renders each turn's role and text with the template; a null role becomes ``unknown``.
    Long conversations are split into multiple parts to bound row size without dropping turns.
    """

    def render_turn(turn: Column) -> Column:
        role = coalesce(turn["role"].cast("string"), lit("unknown"))
        return format_string(template, role, turn["text"])

    message = struct("turn", "message_id", "parent_id", "role", "text")
    return (
        turns.groupBy(
            "thread", "conversation_id", expr(f"turn div {turns_per_part:d} AS part")
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
        .withColumn("text", array_join(transform("messages", render_turn), ""))
        .drop("thread")
    )


def _normalize_lines(text: Column) -> Column:
    """Normalize line endings to LF and remove attribution lines."""
    lf_text = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return when(
        text.contains("wrote:"), regexp_replace(lf_text, _ATTRIBUTION, "")
    ).otherwise(lf_text)


def _strip_quoted_lines(text: Column) -> Column:
    """Remove quoted lines and trim leading and trailing whitespace."""
    lines = split(text, "\n")
    unquoted = F.filter(
        lines, lambda line: ~ltrim(line, lit("".join(_SPACES))).startswith(">")
    )
    return btrim(array_join(unquoted, "\n"), lit(" \t\n"))


def _extract_passages(text: Column, scope: Column) -> Column:
    """Return the hash, ``level`` and ``weight`` of every line and paragraph in a message.

    A paragraph is a run of non-blank lines at the same quote level.
    """

    def parse_line(line: Column) -> Column:
        words = ltrim(line, lit(">"))
        return _passage_struct(octet_length(line) - octet_length(words), words)

    def hash_passage(passage: Column) -> Column:
        return struct(
            xxhash64(scope, passage["words"]).alias("passage"),
            passage["level"].alias("level"),
            octet_length(passage["words"]).alias("weight"),
        )

    normalized = lower(reduce(replace, map(lit, _SPACES), text))
    lines = transform(split(normalized, "\n"), parse_line)
    passages = let_bind(
        lines, lambda parsed: concat(parsed, _extract_paragraphs(parsed))
    )
    non_empty = F.filter(passages, lambda passage: passage["words"] != "")
    return transform(non_empty, hash_passage)


def _extract_paragraphs(lines: Column) -> Column:
    """Return one passage for each multi-line paragraph."""

    def is_boundary(index: Column) -> Column:
        line = get(lines, index)
        previous = get(lines, index - 1)
        both_non_empty = (line["words"] != "") & (previous["words"] != "")
        return ~coalesce(
            both_non_empty & (line["level"] == previous["level"]), lit(False)
        )

    def concat_lines(start: Column, stop: Column) -> Column:
        words = array_join(F.slice(lines, start + 1, stop - start)["words"], "")
        return when(stop - start > 1, _passage_struct(lines[start]["level"], words))

    return let_bind(
        F.filter(sequence(lit(0), size(lines)), is_boundary),
        lambda bounds: zip_with(bounds, F.slice(bounds, 2, size(bounds)), concat_lines),
    )


def _passage_struct(level: Column, words: Column) -> Column:
    return struct(level.alias("level"), words.alias("words"))


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """Match each quote to its ``original``: the latest earlier message that contains it unquoted.

    This is an as-of join. To handle skew, rows are sorted into evenly sized range buckets, so a hot
    key such as a common greeting spans many tasks. The last preceding original is carried forward
    into each bucket.
    """
    # Within a message, quoted occurrences must sort before unquoted ones to prevent self-matches.
    flagged = passages.withColumn("is_own", expr("level = 0"))
    bucketed = assign_range_buckets(flagged, ["passage", "message", "is_own"])
    source_message = when(col("is_own"), col("message"))
    # Only a bucket's first and last passages can also appear in an adjacent bucket.
    bounds = bucketed.groupBy("_bucket").agg(
        expr("array(min(passage), max(passage)) AS ends")
    )
    boundary_keys = materialize(
        bounds.selectExpr("explode(ends) AS passage").distinct()
    )
    passage_window = Window.partitionBy("passage").orderBy("_bucket")
    preceding_buckets = passage_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_sources = materialize(
        bucketed.join(boundary_keys.for_join(), "passage", "left_semi")
        .groupBy("passage", "_bucket")
        .agg(F.max(source_message).alias("last"))
        .select(
            "passage", "_bucket", F.max("last").over(preceding_buckets).alias("carried")
        )
    )
    bucket_window = Window.partitionBy("passage", "_bucket").orderBy("_serial")
    return (
        bucketed.withColumn(
            "near", last(source_message, ignorenulls=True).over(bucket_window)
        )
        .filter("NOT is_own")
        .join(carried_sources.for_join(), ["passage", "_bucket"], "left")
        .select(
            "message.node",
            "level",
            "weight",
            coalesce("near", "carried").alias("original"),
        )
        .filter("original IS NOT NULL")
    )


def _choose_parents(quotes: DataFrame) -> DataFrame:
    """Select the ``parent`` and ``parent_id`` of each ``node`` that has a matched quote."""
    return (
        quotes.groupBy("node", "original", "level")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(expr("max(struct(-level, weight, original)).original AS best"))
        .selectExpr("node", "best.node AS parent", "best.message_id AS parent_id")
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each reply's ``root``, ``root_id`` and ``depth`` by pointer jumping.

    Each iteration doubles the distance covered and processes only replies whose root is still
    unresolved. A parent is strictly earlier than its reply, so there are no cycles.
    """
    pending = parents.selectExpr(
        "node",
        "parent AS root",
        "parent_id AS root_id",
        "1L AS depth",
        "true AS climbs",
    )
    resolved = pending.limit(0)
    while True:
        pointers = pending.union(resolved).selectExpr(
            "node AS root", "struct(*) AS above"
        )
        ancestors = materialize(prefilter_by_join_keys(pointers, pending, ["root"]))
        advanced = lookup_join(pending, ancestors, "root").selectExpr(
            "node",
            "coalesce(above.root, root) AS root",
            "nvl2(above, above.root_id, root_id) AS root_id",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.climbs, false) AS climbs",
        )
        pending_counter = RowCounter("int(climbs)")
        updated = materialize(pending_counter.watch(advanced)).rows
        ancestors.discard()
        pending = updated.filter("climbs")
        resolved = resolved.union(updated.filter("NOT climbs"))
        if not pending_counter.value():
            return resolved
