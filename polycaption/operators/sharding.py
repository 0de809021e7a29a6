"""Split dataset files into shards, the units of work for translation and publishing."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from polycaption.functions.columns import quote_identifiers
from polycaption.functions.shards import SHARD_KEY, ShardRule, TargetSize, output_name
from polycaption.functions.text import has_text
from polycaption.operators.joins import range_join
from polycaption.operators.languages import is_supported
from polycaption.operators.positions import OrderedFiles
from polycaption.sources.scratch import StoredTable, materialize


def assign_shards(files: OrderedFiles, rule: ShardRule) -> DataFrame:
    """Add ``position``, ``file_rows`` and ``shard_id`` to every row."""
    return files.positioned().withColumn("shard_id", rule.shard_at("position"))


def plan_shards(file_sizes: DataFrame, rule: ShardRule) -> DataFrame:
    """List non-empty shards with their ``n_rows`` and ``file_rows``, using only file row counts."""
    shard_ids = explode(sequence(lit(0), (rule.n_shards() - 1).cast("int")))
    return file_sizes.withColumn("shard_id", shard_ids).select(
        *SHARD_KEY, rule.shard_rows().alias("n_rows"), "file_rows"
    )


def shard_bounds(files: OrderedFiles, rule: ShardRule) -> DataFrame:
    """Return each shard's row count, first and last ``row_id``, and output name."""
    shards = assign_shards(files, rule).groupBy(*SHARD_KEY).agg(*_row_bounds())
    return shards.withColumn("output_name", output_name())


def compare_target_sizes(files: OrderedFiles, target_sizes: Sequence[int]) -> DataFrame:
    """Compute ``shard_bounds`` for each ``target_size``, ranking the rows only once."""
    assignments = [
        struct(
            lit(size).alias("target_size"),
            TargetSize(size).shard_at("position").alias("shard_id"),
        )
        for size in target_sizes
    ]
    return (
        files.positioned()
        .select("source_file", "row_id", inline(array(*assignments)))
        .groupBy("target_size", *SHARD_KEY)
        .agg(*_row_bounds())
        .withColumn("output_name", output_name())
    )


def split_ranges(files: OrderedFiles, rule: ShardRule, n_ranges: int = 16) -> DataFrame:
    """Split each shard into equal row ranges named ``START-END``; the last gets the remainder."""
    return (
        assign_shards(files, rule)
        .withColumns(
            {"_offset": col("position") - rule.shard_start(), "_n": rule.shard_rows()}
        )
        .selectExpr("*", f"greatest(_n div {n_ranges:d}, 1) AS _step")
        .selectExpr("*", f"int(least(_offset div _step, {n_ranges - 1:d})) AS range_no")
        .groupBy(*SHARD_KEY, "range_no")
        .agg(
            expr("concat(min(_offset), '-', max(_offset) + 1) AS part_name"),
            *_row_bounds(),
        )
    )


def shard_yield(
    files: OrderedFiles, rule: ShardRule, languages: Collection[str], batch_size: int
) -> DataFrame:
    """Count translation's kept and dropped rows, supported languages and batches per shard."""
    supported_language = when(
        is_supported(col("language"), languages), col("language")
    ).alias("_kept")
    # Project down to the keys and two flags so that ranking does not shuffle the caption text.
    flags = files.rows.select(
        "source_file",
        "row_id",
        supported_language,
        has_text(col("text")).alias("_text"),
    )
    return (
        assign_shards(OrderedFiles(flags, files.dense), rule)
        .groupBy(*SHARD_KEY, "_kept")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(_text AND _kept IS NOT NULL) AS n_texts"),
        )
        .groupBy(*SHARD_KEY)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(_kept IS NULL, 0, n)) AS n_kept"),
            expr("sum(if(_kept IS NULL, n, 0)) AS n_dropped"),
            expr("count(_kept) AS n_languages"),
            expr(
                f"sum((n_texts + {batch_size - 1:d}) div {batch_size:d}) AS n_batches"
            ),
        )
    )


def _row_bounds() -> list[Column]:
    return [
        expr("count(*) AS n_rows"),
        expr("min(row_id) AS first_row_id"),
        expr("max(row_id) AS last_row_id"),
    ]


class ShardedDataset:
    """A dataset with a materialized position index for efficient shard selection."""

    def __init__(self, files: OrderedFiles, rule: ShardRule):
        self.files = files
        self.rule = rule
        self._index = materialize(files.index())

    def file_sizes(self) -> DataFrame:
        """Return the row count (``file_rows``) of each ``source_file``."""
        return self._index.rows.filter("_start = 0").select("source_file", "file_rows")

    def plan(self) -> DataFrame:
        """Return the result of ``plan_shards`` for this dataset."""
        return plan_shards(self.file_sizes(), self.rule)

    def select(self, shards: StoredTable) -> DataFrame:
        """Return the rows of the given shards, with their ``shard_id``."""
        return self.rows_in(materialize(self.slices(shards)))

    def slices(self, shards: StoredTable, max_rows: int | None = None) -> DataFrame:
        """Split the given shards into id ranges ``[_low, _high]`` of at most ``max_rows`` rows.

        Each slice includes its ``_size`` and its ``_offset`` within the shard. Only the key columns
        are read, and only blocks that overlap a requested shard are ranked.
        """
        rule = self.rule
        shard_keys = shards.for_join().select(*SHARD_KEY)
        step = max_rows or 1 << 62
        if self.files.dense:
            return (
                self.plan()
                .join(shard_keys, list(SHARD_KEY), "left_semi")
                .selectExpr(
                    "*", f"explode(sequence(0L, n_rows - 1, {step}L)) AS _offset"
                )
                .withColumn("_low", rule.shard_start() + col("_offset"))
                .selectExpr("*", f"least(n_rows - _offset, {step}) AS _size")
                .selectExpr(
                    *SHARD_KEY, "_offset", "_size", "_low", "_low + _size - 1 AS _high"
                )
            )
        overlapping_shards = sequence(
            rule.shard_at("_start"), rule.shard_at("_start + _size - 1")
        )
        blocks = self._index.rows.withColumn("shard_id", explode(overlapping_shards))
        blocks = (
            blocks.join(shard_keys, list(SHARD_KEY), "left_semi")
            .drop("shard_id")
            .distinct()
        )
        offset = col("position") - rule.shard_start()
        return (
            self.files.positioned_in(materialize(blocks))
            .withColumn("shard_id", rule.shard_at("position"))
            .groupBy(*SHARD_KEY, (offset - offset % step).alias("_offset"))
            .agg(
                expr("count(*) AS _size"),
                expr("bigint(min(row_id)) AS _low"),
                expr("bigint(max(row_id)) AS _high"),
            )
            .join(shard_keys, list(SHARD_KEY), "left_semi")
        )

    def rows_in(self, slices: StoredTable, *extra_cols: Column) -> DataFrame:
        """Return the rows in materialized slices, with each slice's ``shard_id`` and ``extra_cols``.

        File and id filters are pushed down to the scan, and rows are assigned to shards within
        their existing partitions.
        """
        ranges = slices.select(*SHARD_KEY, "_low", "_high", *extra_cols)
        added_cols = ranges.rows.drop("source_file", "_low", "_high").columns
        joined_df = range_join(
            self.files.rows_around(ranges.rows), ranges, "source_file", "row_id"
        )
        return joined_df.select(
            *quote_identifiers([*self.files.rows.columns, *added_cols])
        )
