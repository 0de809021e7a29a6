"""Compute each row's position in its source file without sorting the file in a single task."""

import math
import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from polycaption.functions.columns import (
    SchemaError,
    has_column,
    quote_identifiers,
    require_columns,
)
from polycaption.operators.joins import prefilter_by_join_keys
from polycaption.sources.scratch import StoredTable, materialize

# Row ids are grouped by their high bits into blocks, and blocks into regions. Ids are unique
# within a file, so a block has at most 2**16 rows, a region at most 2**24 blocks and a file at most
# 2**24 regions. This bounds the size of every window partition below, regardless of skew.
BLOCK_BITS = 16
REGION_BITS = 24

# The join prefilter uses a coarser key, `_stretch`, which covers 2**10 adjacent blocks.
STRETCH_BITS = 10

# Maximum number of file names pushed down to a scan. Above this, a min/max range is used instead.
MAX_PUSHED_FILES = 1000
# Maximum number of id ranges pushed down to a scan, each covering one or more files.
MAX_PUSHED_RANGES = 16

DERIVED_COLUMNS = ("position", "file_rows", "shard_id", "commit_no")


@dataclass(frozen=True)
class OrderedFiles:
    """Rows with a ``source_file`` and an integer ``row_id`` that orders them within the file.

    Both must be non-null, and ids must be unique within a file. A row's position is its 0-based
    rank by id. Set ``dense`` to skip the sort when the ids already equal the positions.
    """

    rows: DataFrame
    dense: bool = False

    def __post_init__(self) -> None:
        require_columns(self.rows, "source_file", "row_id")
        if conflicts := [
            name for name in DERIVED_COLUMNS if has_column(self.rows, name)
        ]:
            raise SchemaError(
                f"rename the columns {conflicts}: sharding adds columns of these names"
            )

    def where_file(self, condition: Column) -> "OrderedFiles":
        """Filter whole files by a condition on ``source_file``, preserving row positions."""
        return replace(self, rows=self.rows.filter(condition))

    def narrowed_to(self, files_df: DataFrame) -> "OrderedFiles":
        """Prune files not listed in ``files_df`` using predicate pushdown.

        This only reduces I/O: the caller must still join to select the exact rows.
        """
        file_col = col("source_file")
        names = files_df.select(file_col).dropna().distinct().take(MAX_PUSHED_FILES + 1)
        if len(names) > MAX_PUSHED_FILES:
            return self.where_file(
                file_col.between(
                    *files_df.agg(F.min(file_col), F.max(file_col)).first()
                )
            )
        return self.where_file(file_col.isin([name for (name,) in names]))

    def rows_around(self, ranges: DataFrame) -> DataFrame:
        """Push the id ranges ``(source_file, _low, _high)`` to the scan; may return extra rows."""
        file_col = col("source_file")
        row_id = col("row_id")
        bound_aggs = [F.min("_low"), F.max("_high")]
        file_bounds = sorted(
            ranges.groupBy(file_col).agg(*bound_aggs).take(MAX_PUSHED_FILES + 1)
        )
        if len(file_bounds) > MAX_PUSHED_FILES:
            first, last, low, high = ranges.agg(
                F.min(file_col), F.max(file_col), *bound_aggs
            ).first()
            return self.rows.filter(
                file_col.between(first, last) & row_id.between(low, high)
            )
        step = math.ceil(len(file_bounds) / MAX_PUSHED_RANGES) or 1
        groups = (
            zip(*file_bounds[start : start + step])
            for start in range(0, len(file_bounds), step)
        )
        predicates = (
            file_col.isin(*names) & row_id.between(min(lows), max(highs))
            for names, lows, highs in groups
        )
        # File pruning requires a separate predicate on the file name alone.
        pruned_df = self.rows.filter(
            file_col.isin([name for name, _, _ in file_bounds])
        )
        return pruned_df.filter(reduce(operator.or_, predicates, lit(False)))

    def file_sizes(self) -> DataFrame:
        """Return the row count (``file_rows``) of each ``source_file``."""
        return self.rows.groupBy("source_file").agg(expr("count(*) AS file_rows"))

    def index(self) -> DataFrame:
        """Return one row per id block with its start position, row count and file row count.

        Computes a two-level prefix sum over block counts, reading only the two key columns.
        """
        # Make the keys non-nullable and check for nulls inside the count. Otherwise Spark filters
        # nulls out of only one branch and scans twice instead of reusing the shuffle.
        count_sql = (
            "sum(if(source_file IS NULL OR row_id IS NULL,"
            " raise_error('source_file and row_id must not be null'), 1)) AS _size"
        )
        blocks = (
            self._with_block()
            .groupBy(expr("nvl(source_file, '') AS source_file"), "_block")
            .agg(expr(count_sql))
            .selectExpr("*", f"shiftright(_block, {REGION_BITS}) AS _region")
            .repartition("source_file", "_region")
        )
        regions = (
            blocks.groupBy("source_file", "_region")
            .agg(expr("sum(_size) AS _size"))
            .selectExpr(
                "source_file",
                "_region",
                "sum(_size) OVER (PARTITION BY source_file ORDER BY _region) - _size AS _start",
                "sum(_size) OVER (PARTITION BY source_file) AS file_rows",
            )
        )
        offset_in_region = "sum(_size) OVER (PARTITION BY source_file, _region ORDER BY _block) - _size"
        return blocks.join(regions, ["source_file", "_region"]).selectExpr(
            "source_file",
            "_block",
            f"_start + {offset_in_region} AS _start",
            "_size",
            "file_rows",
        )

    def positioned(self) -> DataFrame:
        """Return the rows with ``position`` and ``file_rows`` added."""
        return self._ranked(self._with_block(), self.index())

    def positioned_in(self, blocks: StoredTable) -> DataFrame:
        """Like ``positioned``, but only for rows in a materialized subset of ``index()``.

        Other rows are filtered out before the shuffle by broadcasting the blocks or, if there are
        too many, coarser keys that each cover a group of adjacent blocks.
        """
        rows = self._with_block()
        if not blocks.is_small():
            coarse_key = f"shiftright(_block, {STRETCH_BITS}) AS _stretch"
            rows = rows.selectExpr("*", coarse_key)
            keys_df = blocks.rows.selectExpr("*", coarse_key)
            rows = prefilter_by_join_keys(rows, keys_df, ["source_file", "_stretch"])
        return self._ranked(rows, blocks.for_join())

    def slice(self, start: int, end: int) -> DataFrame:
        """Return each file's rows where ``start <= position < end``, with ``position`` added.

        Only blocks overlapping the range are ranked, and their id range is pushed down to the scan.
        """
        if start < 0 or end < start:
            raise ValueError(
                f"a row range needs 0 <= start <= end, not {start} to {end}"
            )
        if self.dense:
            ranked_df = self.rows.withColumn("position", col("row_id"))
        else:
            overlap = f"_start < {end:d} AND _start + _size > {start:d}"
            blocks = materialize(self.index().filter(overlap))
            bounds = blocks.rows.selectExpr(
                "nvl(min(_block), 0)", "nvl(max(_block), -1)"
            )
            low, high = bounds.first()
            id_filter = col("row_id").between(
                low << BLOCK_BITS, ((high + 1) << BLOCK_BITS) - 1
            )
            ranked_df = (
                OrderedFiles(self.rows.filter(id_filter))
                .positioned_in(blocks)
                .drop("file_rows")
            )
        return ranked_df.filter(f"position >= {start:d} AND position < {end:d}")

    def _ranked(self, rows: DataFrame, blocks: DataFrame) -> DataFrame:
        # The join and the window use the same keys, so they share one shuffle.
        rank = (
            "row_number() OVER (PARTITION BY _block, source_file ORDER BY row_id) - 1"
        )
        position = "row_id" if self.dense else f"_start + {rank}"
        return rows.join(blocks, ["_block", "source_file"]).selectExpr(
            *quote_identifiers(self.rows.columns),
            f"{position} AS position",
            "file_rows",
        )

    def _with_block(self) -> DataFrame:
        # Dense ids need no ranking, so each file is one block and the index stays tiny.
        block = "0L" if self.dense else f"shiftright(nvl(row_id, 0L), {BLOCK_BITS})"
        return self.rows.selectExpr("*", f"{block} AS _block")
