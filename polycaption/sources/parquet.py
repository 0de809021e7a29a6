"""Parquet readers for strict, permissive, single-file and ordered scans, plus file audits."""

import os
import re
from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, greatest
from pyspark.sql.types import StructType

from polycaption.functions.columns import has_column, quote_identifiers, require_columns
from polycaption.functions.shards import ShardRule, TargetSize
from polycaption.operators.positions import OrderedFiles
from polycaption.session import ship_package
from polycaption.sources.files import matches_listed_location, list_files, read_files
from polycaption.sources.scratch import materialize
from polycaption.sources.storage import Storage, join_path

Paths = str | os.PathLike | Sequence[str | os.PathLike]

# Base name of a row's source file, decoded because Spark reports it percent-encoded.
FILE_NAME_SQL = (
    "if(contains(_metadata.file_name, '%'),"
    " url_decode(replace(_metadata.file_name, '+', '%2B')), _metadata.file_name)"
)

# A zero-row Parquet file contains only a footer and is far smaller than this.
MAX_EMPTY_FILE_BYTES = 1 << 20


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list of strings."""
    return (
        [str(paths)]
        if isinstance(paths, (str, os.PathLike))
        else [str(p) for p in paths]
    )


def read_parquet(
    spark: SparkSession, paths: Paths, skip_corrupt: bool = False
) -> DataFrame:
    """Read one or more files or directories as a DataFrame, merging schemas by column name.

    Files starting with ``.`` or ``_`` (checksums and markers) are ignored. A corrupt file raises
    an error unless ``skip_corrupt`` is set, in which case executors log each skipped file. All
    footers are read up front, in parallel, so the schema does not depend on a single, possibly
    corrupt file and a strict read fails fast.
    """
    reader = spark.read.options(mergeSchema=True, ignoreCorruptFiles=skip_corrupt)
    return reader.parquet(*to_path_list(paths))


def read_file_by_name(
    spark: SparkSession, dataset_dir: str, file_name: str
) -> DataFrame:
    """Read only the named file from a dataset directory, escaping any glob characters."""
    escaped_name = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_name)
    return spark.read.parquet(join_path(dataset_dir, escaped_name))


def read_dataset(spark: SparkSession, paths: Paths) -> OrderedFiles:
    """Read caption files along with their row order.

    Existing ``source_file`` and ``row_id`` columns are used as is. For raw files, they are
    derived from file metadata: the file's base name and the row's index within the file.
    """
    return _to_ordered_files(read_parquet(spark, paths))


def read_dataset_file(
    spark: SparkSession, paths: Paths, file_name: str
) -> OrderedFiles:
    """Like ``read_dataset`` for one file. With raw files, opens only that file, which must exist."""
    storage = Storage(spark)
    for folder in to_path_list(paths):
        if storage.is_file(join_path(folder, file_name)):
            file_df = read_file_by_name(spark, folder, file_name)
            if not has_column(file_df, "source_file"):
                return _to_ordered_files(file_df)
    df = read_parquet(spark, paths, skip_corrupt=True)
    if not has_column(df, "source_file"):
        if file_name not in (
            unquote(uri.rpartition("/")[2]) for uri in df.inputFiles()
        ):
            raise FileNotFoundError(f"{paths} has no file {file_name!r}")
    return read_dataset(spark, paths).where_file(col("source_file") == file_name)


def _to_ordered_files(df: DataFrame) -> OrderedFiles:
    if has_column(df, "source_file"):
        return OrderedFiles(df)
    name_counts = Counter(uri.rpartition("/")[2] for uri in df.inputFiles())
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(
            f"file names identify shards and must be unique: {duplicates[:5]} repeat"
        )
    source_file_expr = f"{FILE_NAME_SQL} AS source_file"
    if has_column(df, "row_id"):
        return OrderedFiles(df.selectExpr(source_file_expr, "*"))
    indexed_df = df.selectExpr("_metadata.row_index AS row_id", source_file_expr, "*")
    return OrderedFiles(indexed_df, dense=True)


def read_lines(spark: SparkSession, path: str, column_name: str) -> DataFrame:
    """Read a single string column, such as a work queue or a store listing.

    A ``.txt`` path is read as text lines. Any other path must be Parquet with ``column_name``.
    """
    if str(path).endswith(".txt"):
        return spark.read.text(str(path)).toDF(column_name)
    lines_df = spark.read.parquet(str(path))
    require_columns(lines_df, column_name)
    return lines_df.select(column_name)


def read_with_position(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a table and add a 0-based ``position``, ordered by file name and then row index."""
    df = spark.read.schema(schema).parquet(folder)
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    # The unpartitioned window has one row per file, no more than Spark's own file listing.
    offsets_df = (
        indexed_df.groupBy("_file")
        .agg(expr("count(*) AS _size"))
        .selectExpr("_file", "sum(_size) OVER (ORDER BY _file) - _size AS _start")
    )
    return indexed_df.join(materialize(offsets_df).for_join(), "_file").selectExpr(
        *quote_identifiers(df.columns), "_start + _index AS position"
    )


def count_rows_per_part(spark: SparkSession, folder: str, n_files: int) -> DataFrame:
    """Return ``file_no`` and ``n_rows`` per output partition, with 0 where no file was written."""
    file_no_expr = "int(regexp_extract(name, '^part-([0-9]+)', 1)) AS file_no"
    counts_df = (
        spark.read.parquet(folder).groupBy(expr("_metadata.file_name AS name")).count()
    )
    expected_df = spark.range(n_files, numPartitions=1).selectExpr("int(id)", "0L")
    return (
        counts_df.selectExpr(file_no_expr, "count")
        .union(expected_df)
        .groupBy("file_no")
        .agg(expr("sum(count) AS n_rows"))
    )


def build_file_inventory(
    spark: SparkSession, folder: str, rule: ShardRule = TargetSize()
) -> DataFrame:
    """Return ``file_name``, ``n_rows`` and ``n_shards`` per data file, including empty files.

    A scan returns no rows for an empty file, so the directory listing is unioned in with weight 0.
    Neither side reads any column data.
    """
    file_cols = ["_metadata.file_path", f"{FILE_NAME_SQL} AS file_name"]
    listed_df = (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr(*file_cols, "0L AS weight")
    )
    scanned_df = spark.read.parquet(folder).selectExpr(*file_cols, "1L AS weight")
    return (
        scanned_df.union(listed_df)
        .groupBy("file_path", "file_name")
        .agg(F.sum("weight").alias("file_rows"))
        .select(
            "file_name",
            col("file_rows").alias("n_rows"),
            rule.n_shards().alias("n_shards"),
        )
    )


def audit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per file, the data that a read with ``skip_corrupt`` would drop.

    ``n_stored`` is the row count in the file's footer and ``n_read`` is the row count from a scan
    of all columns. ``status`` is ``unreadable`` if there is no valid footer, ``damaged`` if the
    counts differ, and ``ok`` otherwise.
    """
    ship_package(spark)
    df = read_parquet(spark, folder, skip_corrupt=True)
    by_file = df.groupBy("_metadata.file_path")
    # Counting rows reads only footers; counting the values of every column decodes all pages.
    footer_counts_df = by_file.agg(F.count("*").alias("n_stored"))
    scan_counts_df = by_file.agg(
        greatest(F.count("*"), *map(F.count, quote_identifiers(df.columns))).alias(
            "n_read"
        )
    )
    # A valid empty file also returns no rows, so check the footers of small files directly.
    is_parquet = arrow_udf(_has_footer, "boolean")("content").alias("sound")
    small_files_df = read_files(spark, folder, MAX_EMPTY_FILE_BYTES).select(
        "path", is_parquet
    )
    status_expr = (
        "if(n_stored IS NULL, 'unreadable', if(n_stored = n_read, 'ok', 'damaged'))"
    )
    return (
        list_files(spark, folder)
        .join(
            footer_counts_df.join(scan_counts_df, "file_path", "left"),
            matches_listed_location(),
            "left",
        )
        .join(small_files_df, "path", "left")
        .selectExpr(
            "path",
            "nvl(n_stored, if(sound, 0, NULL)) AS n_stored",
            "nvl(n_read, 0) AS n_read",
        )
        .selectExpr("path", f"{status_expr} AS status", "n_stored", "n_read")
    )


def _has_footer(contents: pa.Array) -> pa.Array:
    def can_read_metadata(content: pa.Scalar) -> bool:
        try:
            pq.read_metadata(pa.BufferReader(content.as_buffer()))
        except (pa.ArrowException, OSError):
            return False
        return True

    return pa.array(map(can_read_metadata, contents), pa.bool_())
