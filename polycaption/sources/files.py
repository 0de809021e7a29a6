"""Load directories of arbitrary files as DataFrames, for formats that Spark has no reader for."""

import re
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from polycaption.sources.storage import Storage


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list non-hidden files with their relative ``path`` and ``location`` URI."""
    # Use inputFiles() because a scan skips zero-byte files.
    locations = sorted(_scan_binary_files(spark, directory).inputFiles())
    root = unquote(urlsplit(Storage(spark).uri(directory)).path).rstrip("/") + "/"
    paths = [
        unquote(urlsplit(location).path).removeprefix(root) for location in locations
    ]
    schema = pa.schema({"path": pa.string(), "location": pa.string()})
    return spark.createDataFrame(pa.table([paths, locations], schema))


def read_files(
    spark: SparkSession, directory: str, max_bytes: int | None = None
) -> DataFrame:
    """Read the ``path`` and ``content`` of each listed file, skipping any over ``max_bytes``.

    Spark reads each file in full and fails on files larger than 2 GiB.
    """
    listed = list_files(spark, directory)
    scanned = _scan_binary_files(spark, directory)
    empty_files = listed.join(
        scanned, matches_listed_location(), "left_anti"
    ).selectExpr("path", "X''")
    if max_bytes is not None:
        scanned = scanned.filter(col("length") <= max_bytes)
    return (
        scanned.join(listed, matches_listed_location())
        .select("path", "content")
        .union(empty_files)
    )


def list_or_read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Use ``list_files`` if tasks can open the files directly, else fall back to ``read_files``."""
    try:
        resolve_location(Storage(spark).uri(directory))
    except (pa.ArrowException, OSError):
        return read_files(spark, directory)
    return list_files(spark, directory)


def open_location(location: str) -> pa.NativeFile:
    """Open a listed file for random access within a task, using a PyArrow filesystem."""
    filesystem, path = resolve_location(location)
    return filesystem.open_input_file(path)


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe="%/:@"))


def matches_listed_location() -> Column:
    """Build the join condition ``file_path == location``, ignoring scheme and leading slashes."""
    scheme_pattern = "^[^:]+:/+"
    return regexp_replace("file_path", scheme_pattern, "") == regexp_replace(
        "location", scheme_pattern, ""
    )


def _scan_binary_files(spark: SparkSession, directory: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(str(directory)).select(
        "_metadata.file_path", "length", "content"
    )
