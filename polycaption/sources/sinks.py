"""Parquet sinks that never overwrite. Existing output is an error unless it is a completed stage."""

import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from polycaption.functions.columns import column
from polycaption.operators.shuffle import repartition_round_robin, round_robin_index
from polycaption.sources.parquet import Paths, to_path_list, read_parquet
from polycaption.sources.storage import Storage, join_path

log = logging.getLogger(__name__)

# Default number of output files for a corpus, each written by one task.
DEFAULT_FILE_COUNT = 128

SUCCESS_MARKER = "_SUCCESS"
RECIPE_FILE = "_recipe.json"

# Matches the index columns that pandas adds when writing Parquet.
PANDAS_INDEX_PATTERN = re.compile(r"__index_level_\d+__")


def require_absent(spark: SparkSession, folder: str) -> None:
    """Fail fast, before any expensive work, if the output directory already exists."""
    if Storage(spark).exists(folder):
        raise FileExistsError(f"the output folder exists already: {folder}")


def estimate_file_count(
    spark: SparkSession, target_file_bytes: int, *inputs: Paths
) -> int:
    """Estimate the number of output files from the total input size and the target file size."""
    storage = Storage(spark)
    n_bytes = sum(
        storage.size(path) for paths in inputs for path in to_path_list(paths)
    )
    return max(1, math.ceil(n_bytes / target_file_bytes))


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` even if the cluster disables the marker."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def read_back(rows: DataFrame, folder: str) -> DataFrame:
    """Read back a written table using the schema and column order of ``rows``."""
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return written_df.select(*map(column, rows.columns))


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame with its current partitioning and return the written table."""
    require_absent(rows.sparkSession, folder)
    rows.write.parquet(folder)
    return read_back(rows, folder)


def write_even(
    scan: DataFrame, folder: str, n_files: int = DEFAULT_FILE_COUNT
) -> DataFrame:
    """Write a Parquet scan to files with equal row counts, regardless of duplicate rows."""
    return write_table(
        repartition_round_robin(scan, n_files, round_robin_index()), folder
    )


def write_by_language(
    rows: DataFrame, folder: str, language: str = "language"
) -> DataFrame:
    """Write a table partitioned by language to enable partition pruning.

    Rebalancing coalesces a rare language into one file and splits a skewed one across many tasks.
    """
    require_absent(rows.sparkSession, folder)
    rows.hint("rebalance", column(language)).write.partitionBy(language).parquet(folder)
    return read_back(rows, folder)


def compact_files(
    spark: SparkSession, source: Paths, output_dir: str, n_files: int
) -> DataFrame:
    """Compact small files into ``n_files`` evenly sized files, dropping pandas index columns."""
    df = read_parquet(spark, source)
    return write_even(
        df.drop(*filter(PANDAS_INDEX_PATTERN.fullmatch, df.columns)),
        output_dir,
        n_files,
    )


def write_stage(
    spark: SparkSession,
    folder: str,
    job_config: Mapping[str, object],
    build_df: Callable[[], DataFrame],
) -> bool:
    """Write ``build_df()`` unless the stage is already complete; return whether it was written.

    ``job_config`` describes the inputs and settings and is stored with the output. Existing output
    with a different or missing config is rejected. Partial output from an interrupted run is moved
    to a hidden sibling directory, which readers ignore.
    """
    storage = Storage(spark)
    config_path = join_path(folder, RECIPE_FILE)
    config_json = json.dumps(job_config, sort_keys=True, default=str)
    if any(not name.startswith(f".{RECIPE_FILE}") for name in storage.names(folder)):
        if (
            not storage.exists(config_path)
            or storage.read_text(config_path) != config_json
        ):
            raise FileExistsError(
                f"{folder} exists and was not made from {config_json}"
            )
        if storage.exists(join_path(folder, SUCCESS_MARKER)):
            log.info("%s is finished already", folder)
            return False
        parent, separator, name = str(folder).rstrip("/").rpartition("/")
        backup_path = f"{parent}{separator}.{name}.unfinished-{uuid.uuid4().hex[:8]}"
        log.warning(
            "%s is unfinished; keeping it as %s and starting over", folder, backup_path
        )
        storage.rename(folder, backup_path)
    df = build_df()
    storage.create(config_path, config_json.encode())
    writer_with_success_marker(df).mode("append").parquet(folder)
    return True
