"""Shared helpers for test data, DuckDB reference queries and table comparison."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polycaption.sources.catalog import SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "array<float>": "FLOAT[]",
    "array<string>": "VARCHAR[]",
}


def data_dir(name: str) -> str:
    """Return the path of a data directory under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_file(path: Path, rows: Iterable[tuple], schema: str) -> str:
    """Write rows to a single Parquet file at ``path``, preserving their order."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def stored_rows(directory: str, name: str) -> list[dict]:
    """Read a table's rows from a data directory without Spark."""
    return pq.read_table(os.path.join(directory, f"{name}.parquet")).to_pylist()


def data_files(directory: Path | str) -> dict[Path, int]:
    """Map each non-hidden Parquet file under the directory to its modification time."""
    paths = sorted(filter(Path.is_file, Path(directory).rglob("*.parquet")))
    visible_paths = (
        p
        for p in paths
        if not any(part[0] in "._" for part in p.relative_to(directory).parts)
    )
    return {path: path.stat().st_mtime_ns for path in visible_paths}


def rows_of(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match as multisets, treating NaNs as equal and allowing float rounding."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(directory: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the directory's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        return connection.execute(query).fetchall()


def assert_matches_sql(result: DataFrame, directory: str, query: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    expected_schema = [row[:2] for row in run_sql(directory, f"DESCRIBE {query}")]
    assert [
        (name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes
    ] == expected_schema
    assert_same_rows(result, run_sql(directory, query))


def physical_plan(result: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (0,) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
