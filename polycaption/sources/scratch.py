"""Intermediate tables materialized to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from polycaption.settings import configured, get_unset_defaults
from polycaption.sources.storage import Storage, TemporaryFolder, join_path

# A stored table must be within both thresholds to be broadcast. Bytes are Parquet file sizes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20

# Limit disk and memory usage during materialization, unless the session overrides these.
_STEP_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session, whose executors share its disk, gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="polycaption-")


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Create a scratch directory on shared storage and return the unused path ``name`` inside it.

    The directory is deleted when the enclosing ``scratch_scope``, or else the application, exits.
    """
    return join_path(_create_scratch_folder(spark).path, name)


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = Storage(spark).temporary_folder(get_shared_folder(spark), "polycaption")
    if (folders := _scope.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block.

    This keeps intermediate tables from accumulating in long-running jobs and streams. DataFrames
    that read from these directories must not be used after the block.
    """
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


class RowCounter:
    """Counts rows during a single write, weighting each by the SQL expression ``weight``."""

    def __init__(self, weight: str = "1"):
        self._total = expr(f"nvl(sum({weight}), 0) AS n_rows")
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the row count observation. Write the result without further transformations."""
        return rows.observe(self._observation, self._total)

    def value(self) -> int:
        """Return the weighted row count. Call only after the write has succeeded."""
        return self._observation.get["n_rows"]


@dataclass(frozen=True)
class StoredTable:
    """A table of known size, persisted to shared storage."""

    rows: DataFrame
    n_rows: int
    path: str
    scratch: TemporaryFolder | None = None

    def select(self, *columns: Column | str) -> "StoredTable":
        """Return a projection of this table with the given columns or aliases."""
        return replace(self, rows=self.rows.select(*columns))

    def discard(self) -> None:
        """Delete a scratch table that is no longer needed. No-op for other tables."""
        if self.scratch is not None:
            self.scratch.discard()

    def is_small(self) -> bool:
        """Return whether the table is within the broadcast thresholds."""
        return (
            self.n_rows <= MAX_BROADCAST_ROWS
            and Storage(self.rows.sparkSession).size(self.path) <= MAX_BROADCAST_BYTES
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame for the right side of a join, with a broadcast hint if small."""
        return broadcast(self.rows) if self.is_small() else self.rows


def store_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Write a DataFrame to a new path, counting its rows during the write."""
    counter = RowCounter()
    counter.watch(rows).write.partitionBy(*partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return StoredTable(written_df, counter.value(), path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> StoredTable:
    """Evaluate a DataFrame once and return a table backed by a scratch copy.

    This truncates the lineage and gives a stable result to plans that read it more than once.
    Unlike a checkpoint, the copy is compressed and supports column pruning. Upstream shuffle files
    are cleaned up immediately, so a multi-step job only needs disk space for its largest step.
    """
    spark = rows.sparkSession
    folder = _create_scratch_folder(spark)
    with configured(spark, get_unset_defaults(spark, _STEP_DEFAULTS)):
        table = store_table(rows, join_path(folder.path, "rows"), partition_by)
    return replace(table, scratch=folder)
