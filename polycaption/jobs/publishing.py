"""Translate shards and publish them to a shard store in commits that survive a restart.

Planning uses only the two key columns. Shards are grouped into commits by cumulative row count,
and each commit is split into equally sized tasks. A commit then scans only its own files and id
ranges, and shuffles its rows once. Data rows are never staged.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from polycaption.functions.shards import SHARD_KEY, ShardRule
from polycaption.operators.backlog import filter_to_shards
from polycaption.operators.positions import OrderedFiles
from polycaption.operators.ranking import with_running_total
from polycaption.operators.sharding import ShardedDataset
from polycaption.sources.scratch import (
    RowCounter,
    StoredTable,
    materialize,
    scratch_scope,
)
from polycaption.sources.shard_store import ShardStore

log = logging.getLogger(__name__)

# Default number of tasks per core in a commit, high enough that stragglers cost little.
TASKS_PER_CORE = 16


@dataclass(frozen=True)
class BatchSizing:
    """Approximate number of rows per commit and per task.

    A failed run loses at most one commit, and a lost executor only the tasks it was running.
    A shard never spans commits, but a large one is split across tasks. Unless ``rows_per_commit``
    is set, each commit is sized from the cluster's current core count.
    """

    rows_per_commit: int | None = None
    rows_per_task: int = 100_000

    def commit_rows(self, cores: int) -> int:
        """Return the row count at which a commit stops adding shards, even if more are pending."""
        return self.rows_per_commit or cores * TASKS_PER_CORE * self.rows_per_task

    def n_tasks(self, n_rows: int, cores: int) -> int:
        """Return the task count for a commit of ``n_rows``, as a multiple of ``cores``."""
        return cores * max(1, math.ceil(n_rows / self.rows_per_task / cores))


@dataclass(frozen=True)
class Transform:
    """A transformation applied before writing to a store. It may add columns and drop rows."""

    apply: Callable[[DataFrame], DataFrame] = lambda df: df
    # Parameters that determine the output. A store written with a different recipe is rejected.
    recipe: Mapping[str, str | int] = field(default_factory=dict)
    # Whether the transform shuffles rows, which must then be repartitioned by shard.
    shuffles: bool = False


@dataclass
class RunReport:
    """Metrics for one run. Dropped rows are those without a supported language."""

    n_commits: int = 0
    n_shards: int = 0
    n_rows_written: int = 0
    n_rows_dropped: int = 0
    n_invalid_requests: int = 0


class ShardPublisher:
    """Transforms shards of ``files`` and publishes them to the store at ``output``."""

    def __init__(
        self,
        files: OrderedFiles,
        rule: ShardRule,
        output: str,
        transform: Transform = Transform(),
        pacing: BatchSizing = BatchSizing(),
        kind: type[ShardStore] = ShardStore,
    ):
        self._spark = files.rows.sparkSession
        schema = transform.apply(
            files.rows.limit(0).withColumn("shard_id", lit(0))
        ).schema
        self.store = kind.open(self._spark, output, rule, schema, transform.recipe)
        self.dataset = ShardedDataset(files, rule)
        self.store.require_unchanged(self.dataset.file_sizes())
        self.report = RunReport()
        self._transform = transform
        self._pacing = pacing

    def publish(self, shards: DataFrame, again: bool = False) -> None:
        """Publish a subset of the dataset's plan, skipping published shards unless ``again``."""
        with scratch_scope():
            counter = RowCounter("n_rows")
            pending = materialize(
                counter.watch(shards if again else self.store.unpublished(shards))
            )
            if not pending.n_rows:
                return
            slices = self._slices(
                pending, with_running_total(pending, SHARD_KEY, "n_rows")
            )
            if counter.value() <= self._pacing.commit_rows(self._cores()):
                return self._commit(slices, 0, again)
            start = 0
            while start is not None:
                stop = start + self._pacing.commit_rows(self._cores())
                with scratch_scope():
                    batch_df = slices.rows.filter(
                        f"_before >= {start} AND _before < {stop}"
                    )
                    self._commit(materialize(batch_df), start, again)
                start = (
                    slices.rows.filter(f"_before >= {stop}")
                    .agg(F.min("_before"))
                    .first()[0]
                )

    def publish_by_file(self, shard_filter: Callable[[DataFrame], DataFrame]) -> None:
        """Publish the dataset as one commit per file, in file name order.

        ``shard_filter`` filters a DataFrame of shards. It is reapplied before each commit to avoid
        retranslating shards that were published elsewhere in the meantime.
        """
        with scratch_scope():
            candidates = materialize(
                shard_filter(self.store.unpublished(self.dataset.plan()))
            )
            if not candidates.n_rows:
                return
            slices_df = self._slices(candidates, candidates.rows).rows
            offset_sql = (
                "sum(_size) OVER (PARTITION BY source_file ORDER BY shard_id) - n_rows"
            )
            while True:
                pending_df = shard_filter(self.store.unpublished(candidates.rows))
                if (next_shard := pending_df.orderBy("source_file").first()) is None:
                    return
                file_df = slices_df.filter(
                    col("source_file") == next_shard["source_file"]
                )
                batch_df = filter_to_shards(file_df, pending_df).selectExpr(
                    "*", f"{offset_sql} AS _before"
                )
                with scratch_scope():
                    self._commit(materialize(batch_df), 0, again=False)

    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism

    def _slices(self, shards: StoredTable, metadata_df: DataFrame) -> StoredTable:
        """Split shards into id ranges for tasks, and join each range to its shard's metadata."""
        max_rows = None if self.store.whole_shards else self._pacing.rows_per_task
        return materialize(
            self.dataset.slices(shards, max_rows).join(metadata_df, list(SHARD_KEY))
        )

    def _commit(self, slices: StoredTable, start: int, again: bool) -> None:
        """Publish the shards in ``slices``, whose cumulative row offsets begin at ``start``.

        Rows are range-partitioned into equally sized tasks. Hash partitioning by shard would skew
        some tasks to several times the average and leave the cluster waiting on their model calls.
        """
        commit = self.store.begin(slices.rows.filter("_offset = 0"), again)
        n_rows = max(commit.n_input_rows, 1)
        n_tasks = max(
            1, min(self._pacing.n_tasks(n_rows, self._cores()), slices.n_rows)
        )
        task_id = expr(
            f"int((_before + _offset - {start}) * {n_tasks} div {n_rows}) AS _task"
        )
        df = (
            self.dataset.rows_in(slices, task_id)
            .repartitionById(n_tasks, "_task")
            .drop("_task")
        )
        output_df = self._transform.apply(df)
        if self._transform.shuffles:
            # Repartition by shard, or every task would write a small fragment of every shard.
            output_df = output_df.hint(
                "repartition" if self.store.whole_shards else "rebalance", *SHARD_KEY
            )
        n_written = self.store.publish(commit, output_df)
        self.report.n_commits += 1
        self.report.n_shards += commit.n_shards
        self.report.n_rows_written += n_written
        self.report.n_rows_dropped += commit.n_input_rows - n_written
        log.info("commit %d to %s: %s", commit.number, self.store.folder, self.report)
