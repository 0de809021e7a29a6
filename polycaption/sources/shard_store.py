"""Stores of published shards that let an interrupted run resume. Only one writer at a time.

::

    FOLDER/commit_no=K/source_file=NAME/shard_id=N/part-*.parquet
    FOLDER/_ledger/layout.json                     shard rule, schema and translation settings
    FOLDER/_ledger/commits/commit_no=K/*.parquet   shards planned for commit K
    FOLDER/_ledger/complete/K                      marker created once all of them are written

Each commit writes to its own directory, so nothing is moved or overwritten. Readers see the latest
committed version of each shard. A failed commit has no completion marker and is never read.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from polycaption.functions.columns import quote_identifiers
from polycaption.functions.shards import SHARD_KEY, ShardRule, output_name
from polycaption.sources import named_files
from polycaption.sources.scratch import RowCounter, materialize, store_table
from polycaption.sources.storage import Storage, join_path

LEDGER_SCHEMA = "source_file string, shard_id int, n_rows bigint, file_rows bigint, run_no int, commit_no int"

# Marker suffix for commits that may have replaced shards. If no marker has it, reads skip a join.
REWRITE_SUFFIX = ".rewrite"


class Commit(NamedTuple):
    """A fixed set of shards that are published together."""

    number: int
    n_shards: int
    n_input_rows: int
    is_rewrite: bool


def is_store(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a ``ShardStore`` or ``NamedStore``."""
    return Storage(spark).exists(_ledger_path(folder, "layout.json"))


def open_existing_store(spark: SparkSession, folder: str) -> "ShardStore":
    """Open an existing store using the class recorded in its layout."""
    is_named = _read_layout(spark, folder).get("kind") == NamedStore.__name__
    return (NamedStore if is_named else ShardStore)(spark, folder)


class ShardStore:
    """A handle to an existing store. Each instance that publishes is one run in the ledger."""

    # Whether a shard must be written by a single task.
    whole_shards = False

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self._spark = spark
        self._storage = Storage(spark)
        self._layout = _read_layout(spark, folder)
        self._run_no: int | None = None
        if self._layout.get("kind") != type(self).__name__:
            raise ValueError(f"{folder} is not laid out as a {type(self).__name__}")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        rule: ShardRule,
        schema: StructType,
        job_config: Mapping[str, str | int],
    ) -> Self:
        """Create a store or reopen an existing one.

        ``job_config`` describes how the rows are produced. A different config would mix
        inconsistent rows and a different rule would renumber the shards, so both are rejected.
        """
        storage = Storage(spark)
        if not is_store(spark, folder):
            if set(storage.names(folder)) - {"_ledger"}:
                raise FileExistsError(
                    f"{folder} holds other files and is not a shard store"
                )
            layout = {
                "kind": cls.__name__,
                "rule": rule.to_json(),
                "schema": schema.toNullable().jsonValue(),
                "recipe": dict(job_config),
            }
            storage.create(
                _ledger_path(folder, "layout.json"), json.dumps(layout).encode()
            )
        store = cls(spark, folder)
        if store.rule != rule:
            raise ValueError(f"{folder} is cut by {store.rule}, not by {rule}")
        if store._layout["recipe"] != job_config:
            raise ValueError(
                f"{folder} was made with {store._layout['recipe']}, not with {job_config}"
            )
        if store.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{folder} holds other columns: {store.schema.simpleString()}"
            )
        return store

    @property
    def schema(self) -> StructType:
        """The schema of the published rows."""
        return StructType.fromJson(self._layout["schema"])

    @property
    def rule(self) -> ShardRule:
        """The rule used to split source files into shards."""
        return ShardRule.from_json(self._layout["rule"])

    def require_unchanged(self, file_sizes_df: DataFrame) -> None:
        """Raise if a source file's row count has changed, which would shift shard boundaries."""
        if not self._recorded_commits():
            return
        recorded_df = (
            self._entries()
            .selectExpr("source_file", "file_rows AS recorded")
            .distinct()
        )
        if (
            mismatch := recorded_df.join(file_sizes_df, "source_file")
            .filter("recorded <> file_rows")
            .first()
        ):
            raise ValueError(
                f"{mismatch.source_file} has {mismatch.file_rows} rows,"
                f" but had {mismatch.recorded} when its shards were written to {self.folder}"
            )

    def begin(self, shards_df: DataFrame, is_rewrite: bool = False) -> Commit:
        """Begin a commit by recording its planned shards in the ledger.

        ``shards_df`` holds rows from ``plan_shards``. The shards must be unpublished unless
        ``is_rewrite`` is set. Their previous output stays readable while the commit is in progress.
        """
        if self._run_no is None:
            self._run_no = self._last_run() + 1
        commit_no = max(self._begun_commits(), default=0) + 1
        entries_df = shards_df.selectExpr(
            *SHARD_KEY, "n_rows", "file_rows", f"{self._run_no} AS run_no"
        )
        input_counter = RowCounter("n_rows")
        folder = _ledger_path(self.folder, "commits", f"commit_no={commit_no}")
        n_shards = store_table(input_counter.watch(entries_df), folder).n_rows
        return Commit(commit_no, n_shards, input_counter.value(), is_rewrite)

    def publish(self, commit: Commit, df: DataFrame) -> int:
        """Publish ``df``, which must hold exactly the commit's shards, and return its row count."""
        n_written = self._write(
            commit, df.select(*quote_identifiers(self.schema.names))
        )
        self.mark_complete(commit)
        return n_written

    def mark_complete(self, commit: Commit) -> None:
        """Write the completion marker, which atomically publishes all shards in the commit."""
        marker = f"{commit.number}{REWRITE_SUFFIX if commit.is_rewrite else ''}"
        self._storage.create(_ledger_path(self.folder, "complete", marker))

    def published(self) -> DataFrame:
        """Return the latest commit, run and input ``n_rows`` for each published shard."""
        latest_entry = expr("max(struct(commit_no, run_no, n_rows)) AS entry")
        return (
            self._entries()
            .groupBy(*SHARD_KEY)
            .agg(latest_entry)
            .select(*SHARD_KEY, "entry.*")
        )

    def unpublished(self, shards_df: DataFrame) -> DataFrame:
        """Filter ``shards_df`` to the shards not yet published in this store."""
        if not self._recorded_commits():
            return shards_df
        return shards_df.join(
            self._entries().select(*SHARD_KEY), list(SHARD_KEY), "left_anti"
        )

    def listing(self) -> DataFrame:
        """Return one ``line`` per published shard, in the listing format jobs and reports use."""
        return self.published().select(output_name().alias("line"))

    def read(self) -> DataFrame:
        """Read the latest version of every published shard."""
        df = self._read_commits(self.folder, self.schema.add("commit_no", "integer"))
        # Empty partition values are read back as null, and file names are never null.
        df = df.fillna({"source_file": ""})
        if any(marker.endswith(REWRITE_SUFFIX) for marker in self._markers()):
            join_keys = [*SHARD_KEY, "commit_no"]
            superseded_df = (
                self._entries()
                .select(*join_keys)
                .join(self.published(), join_keys, "left_anti")
            )
            df = df.join(materialize(superseded_df).for_join(), join_keys, "left_anti")
        return df.select(*quote_identifiers(self.schema.names))

    def obsolete_folders(self) -> list[str]:
        """List directories of failed or fully superseded commits, safe to delete between runs."""
        active_commits = self.published().select("commit_no").distinct().collect()
        active_dirs = {f"commit_no={commit_no}" for (commit_no,) in active_commits}
        inactive = (
            name for name in self._storage.names(self.folder) if name not in active_dirs
        )
        return [
            join_path(self.folder, name)
            for name in inactive
            if name.startswith("commit_no=")
        ]

    def _write(self, commit: Commit, df: DataFrame) -> int:
        counter = RowCounter()
        folder = join_path(self.folder, f"commit_no={commit.number}")
        counter.watch(df).write.partitionBy(*SHARD_KEY).parquet(folder)
        return counter.value()

    def _begun_commits(self) -> list[int]:
        names = self._storage.names(_ledger_path(self.folder, "commits"))
        return [int(name.removeprefix("commit_no=")) for name in names]

    def _markers(self) -> list[str]:
        names = self._storage.names(_ledger_path(self.folder, "complete"))
        return [name for name in names if name[0].isdigit()]

    def _recorded_commits(self) -> list[int]:
        """Return the numbers of the commits that may have published data."""
        return [int(marker.removesuffix(REWRITE_SUFFIX)) for marker in self._markers()]

    def _entries(self) -> DataFrame:
        return self._read_commits(_ledger_path(self.folder, "commits"), LEDGER_SCHEMA)

    def _read_commits(self, base_path: str, schema: StructType | str) -> DataFrame:
        folders = [
            join_path(base_path, f"commit_no={n}") for n in self._recorded_commits()
        ]
        reader = self._spark.read.schema(schema)
        return (reader.option("basePath", base_path) if folders else reader).parquet(
            *folders
        )

    def _last_run(self) -> int:
        if not self._recorded_commits():
            return 0
        return self._entries().selectExpr("nvl(max(run_no), 0)").first()[0]


class NamedStore(ShardStore):
    """A store for external consumers, with one ``FOLDER/FILE_SHARD.parquet`` file per shard.

    A file gets its final name only once fully written, so the directory listing determines what is
    published; the ledger only detects changed inputs. Shards must retain all their rows and are
    never replaced. Tasks write the files with PyArrow, which must be able to access the directory.
    """

    whole_shards = True

    def begin(self, shards_df: DataFrame, is_rewrite: bool = False) -> Commit:
        """Begin a commit. Rewrites are rejected because they would overwrite existing files."""
        if is_rewrite:
            raise ValueError(
                f"{self.folder} is a store of named files, which are never replaced"
            )
        return super().begin(shards_df)

    def published(self) -> DataFrame:
        """Return ``n_rows`` for each shard file in the directory."""
        scanned_df = self.read().selectExpr(*SHARD_KEY, "1L AS n_rows")
        listed_df = named_files.list_shard_files(self._spark, self.folder).selectExpr(
            "*", "0L"
        )
        return (
            scanned_df.union(listed_df)
            .groupBy(*SHARD_KEY)
            .agg(F.sum("n_rows").alias("n_rows"))
        )

    def unpublished(self, shards_df: DataFrame) -> DataFrame:
        """Filter ``shards_df`` to the shards that have no file in the directory."""
        listed_df = named_files.list_shard_files(self._spark, self.folder)
        return shards_df.join(listed_df, list(SHARD_KEY), "left_anti")

    def read(self) -> DataFrame:
        """Read all shard files in the directory."""
        return named_files.read(self._spark, self.folder, self.schema)

    def obsolete_folders(self) -> list[str]:
        """Return an empty list, since this store has no commit directories."""
        return []

    def _write(self, commit: Commit, df: DataFrame) -> int:
        return named_files.write(df, self.folder)

    def _recorded_commits(self) -> list[int]:
        return self._begun_commits()


def _read_layout(spark: SparkSession, folder: str) -> dict:
    return json.loads(Storage(spark).read_text(_ledger_path(folder, "layout.json")))


def _ledger_path(folder: str, *parts: str) -> str:
    return join_path(folder, "_ledger", *parts)
