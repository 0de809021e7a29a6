"""A versioned table that supports updates on top of immutable Parquet files.

Each change goes to a new numbered subdirectory, such as ``000007-full`` or ``000008-added``, and is
committed once Spark writes ``_SUCCESS``. The table is the latest full snapshot plus any subsequent
appends. Files are never rewritten, so an interrupted job leaves the table unchanged, and an update
can read the version it replaces. Only one job may write to a table at a time.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from polycaption.sources.sinks import SUCCESS_MARKER, writer_with_success_marker
from polycaption.sources.storage import Storage, join_path

VERSION_NAME_PATTERN = re.compile(r"(\d+)-(full|added)")


class VersionedTable:
    """A versioned table stored in ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self._spark = spark
        self._storage = Storage(spark)

    def current_folders(self) -> list[str]:
        """List the current snapshot's directories, oldest first, for use by any Parquet reader."""
        current = []
        for _, name in reversed(self._versions()):
            if self._storage.exists(join_path(self.folder, name, SUCCESS_MARKER)):
                current.insert(0, join_path(self.folder, name))
                if name.endswith("-full"):
                    break
        return current

    def superseded_folders(self) -> list[str]:
        """List superseded and incomplete versions, safe to delete once no job is using them."""
        current = self.current_folders()
        folders = (join_path(self.folder, name) for _, name in self._versions())
        return [folder for folder in folders if folder not in current]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.current_folders())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        current = self.current_folders()
        if not current:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        return self._spark.read.parquet(*current)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing a new full snapshot."""
        self._write(rows, "full")

    def append(self, rows: DataFrame) -> None:
        """Append rows atomically, without rewriting existing data."""
        self._write(rows, "added")

    def _write(self, rows: DataFrame, kind: str) -> None:
        next_version = max((version for version, _ in self._versions()), default=0) + 1
        writer_with_success_marker(rows).parquet(
            join_path(self.folder, f"{next_version:06d}-{kind}")
        )

    def _versions(self) -> list[tuple[int, str]]:
        matches = map(VERSION_NAME_PATTERN.fullmatch, self._storage.names(self.folder))
        return sorted((int(match[1]), match[0]) for match in matches if match)
