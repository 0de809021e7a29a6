"""File system utilities for operations other than reading and writing tables."""

import uuid

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


class Storage:
    """Hadoop FileSystem wrapper for markers, directory listings and small files.

    Using the session's Hadoop configuration gives the same path resolution and authorization as
    ``spark.read``.
    """

    def __init__(self, spark: SparkSession):
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def _resolve(self, path: str):
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file, a directory tree or all matches of a glob."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            return fs.getContentSummary(hadoop_path).getLength()
        matches = fs.globStatus(hadoop_path) or []
        return sum(
            fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def create(self, path: str, content: bytes = b"") -> None:
        """Atomically create a small file. Fails if it already exists."""
        folder, _, name = path.rpartition("/")
        staging_path = (
            join_path(folder, f".{name}.{uuid.uuid4().hex}") if content else path
        )
        fs, hadoop_path = self._resolve(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if content:
            self.rename(staging_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. Fails if the destination already exists."""
        fs, hadoop_path = self._resolve(path)
        if self.exists(new_path):
            raise FileExistsError(new_path)
        target_path = self._path_class(new_path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(hadoop_path, target_path):
            raise OSError(f"could not rename {path} to {new_path}")

    def temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary directory inside ``parent``."""
        path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        return TemporaryFolder(path, *self._resolve(path))


class TemporaryFolder:
    """A directory created by this application and deleted on exit, unless discarded earlier.

    This is the only place where the library deletes anything.
    """

    def __init__(self, path: str, fs, hadoop_path):
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        self.path = path
        self._system = fs
        self._resolved = hadoop_path

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._resolved, True)
        self._system.cancelDeleteOnExit(self._resolved)
