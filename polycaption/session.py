"""SparkSession setup and distribution of this package to the executors' Python workers."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from polycaption.sources.scratch import get_shared_folder
from polycaption.sources.storage import Storage, join_path

_supplied: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Resource sizing and paths are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("polycaption").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every column expression slows planning tenfold.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, with a minimum of one per core."""
    configured = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(configured), spark.sparkContext.defaultParallelism)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run Python on executors call this, so the caller's session needs no setup.
    """
    sc = spark.sparkContext
    if sc in _supplied:
        return
    package_dir = Path(__file__).parent
    # If the package was imported from an archive, spark-submit has already distributed it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        storage = Storage(spark)
        # Store the archive outside any scratch scope so executors added later can still fetch it.
        temp_dir = storage.temporary_folder(get_shared_folder(spark), package_dir.name)
        archive_path = join_path(
            temp_dir.path, f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        storage.create(archive_path, buffer.getvalue())
        sc.addPyFile(storage.uri(archive_path))
    _supplied.add(sc)
