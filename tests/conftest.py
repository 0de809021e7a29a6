"""The shared Spark session and the fixtures built on it."""

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from polycaption.session import build_session
from polycaption.sources.catalog import SCHEMAS
from polycaption.translators import lexicon_translator
from tests import doubles, odd_tables
from tests.support import data_dir, table, write_file

# Pickle test doubles by value: the package is shipped to the Python workers, but the tests are not.
cloudpickle.register_pickle_by_value(doubles)

SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "2g",
    "spark.log.level": "OFF",
    "spark.sql.maxMetadataStringLength": "1000",
    # The remaining settings only reduce the overhead of running thousands of tiny jobs.
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn256m"
    ),
}


@pytest.fixture(scope="session")
def spark():
    # Use four cores and allow two attempts per task, so failures are retried as on a cluster.
    return build_session("local[4,2]", SETTINGS)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_big_data(configure):
    """Make Spark plan small tables like large ones: many tasks and no automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "8")


@pytest.fixture
def writes(monkeypatch):
    """Capture every DataFrame written as Parquet during the test, including scratch tables."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Create a data directory containing the hand-written edge-case tables."""
    directory = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.TABLES.items():
        write_file(directory / f"{name}.parquet", rows, SCHEMAS[name])
    return str(directory)


@pytest.fixture(params=["generated", "odd"])
def folder(request, odd_dir):
    """Parametrize a test over the generated and edge-case data directories."""
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


@pytest.fixture(scope="session")
def lexicon(spark):
    return table(spark, odd_tables.LEXICON, SCHEMAS["lexicon"])


@pytest.fixture(scope="session")
def translator(lexicon):
    return lexicon_translator(lexicon)


@pytest.fixture
def recorder(tmp_path_factory):
    return doubles.RecordingTranslator(tmp_path_factory.mktemp("calls"))
