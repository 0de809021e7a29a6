"""Read and write shards as single Parquet files named ``FILE_SHARD.parquet``.

Spark's writers do not support custom file names, so each task writes every shard to a hidden
temporary file and renames it once complete. A failed task attempt leaves only a hidden temporary
file, and retries are idempotent.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_extract, replace, try_url_decode
from pyspark.sql.types import StructType

from polycaption.functions.columns import quote_identifiers
from polycaption.functions.shards import SHARD_KEY, output_name
from polycaption.session import ship_package
from polycaption.sources.files import resolve_location
from polycaption.sources.parquet import FILE_NAME_SQL
from polycaption.sources.storage import Storage

_NAME_PATTERN = r"(?s)\A(.*)_([0-9]{1,9})\.parquet\z"
# Characters that would hide a file or are not allowed in its name. They are percent-encoded.
_INVALID_NAME_PATTERN = re.compile(r"\A[._]|[\x00-\x1f/:%]")


def write(rows: DataFrame, directory: str) -> int:
    """Write one file per shard and return the row count. A shard must not span partitions."""
    ship_package(rows.sparkSession)
    location = Storage(rows.sparkSession).uri(directory)
    # Fail fast if tasks cannot access the directory, before any row is translated.
    resolve_location(location)
    sorted_rows = rows.sortWithinPartitions(*SHARD_KEY, "row_id").withColumn(
        "_name", output_name()
    )
    counts = sorted_rows.drop("shard_id").mapInArrow(
        partial(_write_partition, location), "n_rows long"
    )
    return counts.agg(F.sum("n_rows")).first()[0] or 0


def list_shard_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``source_file`` and ``shard_id`` of each existing shard file without opening it."""
    shard_keys = (
        spark.read.format("binaryFile")
        .load(directory)
        .select(*_parse_shard_file_name())
    )
    return shard_keys.filter("shard_id IS NOT NULL")


def read(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read all shard files, deriving ``shard_id`` from each file name."""
    _, shard_id = _parse_shard_file_name()
    file_schema = StructType([field for field in schema if field.name != "shard_id"])
    rows = spark.read.schema(file_schema).parquet(directory).select("*", shard_id)
    return rows.filter("shard_id IS NOT NULL").select(*quote_identifiers(schema.names))


def _parse_shard_file_name() -> tuple[Column, Column]:
    file_name = try_url_decode(replace(expr(FILE_NAME_SQL), lit("+"), lit(quote("+"))))
    source_file, shard_id = (
        regexp_extract(file_name, _NAME_PATTERN, group) for group in (1, 2)
    )
    return source_file.alias("source_file"), shard_id.try_cast("int").alias("shard_id")


def _write_partition(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = resolve_location(location)
    for file_name, shard_batches in groupby(
        _split_batches_by_shard(batches), key=lambda batch: batch["_name"][0].as_py()
    ):
        data_batches = (batch.drop_columns("_name") for batch in shard_batches)
        first_batch = next(data_batches)
        temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
        n_rows = len(first_batch)
        with pq.ParquetWriter(
            temp_path, first_batch.schema, filesystem=filesystem
        ) as writer:
            writer.write_batch(first_batch)
            for data_batch in data_batches:
                writer.write_batch(data_batch)
                n_rows += len(data_batch)
        escaped_name = _INVALID_NAME_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", file_name
        )
        filesystem.move(temp_path, f"{directory}/{escaped_name}")
        yield pa.record_batch({"n_rows": [n_rows]})


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches at shard boundaries."""
    for batch in batches:
        name_indices = batch["_name"].dictionary_encode().indices.to_numpy()
        start_offsets = np.flatnonzero(np.diff(name_indices, prepend=-1)).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*start_offsets, len(batch)])
        )
