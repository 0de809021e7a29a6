"""Read embedding matrices from ``.npy`` files as DataFrames.

The input DataFrame has a ``path`` of the form ``VARIANT/SIDE_emb/SIDE_emb_N.npy``, and either the
file's bytes as ``content`` or its ``location``; ``sources.files`` builds both from a directory. Two
files whose paths differ only in SIDE, ``img`` or ``text``, form a row-aligned pair.

Matrices are split into row blocks to distribute large ones across tasks. For files referenced by
location, only block metadata is shuffled, and each task reads its own byte range.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    first,
    length,
    regexp_extract,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from polycaption.functions.columns import has_column, require_columns
from polycaption.session import ship_package, get_shuffle_partitions
from polycaption.sources import npy
from polycaption.sources.files import open_location

PATH_PATTERN = r"\A([^/]+)/(img|text)_emb/\2_emb_([0-9]{1,18})\.npy\z"

# Values per block: 16 MiB in double precision.
VALUES_PER_BLOCK = 1 << 21

HEADER_SCHEMA = pa.schema(
    {"n_rows": pa.int64(), "n_dims": pa.int64(), "problem": pa.string()}
)

# Rows ``start`` to ``stop`` of a matrix, stored inline in ``data`` or read later from ``location``.
BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "variant": pa.string(),
        "side": pa.string(),
        "number": pa.string(),
        "n_rows": pa.int64(),
        "n_dims": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "dtype": pa.string(),
        "data": pa.binary(),
        "location": pa.string(),
    }
)

VECTOR_SCHEMA = (
    "path string, variant string, side string, file_id bigint, row_idx bigint,"
    " embedding array<float>"
)
SIMILARITY_SCHEMA = "variant string, file_id bigint, row_idx bigint, similarity double"


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's shape and validation status for similarity scoring, using only headers.

    ``status`` is the first match among ``ignored`` (not a matrix path), ``unreadable`` (reason in
    ``problem``), ``no_partner`` (paired file missing or unreadable), ``shape_mismatch`` and ``ok``.
    """
    # Paths are unique, so each window partition contains a single file or one image/text pair.
    pair_window = "OVER (PARTITION BY variant, number, _loner)"
    status_expr = (
        "CASE WHEN side = '' THEN 'ignored' WHEN problem IS NOT NULL THEN 'unreadable'"
        f" WHEN count(n_rows) {pair_window} < 2 THEN 'no_partner'"
        f" WHEN min(n_rows) {pair_window} < max(n_rows) {pair_window}"
        f" OR min(n_dims) {pair_window} < max(n_dims) {pair_window} THEN 'shape_mismatch'"
        " ELSE 'ok' END AS status"
    )
    return (
        _with_path_parts(files)
        .withColumn("header", _header_column(files, col("side") != ""))
        .selectExpr("path", "variant", "side", "number", "header.*")
        .selectExpr("*", "if(side = '', path, NULL) AS _loner")
        .selectExpr("path", status_expr, "n_rows", "n_dims", "problem")
    )


def read_vectors(files: DataFrame, block_values: int = VALUES_PER_BLOCK) -> DataFrame:
    """Read each matrix row as a float32 vector, skipping ignored and unreadable files."""
    blocks = _build_row_blocks(files, block_values)
    return _repartition_blocks(blocks, files).mapInArrow(
        _read_vector_batches, VECTOR_SCHEMA
    )


def compute_file_similarities(
    files: DataFrame, block_values: int = VALUES_PER_BLOCK
) -> DataFrame:
    """Compute row-wise similarities for all image/text file pairs with matching shapes.

    Returns ``variant``, ``file_id``, ``row_idx`` and ``similarity``. Both sides come from a single
    scan. Pairing is done per block rather than per vector, and dot products are computed in double
    precision directly from the stored values.
    """
    # Paths are unique, so each group contains at most one image block and one text block.
    pairs = (
        _build_row_blocks(files, block_values)
        .repartition("variant", "number", "start")
        .groupBy("variant", "number", "n_rows", "n_dims", "start")
        .agg(*(_first_block_for_side(side) for side in ("img", "text")))
        .select("img", "text")
        .dropna()
    )
    return _repartition_blocks(pairs, files).mapInArrow(
        _compute_similarity_batches, SIMILARITY_SCHEMA
    )


def _first_block_for_side(side: str) -> Column:
    block = when(col("side") == side, struct(*BLOCK_SCHEMA.names))
    return first(block, ignorenulls=True).alias(side)


def _with_path_parts(files: DataFrame) -> DataFrame:
    """Add ``variant``, ``side`` and ``number``; all are empty strings for non-matrix paths."""
    capture_groups = {"variant": 1, "side": 2, "number": 3}
    return files.withColumns(
        {
            name: regexp_extract("path", PATH_PATTERN, group)
            for name, group in capture_groups.items()
        }
    )


def _repartition_blocks(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Repartition metadata-only blocks, which Spark would consider too small to parallelize."""
    if has_column(files, "content"):
        return blocks
    return blocks.repartition(get_shuffle_partitions(files.sparkSession))


def _header_column(files: DataFrame, condition: Column) -> Column:
    """Return each matching file's shape or parse error. Only header bytes are passed to Python."""
    ship_package(files.sparkSession)
    result_type = from_arrow_schema(HEADER_SCHEMA)
    if has_column(files, "content"):
        header_bytes = when(condition, substring("content", 1, npy.MAX_HEADER_BYTES))
        return arrow_udf(_parse_headers_from_bytes, result_type)(
            header_bytes, length("content")
        )
    return arrow_udf(_read_headers_from_locations, result_type)(
        when(condition, col("location"))
    )


def _parse_headers_from_bytes(starts: pa.Array, sizes: pa.Array) -> pa.Array:
    files = zip(starts.to_pylist(), sizes.to_pylist())
    return pa.array(
        [_read_shape_or_error(npy.parse_header, *file) for file in files],
        pa.struct(HEADER_SCHEMA),
    )


def _read_headers_from_locations(locations: pa.Array) -> pa.Array:
    def read_header(location: str) -> npy.Header:
        with open_location(location) as file:
            return npy.read_header(file)

    return pa.array(
        [_read_shape_or_error(read_header, uri) for uri in locations.to_pylist()],
        pa.struct(HEADER_SCHEMA),
    )


def _read_shape_or_error(
    read_header: Callable[..., npy.Header], source: bytes | str | None, *args
) -> dict:
    if source is None:
        return {}
    try:
        header = read_header(source, *args)
    except npy.InvalidMatrixError as error:
        return {"problem": str(error)}
    return {"n_rows": header.n_rows, "n_dims": header.n_dims}


def _build_row_blocks(files: DataFrame, block_values: int) -> DataFrame:
    """Split all readable matrices into row blocks. Equal shapes get the same block boundaries."""
    ship_package(files.sparkSession)
    source_col = "content" if has_column(files, "content") else "location"
    require_columns(files, "path", source_col)
    matrices = _with_path_parts(files.select("path", source_col)).where("side != ''")
    return matrices.mapInArrow(
        partial(_split_batches_into_blocks, block_values=block_values),
        from_arrow_schema(BLOCK_SCHEMA),
    )


def _split_batches_into_blocks(
    batches: Iterator[pa.RecordBatch], block_values: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [
            block
            for record in batch.to_pylist()
            for block in _split_file_into_blocks(record, block_values)
        ]
        yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)


def _split_file_into_blocks(record: dict, block_values: int) -> Iterator[dict]:
    location = record.get("location")
    with (
        open_location(location) if location else pa.BufferReader(record.pop("content"))
    ) as file:
        try:
            header = npy.read_header(file)
        except npy.InvalidMatrixError:
            return
        record.update(
            n_rows=header.n_rows, n_dims=header.n_dims, dtype=header.dtype.str
        )
        rows_per_block = max(1, block_values // max(1, header.n_dims))
        for start in range(0, header.n_rows, rows_per_block):
            stop = min(start + rows_per_block, header.n_rows)
            data = (
                None if location else npy.read_rows(file, header, start, stop).tobytes()
            )
            yield {**record, "start": start, "stop": stop, "data": data}


def _load_block(block: dict) -> np.ndarray:
    if block["location"] is None:
        shape = (block["stop"] - block["start"], block["n_dims"])
        return np.frombuffer(block["data"], block["dtype"]).reshape(shape)
    with open_location(block["location"]) as file:
        return npy.read_rows(file, npy.read_header(file), block["start"], block["stop"])


def _build_row_keys(block: dict, *names: str) -> dict:
    """Build a block's key columns: the named string fields, ``file_id`` and ``row_idx``."""
    row_idx = np.arange(block["start"], block["stop"])
    string_cols = {
        name: pa.repeat(pa.scalar(block[name], pa.string()), len(row_idx))
        for name in names
    }
    return {
        **string_cols,
        "file_id": np.full_like(row_idx, int(block["number"])),
        "row_idx": row_idx,
    }


def _read_vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            matrix = _load_block(block).astype(np.float32)
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * block["n_dims"]
            embedding = pa.ListArray.from_arrays(offsets, matrix.ravel())
            keys = _build_row_keys(block, "path", "variant", "side")
            yield pa.record_batch({**keys, "embedding": embedding})


def _compute_similarity_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            similarity = npy.row_dot_products(
                _load_block(pair["img"]), _load_block(pair["text"])
            )
            yield pa.record_batch(
                {**_build_row_keys(pair["img"], "variant"), "similarity": similarity}
            )
