"""Reading part of a ``.npy`` float matrix inside a task.

Only the header is interpreted, as a literal, and the rest is taken as raw numbers. Nothing in a
file is ever executed or unpickled.
"""

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# NumPy refuses headers over 10,000 bytes; 12 more bytes precede the header.
MAX_HEADER_BYTES = 10_012


class InvalidMatrixError(ValueError):
    """The file is not a complete 2-D matrix of 16-, 32- or 64-bit floats."""


class Header(NamedTuple):
    """Shape and layout of a matrix file."""

    n_rows: int
    n_dims: int
    dtype: np.dtype
    column_major: bool
    data_start: int


def parse_header(start: bytes, file_size: int) -> Header:
    """Check a file from its first bytes and its size."""
    stream = io.BytesIO(start)
    try:
        readers = {
            (1, 0): np.lib.format.read_array_header_1_0,
            (2, 0): np.lib.format.read_array_header_2_0,
            (3, 0): np.lib.format.read_array_header_2_0,
        }
        shape, column_major, dtype = readers[np.lib.format.read_magic(stream)](stream)
    except Exception as error:
        # Junk makes the literal parser raise errors of many types. No I/O happens in this block.
        raise InvalidMatrixError("no valid .npy header") from error
    if dtype.kind != "f" or dtype.itemsize > 8:
        raise InvalidMatrixError(f"holds {dtype}, not floats of up to 64 bits")
    if len(shape) != 2 or not all(0 <= extent < 2**63 for extent in shape):
        raise InvalidMatrixError(f"has shape {shape}, not that of a matrix")
    if stream.tell() + shape[0] * shape[1] * dtype.itemsize > file_size:
        raise InvalidMatrixError("cut off")
    return Header(int(shape[0]), int(shape[1]), dtype, column_major, stream.tell())


def read_header(file: pa.NativeFile) -> Header:
    """The header of an open file."""
    return parse_header(
        file.read_at(min(MAX_HEADER_BYTES, file.size()), 0), file.size()
    )


def read_rows(file: pa.NativeFile, header: Header, start: int, stop: int) -> np.ndarray:
    """Rows ``start`` to ``stop`` in the file's precision and byte order, reading no other row."""

    def values(skipped: int, count: int) -> np.ndarray:
        width = header.dtype.itemsize
        raw = file.read_at(count * width, header.data_start + skipped * width)
        return np.frombuffer(raw, header.dtype)

    n = stop - start
    if header.column_major and header.n_dims:
        columns = [
            values(dim * header.n_rows + start, n) for dim in range(header.n_dims)
        ]
        return np.stack(columns, axis=1, dtype=header.dtype)
    return values(start * header.n_dims, n * header.n_dims).reshape(n, header.n_dims)


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row-wise dot products in double precision.

    They are summed in element order, so that they equal those of the SQL expression bit for bit.
    """
    if left.shape[-1] == 0:
        return np.zeros(left.shape[:-1])
    with np.errstate(all="ignore"):
        products = np.multiply(left, right, dtype=np.float64)
        return np.cumsum(products, axis=-1, out=products)[..., -1] + 0.0
