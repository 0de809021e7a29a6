"""Apply a text-to-text function to a column in batches of bounded size.

Only the text column is sent to Python, as Arrow arrays. All other columns stay in the JVM, which
avoids conversion overhead and type changes. Invalid UTF-8 bytes are replaced with U+FFFD.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from polycaption.functions.columns import column, require_columns
from polycaption.session import ship_package

TextFunction = Callable[[list[str]], Sequence[str]]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Spark sizes partitions by bytes, so a file needing hours of inference could go to a single task.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def python_strings(values: pa.Array) -> list[str | None]:
    """Convert an Arrow string array to a list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def apply_in_batches(
    func: TextFunction, texts: Iterable[str | None], batch_size: int
) -> dict[str | None, str | None]:
    """Map each distinct text to its result. Null and empty texts bypass ``func`` unchanged.

    Texts are deduplicated, then batched by length to minimize model padding.
    """
    results: dict[str | None, str | None] = {None: None, "": ""}
    unique_texts = sorted(filter(None, dict.fromkeys(texts)), key=len)
    for start in range(0, len(unique_texts), batch_size):
        batch = unique_texts[start : start + batch_size]
        outputs = list(func(list(batch)))
        if len(outputs) != len(batch):
            raise ValueError(
                f"a batch of {len(batch)} texts came back as {len(outputs)}"
            )
        if None in outputs:
            raise ValueError("a text came back as None")
        results.update(zip(batch, outputs))
    return results


def map_text_batches(
    df: DataFrame,
    func: TextFunction,
    batch_size: int = 10,
    text_col: str = "text",
    output_col: str = "mapped_text",
) -> DataFrame:
    """Add the result of ``func`` for each row's text. It must return one per input, in order."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, not {batch_size}")
    require_columns(df, text_col)
    ship_package(df.sparkSession)

    @arrow_udf("string")
    def map_texts(values: pa.Array) -> pa.Array:
        texts = python_strings(values)
        results = apply_in_batches(func, texts, batch_size)
        return pa.array([results[text] for text in texts], pa.string())

    return df.withColumn(output_col, map_texts(make_valid_utf8(column(text_col))))
