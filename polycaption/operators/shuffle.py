"""Round-robin repartitioning and random shuffling that are deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod

from polycaption.functions.columns import quote_identifiers
from polycaption.functions.keys import fingerprint

DEFAULT_SEED = 42


def round_robin_index() -> Column:
    """Return each row's index in its file, offset by a hash of the path. Requires a Parquet scan."""
    return expr("abs(bigint(hash(_metadata.file_path))) + _metadata.row_index")


def repartition_round_robin(
    df: DataFrame, n_partitions: int, row_index: Column
) -> DataFrame:
    """Repartition round-robin by ``row_index``, so that duplicate rows cannot cause skew.

    ``repartition`` does the same, but sorts all rows first to make task retries deterministic.
    An index derived from the row's storage location needs no sort, which halves the runtime.
    """
    return df.repartitionById(n_partitions, pmod(row_index, n_partitions).cast("int"))


def shuffle_rows(
    df: DataFrame, key_cols: Sequence[str], n_partitions: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle rows into a global pseudorandom order across balanced partitions.

    Rows are ordered by a seeded hash of ``key_cols``, which uniquely identify them. The order is
    independent of input partitioning and ``n_partitions``, and is stable across task retries.
    Because the hash is uniform, splitting its range into equal intervals balances the partitions
    without the sampling pass of a global sort.
    """
    leading_bits = "(shiftright(_draw, 32) + shiftleft(1L, 31))"
    partition_id = expr(f"int(shiftright({leading_bits} * {n_partitions:d}, 32))")
    return (
        df.withColumn("_draw", fingerprint(key_cols, seed))
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("_draw", *quote_identifiers(key_cols))
        .drop("_draw")
    )
