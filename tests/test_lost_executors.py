"""Test that results stay correct when shuffle output is lost midway and recomputed."""

import pytest
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from polycaption.operators.joins import salted_join
from polycaption.operators.shuffle import (
    repartition_round_robin,
    shuffle_rows,
    round_robin_index,
)

N_ROWS = 20_000

pytestmark = pytest.mark.usefixtures("like_big_data")


@pytest.fixture
def rows(spark, tmp_path):
    """Return a DataFrame with a hot key and nondeterministic row order, as after a shuffle."""
    source_df = spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS k"
    )
    source_df.write.parquet(str(tmp_path / "rows"))
    indexed_df = spark.read.parquet(str(tmp_path / "rows")).withColumn(
        "turn", round_robin_index()
    )
    return indexed_df.sortWithinPartitions(expr("reflect('java.lang.Math', 'random')"))


def collect_ids_with_shuffle_loss(df):
    """Collect sorted IDs, discarding all shuffle output after reading half of the partitions."""
    sc = df.sparkSession.sparkContext
    ids_rdd = df.rdd.map(lambda row: row.id)
    assert ids_rdd.getNumPartitions() == 8
    ids_before_loss = sc.runJob(ids_rdd, list, [0, 1, 2, 3])
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnHost(
        sc._jsc.sc().env().blockManager().blockManagerId().host()
    )
    return sorted(ids_before_loss + sc.runJob(ids_rdd, list, [4, 5, 6, 7]))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: salted_join(df, df.sparkSession.range(N_ROWS).toDF("k"), "k"),
        lambda df: repartition_round_robin(df, 8, col("turn")),
        lambda df: shuffle_rows(df, ["id"], 8),
    ],
    ids=["salted join", "dealing", "random order"],
)
def test_shuffle_loss_does_not_drop_or_duplicate_rows(rows, operator):
    assert collect_ids_with_shuffle_loss(operator(rows)) == list(range(N_ROWS))


def test_partitioning_by_monotonic_id_is_incorrect_after_shuffle_loss(rows):
    indexed_df = rows.withColumn("turn", monotonically_increasing_id())
    assert collect_ids_with_shuffle_loss(
        repartition_round_robin(indexed_df, 8, col("turn"))
    ) != list(range(N_ROWS))
