"""Test row positions and shard assignment against in-memory sorting and splitting."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polycaption.functions.columns import SchemaError
from polycaption.functions.shards import FixedCount, TargetSize
from polycaption.operators import positions, sharding
from polycaption.operators.positions import OrderedFiles
from polycaption.sources import scratch
from tests import brute_force
from tests.support import assert_same_rows, physical_plan, rows_of, table

SCHEMA = "source_file string, row_id bigint"
SHARDS_SCHEMA = "source_file string, shard_id int"


def make_ordered_files(spark, sizes, gap=1):
    rows = [(str(size), i * gap) for size in sizes for i in range(size)]
    return OrderedFiles(table(spark, rows, SCHEMA), dense=gap == 1)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.sampled_from("abc"), max_size=60
    )
)
def test_position_is_rank_by_id_within_file(spark, file_by_id):
    files = OrderedFiles(
        table(spark, [(name, i) for i, name in file_by_id.items()], SCHEMA)
    )
    ids = {
        name: sorted(i for i in file_by_id if file_by_id[i] == name) for name in "abc"
    }
    expected = [
        (name, i, ids[name].index(i), len(ids[name])) for i, name in file_by_id.items()
    ]
    assert_same_rows(files.positioned(), expected)


def test_large_file_is_ranked_across_multiple_tasks(spark, like_big_data):
    df = spark.range(200_000).selectExpr(
        "'only' AS source_file", "id * 40 - 999999 AS row_id"
    )
    positioned_df = OrderedFiles(df).positioned()
    mismatch_expr = "position * 40 - 999999 <> row_id AS wrong"
    task_counts = rows_of(
        positioned_df.selectExpr(mismatch_expr, "spark_partition_id() AS task")
        .groupBy("wrong", "task")
        .count()
    )
    assert not any(row[0] for row in task_counts)
    assert max(row[2] for row in task_counts) < 50_000


@pytest.mark.parametrize("row", [(None, 1), ("a", None)])
def test_null_keys_raise_instead_of_dropping_rows(spark, row):
    with pytest.raises(Exception, match="must not be null"):
        OrderedFiles(table(spark, [("a", 0), row], SCHEMA)).positioned().collect()


def test_conflicting_input_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="position"):
        OrderedFiles(table(spark, [], f"{SCHEMA}, POSITION string"))


@pytest.mark.parametrize("gap", [1, 30_000])
@pytest.mark.parametrize(
    ("rule", "count"),
    [(FixedCount(4), lambda n: 4), (TargetSize(10), lambda n: max(1, n // 10))],
)
def test_shards_are_contiguous_with_larger_shards_first(spark, rule, count, gap):
    sizes = [1, 3, 4, 9, 10, 19, 25, 43]
    files = make_ordered_files(spark, sizes, gap)
    expected_plan = [
        (str(n), shard, size, n)
        for n in sizes
        for shard, size in enumerate(brute_force.shard_sizes(n, count(n)))
    ]
    assert_same_rows(sharding.plan_shards(files.file_sizes(), rule), expected_plan)
    expected = [
        (name, shard)
        for name, shard, size, _ in sorted(expected_plan)
        for _ in range(size)
    ]
    assigned_rows = rows_of(sharding.assign_shards(files, rule))
    assert [(row[0], row[-1]) for row in assigned_rows] == expected


def test_last_range_includes_remainder(spark):
    ranges_df = sharding.split_ranges(
        make_ordered_files(spark, [10, 2]), FixedCount(1), n_ranges=3
    )
    assert_same_rows(
        ranges_df.select("source_file", "part_name"),
        [("10", "0-3"), ("10", "3-6"), ("10", "6-10"), ("2", "0-1"), ("2", "1-2")],
    )


@pytest.mark.parametrize("gap", [1, 30_000])
@pytest.mark.parametrize(("start", "end"), [(2, 5), (8, 99), (3, 3), (50, 60)])
def test_slice_is_clamped_to_available_rows(spark, gap, start, end):
    expected = [("10", p * gap, p) for p in range(10)[start:end]]
    assert_same_rows(make_ordered_files(spark, [10], gap).slice(start, end), expected)


def test_slice_pushes_id_range_down_to_scan(spark, tmp_path):
    make_ordered_files(spark, [10], 2**16).rows.write.parquet(str(tmp_path / "rows"))
    sliced_df = OrderedFiles(spark.read.parquet(str(tmp_path / "rows"))).slice(2, 4)
    assert f"GreaterThanOrEqual(row_id,{2 * 2**16})" in physical_plan(sliced_df)


@pytest.mark.parametrize("gap", [1, 30_000])
@pytest.mark.parametrize("small", [True, False])
def test_selects_shards_with_and_without_broadcast(
    spark, like_big_data, monkeypatch, gap, small
):
    if not small:
        monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(positions, "MAX_PUSHED_FILES", 0)
    dataset = sharding.ShardedDataset(
        make_ordered_files(spark, [10, 7], gap), FixedCount(4)
    )
    requested_df = table(
        spark, [("10", 2), ("10", 2), ("10", 4), ("gone", 0)], SHARDS_SCHEMA
    )
    selected_df = dataset.select(scratch.materialize(requested_df))
    assert ("Broadcast" in physical_plan(selected_df)) == small
    assert_same_rows(selected_df, [("10", 6 * gap, 2), ("10", 7 * gap, 2)])


def test_prefilters_by_id_ranges_when_blocks_exceed_broadcast_limit(
    spark, like_big_data, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 5)
    files = make_ordered_files(spark, [400], gap=2**22)
    blocks = scratch.materialize(files.index().filter("_start BETWEEN 100 AND 139"))
    assert not blocks.is_small()
    positioned_df = files.positioned_in(blocks)
    assert re.search("BroadcastHashJoin .*LeftSemi", physical_plan(positioned_df))
    assert_same_rows(
        positioned_df, [("400", p * 2**22, p, 400) for p in range(100, 140)]
    )
