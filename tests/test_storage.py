"""Test scans, sinks, scratch space and versioned tables. The corrupt files are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from polycaption.functions.shards import TargetSize
from polycaption.sources import parquet, scratch, sinks
from polycaption.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    data_files,
    physical_plan,
    rows_of,
    table,
    write_file,
)


def write_numbers(path, values):
    return write_file(path, [(value,) for value in values], "n bigint")


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their output."""
    return spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('died'), id) AS id"
    )


@pytest.mark.parametrize(
    "damage",
    [lambda content: b"", lambda content: b"junk", lambda content: content[:200]],
)
def test_corrupt_file_is_skipped_or_raises(spark, tmp_path, damage):
    valid_path = Path(write_numbers(tmp_path / "good.parquet", range(10)))
    (tmp_path / "bad.parquet").write_bytes(damage(valid_path.read_bytes()))
    assert parquet.read_parquet(spark, tmp_path, skip_corrupt=True).count() == 10
    with pytest.raises(Exception, match="bad.parquet"):
        parquet.read_parquet(spark, tmp_path)


def test_audit_distinguishes_empty_damaged_and_unreadable_files(spark, tmp_path):
    valid_bytes = Path(
        write_numbers(tmp_path / "a b.parquet", range(1000))
    ).read_bytes()
    write_numbers(tmp_path / "empty.parquet", [])
    (tmp_path / "pages.parquet").write_bytes(
        valid_bytes[:4] + bytes(500) + valid_bytes[504:]
    )
    (tmp_path / "cut.parquet").write_bytes(valid_bytes[:-20])
    assert rows_of(parquet.audit_files(spark, str(tmp_path))) == [
        ("a b.parquet", "ok", 1000, 1000),
        ("cut.parquet", "unreadable", None, 0),
        ("empty.parquet", "ok", 0, 0),
        ("pages.parquet", "damaged", 1000, 0),
    ]


def test_read_parquet_accepts_folder_path_list_or_single_file(spark, tmp_path):
    paths = [write_numbers(tmp_path / f"{n}.parquet", [n]) for n in range(3)]
    assert rows_of(parquet.read_parquet(spark, tmp_path)) == [(0,), (1,), (2,)]
    assert rows_of(parquet.read_parquet(spark, paths[1:])) == [(1,), (2,)]
    assert rows_of(parquet.read_parquet(spark, paths[0])) == [(0,)]


def test_file_name_is_not_treated_as_glob(spark, tmp_path):
    write_numbers(tmp_path / "a[1].parquet", [1])
    write_numbers(tmp_path / "a1.parquet", [2])
    assert rows_of(parquet.read_file_by_name(spark, tmp_path, "a[1].parquet")) == [(1,)]


def test_inventory_includes_empty_files_and_skips_hidden_files(spark, tmp_path):
    for name, n in (
        ("crc_a.parquet", 25),
        ("b +%.parquet", 3),
        ("none.parquet", 0),
        ("_hidden", 1),
    ):
        write_numbers(tmp_path / name, range(n))
    (tmp_path / ".old.parquet.crc").write_bytes(b"crc")
    assert rows_of(
        parquet.build_file_inventory(spark, str(tmp_path), TargetSize(10))
    ) == [
        ("b +%.parquet", 3, 1),
        ("crc_a.parquet", 25, 2),
        ("none.parquet", 0, 0),
    ]


def test_read_dataset_preserves_file_row_order(spark, tmp_path):
    write_numbers(tmp_path / "a b.parquet", [30, 10, 20])
    files = parquet.read_dataset(spark, tmp_path)
    assert files.dense
    assert rows_of(files.slice(1, 3)) == [
        (1, "a b.parquet", 10, 1),
        (2, "a b.parquet", 20, 2),
    ]


def test_read_dataset_rejects_duplicate_file_names(spark, tmp_path):
    paths = [write_numbers(tmp_path / folder / "a.parquet", [1]) for folder in "xy"]
    with pytest.raises(ValueError, match="must be unique"):
        parquet.read_dataset(spark, paths)


def test_sinks_reject_existing_output_folder(spark, tmp_path):
    df = spark.read.parquet(
        write_file(tmp_path / "a.parquet", [("de",)], "language string")
    )
    for sink in (sinks.write_table, sinks.write_even, sinks.write_by_language):
        with pytest.raises(FileExistsError):
            sink(df, str(tmp_path))


def test_write_even_balances_identical_rows_across_files(spark, tmp_path):
    paths = [
        write_numbers(tmp_path / f"{n}.parquet", [0] * n) for n in (3, 47, 251, 699)
    ]
    sinks.write_even(spark.read.parquet(*paths), str(tmp_path / "out"), 10)
    sizes = [pq.read_metadata(path).num_rows for path in data_files(tmp_path / "out")]
    assert len(sizes) == 10
    assert max(sizes) - min(sizes) <= 4


def test_estimates_file_count_from_target_size(spark, tmp_path):
    size = Path(write_numbers(tmp_path / "a.parquet", range(100))).stat().st_size
    assert sinks.estimate_file_count(spark, 1 << 30, tmp_path) == 1
    assert (
        sinks.estimate_file_count(spark, 1, tmp_path, [tmp_path / "*.parquet"])
        == 2 * size
    )


def test_write_by_language_enables_partition_pruning(spark, tmp_path):
    df = table(
        spark, [("de", 1), ("007", 2), ("a/b", 3), ("de", 4)], "language string, n int"
    )
    written_df = sinks.write_by_language(df, str(tmp_path / "out"))
    assert_same_rows(written_df, df)
    assert len(data_files(tmp_path / "out" / "language=de")) == 1
    assert "PartitionFilters: [isnotnull(language" in physical_plan(
        written_df.where("language = 'de'")
    )


def test_compaction_drops_pandas_index_and_preserves_source_files(spark, tmp_path):
    for n in range(12):
        write_file(
            tmp_path / "in" / f"{n}.parquet", [(n, 0)], "n int, __index_level_0__ int"
        )
    source_files = data_files(tmp_path / "in")
    compacted_df = sinks.compact_files(spark, tmp_path / "in", str(tmp_path / "out"), 2)
    assert rows_of(compacted_df) == [(n,) for n in range(12)]
    assert len(data_files(tmp_path / "out")) == 2
    assert data_files(tmp_path / "in") == source_files


def test_stage_reruns_only_if_incomplete(spark, tmp_path):
    folder = str(tmp_path / "stage")
    with pytest.raises(PySparkException, match="died"):
        sinks.write_stage(spark, folder, {"seed": 1}, lambda: make_failing_df(spark))
    write_file(tmp_path / "stage" / "part-left-over.parquet", [(99,)], "id bigint")
    assert sinks.write_stage(spark, folder, {"seed": 1}, lambda: spark.range(3))
    assert not sinks.write_stage(
        spark, folder, {"seed": 1}, lambda: make_failing_df(spark)
    )
    assert_same_rows(spark.read.parquet(folder), spark.range(3))
    assert list(tmp_path.glob(".stage.unfinished-*/part-left-over.parquet"))


def test_stage_rejects_folder_with_different_config_or_unrelated_data(spark, tmp_path):
    sinks.write_stage(
        spark, str(tmp_path / "stage"), {"seed": 1}, lambda: spark.range(3)
    )
    write_numbers(tmp_path / "foreign" / "a.parquet", [1])
    for name in ("stage", "foreign"):
        with pytest.raises(FileExistsError):
            sinks.write_stage(
                spark, str(tmp_path / name), {"seed": 2}, lambda: spark.range(3)
            )


def test_failed_update_leaves_versioned_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(spark.range(2))
    versioned_table.append(spark.range(2, 3))
    for update in (versioned_table.replace, versioned_table.append):
        with pytest.raises(PySparkException, match="died"):
            update(make_failing_df(spark))
    assert_same_rows(versioned_table.read(), spark.range(3))
    versioned_table.replace(versioned_table.read().where("id > 0"))
    assert_same_rows(versioned_table.read(), spark.range(1, 3))
    assert len(versioned_table.superseded_folders()) == 4


def test_scratch_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    outer = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        inner = scratch.materialize(spark.range(5))
        assert inner.path.startswith(scratch.get_shared_folder(spark))
        assert inner.n_rows == 5
    assert not Path(inner.path.removeprefix("file:")).exists()
    assert outer.rows.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=sc, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_shared_folder(session) == "hdfs:///shared"
