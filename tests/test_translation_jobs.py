"""Tests for how translation jobs publish, skip and reprocess shards of plain dataset files."""

import re
import string
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from polycaption.functions.columns import SchemaError
from polycaption.functions.shards import FixedCount, TargetSize
from polycaption.jobs import translation
from polycaption.jobs.corpus import merge_corpora, merge_stores
from polycaption.jobs.publishing import (
    BatchSizing,
    RunReport,
    ShardPublisher,
    Transform,
)
from polycaption.jobs.store_checks import repair_shards, get_store_progress
from polycaption.operators.backlog import summarise_progress
from polycaption.operators.positions import OrderedFiles
from polycaption.sources.parquet import read_dataset
from polycaption.sources.shard_store import NamedStore, ShardStore, open_existing_store
from polycaption.translators import OncePerText, lexicon_translator
from tests.doubles import FailOnceTranslator
from tests.support import data_files, physical_plan, rows_of, table, write_file

SCHEMA = "TEXT string, LANGUAGE string"
ALL_TEXTS = [f"a{i}" for i in range(10)] + [f"c{i}" for i in range(3)]


@pytest.fixture
def dataset(spark, tmp_path):
    """Ten rows in ``a.parquet``, of which row 7 is unsupported, and three in ``crc_a.parquet``."""
    rows = [(text, "xx" if text == "a7" else "de") for text in ALL_TEXTS]
    write_file(tmp_path / "dataset" / "a.parquet", rows[:10], SCHEMA)
    write_file(tmp_path / "dataset" / "crc_a.parquet", rows[10:], SCHEMA)
    return str(tmp_path / "dataset")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_backlog(spark, dataset, output, recorder):
    """Run the backlog job with five-row shards: two for ``a.parquet``, one for the other file."""

    def run(listing=None, size=5, **options):
        rule = TargetSize(size)
        return translation.translate_backlog(
            spark, dataset, listing, output, recorder, rule=rule, **options
        )

    return run


def write_lines_file(path, *lines):
    path.write_text("\n".join(lines))
    return str(path)


def read_published_texts(spark, output):
    return sorted(
        row["ENG TEXT"].lower() for row in ShardStore(spark, output).read().collect()
    )


def test_requested_shard_is_translated_only_once(
    spark, dataset, output, recorder, tmp_path
):
    def run(*requests):
        queue = write_lines_file(tmp_path / "queue.txt", *requests)
        return translation.translate_requests(
            spark, dataset, queue, output, recorder, rule=FixedCount(4)
        )

    report = run(
        "https://hub.example/set/a.parquet:2",
        "a.parquet:02",
        "gone.parquet:0",
        "a.parquet",
    )
    assert report == RunReport(
        1, 1, n_rows_written=1, n_rows_dropped=1, n_invalid_requests=1
    )
    (path,) = files_before = data_files(output)
    assert path.parent.parts[-2:] == ("source_file=a.parquet", "shard_id=2")
    assert pq.ParquetFile(path).read().to_pylist() == [
        {"row_id": 6, "TEXT": "a6", "LANGUAGE": "de", "ENG TEXT": "A6"}
    ]
    run("a.parquet:2", "a.parquet:3")
    assert (
        recorder.take_texts()
        == read_published_texts(spark, output)
        == ["a6", "a8", "a9"]
    )
    assert files_before.items() < data_files(output).items()


def test_shard_with_no_output_rows_is_marked_complete(
    spark, dataset, output, recorder, tmp_path
):
    queue = write_lines_file(tmp_path / "queue.txt", "a.parquet:7")
    assert (
        translation.translate_requests(spark, dataset, queue, output, recorder).n_shards
        == 1
    )
    assert (
        translation.translate_requests(spark, dataset, queue, output, recorder)
        == RunReport()
    )
    assert read_published_texts(spark, output) == []


def test_rejects_input_without_language_column(spark, output, recorder, tmp_path):
    dataset = write_file(tmp_path / "a.parquet", [("a",)], "TEXT string")
    queue = write_lines_file(tmp_path / "queue.txt", "a.parquet:0")
    with pytest.raises(SchemaError, match="language"):
        translation.translate_requests(spark, dataset, queue, output, recorder)
    assert not (tmp_path / "output").exists()


def test_backlog_skips_listed_shards_and_is_idempotent(
    run_backlog, output, recorder, tmp_path
):
    listing = write_lines_file(
        tmp_path / "listing.txt", "9 crc_a.parquet_0.parquet", "9 a.parquet_1.parquet"
    )
    run_backlog(listing)
    files_before = data_files(output)
    assert run_backlog(listing) == RunReport()
    assert recorder.take_texts() == ALL_TEXTS[:5]
    assert data_files(output) == files_before


def test_restart_reprocesses_only_uncommitted_shards(
    spark, run_backlog, output, recorder
):
    recorder.poison = "a7"
    with pytest.raises(Exception, match="the model broke"):
        run_backlog(pacing=BatchSizing(rows_per_commit=5))
    assert recorder.take_texts() == read_published_texts(spark, output) == ALL_TEXTS[:5]
    files_before = data_files(output)

    recorder.poison = None
    assert run_backlog(pacing=BatchSizing(rows_per_commit=5)).n_commits == 2
    assert recorder.take_texts() == ALL_TEXTS[5:]
    assert read_published_texts(spark, output) == ALL_TEXTS
    assert files_before.items() < data_files(output).items()
    runs_df = (
        ShardStore(spark, output)
        .published()
        .select("source_file", "shard_id", "run_no")
    )
    assert rows_of(runs_df) == [
        ("a.parquet", 0, 1),
        ("a.parquet", 1, 2),
        ("crc_a.parquet", 0, 2),
    ]


def test_uncommitted_output_is_hidden_and_replaced(spark, run_backlog, output):
    def fail_commit(store, commit):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ShardStore, "mark_complete", fail_commit)
        run_backlog()
    uncommitted_files = data_files(output)
    assert len(uncommitted_files) == 3
    assert read_published_texts(spark, output) == []
    run_backlog()
    assert read_published_texts(spark, output) == ALL_TEXTS
    (obsolete_dir,) = ShardStore(spark, output).obsolete_folders()
    assert data_files(obsolete_dir) == uncommitted_files
    assert "Join" not in physical_plan(ShardStore(spark, output).read())


def test_restart_ignores_orphaned_task_output(spark, run_backlog, output, recorder):
    recorder.poison = "a7"
    with pytest.raises(Exception, match="the model broke"):
        run_backlog(pacing=BatchSizing(rows_per_commit=5))
    finished_task_dir = Path(output, "commit_no=2/_temporary/0/task_1_0001_m_000000")
    orphan_file = finished_task_dir / "source_file=a.parquet/shard_id=1/part-0.parquet"
    write_file(orphan_file, [("A5",)], "`ENG TEXT` string")
    recorder.poison = None
    run_backlog()
    assert read_published_texts(spark, output) == ALL_TEXTS


def test_task_retries_do_not_duplicate_rows(spark, dataset, output, tmp_path_factory):
    translator = FailOnceTranslator(tmp_path_factory.mktemp("calls"))
    report = translation.translate_backlog(spark, dataset, None, output, translator)
    assert report == RunReport(n_commits=1, n_shards=2, n_rows_written=13)
    assert read_published_texts(spark, output) == ALL_TEXTS


def test_replaces_shards_with_unusual_source_file_names(spark, output):
    names = ["", string.punctuation, "é \t\x7f📷"]
    files = OrderedFiles(
        table(spark, zip(names, range(3)), "source_file string, row_id int")
    )
    publisher = ShardPublisher(files, FixedCount(), output)
    for _ in range(2):
        publisher.publish(publisher.dataset.plan(), again=True)
    assert rows_of(publisher.store.read().drop("shard_id")) == rows_of(files.rows)
    assert publisher.store.obsolete_folders() == [f"{output}/commit_no=1"]
    assert len(data_files(f"{output}/commit_no=1")) == 3


def test_failed_rewrite_keeps_existing_rows_readable(spark, dataset, output, recorder):
    publisher = translation.build_unlabelled_publisher(
        read_dataset(spark, dataset), output, recorder
    )
    publisher.publish(publisher.dataset.plan())
    recorder.poison = "a7"
    with pytest.raises(Exception, match="the model broke"):
        publisher.publish(publisher.dataset.plan(), again=True)
    assert read_published_texts(spark, output) == ALL_TEXTS


@pytest.mark.parametrize("job", ["backlog", "range"])
def test_restart_rejects_changed_translator_or_settings(
    spark, dataset, output, lexicon, recorder, job
):
    def run(translator, **changes):
        settings = replace(translation.PUBLISHED_SETTINGS, **changes)
        if job == "backlog":
            translation.translate_backlog(
                spark, dataset, None, output, translator, settings
            )
        else:
            range_args = (dataset, "a.parquet", 0, 5)
            translation.translate_row_range(
                spark, *range_args, output, translator, settings
            )

    original = lexicon_translator(lexicon)
    run(original)
    files_before = data_files(output)
    job_changes = (
        {"unlabelled_max_tokens": 5} if job == "backlog" else {"language_col": "TEXT"}
    )
    cases = [
        (original, {"target": "fr"}),
        (original, {"text_col": "LANGUAGE"}),
        (original, job_changes),
    ]
    cases += [(recorder, {}), (lexicon_translator(lexicon.limit(2)), {})]
    for translator, changes in cases:
        with pytest.raises((ValueError, FileExistsError), match="was (not )?made"):
            run(translator, **changes)
    run(OncePerText(original), labelled_batch_size=1, unlabelled_batch_size=1)
    assert data_files(output) == files_before


def test_commits_push_down_range_filters_and_shuffle_text_once(
    spark, like_big_data, tmp_path, output, recorder, writes
):
    rows = [
        (f"{name}.parquet", 7 * n, f"t{n}", "de") for name in "abc" for n in range(40)
    ]
    schema = f"source_file string, row_id bigint, {SCHEMA}"
    dataset = write_file(tmp_path / "table.parquet", rows, schema)
    queue = write_lines_file(tmp_path / "queue.txt", "a.parquet:1", "b.parquet:3")
    translation.translate_requests(
        spark,
        dataset,
        queue,
        output,
        recorder,
        rule=FixedCount(4),
        pacing=BatchSizing(10),
    )
    assert "In(source_file, [a.parquet,b.parquet])" in physical_plan(writes[0])
    commit_plans = [physical_plan(df) for df in writes if "TEXT" in df.columns]
    for plan, name, low, high in zip(
        commit_plans, "ab", (70, 210), (133, 273), strict=True
    ):
        assert f"EqualTo(source_file,{name}.parquet)" in plan
        assert (
            f"GreaterThanOrEqual(row_id,{low}), LessThanOrEqual(row_id,{high})" in plan
        )
        assert len(re.findall(r"\bExchange ", plan)) == 1


@pytest.mark.parametrize("kind", [ShardStore, NamedStore])
def test_store_progress_reaches_completion(
    spark, run_backlog, dataset, output, tmp_path, kind
):
    run_backlog(
        write_lines_file(tmp_path / "listing.txt", "a.parquet_0.parquet"), kind=kind
    )
    partial_progress, _ = rows_of(get_store_progress(spark, dataset, output))
    assert partial_progress == ("a.parquet", 2, ["a.parquet_1.parquet"], 5, 0.5)
    assert run_backlog(kind=kind) == RunReport(
        n_commits=1, n_shards=1, n_rows_written=5
    )
    files_before = data_files(output)
    store = open_existing_store(spark, output)
    assert run_backlog(kind=kind) == RunReport()
    assert data_files(output) == files_before
    progress_df = summarise_progress(
        store.listing(), read_dataset(spark, dataset), store.rule
    )
    assert [row.share_done for row in progress_df.collect()] == [1, 1]


def test_named_files_are_complete_after_retries_and_shuffles(
    spark, like_big_data, dataset, tmp_path_factory
):
    calls_dir = tmp_path_factory.mktemp("calls")
    for translator in FailOnceTranslator(calls_dir), OncePerText(
        FailOnceTranslator(calls_dir)
    ):
        output = tmp_path_factory.mktemp("named")
        translation.translate_backlog(
            spark,
            dataset,
            None,
            output,
            translator,
            pacing=BatchSizing(99, 2),
            kind=NamedStore,
        )
        large_file, small_file = data_files(output)
        assert (large_file.name, small_file.name) == (
            "a.parquet_0.parquet",
            "crc_a.parquet_0.parquet",
        )
        shard_table = pq.read_table(large_file)
        assert shard_table.column_names == [
            "row_id",
            "source_file",
            "TEXT",
            "LANGUAGE",
            "ENG TEXT",
        ]
        assert shard_table["TEXT"].to_pylist() == ALL_TEXTS[:10]


def test_named_file_store_accepts_unusual_source_file_names(spark, output):
    names = ["", "_a", ".b", string.punctuation, "é \t\n📷"]
    files = OrderedFiles(
        table(spark, zip(names, range(5)), "source_file string, row_id int")
    )
    publisher = ShardPublisher(files, FixedCount(), output, kind=NamedStore)
    publisher.publish(publisher.dataset.plan())
    assert rows_of(publisher.store.read().drop("shard_id")) == rows_of(files.rows)
    assert publisher.store.unpublished(publisher.dataset.plan()).isEmpty()


def test_repairs_only_corrupt_shards_and_is_idempotent(
    spark, dataset, output, recorder, tmp_path
):
    queue = write_lines_file(
        tmp_path / "queue.txt", *(f"a.parquet:{n}" for n in range(4))
    )
    translation.translate_requests(
        spark, dataset, queue, output, recorder, rule=FixedCount(4)
    )
    first_shard, _, third_shard, fourth_shard = data_files(output)
    # Corrupt the store: add duplicates and the first shard's rows to the third; delete the fourth.
    third_shard.with_name("copy.parquet").write_bytes(third_shard.read_bytes())
    third_shard.with_name("foreign.parquet").write_bytes(first_shard.read_bytes())
    fourth_shard.unlink()
    texts_before_repair, recorder.poison = read_published_texts(spark, output), "a9"
    with pytest.raises(Exception, match="the model broke"):
        repair_shards(spark, dataset, queue, output, recorder)
    assert read_published_texts(spark, output) == texts_before_repair

    recorder.poison = None
    recorder.take_texts()
    assert rows_of(
        repair_shards(spark, dataset, queue, output, recorder).drop("source_file")
    ) == [
        (0, 0, 0, 0, False, 3),
        (1, 0, 0, 0, False, 3),
        (2, 0, 3, 1, True, 1),
        (3, 2, 0, 0, True, 2),
    ]
    files_before = data_files(output)
    assert (
        repair_shards(spark, dataset, queue, output, recorder)
        .filter("repaired")
        .isEmpty()
    )
    assert (recorder.take_texts(), data_files(output)) == (
        ["a6", "a8", "a9"],
        files_before,
    )


def test_merge_includes_only_committed_shards(spark, recorder, tmp_path):
    labelled_dir = str(tmp_path / "labelled")
    unlabelled_dir = str(tmp_path / "unlabelled")
    file_a = write_file(
        tmp_path / "a.parquet", zip("uv", "ab", ["de"] * 2), f"URL string, {SCHEMA}"
    )
    file_b = write_file(
        tmp_path / "b.parquet", [("w", "c")] * 2, "URL string, TEXT string"
    )
    publisher = translation.build_labelled_publisher(
        read_dataset(spark, file_a), labelled_dir, recorder
    )
    publisher.publish(publisher.dataset.plan().filter("shard_id = 0"))
    publisher.store.mark_complete = lambda commit: None
    publisher.publish(publisher.dataset.plan())
    translation.translate_backlog(
        spark, file_b, None, unlabelled_dir, recorder, kind=NamedStore
    )
    merged_df = merge_stores(
        spark, [labelled_dir, unlabelled_dir], str(tmp_path / "merged"), n_files=2
    )
    assert rows_of(merged_df.select("language", "eng_text")) == [
        (None, "C"),
        ("de", "A"),
    ]
    assert (
        merge_corpora(
            spark, labelled_dir, labelled_dir, str(tmp_path / "again"), 1
        ).count()
        == 1
    )


def test_rejects_changed_shard_size_or_non_store_directory(
    spark, run_backlog, dataset, recorder
):
    run_backlog()
    with pytest.raises(ValueError, match=r"cut by TargetSize\(size=5\)"):
        run_backlog(size=4)
    with pytest.raises(FileExistsError, match="not a shard store"):
        translation.translate_backlog(spark, dataset, None, dataset, recorder)


def test_processes_new_files_and_rejects_modified_files(run_backlog, dataset):
    run_backlog()
    write_file(Path(dataset, "new.parquet"), [("n0", "de")], SCHEMA)
    assert run_backlog() == RunReport(n_commits=1, n_shards=1, n_rows_written=1)
    write_file(Path(dataset, "new.parquet"), [("n0", "de"), ("n1", "de")], SCHEMA)
    with pytest.raises(ValueError, match="new.parquet has 2 rows, but had 1"):
        run_backlog()


def test_commit_size_scales_with_core_count():
    assert [BatchSizing().commit_rows(cores) for cores in (2, 8000)] == [
        3_200_000,
        12_800_000_000,
    ]
    assert BatchSizing(rows_per_commit=5).commit_rows(cores=8) == 5


def test_publish_by_file_skips_concurrently_published_shards(
    spark, dataset, output, recorder
):
    files = read_dataset(spark, dataset)
    publisher = translation.build_unlabelled_publisher(
        files, output, recorder, rule=TargetSize(5)
    )

    def filter_pending(shards_df):
        published_elsewhere = (
            "crc_a.parquet" if publisher.report.n_commits else "nothing"
        )
        return shards_df.filter(col("source_file") != published_elsewhere)

    publisher.publish_by_file(filter_pending)
    publisher.publish_by_file(filter_pending)
    assert publisher.report == RunReport(n_commits=1, n_shards=2, n_rows_written=10)
    assert recorder.take_texts() == ALL_TEXTS[:10]


def test_large_shard_spans_tasks_and_is_fully_replaced(spark, dataset, output):
    files = read_dataset(spark, dataset)
    rule = FixedCount(1)
    publisher = ShardPublisher(files, rule, output, pacing=BatchSizing(rows_per_task=3))
    publisher.publish(publisher.dataset.plan())
    assert len(data_files(f"{output}/commit_no=1/source_file=a.parquet")) > 1
    unaffected_files = data_files(f"{output}/commit_no=1/source_file=crc_a.parquet")

    rewriter = ShardPublisher(
        files, rule, output, Transform(lambda df: df.filter("TEXT = 'a1'"))
    )
    rewriter.publish(
        rewriter.dataset.plan().filter("source_file = 'a.parquet'"), again=True
    )
    assert sorted(row.TEXT for row in rewriter.store.read().collect()) == [
        "a1",
        "c0",
        "c1",
        "c2",
    ]
    assert (
        data_files(f"{output}/commit_no=1/source_file=crc_a.parquet")
        == unaffected_files
    )


def test_writes_one_file_per_shard_when_translator_shuffles(
    spark, like_big_data, dataset, output, recorder
):
    translation.translate_backlog(spark, dataset, None, output, OncePerText(recorder))
    assert read_published_texts(spark, output) == ALL_TEXTS
    assert len(data_files(output)) == 2


def test_commit_rows_are_evenly_partitioned_across_tasks(spark, output):
    df = spark.range(2400).selectExpr(
        "if(id < 800, 'a', 'b') AS source_file", "id AS row_id"
    )
    publisher = ShardPublisher(
        OrderedFiles(df),
        TargetSize(100),
        output,
        Transform(lambda shard_df: shard_df.withColumn("task", spark_partition_id())),
        BatchSizing(rows_per_task=300),
    )
    publisher.publish(publisher.dataset.plan())
    assert rows_of(publisher.store.read().groupBy("task").count()) == [
        (i, 300) for i in range(8)
    ]
    assert len(data_files(output)) == 24


def test_row_ranges_get_separate_outputs(spark, dataset, output, recorder):
    def run(start, end):
        translated_df = translation.translate_row_range(
            spark, dataset, "a.parquet", start, end, output, recorder
        )
        return sorted(row["ENG TEXT"] for row in translated_df.collect())

    assert run(2, 5) == ["A2", "A3", "A4"]
    files_before = data_files(output)
    assert run(6, 99) == ["A6", "A8", "A9"]
    assert run(50, 60) == []
    assert files_before.items() < data_files(output).items()
    for start, end in (-1, 3), (5, 4):
        with pytest.raises(ValueError, match="row range"):
            run(start, end)
