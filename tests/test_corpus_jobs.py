"""Test the corpus jobs' output files, input validation and restart behaviour.

The corrupt files are synthetic.
"""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from polycaption.functions.columns import SchemaError
from polycaption.jobs import corpus, maintenance, reports
from polycaption.sources.catalog import SCHEMAS, load, table_path
from polycaption.sources.versioned import VersionedTable
from tests.support import data_files, rows_of, table, write_file

SCHEMA = (
    "URL string, TEXT string, `ENG TEXT` string, WIDTH int, HEIGHT int, hash bigint"
)


def make_corpus_rows(ids):
    return [(f"u{i:05}", "t", "e", 100, 600, i) for i in ids]


@pytest.fixture
def folders(spark, tmp_path):
    """Write two overlapping corpora and their scores, with a corrupt file in each directory."""
    datasets = {
        "main": (make_corpus_rows([*range(3000), *[0] * 2000]), SCHEMA),
        "additional": (make_corpus_rows(range(2000, 4000)), SCHEMA),
        "scores": ([(0, 1.0), (1, 2.0), (1, 3.0)], "hash bigint, prediction double"),
    }
    for name, (rows, schema) in datasets.items():
        write_file(tmp_path / name / "good.parquet", rows, schema)
        (tmp_path / name / "bad.parquet").write_text("not Parquet")
    return [str(tmp_path / name) for name in datasets]


def test_merge_writes_balanced_files_with_shuffled_rows(spark, folders, tmp_path):
    main_dir, additional_dir, _ = folders
    merged = corpus.merge_corpora(
        spark, main_dir, additional_dir, str(tmp_path / "out"), n_files=5
    )
    assert rows_of(merged) == make_corpus_rows(range(4000))
    ids_per_file = [
        pq.read_table(path)["hash"].to_pylist() for path in data_files(tmp_path / "out")
    ]
    assert len(ids_per_file) == 5
    for ids in ids_per_file:
        assert 700 < len(ids) < 900
        assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.15
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    with pytest.raises(FileExistsError):
        corpus.merge_corpora(spark, main_dir, additional_dir, str(tmp_path / "out"))


def test_merge_rejects_mismatched_columns(spark, folders, tmp_path):
    main_dir, _, scores_dir = folders
    with pytest.raises(SchemaError, match="prediction"):
        corpus.merge_corpora(spark, main_dir, scores_dir, str(tmp_path / "out"))


def test_merge_matches_columns_by_alias_or_position(spark, tmp_path):
    main_path = write_file(tmp_path / "a.parquet", make_corpus_rows([1]), SCHEMA)

    def merge(schema, rows=make_corpus_rows([2]), **options):
        run_dir = tmp_path / str(len(list(tmp_path.iterdir())))
        additional_path = write_file(run_dir / "b.parquet", rows, schema)
        return corpus.merge_corpora(
            spark, main_path, additional_path, str(run_dir / "out"), 1, **options
        )

    assert "eng_text" in merge(SCHEMA.replace("ENG TEXT", "eng_text")).columns
    renamed = merge(
        "a string, b string, c string, HEIGHT int, WIDTH int, d long", by_position=True
    )
    assert (renamed.columns[2], rows_of(renamed)) == (
        "ENG TEXT",
        make_corpus_rows([1, 2]),
    )
    with pytest.raises(SchemaError, match="different numbers of columns"):
        merge("URL string", [("u",)], by_position=True)


def test_release_cannot_resume_with_different_translator(
    spark, odd_dir, tmp_path, recorder, translator
):
    table_names = ("captions", "captions_unlabelled", "aesthetic_scores")
    paths = [
        *(table_path(odd_dir, name) for name in table_names),
        str(tmp_path / "release"),
    ]
    corpus.build_release(spark, *paths, translator, n_files=1)
    with pytest.raises(FileExistsError, match="RecordingTranslator"):
        corpus.build_release(spark, *paths, recorder, n_files=1)


def test_enrich_writes_128_balanced_files_and_preserves_dimensions(
    spark, folders, tmp_path
):
    main_dir, _, scores_dir = folders
    enriched = corpus.enrich_corpus(spark, main_dir, scores_dir, str(tmp_path / "out"))
    assert rows_of(enriched.groupBy("WIDTH", "prediction").count()) == [
        (100, None, 2998),
        (100, 1.0, 2001),
        (100, 2.0, 1),
        (100, 3.0, 1),
    ]
    row_counts = [
        pq.read_metadata(path).num_rows for path in data_files(tmp_path / "out")
    ]
    assert len(row_counts) == 128
    assert max(row_counts) - min(row_counts) <= 4
    with pytest.raises(FileExistsError):
        corpus.enrich_corpus(spark, main_dir, scores_dir, str(tmp_path / "out"))


def test_assemble_reuses_merge_output_after_failed_enrichment(spark, folders, tmp_path):
    main_dir, additional_dir, scores_dir = folders
    output_dirs = str(tmp_path / "merged"), str(tmp_path / "enriched")
    with pytest.raises(SchemaError, match="prediction"):
        corpus.assemble_corpus(
            spark, main_dir, additional_dir, main_dir, *output_dirs, n_files=3
        )
    merged_files = data_files(output_dirs[0])
    assert (
        corpus.assemble_corpus(spark, *folders, *output_dirs, n_files=3).count() == 4001
    )
    assert data_files(output_dirs[0]) == merged_files
    assert len(merged_files) == len(data_files(output_dirs[1])) == 3


def test_release_resumes_from_first_incomplete_stage(
    spark, folders, tmp_path, recorder
):
    schema = "URL string, TEXT string, WIDTH int, HEIGHT int, hash bigint"
    labelled_path = write_file(
        tmp_path / "l.parquet",
        [("u", "a", 1, 1, 0, "de")],
        f"{schema}, LANGUAGE string",
    )
    unlabelled_path = write_file(
        tmp_path / "u.parquet", [("u", "a", 2, 2, 0), ("u", "b", 3, 3, 9)], schema
    )

    def run_release():
        release_dir = str(tmp_path / "release")
        return corpus.build_release(
            spark, labelled_path, unlabelled_path, folders[2], release_dir, recorder, 2
        )

    recorder.poison = "b"
    with pytest.raises(Exception, match="the model broke"):
        run_release()
    assert "de" in {call["source"] for call in recorder.take_calls()}
    recorder.poison = None
    assert rows_of(run_release()) == [
        (0, "u", "a", "A", "de", 1, 1, 1.0),
        (9, "u", "b", "B", None, 3, 3, None),
    ]
    assert {call["source"] for call in recorder.take_calls()} == {None}


def test_stats_report_prints_in_order_and_swaps_dimensions(spark, tmp_path, capsys):
    reports.dataset_stats(
        spark, write_file(tmp_path / "a.parquet", make_corpus_rows([1, 1]), SCHEMA)
    )
    lines = capsys.readouterr().out.splitlines()
    assert lines[:7] == [
        "Number of uniques 0M (2)",
        "Number with WIDTH >= 0 and WIDTH <= 128 0M (0)",
        "Number with WIDTH >= 128 and WIDTH <= 256 0M (0)",
        "Number with WIDTH >= 256 and WIDTH <= 512 0M (0)",
        "Number with WIDTH >= 512 and WIDTH <= 1024 0M (2)",
        "Number with WIDTH >= 1024 0M (0)",
        "Number with HEIGHT >= 0 and HEIGHT <= 128 0M (2)",
    ]
    assert lines[15:] == ["Number with lenengtext >= 150 0M (0)"]


def test_stats_report_fails_on_corrupt_file_or_missing_column(spark, folders, odd_dir):
    with pytest.raises(Exception, match="bad.parquet"):
        reports.dataset_stats(spark, folders[0])
    with pytest.raises(SchemaError, match="eng_text"):
        reports.dataset_stats(spark, table_path(odd_dir, "captions"))


def test_similarity_job_prints_each_variant_and_lists_skipped_files(
    spark, odd_dir, tmp_path, capsys
):
    reports.compare_similarity(
        load(spark, odd_dir, "embedding_files"), str(tmp_path / "skipped")
    )
    lines = capsys.readouterr().out.splitlines()
    assert lines[::10] == [
        "Similarity for original dataset:",
        "Similarity for é 2 dataset:",
    ]
    assert lines[11:] == [f"{decile}0% quantile - 0.0" for decile in range(1, 10)]
    skipped = {
        row["path"]: row for row in pq.read_table(tmp_path / "skipped").to_pylist()
    }
    assert len(skipped) == 13
    assert skipped["original/text_emb/text_emb_3.npy"]["problem"] == "cut off"
    assert skipped["original/img_emb/img_emb_3.npy"]["status"] == "no_partner"


def test_insert_is_idempotent_and_does_not_rewrite_files(spark, tmp_path):
    corpus_table = VersionedTable(spark, tmp_path)
    maintenance.insert_new_pairs(
        corpus_table, table(spark, make_corpus_rows([1, 1, 2]), SCHEMA), "first"
    )
    files_before = data_files(tmp_path)
    batch_df = table(spark, make_corpus_rows([2, 3, 3]), SCHEMA)
    reordered_df = batch_df.select(*reversed(batch_df.columns))
    for origin in ("second", "again"):
        maintenance.insert_new_pairs(corpus_table, reordered_df, origin)
    assert rows_of(corpus_table.read().select("hash", "origin")) == [
        (1, "first"),
        (2, "first"),
        (3, "second"),
    ]
    assert files_before.items() < data_files(tmp_path).items()


def test_upsert_appends_small_score_batches_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "MAX_ADDITIONS", 2)
    scores_table = VersionedTable(spark, tmp_path)
    scored_at = datetime(2024, 3, 2)
    batches = [
        [(i, i / 7, scored_at) for i in range(5000)],
        [(0, 9.0, scored_at.replace(day=3))],
        [(0, 1.0, scored_at.replace(day=1))],
        [(-1, 2.0, None)],
    ]
    snapshots = []
    for batch in batches:
        maintenance.upsert_scores(
            scores_table, table(spark, batch, SCHEMAS["aesthetic_scores"])
        )
        current_df = (
            maintenance.current_scores(scores_table)
            .filter("hash <= 0")
            .select("hash", "prediction")
        )
        snapshots.append((len(scores_table.current_folders()), rows_of(current_df)))
    assert snapshots == [
        (1, [(0, 0.0)]),
        (2, [(0, 9.0)]),
        (3, [(0, 9.0)]),
        (1, [(-1, 2.0), (0, 9.0)]),
    ]


def test_union_of_accepted_and_rejected_rows_equals_input(spark, odd_dir, tmp_path):
    captions = load(spark, odd_dir, "captions")
    accepted_dir = str(tmp_path / "accepted")
    rejected_df = maintenance.quarantine_unsupported(
        captions, {"de"}, accepted_dir, str(tmp_path / "rest")
    )
    assert rows_of(
        spark.read.parquet(accepted_dir).union(rejected_df.drop("reason"))
    ) == rows_of(captions)
