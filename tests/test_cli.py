"""Run every CLI subcommand against the edge-case tables."""

import shlex
import shutil

import pyarrow.parquet as pq
import pytest

from polycaption.cli import main
from polycaption.plans import sql
from polycaption.sources.catalog import SCHEMAS, table_path
from polycaption.sources.versioned import VersionedTable
from tests.odd_tables import MATRIX_FILES
from tests.support import data_files, run_sql


def assert_written(output_dir, column):
    part_files = [pq.ParquetFile(path) for path in data_files(output_dir)]
    assert column in part_files[0].schema_arrow.names
    assert sum(part_file.metadata.num_rows for part_file in part_files) > 0


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands each ``{table}`` placeholder to that table's directory."""
    paths = {name: tmp_path / name for name in [*SCHEMAS, "out"]}
    for name in SCHEMAS:
        paths[name].mkdir()
        shutil.copy(table_path(odd_dir, name), paths[name])
    return lambda line: main([arg.format(**paths) for arg in shlex.split(line)])


@pytest.mark.parametrize(
    ("line", "column"),
    [
        (
            "translate-requests {captions} {shard_requests} {out} --lexicon {lexicon}",
            "ENG TEXT",
        ),
        (
            "translate-backlog {captions_unlabelled} {out} --listing {output_listing}"
            " --lexicon {lexicon} --target fr --output-col 'FR TEXT' --batch-size 3"
            " --once-per-text",
            "FR TEXT",
        ),
        (
            "translate-range {captions} crawl-00000.parquet 2 9 {out} --lexicon {lexicon}",
            "position",
        ),
        (
            "merge {corpus_main} {corpus_additional} {out} --files 2 --seed 7",
            "eng_text",
        ),
        (
            "merge {corpus_main} {corpus_additional} {out} --file-mb 64 --by-position",
            "eng_text",
        ),
        ("enrich {corpus_main} {aesthetic_scores} {out} --files 2", "prediction"),
        (
            "assemble {corpus_main} {corpus_additional} {aesthetic_scores} {out}/m {out}/e"
            " --files 2",
            "prediction",
        ),
        (
            "release {captions} {captions_unlabelled} {aesthetic_scores} {out}"
            " --lexicon {lexicon} --files 2",
            "prediction",
        ),
        ("compact {captions} {out} --files 2", "row_id"),
        ("audit {captions} {out}", "status"),
    ],
)
def test_batch_job_writes_output(run, tmp_path, line, column):
    run(line)
    assert_written(tmp_path / "out", column)


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("stream-translate {captions} OUT --lexicon LEXICON", "language"),
        (
            "stream-translate {captions_unlabelled} OUT --lexicon LEXICON --unlabelled",
            "ENG TEXT",
        ),
        (
            "stream-requests {shard_requests} {captions} OUT --lexicon LEXICON",
            "ENG TEXT",
        ),
        ("stream-merge {corpus_main} {corpus_additional} OUT", "eng_text"),
        ("stream-enrich {corpus_main} {aesthetic_scores} OUT", "prediction"),
        ("stream-scores {aesthetic_scores} OUT", "scored_at"),
        ("stream-stats {corpus_main} OUT --files-per-batch 1", "label"),
        ("stream-similarity {image_embeddings} {text_embeddings} OUT", "similarity"),
    ],
)
def test_streaming_job_processes_available_input(run, tmp_path, line, column):
    run(line.replace("OUT", "{out} {out}-checkpoint").replace("LEXICON", "{lexicon}"))
    assert_written(tmp_path / "out", column)


def test_reports_are_printed_and_matrices_converted(run, tmp_path, capsys):
    for path, content in MATRIX_FILES.items():
        (tmp_path / "out" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "out" / path).write_bytes(content)
    run("stats {corpus_main} --as-stored")
    run("similarity {out} {out}-skipped")
    lines = capsys.readouterr().out.splitlines()
    assert lines[0] == "Number of uniques 0M (192)"
    assert lines[16] == "Similarity for original dataset:"
    run("vectors {out} {out}-unread {out}-vectors")
    assert_written(tmp_path / "out-vectors", "embedding")


def test_versioned_corpus_supports_interleaved_insert_backfill_and_rescore(
    spark, run, odd_dir, tmp_path
):
    for insert_args in ("{corpus_main} first", "{corpus_additional} second"):
        run("insert {out} " + insert_args)
        run("backfill {out} --lexicon {lexicon}")
        run("rescore {out} {aesthetic_scores}")
    rows = VersionedTable(spark, tmp_path / "out").read().collect()
    assert len(rows) == len(
        run_sql(odd_dir, f"SELECT DISTINCT url, text FROM {sql.COMBINED_CORPORA}")
    )
    assert {row.origin for row in rows if row.prediction} == {"first", "second"}
    assert all(row.eng_text for row in rows if row.text and row.language == "de")


def test_runs_predefined_query_by_name(run, odd_dir, tmp_path):
    run(f"query shards.parse_output_listing {odd_dir} {{out}}")
    assert_written(tmp_path / "out", "n_lines")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("compact {captions} {out} --files 0", "0 is not positive"),
        ("query shards.nothing {captions} {out}", "has no shards.nothing"),
        ("merge {corpus_main} {corpus_additional} {captions}", "exists already"),
        ("stats {lexicon}", "missing columns"),
    ],
)
def test_user_error_exits_with_one_line_message(run, capsys, line, message):
    with pytest.raises(SystemExit, match="[12]"):
        run(line)
    assert message in capsys.readouterr().err.splitlines()[-1]


def test_stores_are_checked_repaired_and_merged(run, tmp_path):
    run("translate-requests {captions} {shard_requests} {out}/a --lexicon {lexicon}")
    run("translate-backlog {captions_unlabelled} {out}/b --named --lexicon {lexicon}")
    run("progress {captions_unlabelled} {out}/b {out}/progress")
    run("repair {captions} {shard_requests} {out}/a {out}/faults --lexicon {lexicon}")
    run("merge-stores {out}/a {out}/b {out}/merged --files 2")
    for name, column in (
        ("progress", "share_done"),
        ("faults", "repaired"),
        ("merged", "eng_text"),
    ):
        assert_written(tmp_path / "out" / name, column)
