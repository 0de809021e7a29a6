"""Test each corpus pipeline stage. The low-quality and duplicate documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from polycaption.sources.catalog import SCHEMAS
from polycaption.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import generate_text, with_internal_name_columns
from tests.support import write_file

PASSAGE = generate_text(1000, 60)
OUTPUT_NAMES = (
    "selected log_weight repeats kept_text size copies epoch target length".split()
)


def write_tables(input_dir, rows, labels) -> str:
    doc_rows = [(n, text, "en", source, len(text or "")) for n, text, source in rows]
    write_file(input_dir / "documents.parquet", doc_rows, SCHEMAS["documents"])
    write_file(input_dir / "labels.parquet", labels, "doc_id bigint, quality int")
    return str(input_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows, followed by the output rows of each stage."""
    texts = [
        generate_text(n, 80).replace(" ", " " if n % 5 else " | ") for n in range(300)
    ]
    texts[201] = texts[202] = generate_text(201, 3000)
    texts[203] = texts[201] + " indeed"
    texts[211:214] = [f"{text} {PASSAGE}" for text in texts[211:214]]
    rows = [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)]
    rows += [
        rows[1],
        (None, generate_text(300, 80), None),
        (301, None, "a"),
        (302, "", "a"),
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(150)]
    input_dir = write_tables(tmp_path_factory.mktemp("corpus"), rows, labels)
    docs_df = with_internal_name_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    stage_dfs = [
        docs_df.selectExpr("*", *(f"'{name}' AS {name}" for name in OUTPUT_NAMES))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)).rows)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_quality_filter_drops_only_low_quality_documents(stages):
    assert ids(stages[0]) - ids(stages[1]) == Counter(range(0, 300, 5))


def test_dedup_keeps_one_document_per_group(stages):
    assert ids(stages[1]) - ids(stages[2]) == Counter([1, 202, 203, 302])


def test_substring_dedup_removes_only_later_occurrences(stages):
    changed = set(stages[3]) - set(stages[2])
    assert ids(stages[3]) == ids(stages[2]) and ids(changed) == Counter([212, 213])
    assert all(
        row.text == generate_text(row.doc_id, 80)[: row.n_chars] for row in changed
    )


def test_mixing_resamples_rows_without_modifying_them(stages):
    assert set(stages[4]) < set(stages[3])
    assert {row[5:] for row in stages[4]} == {stages[0][0][5:]}
    assert max(ids(stages[4]).values()) == ids(stages[4])[None] == 3


def test_packing_includes_every_sampled_row(stages):
    assert ids(piece for piece in stages[5] if piece.piece == 0) == ids(stages[4])
    assert brute_force.count_gapless_sequences(stages[5], 4096) > 1


@pytest.mark.parametrize("n_documents", [0, 3])
def test_pipeline_end_to_end(spark, tmp_path, n_documents):
    input_dir = write_tables(
        tmp_path, [(n, generate_text(n, 40), "a") for n in range(n_documents)], []
    )
    assert ids(corpus_pipeline.run(spark, input_dir).collect()) == Counter(
        range(n_documents)
    )


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, data_dir):
            calls.append(condition)
            return docs_df.filter(condition)

        return stage

    def run_pipeline(input_dir, *conditions):
        stages = [
            (f"stage_{n}", make_filter_stage(condition))
            for n, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.build_corpus(spark, input_dir, str(tmp_path / "output"))

    rows = [(n, generate_text(n, 5), "a") for n in range(4)]
    input_dir = write_tables(tmp_path, rows, [])
    failing_condition = "1 / (doc_id - 2) > 0"
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_pipeline(input_dir, "doc_id > 0", failing_condition)
    assert ids(
        run_pipeline(input_dir, "doc_id > 0", "doc_id < 3").collect()
    ) == Counter([1, 2])
    assert calls == ["doc_id > 0", failing_condition, "doc_id < 3"]

    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError):
        run_pipeline(write_tables(tmp_path / "other", rows, []), "doc_id > 0")
