"""Tests for the text job CLI. All texts, messages and labels are synthetic."""

import json

import numpy as np
import pytest

from polycaption.llm.__main__ import main
from polycaption.llm.tokenization import vocabulary_path
from polycaption.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import generate_text, tokenizer
from tests.support import rows_of, write_file

TEXTS = [generate_text(n, 60) + " blargh" * (n % 4 == 0) for n in range(40)] + [
    generate_text(1, 60),
    None,
]
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TABLES = {
    "docs": (
        [(n, text, "ab"[n % 2]) for n, text in enumerate(TEXTS)],
        "doc_id bigint, text string, source string",
    ),
    "labels": ([(n, 1, int(n % 4 == 0)) for n in range(40)], LABELS_SCHEMA),
    "no_labels": ([], LABELS_SCHEMA),
    "weights": ([("b", 1.0)], "source string, weight double"),
    "vectors": (
        [(0, [1.0, 0.0], 0), (1, [1.0, 0.4], 0), (2, [0.0, 1.0], 0)],
        "vec_id bigint, embedding array<float>, label int",
    ),
    "messages": (
        [(1, 1, "user", "Lunch?"), (2, 2, "assistant", "> Lunch?\nAt noon.")],
        "message_id bigint, sent bigint, role string, text string",
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the named tables and returns its output."""
    for name, (rows, schema) in TABLES.items():
        write_file(tmp_path / name, rows, schema)

    def run_job(*args, options=""):
        paths = [str(tmp_path / arg) if arg in TABLES else arg for arg in args]
        main([*paths, str(tmp_path / "output"), *options.split()])
        return spark.read.parquet(str(tmp_path / "output"))

    return run_job


def test_fingerprint_writes_signatures_and_rejects_existing_output(run, capsys):
    signatures_df = run("fingerprint", "docs", options="--slots 8")
    signatures = dict(signatures_df.select("doc_id", "signature").collect())
    assert signatures[1] == signatures[40] != signatures[2] and len(signatures[41]) == 8
    with pytest.raises(SystemExit):
        run("fingerprint", "docs")
    assert "exists already" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["drop-copies", "cut-repeats"])
def test_dedup_jobs_remove_only_the_duplicate(run, job):
    assert rows_of(run(job, "docs")) == [
        row for row in TABLES["docs"][0] if row[0] != 40
    ]


def test_group_vectors(run):
    groups_df = run("group-vectors", "vectors", options="--threshold 0.9")
    assert rows_of(groups_df.select("vec_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_select_quality(run):
    assert run("select-quality", "docs", "labels", options="--keep 7").count() == 7


@pytest.mark.parametrize("labels", ["labels", "no_labels"])
def test_saved_toxicity_model_matches_in_memory_model(spark, run, tmp_path, labels):
    paths = [str(tmp_path / name) for name in ("docs", labels, "model.json")]
    main(["fit-toxicity", *paths])
    docs_df, labels_df = map(spark.read.parquet, paths[:2])
    expected_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df))
    assert rows_of(run("score-toxicity", "docs", paths[2])) == rows_of(expected_df)


def test_rejects_model_with_incompatible_hashes(run, tmp_path):
    (tmp_path / "model.json").write_text(json.dumps({"probe": [2, 4]}))
    with pytest.raises(ValueError, match="fit it again"):
        run("score-toxicity", "docs", str(tmp_path / "model.json"))


def test_link_replies(run):
    chats_df = run("link-replies", "messages").select("text")
    assert rows_of(chats_df) == [("<|user|>\nLunch?\n<|assistant|>\nAt noon.\n",)]


@pytest.mark.parametrize("options, prefix", [("", ""), ("--fields source text", "a\n")])
def test_count_tokens(run, options, prefix):
    counts_df = run(
        "count-tokens",
        "docs",
        vocabulary_path("byte_bpe_50k.tiktoken"),
        options=options,
    )
    encoded = tokenizer("byte_bpe_50k.json").encode(prefix + TEXTS[0])
    assert sum(row.n_tokens for row in counts_df.filter("doc_id = 0").collect()) == len(
        encoded.ids
    )


def test_mix(run):
    mixed_df = run("mix", "docs", "weights", options="--max-epochs 2")
    assert rows_of(mixed_df["doc_id", "epoch"]) == [
        (n, e) for n in range(1, 42, 2) for e in (0, 1)
    ]


def test_pack(run):
    vocab = "word_bpe_49k.json"
    packed_df = run(
        "pack", "docs", vocabulary_path(vocab), options="--end-id 1 --tokens 1000"
    )
    sequences = [np.frombuffer(row.ids, "<u4") for row in packed_df.collect()]
    encoded = tokenizer(vocab).encode_batch(
        [text or "" for text in TEXTS], add_special_tokens=False
    )
    assert max(map(len, sequences)) <= 1000
    assert sorted(np.concatenate(sequences)) == sorted(
        n for e in encoded for n in [*e.ids, 1]
    )
