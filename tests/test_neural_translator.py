"""Test the neural translator's model calls using a fake ``transformers`` module.

No real model runs here, so translation quality is not tested.
"""

import sys
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from polycaption.plans import translation
from polycaption.plans.translation import (
    translate_neural_labelled,
    translate_neural_unlabelled,
)
from polycaption.translators import NeuralTranslator, neural
from polycaption.translators.segments import split_to_fit
from tests.odd_tables import TABLES
from tests.stand_ins import transformers
from tests.support import table


@pytest.fixture
def networks(monkeypatch):
    """Yield the list of fake models loaded in this process during the test."""
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    monkeypatch.setattr(transformers, "NETWORKS", [])
    yield transformers.NETWORKS
    neural._tokenizer.cache_clear()
    neural._load_model.cache_clear()


def test_model_runs_on_executors_and_is_not_loaded_on_driver(spark, odd_dir, networks):
    spark.sparkContext.addPyFile(transformers.__file__)
    labelled = translate_neural_labelled(spark, odd_dir).collect()
    unlabelled = translate_neural_unlabelled(spark, odd_dir).collect()
    assert {row.language for row in labelled} == {"de", "en", "fr"}
    assert len(unlabelled) == len(TABLES["captions_unlabelled"])
    assert all(
        row.eng_text == (row.text and row.text.upper()) for row in labelled + unlabelled
    )
    assert not networks


def test_segments_are_translated_once_across_multiple_tasks(
    spark, networks, monkeypatch, tmp_path
):
    class RecordingTranslator(NeuralTranslator):
        def _generate(self, texts, *options):
            with open(
                tmp_path / str(neural.TaskContext.get().taskAttemptId()), "a"
            ) as log:
                log.writelines(f"{text!r}\n" for text in texts)
            return super()._generate(texts, *options)

    spark.sparkContext.addPyFile(transformers.__file__)
    sentences = [f"Satz {n} {'lang ' * 70}aus." for n in range(30)]
    texts = ["\n\n".join(sentences), " ".join(sentences[::-1]), " " * 999, "", None]
    captions_df = table(
        spark, [(text, "de") for text in texts], "text string, language string"
    )
    monkeypatch.setattr(translation, "load", lambda *_: captions_df)
    monkeypatch.setattr(translation, "NeuralTranslator", RecordingTranslator)
    rows = translate_neural_labelled(spark, "").collect()
    assert len(rows) == len(texts)
    assert all(row.eng_text == (row.text and row.text.upper()) for row in rows)
    segments_per_task = [log.read_text().splitlines() for log in tmp_path.iterdir()]
    assert sorted(sum(segments_per_task, [])) == sorted(map(repr, sentences))
    assert max(map(len, segments_per_task)) < len(sentences)


def test_model_is_loaded_once_and_receives_languages_and_token_limit(networks):
    translator = NeuralTranslator()
    assert translator.languages == {"de", "en", "fr"}
    assert not networks
    assert translator.translate(["a", "b"], "de", "fr", None) == ["A", "B"]
    assert NeuralTranslator().translate(["c"], None, "en", 30) == ["C"]
    assert [model.calls for model in networks] == [
        [(2, "de", 3, 1024), (1, "en", 2, 30)]
    ]


def test_long_text_is_fully_translated_in_bounded_batches(networks):
    texts = [" ".join(f"word{i}" for i in range(2000)), "short"]
    translations = NeuralTranslator().translate(texts, "de", "en", None)
    assert translations == [text.upper() for text in texts]
    assert len(networks[0].calls) > 10
    assert max(call[0] for call in networks[0].calls) == 2


@pytest.mark.parametrize(
    "text", ["Ja.\n\n Nein?\t" * 99, "你好。" * 400, "字" * 999, " " * 999]
)
def test_preserves_whitespace_and_unspaced_scripts(networks, text):
    assert NeuralTranslator().translate([text], "de", "en", None) == [text.upper()]


def test_text_within_model_limit_is_not_split(networks):
    NeuralTranslator().translate(["Ja. " * 126], "de", "en", None)
    assert len(networks[0].calls) == 1


def test_long_truncated_text_is_batched_separately_to_avoid_padding(networks):
    translations = NeuralTranslator().translate(
        ["a", "long " * 9000, "b"], None, "en", 30
    )
    assert [len(text) for text in translations] == [1, 504, 1]
    assert [call[0] for call in networks[0].calls] == [2, 1]


@given(st.text("ab .?。\n\t", max_size=60), st.integers(1, 12))
def test_split_respects_limit_and_is_lossless(text, limit):
    parts = split_to_fit(text, lambda segment: len(segment) <= limit)
    assert "".join(parts) == text
    assert max(map(len, parts[::2])) <= limit and not "".join(parts[1::2]).strip()


def test_split_prefers_sentence_boundary_over_space():
    parts = split_to_fit("Go.  It is far too late", lambda segment: len(segment) < 20)
    assert parts == ["Go.", "  ", "It is far too late"]


def test_uses_spark_assigned_gpu_in_half_precision(networks, monkeypatch):
    task_context = SimpleNamespace(
        resources=lambda: {"gpu": SimpleNamespace(addresses=["3"])}
    )
    monkeypatch.setattr(neural.TaskContext, "get", lambda: task_context)
    NeuralTranslator().translate(["a"], "de", "en", None)
    assert (networks[0].device, networks[0].precision) == ("cuda:3", 16)


def test_missing_transformers_raises_with_install_hint(monkeypatch):
    monkeypatch.setitem(sys.modules, "transformers", None)
    with pytest.raises(ImportError, match=r"polycaption\[neural\]"):
        NeuralTranslator()
