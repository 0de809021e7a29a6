"""Tests for translator input filtering, batching and response handling."""

import pytest
from pyspark.errors import PySparkException

from polycaption.functions.columns import SchemaError
from polycaption.operators import translate
from polycaption.operators.batches import map_text_batches
from polycaption.sources.catalog import load
from polycaption.translators import OncePerText, TranslationSettings, lexicon_translator
from polycaption.translators.lexicon import BroadcastLexicon, JoinedLexicon
from tests.doubles import FixedResponseStub
from tests.support import assert_same_rows, rows_of, table

SCHEMA = "TEXT string, LANGUAGE string"


def make_mixed_captions_df(spark):
    rows = [
        (f"{lang} {i}", lang) for i in range(32) for lang in ("de", "en", "xx", None)
    ]
    return table(
        spark, [*rows, (None, "de"), ("", "de"), ("de 0", "de")], SCHEMA
    ).coalesce(1)


def test_labelled_batches_hold_at_most_ten_texts_of_one_language(spark, recorder):
    result = rows_of(
        translate.translate_labelled(make_mixed_captions_df(spark), recorder)
    )
    assert len(result) == 67
    assert all(eng_text == (text and text.upper()) for text, _, eng_text in result)
    calls = recorder.take_calls()
    assert sorted(len(call["texts"]) for call in calls) == [2, 2] + [10] * 6
    assert all(
        text.startswith(call["source"]) for call in calls for text in call["texts"]
    )
    assert {(call["target"], call["max_tokens"]) for call in calls} == {("en", None)}


def test_unlabelled_batches_hold_at_most_25_texts_and_no_language(spark, recorder):
    assert (
        len(
            translate.translate_unlabelled(
                make_mixed_captions_df(spark), recorder
            ).collect()
        )
        == 131
    )
    calls = recorder.take_calls()
    assert sorted(len(call["texts"]) for call in calls) == [3] + [25] * 5
    assert {(call["source"], call["max_tokens"]) for call in calls} == {(None, 30)}


def test_applies_unsupported_language_policy(spark, recorder):
    df = table(spark, [("a", "fr"), ("b", "xx"), ("c", None)], SCHEMA)

    def translate_with(policy):
        result_df = translate.translate_labelled(df, recorder, on_unsupported=policy)
        return [row[2:] for row in rows_of(result_df)]

    assert translate_with("drop") == [("A",)]
    assert translate_with("keep") == [
        ("A", "translated"),
        (None, "unsupported"),
        (None, "no_language"),
    ]
    assert recorder.take_texts() == ["a", "a"]
    assert translate_with("fallback") == [
        ("A", "labelled"),
        ("B", "unlabelled"),
        ("C", "unlabelled"),
    ]
    with pytest.raises(PySparkException, match="unsupported language"):
        translate_with("error")
    with pytest.raises(ValueError, match="ignore"):
        translate_with("ignore")


@pytest.mark.parametrize(
    ("answer", "message"), [([], "came back as 0"), ([None], "as None")]
)
def test_malformed_response_fails_job(spark, answer, message):
    df = table(spark, [("a", "de")], SCHEMA)
    with pytest.raises(PySparkException, match=message):
        translate.translate_labelled(df, FixedResponseStub(answer)).collect()


def test_translator_error_fails_job(spark, recorder):
    recorder.poison = "a"
    with pytest.raises(PySparkException, match="the model broke"):
        translate.translate_labelled(
            table(spark, [("a", "de")], SCHEMA), recorder
        ).collect()


def test_invalid_utf8_does_not_fail_job(spark, translator):
    # The invalid UTF-8 byte is synthetic test data.
    df = spark.sql("SELECT concat('die ', string(X'FF')) AS text, 'de' AS language")
    assert translate.translate_labelled(df, translator).first().eng_text == "the \ufffd"


def test_missing_columns_and_invalid_batch_sizes_fail_fast(spark, recorder):
    with pytest.raises(SchemaError, match="language"):
        translate.translate_labelled(table(spark, [], "text string"), recorder)
    with pytest.raises(ValueError, match="positive"):
        TranslationSettings(labelled_batch_size=0)


def test_duplicates_across_partitions_are_translated_once(spark, recorder):
    df = table(spark, [("a", "de"), ("a", "fr"), ("", "de")] * 20, SCHEMA).repartition(
        4
    )
    distinct_df = translate.translate_distinct(df, recorder)
    assert rows_of(distinct_df) == [("de", "a", "A", 20), ("fr", "a", "A", 20)]
    assert recorder.take_texts() == ["a", "a"]
    all_rows_df = translate.translate_labelled(df, OncePerText(recorder))
    assert_same_rows(
        all_rows_df, [("a", "de", "A"), ("a", "fr", "A"), ("", "de", "")] * 20
    )
    assert recorder.take_texts() == ["a", "a"]


def test_skips_pairs_already_in_corpus(spark, recorder):
    rows = [
        (1, None, "known", "de"),
        (2, "u", "new", "xx"),
        (3, "u", "new", "fr"),
        (4, "u", "new", "de"),
    ]
    captions_df = table(spark, rows, f"row_id bigint, url string, {SCHEMA}")
    corpus_df = table(
        spark, [(None, "known"), ("u", "other")], "url string, text string"
    )
    new_pairs_df = translate.translate_new_pairs(captions_df, corpus_df, recorder)
    assert rows_of(new_pairs_df) == [(3, "u", "new", "fr", "NEW")]
    assert recorder.take_texts() == ["new"]


def test_backfills_only_missing_translations(spark, recorder):
    unchanged = [
        ("c", "de", "kept"),
        ("d", "xx", ""),
        ("e", None, None),
        ("", "de", None),
    ]
    corpus_df = table(
        spark,
        [("a", "de", None), ("b", "de", ""), *unchanged],
        f"{SCHEMA}, eng_text string",
    )
    expected = [
        ("a", "de", "A", True),
        ("b", "de", "B", True),
        *((*r, False) for r in unchanged),
    ]
    assert_same_rows(
        translate.backfill_missing_translations(corpus_df, recorder), expected
    )
    assert recorder.take_texts() == ["a", "b"]


def test_lexicon_replaces_each_source_token_once(translator):
    texts = [" die  Katze zum Gift", "Die\tKatze die"]
    expected = [" the  cat to the poison", "Die\tKatze the"]
    assert translator.translate(texts, "de", "en", None) == expected
    assert translator.translate(["la die chat the"], None, "en", 3) == ["the the cat"]
    assert translator.translate(["the cat"], "en", "fr", None) == ["le cat"]
    assert translator.translate(["die Katze"], "de", "fr", None) == ["die Katze"]


def test_result_is_independent_of_batch_size_and_partitioning(
    spark, odd_dir, translator
):
    captions_df = load(spark, odd_dir, "captions")
    single_text_settings = TranslationSettings(labelled_batch_size=1)
    assert_same_rows(
        translate.translate_labelled(
            captions_df.repartition(5), translator, single_text_settings
        ),
        translate.translate_labelled(captions_df, translator),
    )


def test_joined_lexicon_matches_broadcast_lexicon(spark, folder):
    lexicon = load(spark, folder, "lexicon")
    broadcast = lexicon_translator(lexicon)
    joined = lexicon_translator(lexicon, max_entries=3)
    assert (type(broadcast), type(joined)) == (BroadcastLexicon, JoinedLexicon)
    captions_df = load(spark, folder, "captions")
    assert_same_rows(
        translate.translate_labelled(captions_df, joined, on_unsupported="fallback"),
        translate.translate_labelled(captions_df, broadcast, on_unsupported="fallback"),
    )


@pytest.mark.parametrize("max_entries", [0, 9])
def test_empty_text_stays_empty_when_lexicon_maps_empty_token(
    spark, lexicon, max_entries
):
    entries_df = table(spark, [("de", "en", "", "GAP")], lexicon.schema.toDDL())
    df = table(
        spark,
        [("", "de"), (None, "de"), ("a  b", "de")],
        "text string, language string",
    )
    translated_df = translate.translate_labelled(
        df, lexicon_translator(entries_df, max_entries)
    )
    assert_same_rows(translated_df.select("eng_text"), [("",), (None,), ("a GAP b",)])


def test_lexicon_identity_depends_only_on_entries(lexicon):
    identity = lexicon_translator(lexicon).identity
    assert (
        lexicon_translator(lexicon.repartition(3), max_entries=0).identity == identity
    )
    assert (
        lexicon_translator(lexicon.replace("en", "it", "target_lang")).identity
        != identity
    )


def test_map_text_batches_preserves_nullable_bigint_precision(spark):
    rows = [(f"t{i}", None if i % 2 else 2**53 + 1) for i in range(7)] + [
        (None, 1),
        ("", 2),
    ]
    texts_df = table(spark, rows, "text string, hash bigint").coalesce(1)
    mapped_df = map_text_batches(
        texts_df, lambda batch: [str(len(batch))] * len(batch), batch_size=3
    )
    result = mapped_df.collect()
    assert_same_rows((row[:2] for row in result), rows)
    assert [row.mapped_text for row in result] == ["3"] * 6 + ["1", None, ""]
    with pytest.raises(PySparkException, match="7 texts came back as 6"):
        map_text_batches(texts_df, lambda batch: batch[1:]).collect()
