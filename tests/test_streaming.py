"""Tests that streams recover from restarts without data loss, duplicates or lost state."""

import os
from datetime import datetime
from itertools import count

import pytest

from polycaption.functions.shards import FixedCount
from polycaption.jobs.maintenance import current_scores
from polycaption.operators.profile import corpus_report
from polycaption.operators.translate import translate_labelled, translate_unlabelled
from polycaption.plans.similarity import embedding_similarity
from polycaption.sources.catalog import CORPUS_SCHEMA, SCHEMAS, load
from polycaption.sources.shard_store import ShardStore
from polycaption.sources.versioned import VersionedTable
from polycaption.streaming import corpus, similarity, translation
from polycaption.streaming.runtime import STATE_STORE_PROVIDER_KEY, StreamSettings
from polycaption.translators import lexicon_translator
from tests.odd_tables import TABLES
from tests.support import assert_same_rows, physical_plan, rows_of, write_file


class StreamHarness:
    """Manages a test stream's directories and writes its input files."""

    def __init__(self, root):
        self.root = root
        self.output = str(root / "output")
        self.stream = StreamSettings(
            str(root / "checkpoint"), files_per_batch=1, state_partitions=2
        )
        self._numbers = count()

    def deliver(self, rows, schema, inbox="inbox", modified=None) -> str:
        path = write_file(
            self.root / inbox / f"{next(self._numbers)}.parquet", rows, schema
        )
        if modified:
            os.utime(path, (modified.timestamp(),) * 2)
        return str(self.root / inbox)

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        commits_dir = self.root / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(tmp_path)


@pytest.mark.parametrize(
    "start", [translation.stream_labelled, translation.stream_unlabelled]
)
def test_translates_each_file_once_regardless_of_age(spark, site, recorder, start):
    schema = "text string, language string"

    def run_stream():
        start(
            spark, inbox, site.output, recorder, site.stream, schema
        ).awaitTermination()
        return recorder.take_texts()

    inbox = site.deliver([("a", "de"), (None, "de")], schema)
    (site.root / "inbox" / ".other.parquet.crc").write_bytes(b"crc")
    assert run_stream() == ["a"]
    site.deliver([("b", "fr")], schema, modified=datetime(2001, 1, 1))
    assert run_stream() == ["b"]
    assert run_stream() == []
    assert rows_of(spark.read.parquet(site.output).select("eng_text")) == [
        (None,),
        ("A",),
        ("B",),
    ]


@pytest.mark.parametrize(
    ("start", "route"),
    [
        (translation.stream_labelled, translate_labelled),
        (translation.stream_unlabelled, translate_unlabelled),
    ],
)
def test_stream_resumes_after_switch_from_broadcast_to_joined_lexicon(
    spark, site, odd_dir, lexicon, translator, start, route
):
    joined_lexicon = lexicon_translator(lexicon, max_entries=0)
    schema = SCHEMAS["captions"]
    for offset, active_translator in enumerate(
        [translator, joined_lexicon, joined_lexicon]
    ):
        inbox = site.deliver(TABLES["captions"][offset::3], schema)
        start(
            spark, inbox, site.output, active_translator, site.stream, schema
        ).awaitTermination()
        site.forget_last_commit()
    expected_df = route(load(spark, odd_dir, "captions"), translator)
    assert_same_rows(spark.read.parquet(site.output).drop("batch"), expected_df)


def test_duplicate_request_is_not_retranslated(spark, site, recorder):
    rows = [(f"t{i}", "de") for i in range(4)]
    dataset = write_file(site.root / "a.parquet", rows, "text string, language string")

    def run_stream(*requests):
        inbox = site.deliver(
            [(request,) for request in requests], SCHEMAS["shard_requests"]
        )
        translation.stream_requests(
            spark,
            inbox,
            dataset,
            site.output,
            recorder,
            site.stream,
            rule=FixedCount(2),
        ).awaitTermination()
        return recorder.take_texts()

    assert run_stream("a.parquet:1", None) == ["t2", "t3"]
    site.forget_last_commit()
    assert run_stream("mirror/a.parquet:01", "a.parquet:0") == ["t0", "t1"]
    assert ShardStore(spark, site.output).read().count() == 4


def test_merge_deduplicates_across_restarts_and_pre_deduplicates_hot_keys(spark, site):
    schema = "url string, text string, n int"

    def run_stream():
        query = corpus.stream_merge(spark, inboxes, site.output, site.stream, schema)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    inboxes = [
        site.deliver([("u", "t", 1)] * 500 + [(None, "t", 1)], schema, "main"),
        site.deliver([("", "t", 1), ("u", "t", 1)], schema, "additional"),
    ]
    assert run_stream()["customMetrics"]["numDroppedDuplicateRows"] == 1
    site.deliver([("u", "t", 2), (None, "t", 2), ("ut", "", 2)], schema, "additional")
    assert run_stream()["numRowsTotal"] == 4
    expected = [(None, "t", 1), ("", "t", 1), ("u", "t", 1), ("ut", "", 2)]
    assert rows_of(spark.read.parquet(site.output)) == expected
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_enrichment_is_idempotent_on_batch_replay(spark, site, like_big_data, writes):
    scores_path = write_file(
        site.root / "s.parquet", [(1, 5.0), (1, 6.0)], "hash bigint, prediction double"
    )

    def run_stream(hashes):
        inbox = site.deliver([(value,) for value in hashes], "hash bigint")
        query = corpus.stream_enrich(
            spark, inbox, scores_path, site.output, site.stream, "hash bigint"
        )
        query.awaitTermination()

    run_stream([1, None])
    site.forget_last_commit()
    run_stream([2])
    expected = [(None, None, 0), (1, 5.0, 0), (1, 6.0, 0), (2, None, 1)]
    assert rows_of(spark.read.parquet(site.output)) == expected
    n_score_scans = sum(physical_plan(df).count(scores_path) for df in writes)
    assert n_score_scans == 2


def test_late_arriving_score_does_not_overwrite_newer_score(spark, site):
    scores_table = VersionedTable(spark, site.output)
    day = datetime(2024, 3, 20)
    for scores in [(1, 1.0, day)], [
        (1, 9.0, day.replace(day=1)),
        (1, 8.0, None),
        (2, 2.0, None),
    ]:
        inbox = site.deliver(scores, SCHEMAS["aesthetic_scores"])
        corpus.stream_scores(spark, inbox, scores_table, site.stream).awaitTermination()
        site.forget_last_commit()
    assert rows_of(current_scores(scores_table)) == [(1, 1.0, day), (2, 2.0, None)]


def test_report_is_cumulative_across_restarts(spark, site, odd_dir):
    report = VersionedTable(spark, site.output)
    rows = TABLES["corpus_main"]
    for batch, expected_total in (rows[:50], 50), (rows[50:], len(rows)):
        inbox = site.deliver(batch, CORPUS_SCHEMA)
        corpus.stream_report(spark, inbox, report, site.stream).awaitTermination()
        assert rows_of(report.read())[0] == ("Number of uniques", expected_total)
        site.forget_last_commit()
    assert_same_rows(report.read(), corpus_report(load(spark, odd_dir, "corpus_main")))


def test_embedding_state_survives_restart_and_is_evicted_once_matched(
    spark, site, odd_dir
):
    for image_offset, text_offset in (0, 1), (1, 0):
        inboxes = [
            site.deliver(TABLES[name][offset::2], SCHEMAS[name], name)
            for name, offset in (
                ("image_embeddings", image_offset),
                ("text_embeddings", text_offset),
            )
        ]
        query = similarity.stream_similarity(spark, *inboxes, site.output, site.stream)
        query.awaitTermination()
    expected = rows_of(embedding_similarity(spark, odd_dir).drop("caption_id"))
    assert_same_rows(spark.read.parquet(site.output), expected)
    n_unmatched = (
        len(TABLES["image_embeddings"])
        + len(TABLES["text_embeddings"])
        - 2 * len(expected)
    )
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= n_unmatched
