"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from polycaption.plans import (
    corpus,
    languages,
    profile,
    scores,
    shards,
    similarity,
    translation,
)
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("like_big_data")


def shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        profile.range_histogram,
        profile.stats_by_language,
        profile.range_coverage_audit,
        corpus.dedup_by_key,
    ],
)
def test_uses_one_scan_and_one_shuffle_with_partial_aggregation(spark, odd_dir, query):
    plan = physical_plan(query(spark, odd_dir))
    assert (plan.count("FileScan"), shuffles(plan)) == (1, 1)
    assert "partial_" in plan.split("Exchange")[1]


def test_reports_prune_unused_columns(spark, odd_dir):
    plan = physical_plan(profile.range_histogram(spark, odd_dir))
    assert "ReadSchema: struct<text:string,width:int,height:int>" in plan
    plan = physical_plan(shards.shard_by_count(spark, odd_dir))
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<row_id:bigint,source_file:string>"
    }


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "LessThanOrEqual(width,512)" in physical_plan(
        profile.filter_range(spark, odd_dir)
    )
    assert "EqualNullSafe(language,fr)" in physical_plan(
        languages.filter_language(spark, odd_dir)
    )
    assert "In(language, [" in physical_plan(
        translation.translate_by_language(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (translation.translate_by_language, 0),
        (translation.translate_with_fallback, 0),
        (translation.translate_new_pairs, 1),
        (profile.job_translate_dedup_stats, 2),
    ],
)
def test_translation_udf_runs_once_per_plan(spark, odd_dir, query, n_shuffles):
    plan = physical_plan(query(spark, odd_dir))
    assert (plan.count("translate("), shuffles(plan)) == (1, n_shuffles)


def test_merge_deduplicates_with_shuffle_partition_count_and_writes_128_files(
    spark, odd_dir, writes
):
    corpus.job_merge(spark, odd_dir)
    partition_counts = re.findall(
        r"Exchange \w+\(.*, (\d+)\), ", physical_plan(*writes)
    )
    assert partition_counts == ["128", "8"]


def test_deciles_scan_matrices_once_without_global_sort(spark, odd_dir, writes):
    similarity.job_compare_similarity(spark, odd_dir)
    _skipped_files, *plans = map(physical_plan, writes)
    assert "".join(plans).count("content:binary") == 1
    assert "rangepartitioning" not in "".join(plans)


def test_quantile_sketch_does_not_coalesce_scan(spark, odd_dir, writes):
    profile.approx_profile_deciles(spark, odd_dir)
    plan = physical_plan(writes[0])
    assert (
        "Coalesce" not in plan
        and "partial_percentile_approx" in plan.split("Exchange")[1]
    )


@pytest.mark.parametrize(
    "query",
    [
        similarity.embedding_similarity,
        similarity.similarity_deciles_approx,
        similarity.similarity_change_by_language,
    ],
)
def test_dot_product_is_computed_once_in_jvm(spark, odd_dir, query, writes):
    plan = "".join(map(physical_plan, [query(spark, odd_dir), *writes]))
    assert plan.count("zip_with") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [scores.join_scores, scores.enrich_latest_score, shards.pending_shards]
)
def test_unbounded_tables_are_not_broadcast(spark, odd_dir, query):
    assert "Broadcast" not in physical_plan(query(spark, odd_dir))
