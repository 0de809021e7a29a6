"""Queries that merge, deduplicate and shuffle corpora, and report on duplicates."""

from pyspark.sql import DataFrame, SparkSession

from polycaption.jobs import corpus, maintenance
from polycaption.operators import dedup, duplicates, shuffle
from polycaption.plans import inputs, sql
from polycaption.sources.catalog import load, table_path
from polycaption.sources.parquet import read_with_position
from polycaption.sources.scratch import create_scratch_path
from polycaption.sources.sinks import DEFAULT_FILE_COUNT, write_table
from polycaption.sources.versioned import VersionedTable


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate captions by (url, text), keeping the lowest ``row_id`` and adding a row count."""
    captions = load(spark, data_dir, "captions")
    return dedup.deduplicate(captions, prefer=["row_id"], count_as="n_copies")


DEDUP_BY_KEY_SQL = """
    SELECT *, count(*) OVER pair AS n_copies FROM captions
    WINDOW pair AS (PARTITION BY url, text)
    QUALIFY row_id = min(row_id) OVER pair"""


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captions in a seeded random order and return each row's position in the output."""
    captions = load(spark, data_dir, "captions")
    output_dir = create_scratch_path(spark, "shuffled")
    write_table(
        shuffle.shuffle_rows(captions, ["row_id"], DEFAULT_FILE_COUNT, seed=42),
        output_dir,
    )
    return read_with_position(spark, output_dir, captions.schema).select(
        "row_id", "url", "text", "position"
    )


def job_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both corpora into one deduplicated, shuffled corpus on disk."""
    main_path, additional_path = _corpus_paths(data_dir)
    return corpus.merge_corpora(
        spark, main_path, additional_path, create_scratch_path(spark, "merged")
    )


def job_assemble_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both corpora with deterministic deduplication, then enrich the result with scores."""
    return corpus.assemble_corpus(
        spark,
        *_corpus_paths(data_dir),
        table_path(data_dir, "aesthetic_scores"),
        merged=create_scratch_path(spark, "merged"),
        enriched=create_scratch_path(spark, "enriched"),
    )


JOB_ASSEMBLE_CORPUS_SQL = f"SELECT * FROM {sql.enriched(sql.DEDUPLICATED_CORPORA)}"


def job_build_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a translated, deduplicated and scored corpus from raw captions in one run."""
    return corpus.build_release(
        spark,
        table_path(data_dir, "captions"),
        table_path(data_dir, "captions_unlabelled"),
        table_path(data_dir, "aesthetic_scores"),
        create_scratch_path(spark, "release"),
        inputs.load_translator(spark, data_dir),
    )


JOB_BUILD_RELEASE_SQL = f"""
    WITH merged AS (
        SELECT * FROM (
            SELECT 1 AS route, * FROM {sql.translation_sql(sql.SUPPORTED_CAPTIONS)}
            UNION ALL BY NAME
            SELECT 2 AS route, * FROM {sql.translation_sql("captions_unlabelled", "NULL")})
        QUALIFY row_number() OVER (PARTITION BY url, text ORDER BY route, row_id) = 1)
    SELECT * FROM {sql.enriched("merged")}"""


def merge_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated main corpus, then insert new pairs from the additional corpus."""
    table = VersionedTable(spark, create_scratch_path(spark, "corpus"))
    for origin, batch in zip(
        ("main", "additional"), inputs.load_corpora(spark, data_dir)
    ):
        maintenance.insert_new_pairs(table, batch, origin)
    return table.read()


def merge_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key overlap between the two corpora and how many rows a merge would remove."""
    return duplicates.overlap_report(*inputs.load_corpora(spark, data_dir))


MERGE_OVERLAP_REPORT_SQL = """
    WITH pairs AS (
        SELECT sum(in_main) AS m, sum(1 - in_main) AS a
        FROM (
            SELECT url, text, 1 AS in_main FROM corpus_main
            UNION ALL SELECT url, text, 0 FROM corpus_additional)
        GROUP BY url, text)
    SELECT presence, count(m) AS n_pairs, coalesce(sum(m), 0)::BIGINT AS n_main_rows,
        coalesce(sum(a), 0)::BIGINT AS n_additional_rows,
        coalesce(sum(m + a - 1), 0)::BIGINT AS n_removed
    FROM (VALUES ('main_only'), ('additional_only'), ('both')) AS classes (presence)
    LEFT JOIN pairs
        ON presence = if(a = 0, 'main_only', if(m = 0, 'additional_only', 'both'))
    GROUP BY presence"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values, where it matters which row a merge keeps."""
    return duplicates.find_conflicting_duplicates(
        inputs.load_combined_corpora(spark, data_dir)
    )


DUPLICATE_CONFLICTS_SQL = f"""
    SELECT url, text, count(*) AS n_rows,
        count(DISTINCT (eng_text, language, width, height, hash)) AS n_versions,
        concat_ws(',',
            if(count(DISTINCT [eng_text]) > 1, 'eng_text', NULL),
            if(count(DISTINCT [language]) > 1, 'language', NULL),
            if(count(DISTINCT [width]) > 1, 'width', NULL),
            if(count(DISTINCT [height]) > 1, 'height', NULL),
            if(count(DISTINCT [hash]) > 1, 'hash', NULL)) AS differing
    FROM {sql.COMBINED_CORPORA} GROUP BY url, text HAVING n_versions > 1"""


def top_repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 most frequently duplicated (url, text) pairs, such as placeholders."""
    return duplicates.top_duplicate_keys(inputs.load_combined_corpora(spark, data_dir))


TOP_REPEATED_PAIRS_SQL = f"""
    SELECT row_number() OVER (ORDER BY n_rows DESC, url NULLS LAST, text NULLS LAST)::INT AS rank, *
    FROM (SELECT url, text, count(*) AS n_rows FROM {sql.COMBINED_CORPORA} GROUP BY ALL)
    WHERE n_rows > 1 QUALIFY rank <= 100"""


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes shared by distinct (url, text) pairs, which would join to each other's scores."""
    scores = load(spark, data_dir, "aesthetic_scores")
    return duplicates.find_hash_collisions(
        inputs.load_combined_corpora(spark, data_dir), scores
    )


HASH_COLLISIONS_SQL = f"""
    SELECT hash, count(DISTINCT (url, text)) AS n_pairs, count(*) AS n_rows,
        (SELECT count(*) FROM aesthetic_scores AS s WHERE s.hash = c.hash) AS n_scores
    FROM {sql.COMBINED_CORPORA} AS c WHERE hash IS NOT NULL GROUP BY hash HAVING n_pairs > 1"""


def approx_unique_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct pair count of each corpus and of their union, without merging them."""
    main, additional = inputs.load_corpora(spark, data_dir)
    return duplicates.approx_distinct_keys({"main": main, "additional": additional})


def _corpus_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "corpus_main"), table_path(
        data_dir, "corpus_additional"
    )
