"""Translation queries. They use the data directory's lexicon unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from polycaption.functions.columns import with_corpus_spelling
from polycaption.functions.shards import SHARD_KEY
from polycaption.jobs import maintenance, translation
from polycaption.jobs.corpus import CORPUS_COLUMNS
from polycaption.jobs.store_checks import get_store_progress
from polycaption.operators import batches, translate
from polycaption.operators.combine import union_with_source_label
from polycaption.operators.profile import count_rows
from polycaption.plans import inputs, sql
from polycaption.sources.catalog import load, table_path
from polycaption.sources.scratch import create_scratch_path
from polycaption.sources.shard_store import NamedStore, ShardStore
from polycaption.sources.versioned import VersionedTable
from polycaption.translators import NeuralTranslator, OncePerText, TranslationSettings
from polycaption.translators.lexicon import JoinedLexicon
from polycaption.translators.neural import DistinctSegmentTranslator


def translate_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each labelled caption from its source language to English."""
    captions = load(spark, data_dir, "captions")
    return translate.translate_labelled(
        captions, inputs.load_translator(spark, data_dir)
    )


TRANSLATE_BY_LANGUAGE_SQL = (
    f"SELECT * FROM {sql.translation_sql(sql.SUPPORTED_CAPTIONS)}"
)


def translate_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate all captions that have no language label, capped at 30 tokens."""
    captions = load(spark, data_dir, "captions_unlabelled")
    return translate.translate_unlabelled(
        captions, inputs.load_translator(spark, data_dir)
    )


TRANSLATE_UNLABELLED_SQL = (
    f"SELECT * FROM {sql.translation_sql('captions_unlabelled', 'NULL')}"
)


def translate_keep_unsupported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the labelled captions, keeping and flagging those in unsupported languages."""
    captions = load(spark, data_dir, "captions")
    translator = inputs.load_translator(spark, data_dir)
    translated = translate.translate_labelled(
        captions, translator, on_unsupported="keep"
    )
    return translated.select("row_id", "language", "text", "eng_text", "status")


TRANSLATE_KEEP_UNSUPPORTED_SQL = f"""
    SELECT row_id, language, text, eng_text, 'translated' AS status
    FROM {sql.translation_sql(sql.SUPPORTED_CAPTIONS)}
    UNION ALL
    SELECT row_id, language, text, NULL, if(language IS NULL, 'no_language', 'unsupported')
    FROM captions WHERE NOT {sql.IS_SUPPORTED_LANGUAGE}"""


def translate_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate all captions, falling back to the unlabelled route for unsupported languages."""
    captions = load(spark, data_dir, "captions")
    translator = inputs.load_translator(spark, data_dir)
    translated = translate.translate_labelled(
        captions, translator, on_unsupported="fallback"
    )
    return translated.select("row_id", "language", "text", "route", "eng_text")


TRANSLATE_WITH_FALLBACK_SQL = f"""
    SELECT row_id, language, text, if({sql.IS_SUPPORTED_LANGUAGE}, 'labelled', 'unlabelled') AS route, eng_text
    FROM {sql.translation_sql("captions", f"if({sql.IS_SUPPORTED_LANGUAGE}, language, NULL)")}"""


def translate_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the labelled captions directly to French."""
    captions = load(spark, data_dir, "captions")
    translator = inputs.load_translator(spark, data_dir)
    settings = TranslationSettings(target="fr", output_col="fr_text")
    translated = translate.translate_labelled(captions, translator, settings)
    return translated.select("row_id", "language", "text", "fr_text")


TRANSLATE_TO_TARGET_SQL = f"""
    SELECT row_id, language, text, fr_text
    FROM {sql.translation_sql(sql.SUPPORTED_CAPTIONS, target="fr", output="fr_text")}"""


def translate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate long documents without truncation, using a custom language column."""
    documents = load(spark, data_dir, "documents")
    translator = inputs.load_translator(spark, data_dir)
    settings = TranslationSettings(language_col="lang")
    translated = translate.translate_labelled(
        batches.ensure_parallelism(documents), translator, settings
    )
    return translated.select("doc_id", "lang", "source", "n_chars", "eng_text")


TRANSLATE_DOCUMENTS_SQL = f"""
    SELECT doc_id, lang, source, n_chars, eng_text FROM {sql.translation_sql("documents", "lang")}
    WHERE lang IN (SELECT source_lang FROM lexicon)"""


def translate_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each distinct caption once to avoid running inference on duplicates."""
    captions = load(spark, data_dir, "captions")
    return translate.translate_distinct(
        captions, inputs.load_translator(spark, data_dir)
    )


TRANSLATE_DISTINCT_TEXTS_SQL = f"""
    SELECT language, text, eng_text, count(*) AS n_rows
    FROM {sql.translation_sql(sql.SUPPORTED_CAPTIONS)} WHERE text <> '' GROUP BY ALL"""


def translate_once_per_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate all labelled captions, deduplicating the texts sent to the translator."""
    translator = OncePerText(inputs.load_translator(spark, data_dir))
    return translate.translate_labelled(load(spark, data_dir, "captions"), translator)


TRANSLATE_ONCE_PER_TEXT_SQL = TRANSLATE_BY_LANGUAGE_SQL


def translate_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate all labelled captions using only joins, for lexicons too large to broadcast."""
    translator = JoinedLexicon(load(spark, data_dir, "lexicon"))
    return translate.translate_labelled(load(spark, data_dir, "captions"), translator)


TRANSLATE_BY_JOIN_SQL = TRANSLATE_BY_LANGUAGE_SQL


def translate_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate only the crawled pairs that are not yet in the main corpus."""
    captions = load(spark, data_dir, "captions").drop("source_file", "crawled_at")
    corpus = load(spark, data_dir, "corpus_main")
    new_pairs = translate.translate_new_pairs(
        captions, corpus, inputs.load_translator(spark, data_dir)
    )
    return new_pairs.select("row_id", *CORPUS_COLUMNS)


TRANSLATE_NEW_PAIRS_SQL = f"""
    SELECT row_id, url, text, eng_text, language, width, height, hash
    FROM {sql.translation_sql(sql.SUPPORTED_CAPTIONS)} AS c
    ANTI JOIN corpus_main AS m
        ON c.url IS NOT DISTINCT FROM m.url AND c.text IS NOT DISTINCT FROM m.text
    QUALIFY row_id = min(row_id) OVER (PARTITION BY url, text)"""


def backfill_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main corpus to a versioned table, then backfill only missing English captions."""
    corpus = VersionedTable(spark, create_scratch_path(spark, "corpus"))
    corpus.replace(load(spark, data_dir, "corpus_main"))
    maintenance.backfill_translations(corpus, inputs.load_translator(spark, data_dir))
    return corpus.read()


BACKFILL_TRANSLATIONS_SQL = f"""
    SELECT url, text, if(backfilled, fresh, eng_text) AS eng_text, language, width, height, hash,
        backfilled
    FROM (
        SELECT *,
            coalesce(eng_text, '') = '' AND coalesce(text, '') <> '' AND {sql.IS_SUPPORTED_LANGUAGE}
                AS backfilled
        FROM {sql.translation_sql("corpus_main", output="fresh")})"""


def reverse_pieces(texts: list[str]) -> list[str]:
    """Reverse the order of the space-separated tokens in each text."""
    return [" ".join(reversed(text.split(" "))) for text in texts]


def map_text_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined function to the captions in batches of ten."""
    return batches.map_text_batches(load(spark, data_dir, "captions"), reverse_pieces)


MAP_TEXT_BATCHES_SQL = """
    SELECT *, array_to_string(list_reverse(string_split(text, ' ')), ' ') AS mapped_text
    FROM captions"""


def translate_neural_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the labelled captions with the pretrained model; needs the ``neural`` extra."""
    captions = batches.ensure_parallelism(load(spark, data_dir, "captions"))
    return translate.translate_labelled(
        captions, DistinctSegmentTranslator(NeuralTranslator())
    )


def translate_neural_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the unlabelled captions with the pretrained model; needs the ``neural`` extra."""
    captions = batches.ensure_parallelism(load(spark, data_dir, "captions_unlabelled"))
    return translate.translate_unlabelled(
        captions, DistinctSegmentTranslator(NeuralTranslator())
    )


def job_translate_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the requested labelled shards, and publish one output for each."""
    output_path = create_scratch_path(spark, "shards")
    report = translation.translate_requests(
        spark,
        table_path(data_dir, "captions"),
        table_path(data_dir, "shard_requests"),
        output_path,
        inputs.load_translator(spark, data_dir),
    )
    print(report)
    return with_corpus_spelling(ShardStore(spark, output_path).read())


JOB_TRANSLATE_LABELLED_SQL = f"""
    SELECT * FROM {sql.translation_sql(sql.REQUESTED_CAPTIONS)} WHERE {sql.IS_SUPPORTED_LANGUAGE}"""


def job_translate_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate and publish every unlabelled shard missing from the output listing."""
    return with_corpus_spelling(
        _translate_backlog(spark, data_dir, by_file=False).read()
    )


JOB_TRANSLATE_RESUMABLE_SQL = (
    f"SELECT * FROM {sql.translation_sql(sql.PENDING_CAPTIONS, 'NULL')}"
)


def drain_backlog_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the unpublished shards file by file; ``round_no`` is each shard's commit number."""
    store = _translate_backlog(spark, data_dir, by_file=True)
    commits = store.published().selectExpr(*SHARD_KEY, "commit_no AS round_no")
    return count_rows(store.read(), SHARD_KEY).join(commits, list(SHARD_KEY))


DRAIN_BACKLOG_ROUNDS_SQL = f"""
    SELECT source_file, shard_id, count(*) AS n_rows,
        dense_rank() OVER (ORDER BY source_file)::INT AS round_no
    FROM {sql.PENDING_CAPTIONS} GROUP BY source_file, shard_id"""


def job_resume_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish named shard files in two runs, and report the store's progress after each.

    The first run skips shards in the output listing; the second skips only those in the store.
    """
    dataset_path = table_path(data_dir, "captions_unlabelled")
    output_path = create_scratch_path(spark, "shards")
    translator = inputs.load_translator(spark, data_dir)

    def run_translation(run_no: int, listing_path: str | None) -> DataFrame:
        translation.translate_backlog(
            spark, dataset_path, listing_path, output_path, translator, kind=NamedStore
        )
        return get_store_progress(spark, dataset_path, output_path).selectExpr(
            f"{run_no} AS run_no", "*"
        )

    return run_translation(1, table_path(data_dir, "output_listing")).union(
        run_translation(2, None)
    )


JOB_RESUME_FROM_STORE_SQL = f"""
    WITH shards AS (
        SELECT run_no, source_file, shard_id, count(*) AS n_rows,
            run_no = 2 OR max(n_lines) IS NULL AS done
        FROM {sql.unlabelled_shards_sql()} LEFT JOIN {sql.LISTED_SHARDS} USING (source_file, shard_id),
            (VALUES (1), (2)) AS runs (run_no)
        GROUP BY run_no, source_file, shard_id)
    SELECT run_no, source_file, count(*) AS n_shards,
        coalesce(
            list(source_file || '_' || shard_id || '.parquet' ORDER BY shard_id) FILTER (done), []
        ) AS output_names,
        sum(if(done, n_rows, 0))::BIGINT AS n_published_rows,
        n_published_rows / sum(n_rows) AS share_done
    FROM shards GROUP BY run_no, source_file"""


def job_translate_row_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate two adjacent row ranges of one dataset file into separate outputs."""
    dataset_path = table_path(data_dir, "captions")
    output_path = create_scratch_path(spark, "ranges")
    translator = inputs.load_translator(spark, data_dir)
    parts = {
        f"{start}-{end}": translation.translate_row_range(
            spark,
            dataset_path,
            "crawl-00000.parquet",
            start,
            end,
            output_path,
            translator,
        )
        for start, end in ((0, 1000), (1000, 2000))
    }
    combined = with_corpus_spelling(union_with_source_label(parts, "part_name"))
    return combined.select(
        "row_id", "position", "part_name", "language", "text", "eng_text"
    )


JOB_TRANSLATE_ROW_RANGE_SQL = f"""
    SELECT row_id, position, if(position < 1000, '0-1000', '1000-2000') AS part_name, language,
        text, eng_text
    FROM {sql.translation_sql(sql.LABELLED_SHARDS)}
    WHERE source_file = 'crawl-00000.parquet' AND position < 2000 AND {sql.IS_SUPPORTED_LANGUAGE}"""


def _translate_backlog(spark: SparkSession, data_dir: str, by_file: bool) -> ShardStore:
    output_path = create_scratch_path(spark, "shards")
    translation.translate_backlog(
        spark,
        table_path(data_dir, "captions_unlabelled"),
        table_path(data_dir, "output_listing"),
        output_path,
        inputs.load_translator(spark, data_dir),
        by_file=by_file,
    )
    return ShardStore(spark, output_path)
