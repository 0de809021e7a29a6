"""Corpus jobs: merge datasets, join scores, and build a full release from raw captions.

Corrupt files in corpus and score inputs are skipped. Each output has ``n_files`` files of roughly
equal size, written by one task each. Deduplication and joins use the session's shuffle partition
count, regardless of ``n_files``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from polycaption.functions.columns import (
    ENGLISH_COLUMN,
    has_column,
    with_corpus_spelling,
)
from polycaption.functions.keys import PAIR_KEY
from polycaption.operators.batches import ensure_parallelism
from polycaption.operators.combine import (
    union_by_name,
    union_with_source_label,
    union_by_position,
    union_same_columns,
)
from polycaption.operators.dedup import deduplicate_deterministic, deduplicate
from polycaption.operators.projection import select_columns
from polycaption.operators.scores import join_scores
from polycaption.operators.shuffle import (
    DEFAULT_SEED,
    repartition_round_robin,
    shuffle_rows,
    round_robin_index,
)
from polycaption.operators.translate import translate_labelled, translate_unlabelled
from polycaption.sources.parquet import Paths, to_path_list, read_dataset, read_parquet
from polycaption.sources.shard_store import open_existing_store, is_store
from polycaption.sources.sinks import (
    DEFAULT_FILE_COUNT,
    require_absent,
    write_stage,
    write_table,
)
from polycaption.sources.storage import join_path
from polycaption.translators.base import TranslationSettings, Translator

CORPUS_COLUMNS = ("url", "text", "eng_text", "language", "width", "height", "hash")


def merge_corpora(
    spark: SparkSession,
    main: Paths,
    additional: Paths,
    output: str,
    n_files: int = DEFAULT_FILE_COUNT,
    seed: int = DEFAULT_SEED,
    by_position: bool = False,
) -> DataFrame:
    """Union two corpora, deduplicate on URL and caption, shuffle, and return the written table.

    An arbitrary duplicate is kept, and neither corpus has priority. Columns are matched by name,
    with ``ENG TEXT`` renamed to ``eng_text`` if the inputs differ. ``by_position`` matches them by
    position instead, using the names in ``main``. Only completed shards are read from a store.
    """
    require_absent(spark, output)
    combined_df = _read_and_union(spark, main, additional, by_position)
    return write_table(
        shuffle_rows(deduplicate(combined_df), PAIR_KEY, n_files, seed), output
    )


def merge_stores(
    spark: SparkSession,
    store_paths: Sequence[str],
    output: str,
    n_files: int = DEFAULT_FILE_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Merge the completed shards of any number of shard stores, as in ``merge_corpora``.

    Columns missing from a store, such as ``language`` for unlabelled captions, are filled with
    nulls. The translation column is named ``eng_text``.
    """
    require_absent(spark, output)
    combined_df = union_by_name(
        [with_corpus_spelling(_read_store(spark, path)) for path in store_paths]
    )
    return write_table(
        shuffle_rows(deduplicate(combined_df), PAIR_KEY, n_files, seed), output
    )


def enrich_corpus(
    spark: SparkSession,
    corpus: Paths,
    scores: Paths,
    output: str,
    n_files: int = DEFAULT_FILE_COUNT,
) -> DataFrame:
    """Join every matching score's ``prediction`` to the corpus and return the written table."""
    require_absent(spark, output)
    corpus_df, scores_df = (
        read_parquet(spark, paths, skip_corrupt=True) for paths in (corpus, scores)
    )
    return write_table(
        _join_scores_and_repartition(corpus_df, scores_df, n_files), output
    )


def assemble_corpus(
    spark: SparkSession,
    main: Paths,
    additional: Paths,
    scores: Paths,
    merged: str,
    enriched: str,
    n_files: int = DEFAULT_FILE_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Merge into ``merged``, enrich into ``enriched``, and return the enriched table.

    Deduplication keeps the row that sorts first for each pair, so the result is deterministic.
    Completed stages are skipped on restart.
    """

    def merge() -> DataFrame:
        return shuffle_rows(
            deduplicate_deterministic(_read_and_union(spark, main, additional)),
            PAIR_KEY,
            n_files,
            seed,
        )

    write_stage(
        spark, merged, {"main": main, "additional": additional, "seed": seed}, merge
    )
    return _enrich_stage(spark, merged, scores, enriched, n_files)


def build_release(
    spark: SparkSession,
    labelled: Paths,
    unlabelled: Paths,
    scores: Paths,
    release_dir: str,
    translator: Translator,
    n_files: int = DEFAULT_FILE_COUNT,
    seed: int = DEFAULT_SEED,
    columns: Sequence[str] = CORPUS_COLUMNS,
) -> DataFrame:
    """Translate, merge and score raw captions, and return the enriched corpus.

    Stages write ``labelled``, ``unlabelled``, ``merged`` and ``enriched`` under ``release_dir``,
    and a restart resumes from the first incomplete stage. Deduplication prefers labelled rows,
    since their translations are not truncated, and then the earliest row.

    Each stage is atomic, and restarting with a different translator is rejected. If translation
    takes days, use the shard jobs followed by ``merge_stores`` instead.
    """
    translated_dirs = {
        stage: join_path(release_dir, stage) for stage in ("labelled", "unlabelled")
    }
    merged = join_path(release_dir, "merged")

    def merge() -> DataFrame:
        translated_dfs = {
            stage: spark.read.parquet(path) for stage, path in translated_dirs.items()
        }
        priority_cols = ["_route", "row_id", "source_file"]
        required_cols = dict.fromkeys([*columns, *priority_cols])
        combined_df = select_columns(
            union_with_source_label(translated_dfs, "_route"), *required_cols
        )
        deduped_df = deduplicate(combined_df, prefer=priority_cols)
        return select_columns(
            shuffle_rows(deduped_df, PAIR_KEY, n_files, seed), *columns
        )

    _translate_stage(
        spark, labelled, translated_dirs["labelled"], translator, labelled=True
    )
    _translate_stage(
        spark, unlabelled, translated_dirs["unlabelled"], translator, labelled=False
    )
    write_stage(spark, merged, {"columns": columns, "seed": seed}, merge)
    return _enrich_stage(
        spark, merged, scores, join_path(release_dir, "enriched"), n_files
    )


def _read_and_union(
    spark: SparkSession, main: Paths, additional: Paths, by_position: bool = False
) -> DataFrame:
    input_dfs = [_read_corpus_input(spark, paths) for paths in (main, additional)]
    if by_position:
        return union_by_position(*input_dfs)
    if any(has_column(df, ENGLISH_COLUMN) for df in input_dfs):
        return union_same_columns(*map(with_corpus_spelling, input_dfs))
    return union_same_columns(*input_dfs)


def _read_corpus_input(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read Parquet directories, or only the committed files of a single shard store."""
    first_path, *other_paths = to_path_list(paths)
    if not other_paths and is_store(spark, first_path):
        return _read_store(spark, first_path)
    return read_parquet(spark, paths, skip_corrupt=True)


def _read_store(spark: SparkSession, path: str) -> DataFrame:
    return open_existing_store(spark, path).read().drop("shard_id")


def _join_scores_and_repartition(
    corpus_df: DataFrame, scores_df: DataFrame, n_files: int
) -> DataFrame:
    """Join two scans and repartition evenly. The score index avoids skew from join fan-out."""
    joined_df = join_scores(
        corpus_df.withColumn("_turn", round_robin_index()),
        scores_df.withColumn("_score_turn", round_robin_index()),
        ["prediction", "_score_turn"],
    )
    repartitioned_df = repartition_round_robin(
        joined_df, n_files, expr("_turn + nvl(_score_turn, 0)")
    )
    return repartitioned_df.drop("_turn", "_score_turn")


def _translate_stage(
    spark: SparkSession,
    captions: Paths,
    output: str,
    translator: Translator,
    labelled: bool,
) -> None:
    translate_fn = translate_labelled if labelled else translate_unlabelled

    def translate() -> DataFrame:
        return translate_fn(
            ensure_parallelism(read_dataset(spark, captions).rows), translator
        )

    stage_config = {
        "captions": captions,
        **translator.recipe(TranslationSettings(), labelled),
    }
    write_stage(spark, output, stage_config, translate)


def _enrich_stage(
    spark: SparkSession, merged: str, scores: Paths, output: str, n_files: int
) -> DataFrame:
    def enrich() -> DataFrame:
        # The merged corpus is this job's own output, so corrupt files in it must fail the read.
        scores_df = read_parquet(spark, scores, skip_corrupt=True)
        return _join_scores_and_repartition(
            spark.read.parquet(merged), scores_df, n_files
        )

    write_stage(spark, output, {"corpus": merged, "scores": scores}, enrich)
    return spark.read.parquet(output)
