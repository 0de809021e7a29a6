"""Maintenance jobs for stored tables. Each is idempotent and safe to interrupt at any point."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from polycaption.functions.columns import resolve_english_column, has_column
from polycaption.functions.keys import PAIR_KEY
from polycaption.operators.combine import require_same_columns
from polycaption.operators.dedup import deduplicate_new_keys, deduplicate
from polycaption.operators.joins import prefilter_by_join_keys
from polycaption.operators.languages import split_by_support
from polycaption.operators.scores import (
    apply_score_batch,
    attach_latest_score,
    get_latest_scores,
)
from polycaption.operators.translate import backfill_missing_translations
from polycaption.sources.scratch import scratch_scope
from polycaption.sources.sinks import require_absent, write_table
from polycaption.sources.storage import Storage
from polycaption.sources.versioned import VersionedTable
from polycaption.translators.base import TranslationSettings, Translator

# Columns that the jobs below add to a corpus. They are optional in incoming batches.
DERIVED_COLUMNS = ("backfilled", "prediction", "scored_at", "action")

# Compact a score table once its deltas reach this fraction of the base size, or this count.
REWRITE_SHARE = 0.5
MAX_ADDITIONS = 64


def insert_new_pairs(corpus: VersionedTable, batch_df: DataFrame, origin: str) -> None:
    """Insert one row per pair not already in the corpus, creating the corpus if needed.

    New rows record the batch name in ``origin``. Existing rows are not modified or rewritten.
    """
    batch_df = batch_df.withColumn("origin", lit(origin))
    if not corpus.exists():
        corpus.replace(deduplicate(batch_df))
        return
    existing_df = corpus.read()
    require_same_columns(
        existing_df.drop(*DERIVED_COLUMNS), batch_df.drop(*DERIVED_COLUMNS)
    )
    with scratch_scope():
        existing_keys_df = prefilter_by_join_keys(
            existing_df.select(*PAIR_KEY), batch_df, PAIR_KEY
        )
        corpus.append(
            deduplicate_new_keys(batch_df.to(existing_df.schema), existing_keys_df)
        )


def backfill_translations(corpus: VersionedTable, translator: Translator) -> None:
    """Backfill missing English captions; ``backfilled`` flags the rows filled by this run."""
    existing_df = corpus.read()
    settings = TranslationSettings(output_col=resolve_english_column(existing_df))
    corpus.replace(backfill_missing_translations(existing_df, translator, settings))


def refresh_scores(corpus: VersionedTable, batch_df: DataFrame) -> None:
    """Update each row to the latest score among its existing score, if any, and the batch."""
    existing_df = corpus.read()
    update_fn = (
        apply_score_batch
        if has_column(existing_df, "prediction")
        else attach_latest_score
    )
    corpus.replace(update_fn(existing_df, batch_df))


def upsert_scores(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert a batch into a table of the latest score per hash; read it with ``current_scores``.

    Rewriting the table for every batch would take time proportional to the table size. Instead,
    batches are deduplicated and appended as deltas, and the table is compacted only when the
    deltas reach a size or count threshold.
    """
    folders = table.current_folders()
    if not folders:
        table.replace(get_latest_scores(batch_df))
        return
    base_size, *delta_sizes = map(Storage(batch_df.sparkSession).size, folders)
    if (
        len(delta_sizes) < MAX_ADDITIONS
        and sum(delta_sizes) < REWRITE_SHARE * base_size
    ):
        table.append(get_latest_scores(batch_df))
    else:
        current_df = table.read()
        table.replace(
            get_latest_scores(
                current_df.unionByName(batch_df.select(*current_df.columns))
            )
        )


def current_scores(table: VersionedTable) -> DataFrame:
    """Return the latest score per hash from a table maintained by ``upsert_scores``."""
    scores_df = table.read()
    return (
        scores_df if len(table.current_folders()) == 1 else get_latest_scores(scores_df)
    )


def consolidate_scores(table: VersionedTable) -> None:
    """Compact all deltas so that any Parquet reader sees exactly one row per hash."""
    if len(table.current_folders()) > 1:
        table.replace(current_scores(table))


def quarantine_unsupported(
    captions: DataFrame, languages: Collection[str], accepted: str, rejected: str
) -> DataFrame:
    """Write supported and unsupported captions separately, and read back the unsupported ones."""
    require_absent(captions.sparkSession, rejected)
    supported_df, unsupported_df = split_by_support(captions, languages)
    write_table(supported_df, accepted)
    return write_table(unsupported_df, rejected)
