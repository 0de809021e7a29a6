"""Reporting jobs. Each prints a report and returns it, materialized to avoid recomputation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from polycaption.functions.text import decile_label
from polycaption.operators.profile import corpus_report, with_count_text
from polycaption.operators.quantiles import exact_deciles
from polycaption.sources.matrices import compute_file_similarities, validate_files
from polycaption.sources.parquet import Paths, read_parquet
from polycaption.sources.scratch import materialize, store_table

log = logging.getLogger(__name__)


def dataset_stats(spark: SparkSession, corpus: Paths, swap: bool = True) -> DataFrame:
    """Print a corpus's row count and its counts by width, height and caption length range.

    An unreadable file raises an error, because partial counts would be misleading.
    """
    counts_df = corpus_report(read_parquet(spark, corpus), swap=swap)
    report_df = materialize(with_count_text(counts_df)).rows
    for row in report_df.collect():
        print(row["label"], row["count_text"])
    return report_df


def compare_similarity(files_df: DataFrame, skipped_path: str) -> DataFrame:
    """Print the image-text similarity deciles for each variant in a set of ``.npy`` files.

    See ``sources.matrices`` for the schema of ``files_df``. Invalid files are recorded at
    ``skipped_path`` with the reason they were skipped.
    """
    report_skipped(files_df, skipped_path)
    deciles_df = exact_deciles(
        compute_file_similarities(files_df), "similarity", ["variant"]
    )
    label = decile_label(col("decile")).alias("label")
    report_df = materialize(
        deciles_df.select("variant", "decile", label, "n", "similarity")
    ).rows
    for row in sorted(report_df.collect()):
        if row["decile"] == 1:
            print(f"Similarity for {row['variant']} dataset:")
        print(row["label"], "-", row["similarity"])
    return report_df


def report_skipped(
    files_df: DataFrame, path: str, need_partner: bool = True
) -> DataFrame:
    """Write a table of the skipped embedding files and their statuses, and read it back."""
    ok_statuses = ["ok"] if need_partner else ["ok", "no_partner", "shape_mismatch"]
    skipped = store_table(
        validate_files(files_df).filter(~col("status").isin(ok_statuses)), path
    )
    if skipped.n_rows:
        log.warning(
            "skipping %d embedding files; the reasons are in %s", skipped.n_rows, path
        )
    return skipped.rows
