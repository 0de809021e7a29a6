"""Queries that compare image-text similarity before and after translation."""

from pyspark.sql import DataFrame, SparkSession

from polycaption.functions.numeric import finite_or_null
from polycaption.jobs import reports
from polycaption.operators import similarity
from polycaption.operators.quantiles import approx_deciles, exact_deciles
from polycaption.plans import sql
from polycaption.sources import matrices
from polycaption.sources.catalog import load
from polycaption.sources.scratch import create_scratch_path


def scan_npy_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``.npy`` matrices as one row per vector, and report skipped files."""
    files = load(spark, data_dir, "embedding_files")
    reports.report_skipped(
        files, create_scratch_path(spark, "skipped"), need_partner=False
    )
    return matrices.read_vectors(files)


def validate_embedding_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each embedding file for similarity scoring, and return its status and shape."""
    return matrices.validate_files(load(spark, data_dir, "embedding_files")).drop(
        "problem"
    )


def job_compare_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the similarity deciles of each variant, computed directly from the matrix files."""
    files = load(spark, data_dir, "embedding_files")
    return reports.compare_similarity(files, create_scratch_path(spark, "skipped"))


def pair_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each image embedding to its text embedding."""
    return similarity.join_embeddings(*_load_embeddings(spark, data_dir))


PAIR_EMBEDDINGS_SQL = """
    SELECT variant, file_id, row_idx, caption_id, i.embedding AS image_embedding,
        t.embedding AS text_embedding
    FROM image_embeddings AS i JOIN text_embeddings AS t USING (variant, file_id, row_idx)"""


def embedding_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between each image and its caption."""
    return similarity.compute_similarities(*_load_embeddings(spark, data_dir))


EMBEDDING_SIMILARITY_SQL = f"""
    SELECT variant, file_id, row_idx, caption_id,
        list_reduce(
            [0::DOUBLE] || list_transform(
                list_zip(image_embedding, text_embedding), lambda p: p[1]::DOUBLE * p[2]::DOUBLE),
            lambda total, product: total + product) AS similarity
    FROM ({PAIR_EMBEDDINGS_SQL})"""


def sort_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs of each variant by similarity."""
    return similarity.rank_similarities(embedding_similarity(spark, data_dir))


SORT_SIMILARITIES_SQL = f"""
    SELECT variant, file_id, row_idx, similarity,
        row_number() OVER (PARTITION BY variant ORDER BY similarity, file_id, row_idx) - 1
            AS position
    FROM ({EMBEDDING_SIMILARITY_SQL}) WHERE similarity IS NOT NULL"""


def similarity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact similarity deciles of each variant."""
    return exact_deciles(
        embedding_similarity(spark, data_dir), "similarity", ["variant"]
    )


SIMILARITY_DECILES_SQL = f"""
    WITH scored AS ({EMBEDDING_SIMILARITY_SQL})
    SELECT * FROM {sql.deciles_sql("scored", "similarity", "variant")}"""


def similarity_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of each variant's finite similarities, with a bounded rank error."""
    scores = embedding_similarity(spark, data_dir)
    finite_scores = scores.withColumn("similarity", finite_or_null("similarity"))
    return approx_deciles(finite_scores, "similarity", ["variant"])


def similarity_deciles_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the similarity deciles of the variants for each source language."""
    captions = load(spark, data_dir, "captions")
    return similarity.deciles_by_language(
        embedding_similarity(spark, data_dir), captions
    )


SIMILARITY_DECILES_BY_LANGUAGE_SQL = f"""
    WITH scored AS (SELECT * FROM ({EMBEDDING_SIMILARITY_SQL}) JOIN captions ON row_id = caption_id)
    SELECT * FROM {sql.deciles_sql("scored", "similarity", "language", "variant")}"""


def embedding_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per matrix that image and text rows are aligned and valid for a dot product."""
    return similarity.audit_alignment(*_load_embeddings(spark, data_dir))


EMBEDDING_ALIGNMENT_AUDIT_SQL = """
    SELECT variant, file_id, count(a) FILTER (WHERE b IS NOT NULL) AS n_pairs,
        count(*) - count(b) AS n_image_only, count(*) - count(a) AS n_text_only,
        count(*) FILTER (WHERE len(a) <> len(b)) AS n_length_mismatch,
        count(*) FILTER (WHERE len(a) = len(b) AND NOT finite) AS n_not_finite,
        count(*) FILTER (WHERE len(a) = len(b) AND finite AND off_unit) AS n_not_unit
    FROM (
        SELECT variant, file_id, i.embedding::DOUBLE[] AS a, t.embedding::DOUBLE[] AS b,
            len(list_filter(a || b, lambda x: isfinite(x))) = len(a || b) AS finite,
            abs(sqrt(coalesce(list_sum([x * x FOR x IN a]), 0)) - 1) > 0.01
                OR abs(sqrt(coalesce(list_sum([x * x FOR x IN b]), 0)) - 1) > 0.01 AS off_unit
        FROM image_embeddings AS i FULL JOIN text_embeddings AS t USING (variant, file_id, row_idx))
    GROUP BY ALL"""


def similarity_change_per_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each caption's change in image-text similarity after translation."""
    captions = load(spark, data_dir, "captions")
    return similarity.caption_similarity_changes(
        embedding_similarity(spark, data_dir), captions
    )


SIMILARITY_CHANGE_PER_CAPTION_SQL = f"""
    SELECT caption_id, language,
        max(similarity) FILTER (WHERE variant = 'original') AS original_similarity,
        max(similarity) FILTER (WHERE variant = 'translated') AS translated_similarity,
        translated_similarity - original_similarity AS change
    FROM ({EMBEDDING_SIMILARITY_SQL}) JOIN captions ON row_id = caption_id
    WHERE isfinite(similarity) GROUP BY caption_id, language HAVING change IS NOT NULL"""


def similarity_change_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the similarity changes after translation by source language."""
    return similarity.summarize_changes_by_language(
        similarity_change_per_caption(spark, data_dir)
    )


SIMILARITY_CHANGE_BY_LANGUAGE_SQL = f"""
    SELECT language, count(*) AS n_captions, count(*) FILTER (WHERE change > 0) AS n_better,
        count(*) FILTER (WHERE change < 0) AS n_worse, avg(change) AS mean_change
    FROM ({SIMILARITY_CHANGE_PER_CAPTION_SQL}) GROUP BY language"""


def worst_similarity_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten captions with the largest similarity drops per language, for inspection."""
    changes = similarity_change_per_caption(spark, data_dir)
    return similarity.get_largest_similarity_drops(
        changes, load(spark, data_dir, "captions")
    )


WORST_SIMILARITY_DROPS_SQL = f"""
    SELECT c.language,
        row_number() OVER (PARTITION BY c.language ORDER BY change, caption_id)::INT AS rank,
        caption_id, url, text, change
    FROM ({SIMILARITY_CHANGE_PER_CAPTION_SQL}) JOIN captions AS c ON row_id = caption_id
    WHERE change < 0 QUALIFY rank <= 10"""


def _load_embeddings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "image_embeddings"), load(
        spark, data_dir, "text_embeddings"
    )
