"""Image-text similarity from embedding tables, before and after translation.

Similarity is the raw dot product, which equals cosine similarity only for unit vectors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    expr,
    format_string,
    raise_error,
    row_number,
    size,
    when,
)

from polycaption.functions.columns import columns_except, quote_identifiers
from polycaption.functions.numeric import (
    dot_product,
    l2_norm,
    finite_or_null,
    is_finite,
)
from polycaption.operators.joins import salted_join
from polycaption.operators.quantiles import exact_deciles
from polycaption.operators.ranking import with_rank
from polycaption.sources.scratch import materialize

# Unique key of both embedding tables, so joins on it are one-to-one and cannot skew.
VECTOR_KEY = ("variant", "file_id", "row_idx")

# Spark sorts fastest when the highest-cardinality join key comes first.
JOIN_KEY = ["row_idx", "file_id", "variant"]


def join_embeddings(images: DataFrame, texts: DataFrame) -> DataFrame:
    """Inner join image and text embeddings on their key, dropping unmatched vectors.

    Extra columns from the text side, such as ``caption_id``, are preserved.
    """
    extra_cols = quote_identifiers(columns_except(texts, [*VECTOR_KEY, "embedding"]))
    return (
        images.selectExpr(*VECTOR_KEY, "embedding AS image_embedding")
        .join(texts.withColumnRenamed("embedding", "text_embedding"), JOIN_KEY)
        .select(*VECTOR_KEY, *extra_cols, "image_embedding", "text_embedding")
    )


def compute_similarities(
    images: DataFrame, texts: DataFrame, strict: bool = False
) -> DataFrame:
    """Compute ``similarity`` per pair. A dimension mismatch gives null, or raises if ``strict``."""
    similarity = dot_product("image_embedding", "text_embedding")
    if strict:
        message = format_string(
            "vectors of unequal length: %s, file %d, row %d", *VECTOR_KEY
        )
        dim_mismatch = expr("size(image_embedding) <> size(text_embedding)")
        similarity = when(dim_mismatch, raise_error(message)).otherwise(similarity)
    pairs = join_embeddings(images, texts).withColumn("similarity", similarity)
    return pairs.drop("image_embedding", "text_embedding")


def rank_similarities(similarities: DataFrame) -> DataFrame:
    """Rank non-null similarities in ascending order per variant, adding a 0-based ``position``."""
    # Materialize first so that the filter and the sort's sampling do not recompute dot products.
    materialized_df = materialize(similarities.select(*VECTOR_KEY, "similarity")).rows
    non_null_df = materialized_df.filter("similarity IS NOT NULL")
    return with_rank(non_null_df, ["similarity", "file_id", "row_idx"], ["variant"])


def audit_alignment(
    images: DataFrame, texts: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Count pairs, unmatched rows and invalid pairs for each variant and embedding file.

    A pair is invalid if its dot product is not a cosine similarity. Each vector is reduced to its
    dimension and L2 norm before the join, so no vectors are shuffled.
    """

    def summarize_vectors(vectors: DataFrame, side: str) -> DataFrame:
        return vectors.select(
            *VECTOR_KEY,
            size("embedding").alias(f"{side}_size"),
            l2_norm("embedding").alias(f"{side}_length"),
        )

    norm_error = expr("greatest(abs(image_length - 1), abs(text_length - 1))")
    # Squares of 32-bit floats cannot overflow a double, so the norm is finite if all elements are.
    issue_type = (
        when(expr("text_size IS NULL"), "n_image_only")
        .when(expr("image_size IS NULL"), "n_text_only")
        .when(expr("image_size <> text_size"), "n_length_mismatch")
        .when(~(is_finite("image_length") & is_finite("text_length")), "n_not_finite")
        .when(norm_error > tolerance, "n_not_unit")
    )
    issue_types = (
        "n_image_only",
        "n_text_only",
        "n_length_mismatch",
        "n_not_finite",
        "n_not_unit",
    )
    return (
        summarize_vectors(images, "image")
        .join(summarize_vectors(texts, "text"), JOIN_KEY, "full")
        .withColumn("finding", issue_type)
        .groupBy("variant", "file_id")
        .agg(
            expr("count(image_size, text_size) AS n_pairs"),
            *(expr(f"count_if(finding = '{name}') AS {name}") for name in issue_types),
        )
    )


def deciles_by_language(similarities: DataFrame, captions: DataFrame) -> DataFrame:
    """Compute exact similarity deciles per language and variant, excluding unmatched captions."""
    # Materialize first: the salted join samples this side, which would recompute the dot products.
    pairs = materialize(similarities.select("caption_id", "variant", "similarity")).rows
    joined_df = salted_join(
        pairs,
        _select_caption_languages(captions),
        "caption_id",
        "inner",
        unique_right=True,
    )
    return exact_deciles(joined_df, "similarity", ["language", "variant"])


def caption_similarity_changes(
    similarities: DataFrame, captions: DataFrame
) -> DataFrame:
    """Return each caption's maximum finite similarity per variant and the ``change`` between them.

    Only captions with a finite similarity in both variants are included.
    """
    changes = (
        similarities.withColumn("finite", finite_or_null("similarity"))
        .groupBy("caption_id")
        .agg(
            expr("max(if(variant = 'original', finite, NULL)) AS original_similarity"),
            expr(
                "max(if(variant = 'translated', finite, NULL)) AS translated_similarity"
            ),
        )
        .selectExpr("*", "translated_similarity - original_similarity AS change")
        .filter("change IS NOT NULL")
    )
    return _select_caption_languages(captions).join(changes, "caption_id")


def summarize_changes_by_language(changes: DataFrame) -> DataFrame:
    """Aggregate ``caption_similarity_changes`` by language: gain/loss counts and mean change."""
    return changes.groupBy("language").agg(
        expr("count(*) AS n_captions"),
        expr("count_if(change > 0) AS n_better"),
        expr("count_if(change < 0) AS n_worse"),
        expr("avg(change) AS mean_change"),
    )


def get_largest_similarity_drops(
    changes: DataFrame, captions: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` captions by similarity drop per language, with their URL and text.

    Spark applies the rank filter in each task before the shuffle, so no single task receives all
    rows of a language. The URL and text are joined afterwards, for the few remaining rows.
    """
    window = Window.partitionBy("language").orderBy("change", "caption_id")
    largest_drops = materialize(
        changes.filter("change < 0")
        .select(
            "language", row_number().over(window).alias("rank"), "caption_id", "change"
        )
        .filter(f"rank <= {limit:d}")
    )
    return (
        captions.selectExpr("row_id AS caption_id", "url", "text")
        .join(largest_drops.for_join(), "caption_id")
        .select("language", "rank", "caption_id", "url", "text", "change")
    )


def _select_caption_languages(captions: DataFrame) -> DataFrame:
    return captions.selectExpr("row_id AS caption_id", "language")
