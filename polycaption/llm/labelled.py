"""Sample a bounded number of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from polycaption.functions.columns import column, require_columns
from polycaption.llm.rows import valid_utf8_text
from polycaption.sources.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` documents, with ``draw``, a boolean ``label`` and full ``text``.

    The ids with the smallest seeded hash, ``draw``, are sampled. Null ids, null labels and labels
    without a matching document are ignored. An id with conflicting labels counts as positive, and
    an id with several texts uses the lexicographically greatest.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(labels, "doc_id", label_col)
    sampled_labels = (
        labels.select("doc_id", (column(label_col).cast("int") > 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(materialize(sampled_labels).for_join(), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max(valid_utf8_text()).alias("text"))
    )
