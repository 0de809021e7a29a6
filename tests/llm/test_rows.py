"""Test that documents with null ids are distinguished by text, even when 32-bit hashes collide."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from polycaption.llm.simhash import drop_near_duplicates
from polycaption.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import DOCS_SCHEMA
from tests.support import rows_of, table


@pytest.fixture(scope="module")
def look_alikes(spark):
    """Return two synthetic texts whose 32-bit hashes collide, as expected among 300,000 texts."""
    texts_df = spark.range(300_000).selectExpr("sha2(string(id), 512) AS text")
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    return hash_groups_df.filter("size(texts) = 2").first()["texts"]


def test_near_dedup_keeps_both_documents_on_hash_collision(spark, look_alikes):
    rows = [(None, text) for text in look_alikes]
    assert rows_of(drop_near_duplicates(table(spark, rows, DOCS_SCHEMA))) == rows_of(
        rows
    )


def test_substring_dedup_preserves_unique_text_on_hash_collision(spark, look_alikes):
    repeated, unique = look_alikes
    docs_df = table(
        spark, [(0, repeated), (None, repeated), (None, unique)], DOCS_SCHEMA
    )
    assert rows_of(remove_duplicate_substrings(docs_df)) == rows_of(
        [(0, repeated), (None, unique)]
    )
