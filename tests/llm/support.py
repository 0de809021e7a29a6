"""Synthetic corpora and shared test helpers."""

import random
from functools import cache

from tokenizers import Tokenizer

from polycaption.llm.tokenization import vocabulary_path
from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row id version node root draw key position serial partition shard origin count _left_salt"
    " _pieces a.b"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text with skewed word frequencies and some non-ASCII characters."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("taénorisöl"[int(digit)] for digit in str(7919 * n)) for n in word_ids
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), DOCS_SCHEMA)


def with_internal_name_columns(df):
    """Add columns whose names could collide with an operator's intermediate columns."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )


def assert_internal_name_columns_preserved(df):
    quoted_cols = [f"`{name}`" for name in INTERNAL_COLUMN_NAMES]
    assert {tuple(row) for row in df.select(*quoted_cols).collect()} == {
        tuple(INTERNAL_COLUMN_NAMES)
    }
