"""Detect near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, lpad
from xxhash import xxh64_intdigest

from polycaption.functions.columns import require_columns
from polycaption.llm.components import with_component_roots
from polycaption.llm.pigeonhole import find_hamming_edges
from polycaption.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    unpack_row,
    row_struct,
)
from polycaption.operators.joins import lookup_join
from polycaption.session import ship_package
from polycaption.sources.scratch import materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute the unsigned SimHash fingerprint of UTF-8 text.

    The text is split on ASCII whitespace and ASCII letters are lowercased. A bit is set if it is
    set in the XXH64 of more than half of the shingles, including duplicates, so a tie gives 0. Text
    shorter than ``shingle_words`` words forms one shingle; text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits; the search is exact.
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows with a null or duplicate id each get their own
    output row; a component whose ids are all null has a null ``component_id``.
    """
    return _cluster_fingerprints(docs, shingle_words, max_distance).select(
        "doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``simhash_groups`` component, with all columns.

    Ties on id are broken by the text hash, and exact duplicates are reduced to one row.
    """
    canonical_keys = (
        _cluster_fingerprints(docs, shingle_words, max_distance)
        .filter("doc_id <=> component_id")
        .groupBy("root", "id")
        .agg(F.min("version").alias("version"))
        .drop("root")
    )
    keyed_docs = docs.select(*document_key(), row_struct())
    canonical = keyed_docs.join(
        materialize(canonical_keys).for_join(), DOCUMENT_KEY, "left_semi"
    )
    return unpack_row(canonical.dropDuplicates(DOCUMENT_KEY))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint as a graph ``node``, with its ``root`` and ``component_id``.

    Texts are read once and never shuffled. Exact duplicates share a fingerprint and form one node.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    require_columns(docs, "doc_id", "text")
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        hashes = (simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(hashes, np.uint64, len(texts)).view(np.int64))

    node = fingerprint(text_or_empty().cast("binary")).alias("node")
    hashed = materialize(docs.select("doc_id", *document_key(), node)).rows
    nodes = materialize(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    edges = find_hamming_edges(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    node_roots = with_component_roots(nodes.rows, edges)
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return lookup_join(
        hashed,
        materialize(lookup_join(node_roots.drop("first_id"), component_ids, "root")),
        "node",
    )
