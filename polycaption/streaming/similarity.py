"""Streaming similarity for image-text pairs whose embeddings arrive separately, with any delay.

Without a watermark, Spark's stream-stream join would keep every vector in state indefinitely. Each
vector has only one match, so this query evicts both as soon as they are paired: its state holds
only the unmatched vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from polycaption.operators.similarity import VECTOR_KEY
from polycaption.session import ship_package
from polycaption.sources.catalog import SCHEMAS
from polycaption.sources.npy import row_dot_products
from polycaption.streaming.runtime import StreamSettings

# Each state entry covers 2**8 consecutive matrix rows, which amortizes the overhead of a Python
# call while bounding the entry's size.
BLOCK_BITS = 8

# The ``_PackedVectors`` arrays of the unmatched vectors, serialized as raw bytes.
STATE_SCHEMA = "slots binary, lengths binary, values binary"
STATE_TYPES = (np.int64, np.int64, np.float32)

# Pandas cannot distinguish NaN from null, so ``defined`` flags the non-null similarities.
PAIR_SCHEMA = (
    "variant string, file_id bigint, row_idx bigint, similarity double, defined boolean"
)


def stream_similarity(
    spark: SparkSession,
    image_inbox: str,
    text_inbox: str,
    output: str,
    stream: StreamSettings,
) -> StreamingQuery:
    """Append the ``similarity`` of each pair once both of its vectors have arrived."""
    ship_package(spark)

    def read_vectors(inbox: str, is_image: bool) -> DataFrame:
        return stream.arrivals(spark, inbox, SCHEMAS["image_embeddings"]).selectExpr(
            *VECTOR_KEY,
            f"shiftright(row_idx, {BLOCK_BITS}) AS block",
            f"pmod(row_idx, {1 << BLOCK_BITS}) * 2 + {is_image:d} AS slot",
            "if(exists(embedding, x -> x IS NULL), NULL, embedding) AS embedding",
        )

    pairs_df = (
        read_vectors(image_inbox, True)
        .union(read_vectors(text_inbox, False))
        .selectExpr("variant", "file_id", "block", "slot", "embedding")
        .selectExpr("*", "bigint(nvl(array_size(embedding), -1)) AS length")
        .groupBy("variant", "file_id", "block")
        .applyInPandasWithState(
            _match_vector_pairs,
            PAIR_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            *VECTOR_KEY,
            "if(defined, nvl(similarity, double('NaN')), NULL) AS similarity",
        )
    )
    return stream.append_stateful(pairs_df, output)


class _PackedVectors(NamedTuple):
    """The vectors of one block, concatenated into a flat array."""

    # 2 * row offset within the block, plus 1 for an image. Paired slots differ in the lowest bit.
    slots: np.ndarray
    # The length of a null vector is -1.
    lengths: np.ndarray
    values: np.ndarray


def _match_vector_pairs(
    key: tuple[str, int, int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Pair a block's new and buffered vectors, yield their scores, and keep the rest in state."""
    buffered = (
        [_PackedVectors(*map(np.frombuffer, state.get, STATE_TYPES))]
        if state.exists
        else []
    )
    vectors = _PackedVectors(
        *map(np.concatenate, zip(*buffered, *map(_vectors_from_frame, arrivals)))
    )
    index_by_slot = np.full(2 << BLOCK_BITS, -1)
    index_by_slot[vectors.slots] = np.arange(len(vectors.slots))
    is_unmatched = index_by_slot[vectors.slots ^ 1] < 0
    if is_unmatched.any():
        values = vectors.values[is_unmatched.repeat(vectors.lengths.clip(0))]
        state_arrays = (
            vectors.slots[is_unmatched],
            vectors.lengths[is_unmatched],
            values,
        )
        state.update(tuple(array.tobytes() for array in state_arrays))
    else:
        state.remove()
    rows = np.flatnonzero(np.minimum(index_by_slot[::2], index_by_slot[1::2]) >= 0)
    if len(rows):
        variant, file_id, block = key
        scores = _compute_similarities(
            vectors, index_by_slot[2 * rows], index_by_slot[2 * rows + 1]
        )
        columns = (variant, file_id, (int(block) << BLOCK_BITS) + rows, *scores)
        yield pd.DataFrame(dict(zip([*VECTOR_KEY, "similarity", "defined"], columns)))


def _vectors_from_frame(frame: pd.DataFrame) -> _PackedVectors:
    lengths = frame["length"].to_numpy()
    embeddings = frame["embedding"].to_numpy()[lengths > 0]
    values = np.concatenate([[], *embeddings], dtype=np.float32)
    return _PackedVectors(frame["slot"].to_numpy(), lengths, values)


def _compute_similarities(
    vectors: _PackedVectors, text_idx: np.ndarray, image_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexed pairs' dot products and a validity mask, batching by vector length."""
    sizes = vectors.lengths.clip(0)
    offsets = np.cumsum(sizes) - sizes
    lengths = vectors.lengths[text_idx]
    is_defined = (lengths == vectors.lengths[image_idx]) & (lengths >= 0)
    dot_products = np.zeros(len(text_idx))
    for length in np.unique(lengths[is_defined]):
        mask = is_defined & (lengths == length)
        value_idx = (
            offsets[idx[mask], None] + np.arange(length)
            for idx in (text_idx, image_idx)
        )
        dot_products[mask] = row_dot_products(*map(vectors.values.take, value_idx))
    return dot_products, is_defined
