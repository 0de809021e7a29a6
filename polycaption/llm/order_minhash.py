"""Order MinHash: document fingerprints that are sensitive to token order as well as content.

Based on Marçais et al., *Locality-sensitive hashing for the edit distance* (2019). Each k-mer is
tagged with its occurrence number, so duplicates count separately. Each signature slot selects the
smallest k-mers under its own hash function, sorts them by text position, and hashes that tuple.

A slot's hash function is a shared hash minus the slot's offset, modulo the hash range. One sort
therefore serves all slots: a slot's smallest k-mers are those following its offset on the hash
ring. Only column expressions are used, so fingerprinting needs no shuffle or Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    least,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from polycaption.functions.columns import require_columns
from polycaption.llm.rows import let_bind

WORD = r"[^\x20\x09-\x0D]+"

# Sort keys are longs: a 32-bit hash in the high bits and a 31-bit text position in the low bits.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MASK = ((1 << 32) - 1) << _POSITION_BITS


def with_signatures(
    docs: DataFrame, k: int = 5, tuple_length: int = 2, slots: int = 64, seed: int = 0
) -> DataFrame:
    """Add each text's Order MinHash ``signature`` and its hex encoding, ``fingerprint``.

    Rows are processed independently, so ids are ignored and duplicates are preserved. Identical
    texts get identical fingerprints; see ``order_minhash`` for null, short and long texts.
    """
    require_columns(docs, "text")
    signature = order_minhash(col("text"), k, tuple_length, slots, seed)
    hex_slots = transform(
        "signature", lambda slot: substring(lpad(F.hex(slot), 16, "0"), 9, 8)
    )
    return docs.withColumn("signature", signature).withColumn(
        "fingerprint", lower(array_join(hex_slots, ""))
    )


def order_minhash(
    text: Column,
    k: int = 5,
    tuple_length: int = 2,
    slots: int = 64,
    seed: int = 0,
    token: str = WORD,
) -> Column:
    """Compute the signature of a full text of any length, as an array of ``slots`` 32-bit hashes.

    A k-mer is ``k`` consecutive matches of the ``token`` pattern; pass ``"(?s)."`` for characters.
    A text with fewer tokens is a single k-mer, so null, empty and blank texts share one signature.
    A text with fewer than ``tuple_length`` k-mers uses them all. Ties go to the earlier k-mer.
    """
    if min(k, tuple_length, slots) < 1:
        raise ValueError("k, tuple_length and slots must be positive")
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(token), 0)
    slot_indices = sequence(lit(0), lit(slots - 1))
    spacing = ((1 << 63) - 1) // slots

    def build_signature(kmers: Column) -> Column:
        return let_bind(
            _build_hash_ring(kmers),
            lambda ring: transform(
                slot_indices,
                lambda slot: _tuple_hash(kmers, ring, slot * spacing, tuple_length),
            ),
        )

    return let_bind(_kmer_hashes(tokens, k, seed), build_signature)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signature slots, which decreases with edit distance."""
    return size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match)
    ) / (size(left))


def _kmer_hashes(tokens: Column, k: int, seed: int) -> Column:
    """Return the hash of every k-mer, in text order."""

    def hash_kmers(token_hashes: Column) -> Column:
        starts = sequence(lit(0), size(token_hashes) - k)
        window_hashes = transform(
            starts, lambda start: xxhash64(*(token_hashes[start + i] for i in range(k)))
        )
        return when(size(token_hashes) >= k, window_hashes).otherwise(
            array(xxhash64(token_hashes))
        )

    return let_bind(
        transform(tokens, lambda token: xxhash64(lit(seed), token)), hash_kmers
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return the sorted keys of the k-mers, with duplicates distinguished by occurrence number."""

    def rehash_duplicates(sorted_keys: Column) -> Column:
        # After sorting, equal k-mers are adjacent and in text order. The first keeps its key; each
        # duplicate is rehashed with its offset from the first, which is its occurrence number.
        def rehash_if_duplicate(key: Column, index: Column) -> Column:
            kmer = key.bitwiseAND(_HASH_MASK)
            occurrence = index - _count_below(sorted_keys, kmer)
            rehashed_key = _pack_key(
                xxhash64(kmer, occurrence), key.bitwiseAND(_POSITION_MASK)
            )
            return when(get(sorted_keys, index - 1) >= kmer, rehashed_key).otherwise(
                key
            )

        return sort_array(transform(sorted_keys, rehash_if_duplicate))

    return let_bind(sort_array(transform(kmers, _pack_key)), rehash_duplicates)


def _tuple_hash(
    kmers: Column, ring: Column, offset: Column, tuple_length: int
) -> Column:
    """Hash up to ``tuple_length`` k-mers following ``offset`` on the ring, in text order."""
    steps = sequence(lit(0), least(lit(tuple_length), size(ring)) - 1)
    positions = let_bind(
        _count_below(ring, offset),
        lambda start: transform(
            steps,
            lambda step: ring[(start + step) % size(ring)].bitwiseAND(_POSITION_MASK),
        ),
    )
    return F.hash(transform(sort_array(positions), lambda pos: kmers[pos.cast("int")]))


def _pack_key(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in a non-empty ascending array by binary search."""
    bits = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0))

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(bits, lit(0), advance)
