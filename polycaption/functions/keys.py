"""Composite key hashes that distinguish null from empty values and preserve column boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2, unhex

from polycaption.functions.columns import quote_identifiers

# Natural key of a corpus row: image URL and original caption.
PAIR_KEY = ("url", "text")


def fingerprint(names: Sequence[str], seed: int = 0) -> Column:
    """Return a fast, uniform 64-bit hash of the columns. Collisions are possible.

    ``xxhash64`` skips nulls, so each value is followed by its null flag.
    """
    parts = ", ".join(f"{name}, isnull({name})" for name in quote_identifiers(names))
    return expr(f"xxhash64({int(seed)}L, {parts})")


def composite_key(names: Sequence[str]) -> Column:
    """Encode string columns as a single non-null, collision-free string key."""
    parts = ", ".join(
        f"coalesce(concat(octet_length({name}), ':', {name}), '-')"
        for name in quote_identifiers(names)
    )
    return expr(f"concat({parts})")


def digest(names: Sequence[str]) -> Column:
    """Return the SHA-256 digest of string columns, a 32-byte surrogate for a key of any length."""
    return unhex(sha2(composite_key(names), 256))
