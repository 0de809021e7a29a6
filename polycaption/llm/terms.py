"""Vectorized term hashing. A term is a run of letters and digits, or a run of symbols."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from polycaption.llm.arrays import byte_lengths, run_starts, mix64, slices_by_size
from polycaption.operators.batches import python_strings

CHARACTERS_PER_BATCH = 1 << 17

_BLANK, _LETTER, _SYMBOL = range(3)
_NEXT_BLANK = re.compile(r"\s|\Z")
_POSITION_WEIGHTS = mix64(mix64(np.arange(1, 65, dtype=np.uint64))) | np.uint64(1)


class Terms(NamedTuple):
    """Term hashes for a batch of consecutive texts, in order of occurrence."""

    hashes: np.ndarray
    # Zero-based index of the text that contains each term.
    owners: np.ndarray
    n_texts: int


def hashed_terms(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> Iterator[Terms]:
    """Yield the 64-bit hashes of all terms, in batches of whole texts.

    Each term is followed by its prefix for each of ``stem_lengths`` that is shorter than the term.
    """
    for batch_slice in slices_by_size(byte_lengths(texts), CHARACTERS_PER_BATCH):
        strings = python_strings(texts[batch_slice])
        joined = " ".join([*strings, ""])
        hashes, offsets, start = [], [], 0
        while start < len(joined):
            stop = _NEXT_BLANK.search(joined, start + 2 * CHARACTERS_PER_BATCH).end()
            chunk_hashes, chunk_offsets = _hash_terms(joined[start:stop], stem_lengths)
            hashes.append(chunk_hashes)
            offsets.append(chunk_offsets + start)
            start = stop
        text_ends = np.cumsum([len(string) + 1 for string in strings])
        term_counts = np.diff(
            np.searchsorted(np.concatenate(offsets), text_ends), prepend=0
        )
        text_indices = np.repeat(np.arange(len(strings)), term_counts)
        yield Terms(np.concatenate(hashes), text_indices, len(strings))


def _hash_terms(
    text: str, stem_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each term in a non-empty text."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    char_classes = _character_classes().take(code_points, mode="clip")
    starts = run_starts(char_classes)
    lengths = np.diff(starts, append=len(code_points))
    positions = np.arange(len(code_points)) - np.repeat(starts, lengths)
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(_POSITION_WEIGHTS[positions & 63] * code_points, out=prefix_sums[1:])
    is_term = char_classes[starts] != _BLANK
    starts = starts[is_term]
    lengths = lengths[is_term]
    cutoffs = np.array([0, *stem_lengths])
    term_idx, cutoff_idx = np.nonzero(lengths[:, None] > cutoffs)
    starts = starts[term_idx]
    lengths = np.where(cutoff_idx, cutoffs[cutoff_idx], lengths[term_idx])
    return mix64(prefix_sums[starts + lengths] - prefix_sums[starts]), starts


@cache
def _character_classes() -> np.ndarray:
    """Build the character class lookup table up to U+20000; higher code points use its class."""

    def classify(character: str) -> int:
        if character.isspace():
            return _BLANK
        return _LETTER if unicodedata.category(character)[0] in "LMN" else _SYMBOL

    return np.fromiter(map(classify, map(chr, range(0x20001))), np.uint8)
