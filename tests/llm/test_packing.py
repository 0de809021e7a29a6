"""Test token ids against the reference tokenizer, and bin packing against exhaustive search."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polycaption.llm import wordwise
from polycaption.llm.bin_packing import best_fit_decreasing, lower_bound
from polycaption.llm.packing import tokenize_into_pieces, pack_pieces
from polycaption.llm.tokenization import IdEncoder, vocabulary_path
from tests.llm import brute_force
from tests.llm.brute_force import count_gapless_sequences
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_internal_name_columns_preserved,
    make_documents_df,
    generate_text,
    tokenizer,
    with_internal_name_columns,
)
from tests.support import table

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aBJİIΣßǅé.,'s7 \n\t\x1c\x85\xa0̌́가漢😀",
    "<|endoftext|>",
    "'ll",
]


@cache
def encoder(name: str) -> IdEncoder:
    return IdEncoder.from_file(vocabulary_path(name))


def assert_same_token_ids(name: str, texts: list[str]):
    ids, offsets = encoder(name).encode(pa.array(texts))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]


def min_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(order):
        loads = accumulate(
            order, lambda load, n: load + n if load + n <= capacity else n
        )
        return sum(load == n for load, n in zip(loads, order))

    return min(map(count_next_fit_bins, set(permutations(lengths))))


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert_same_token_ids(name, texts)


def test_code_points_in_each_word_position_with_small_cache(monkeypatch):
    monkeypatch.setattr(wordwise, "CACHED_WORDS", 50)
    for template in ("{0}", "{0}{0}. a{0}, {0}b", "{0}."):
        assert_same_token_ids(
            WORDS, [template.format(chr(code_point)) for code_point in range(0x600)]
        )


@given(st.lists(st.integers(1, 20), min_size=1, max_size=6))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    bins = best_fit_decreasing(np.array(lengths), 20)
    assert np.bincount(bins, lengths).max() <= 20
    assert -(-sum(lengths) // 20) <= lower_bound(np.array(lengths), 20)
    assert (
        lower_bound(np.array(lengths), 20)
        <= min_bin_count(lengths, 20)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(100, 34), 100) == 50
    assert lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_best_fit_selects_fullest_bin():
    assert best_fit_decreasing(np.array([12, 10, 9, 1]), 20).tolist() == [0, 1, 1, 1]


def test_exchanges_reduce_sequence_count(spark, without_broadcasts):
    rng = random.Random(0)
    lengths = [rng.randint(18, 55) for _ in range(3000)]
    pieces_df = table(spark, enumerate(lengths), "n bigint, length bigint")
    sequence_counts = []
    for exchanges in (0, 2):
        packing = pack_pieces(
            pieces_df, 100, partition_size=40, max_exchanges=exchanges
        )
        packed_rows, certificates = (
            packing.pieces.collect(),
            packing.certificates.collect(),
        )
        assert sorted(row[:2] for row in packed_rows) == list(enumerate(lengths))
        assert all(row.lower_bound <= row.n_sequences for row in certificates)
        sequence_counts.append(sum(row.n_sequences for row in certificates))
        assert count_gapless_sequences(packed_rows, 100) == sequence_counts[-1]
    assert sequence_counts[1] < sequence_counts[0]


def test_edge_case_documents_round_trip(spark):
    rows = [(n, generate_text(n, n)) for n in range(30)] + [
        (None, "a " * 63),
        (40, "a " * 64),
    ]
    rows += [(41, None), (41, None), (42, generate_text(42, 20_000))]
    pieces_df = tokenize_into_pieces(
        with_internal_name_columns(table(spark, rows, DOCS_SCHEMA)),
        encoder(WORDS),
        64,
        end_id=1,
    )
    packing = pack_pieces(with_internal_name_columns(pieces_df), 64)
    packed_rows = packing.pieces.collect()
    expected = Counter()
    for doc_id, text in rows:
        expected.update(
            (doc_id, *piece) for piece in brute_force.pieces(text, tokenizer(WORDS), 64)
        )
    assert Counter(row[:5] for row in packed_rows) == expected
    (certificate,) = packing.certificates.collect()
    assert count_gapless_sequences(packed_rows, 64) <= certificate.lower_bound + 1
    sequences = dict(packing.sequences().select("sequence_id", "ids").collect())
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in packed_rows
    )
    assert_internal_name_columns_preserved(packing.pieces)


def test_null_and_oversized_lengths(spark):
    packed_rows = pack_pieces(
        table(spark, [(None,), (8,)], "length int"), 8
    ).pieces.collect()
    assert count_gapless_sequences(packed_rows, 8) == 1
    with pytest.raises(Exception, match="from 0 to the capacity"):
        pack_pieces(table(spark, [(9,)], "length int"), 8)


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), encoder(WORDS), 64, end_id=1
    )
    assert pack_pieces(pieces_df, 64).sequences().collect() == []
