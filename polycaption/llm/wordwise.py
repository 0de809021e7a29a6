"""Faster, equivalent encoding for tokenizers that encode words independently and drop whitespace.

A tokenizer spends most of its time re-encoding words it has already seen and tracking offsets
during normalization. This module encodes each distinct word once and passes words of plain letters
directly to the tokenizer's model. Both optimizations are validated on a probe text first, with a
fallback to encoding full texts if the token ids differ.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from polycaption.llm.arrays import flat_bytes
from polycaption.operators.batches import python_strings

TOKEN_ID = np.dtype("<u4")
CACHED_WORDS = 400_000

_PROBE = " One, twoThree\tfour's\n\n5  FÜNF.\r\n\x0b\x0c(six), Ομάς семь. "
# Latin, Greek and Cyrillic letters, whose normalization does not depend on adjacent letters.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class WordwiseTokenizer:
    """A loaded tokenizer with a bounded word cache. Each Python worker holds one instance."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._marks = {punct: self._encode_text(punct) for punct in ".,"}
        self._spellings = self._spell_letters()
        self._by_word = self._passes_probe()
        if not self._by_word:
            self._spellings = {}
            self._by_word = self._passes_probe()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            token_ids = pa.array(
                self._look_up(python_strings(dict_array.dictionary)), pa.large_binary()
            )
            data, offsets = flat_bytes(token_ids.take(dict_array.indices))
            offsets = offsets[words.offsets.to_numpy()]
        else:
            encoded = map(self._encode_text, python_strings(texts))
            data, offsets = flat_bytes(pa.array(encoded, pa.large_binary()))
        return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize

    def _look_up(self, words: list[str]) -> list[bytes]:
        cache = self._known
        # Evict the newest entries, since the earliest words tend to be the most frequent.
        for _ in range(len(cache) - CACHED_WORDS):
            cache.popitem()
        token_ids = list(map(cache.get, words))
        for i in [i for i, ids in enumerate(token_ids) if ids is None]:
            token_ids[i] = cache[words[i]] = self._encode_word(words[i])
        return token_ids

    def _encode_word(self, word: str) -> bytes:
        punct_ids = self._marks.get(word[-1:], b"")
        letters = word[:-1] if punct_ids else word
        try:
            normalized = "".join([self._spellings[letter] for letter in letters])
        except KeyError:
            return self._encode_text(word)
        if (ids := self._known.get(letters)) is None:
            tokens = self._model.tokenize(normalized)
            ids = b"".join(
                [token.id.to_bytes(TOKEN_ID.itemsize, "little") for token in tokens]
            )
        return ids + punct_ids

    def _encode_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID).tobytes()

    def _spell_letters(self) -> dict[str, str]:
        """Map plain letters that do not split a word to their normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(t.content[:1].isalpha() for t in added_tokens)
        ):
            return {}
        char_map = {}
        for letter in _PLAIN_LETTERS:
            pre_tokens = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            if len(pre_tokens) == 1:
                char_map[letter] = pre_tokens[0][0][1:-1]
        return char_map

    def _passes_probe(self) -> bool:
        return b"".join(map(self._encode_word, _PROBE.split())) == self._encode_text(
            _PROBE
        )
