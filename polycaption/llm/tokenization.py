"""Tokenize text on the executors using caller-supplied vocabularies.

A vocabulary is read once on the driver and serialized with the tasks, so executors do not need a
copy of the file.
"""

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from polycaption.llm.wordwise import WordwiseTokenizer

# Pre-tokenization pattern for GPT-2-style byte-level BPE.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_LONG_WHITESPACE_RUN = re.compile(r"(?<!\s)\s{100000,}")


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class IdEncoder:
    """A tokenizer in the JSON format of the ``tokenizers`` library. It adds no special tokens."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "IdEncoder":
        """Read the definition from a local file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return _load_tokenizer(self.definition).encode(texts)


@dataclass(frozen=True)
class SpanEncoder:
    """A byte-level BPE tokenizer that reports token spans, built from a ``tiktoken`` rank file."""

    ranks: bytes
    pattern: str = BYTE_BPE_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = BYTE_BPE_PATTERN) -> "SpanEncoder":
        """Read the ranks from a local file."""
        return cls(Path(path).read_bytes(), pattern)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the character span ``[start, stop)`` of each token in the text.

        If a character's bytes are split across tokens, each of their spans includes that character.
        """
        encoding, char_start_counts, starts_mid_char = _load_tiktoken_encoding(
            self.ranks, self.pattern
        )
        whitespace_runs = (
            _LONG_WHITESPACE_RUN.finditer(text) if len(text) > 100_000 else ()
        )
        bounds = [
            0,
            *(
                pos
                for run in whitespace_runs
                for pos in range(*run.span(), 100_000)[1:]
            ),
            len(text),
        ]
        chunks = (text[start:stop] for start, stop in zip(bounds, bounds[1:]))
        ids = np.concatenate(
            [encoding.encode_to_numpy(c, disallowed_special=()) for c in chunks]
        )
        char_counts = char_start_counts[ids]
        stops = np.cumsum(char_counts)
        return stops - char_counts - starts_mid_char[ids], stops


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> WordwiseTokenizer:
    # A task has one core; the library would otherwise start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordwiseTokenizer(definition)


@lru_cache(maxsize=1)
def _load_tiktoken_encoding(
    content: bytes, pattern: str
) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """Return the encoding and two lookup arrays indexed by token id.

    The arrays hold how many characters start in each token and whether it starts mid-character.
    """
    lines = map(bytes.split, content.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    char_start_counts, starts_mid_char = np.zeros(
        (2, max(ranks.values()) + 1), np.int64
    )
    for token, rank in ranks.items():
        is_continuation = [byte & 0xC0 == 0x80 for byte in token]
        char_start_counts[rank], starts_mid_char[rank] = is_continuation.count(
            False
        ), any(is_continuation[:1])
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, char_start_counts, starts_mid_char
