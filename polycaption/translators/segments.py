"""Lossless segmentation of texts that exceed a model's maximum input length."""

import re
from collections.abc import Callable

# Split points in order of preference: sentence boundaries or line breaks, then any whitespace.
_BREAK_PATTERNS = (
    re.compile(r"(?<=[.!?…؟।])\s+|(?<=[。！？])\s*|(?<!\s)[^\S\n]*+\n\s*"),
    re.compile(r"\s+"),
)


def split_to_fit(text: str, fits: Callable[[str], bool]) -> list[str]:
    """Return segments that fit, alternating with their separators; they concatenate to ``text``.

    Text that already fits is not split. Otherwise it is split at the most preferred break type
    available, as close to the midpoint as possible. Only text with no breaks is split mid-word.
    """
    parts, stack = [], [(text, "")]
    while stack:
        segment, separator = stack.pop()
        if len(segment) < 2 or fits(segment):
            parts += [segment, separator]
        else:
            start, stop = _find_best_break(segment)
            stack += [
                (segment[stop:], separator),
                (segment[:start], segment[start:stop]),
            ]
    return parts[:-1]


def _find_best_break(text: str) -> tuple[int, int]:
    midpoint = len(text) // 2
    for pattern in _BREAK_PATTERNS:
        if spans := [
            match.span()
            for match in pattern.finditer(text)
            if match.start() < len(text)
        ]:
            return min(spans, key=lambda span: abs(span[0] - midpoint))
    return midpoint, midpoint
