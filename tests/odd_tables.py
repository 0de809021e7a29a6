"""Small test tables of edge-case values. All rows and corrupt files are synthetic."""

import io
from datetime import datetime
from itertools import cycle
from math import inf, nan

import numpy as np

FLOAT_UNSAFE_INT = 2**53 + 1

LEXICON = [
    ("de", "en", "die", "the"),
    ("de", "en", "Katze", "cat"),
    ("de", "en", "Gift", "poison"),
    ("de", "en", "zum", "to the"),
    ("de", "en", "the", "never reached by chaining"),
    ("es", "en", "la", "the"),
    ("es", "en", "die", "loses to de"),
    ("fr", "en", "la", "loses to es"),
    ("fr", "en", "chat", "cat"),
    ("en", "fr", "the", "le"),
]

TEXTS = [
    "die Katze",
    "die  Katze ",
    " zum\tGift zum",
    "la chat\nla",
    "the cat",
    "café",
    "café",
    "die Katze 📷",
    "",
    " ",
    None,
    "null",
    " ".join(["die"] * 30),
    " ".join(["la"] * 31),
    " " * 40,
    "x" * 25,
    "y" * 150,
]
URLS = ["https://img.example/a.jpg", "https://img.example/A.jpg", "", None]
LANGUAGES = ["de", "fr", "es", "de", "en", None, "FR", "", "xx", "de", " de"]
SIZES = [-1, 0, 128, 256, 300, 512, 1024, 2**31 - 1, None]
HASHES = [FLOAT_UNSAFE_INT, FLOAT_UNSAFE_INT - 1, None, 1, 2, 3, -(2**63)]
TIMES = [
    None,
    datetime(2024, 3, 1),
    datetime(2024, 3, 15),
    datetime(2024, 3, 15, 0, 0, 0, 1),
]

# IDs around zero, around block and region boundaries, and at the int64 limits.
ROW_IDS = [-(2**63), 2**63 - 1, *range(-40, 40, 3), *range(2**16 - 20, 2**16 + 20)]
ROW_IDS += [sign * 7**power for power in range(3, 22) for sign in (1, -1)]
FILES = [
    "crawl-00000.parquet",
    "a b%=é.parquet",
    "crawl-00000.parquet",
    "crc_x_1.parquet",
    "",
]


def _build_rows(first_column, *patterns):
    return list(zip(first_column, *map(cycle, patterns)))


def npy_bytes(array, version=None) -> bytes:
    """Serialize an array to bytes in ``.npy`` format."""
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, np.asanyarray(array), version)
    return buffer.getvalue()


VECTOR_PAIRS = [
    ([0.6, 0.8], [0.8, 0.6]),
    ([0.6, 0.8], [0.8, 0.6]),
    ([1.0, 2.0], [3.0, 4.0]),
    ([1.0, 0.0], [-1.0, 0.0]),
    ([0.0, 0.0], [-1.0, -0.0]),
    ([], []),
    ([1.0, 2.0], [1.0]),
    ([], [1.0]),
    ([1.0, None], [1.0, 1.0]),
    ([nan, None], [1.0, 1.0]),
    ([nan, 1.0], [1.0, 1.0]),
    ([inf, 1.0], [1.0, 1.0]),
    ([inf, 1.0], [0.0, 1.0]),
    ([3e38, 3e38], [3e38, -1.0]),
    ([1.0, 0.0], None),
    (None, [1.0, 0.0]),
]
_VECTORS = [
    (file_id, row_idx * 100, variant, caption_id, *pair)
    for variant, pairs in (
        ("original", VECTOR_PAIRS),
        ("translated", VECTOR_PAIRS[2:] * 2),
    )
    for file_id, caption_ids in (
        (0, ROW_IDS[:7]),
        (FLOAT_UNSAFE_INT, [None, 12345, *ROW_IDS[3:6]]),
    )
    for (row_idx, pair), caption_id in zip(enumerate(pairs), cycle(caption_ids))
]

_MATRIX = np.arange(36).reshape(12, 3) / 7 - 2
MATRIX_FILES = {
    "original/img_emb/img_emb_0.npy": npy_bytes(_MATRIX.astype("f2")),
    "original/text_emb/text_emb_0.npy": npy_bytes(np.asfortranarray(_MATRIX[::-1])),
    "original/img_emb/img_emb_1.npy": npy_bytes(
        np.array([[nan, 1], [1e30, 2]], ">f8"), (2, 0)
    ),
    "original/text_emb/text_emb_1.npy": npy_bytes(np.ones((2, 2), "f4"), (3, 0))
    + b"trailing",
    "original/img_emb/img_emb_2.npy": npy_bytes(np.zeros((0, 3))),
    "original/text_emb/text_emb_2.npy": npy_bytes(np.zeros((0, 3))),
    "original/img_emb/img_emb_3.npy": npy_bytes(_MATRIX),
    "original/text_emb/text_emb_3.npy": npy_bytes(_MATRIX)[:-1],
    "original/img_emb/img_emb_4.npy": npy_bytes(_MATRIX),
    "original/text_emb/text_emb_4.npy": npy_bytes(_MATRIX[:5]),
    "original/img_emb/img_emb_05.npy": npy_bytes(_MATRIX),
    "original/text_emb/text_emb_5.npy": npy_bytes(_MATRIX),
    "original/img_emb/img_emb_6.npy": b"",
    "original/text_emb/text_emb_6.npy": b"\x93NUMPY\x01\x00\x05\x00{'a('",
    "original/img_emb/img_emb_7.npy": npy_bytes(_MATRIX.ravel()),
    "original/text_emb/text_emb_7.npy": npy_bytes(_MATRIX.astype(object)),
    "original/img_emb/img_emb_8.npy": npy_bytes(_MATRIX.astype(int)),
    "é 2/img_emb/img_emb_0.npy": npy_bytes(np.zeros((2, 0))),
    "é 2/text_emb/text_emb_0.npy": npy_bytes(np.zeros((2, 0))),
    "original/img_emb/text_emb_9.npy": npy_bytes(_MATRIX),
    "old/original/img_emb/img_emb_0.npy": npy_bytes(_MATRIX),
}

TABLES = {
    "captions": _build_rows(
        ROW_IDS, FILES, URLS, TEXTS, LANGUAGES, SIZES, SIZES[1:], HASHES, TIMES
    ),
    "captions_unlabelled": _build_rows(
        ROW_IDS, FILES, URLS[1:], TEXTS, SIZES, SIZES[2:], HASHES, TIMES
    ),
    "corpus_main": _build_rows(
        URLS * 24, TEXTS[3:], TEXTS, LANGUAGES, SIZES, SIZES[3:], HASHES
    )
    * 2,
    "corpus_additional": _build_rows(
        URLS[1:] * 9, TEXTS, TEXTS[5:], LANGUAGES, SIZES, SIZES, HASHES
    ),
    "aesthetic_scores": _build_rows(
        [FLOAT_UNSAFE_INT] * 9 + [None, None, 1, 1, 1, 2, 2, 99],
        [5.5, nan, 2.0, None, inf, 5.5, 7.25],
        TIMES,
    ),
    "image_embeddings": [(*row[:3], row[4]) for row in _VECTORS if row[4] is not None],
    "text_embeddings": [(*row[:4], row[5]) for row in _VECTORS if row[5] is not None],
    "embedding_files": list(MATRIX_FILES.items()),
    "lexicon": LEXICON,
    "shard_requests": _build_rows(
        [
            "https://hub.example:8443/set/crawl-00000.parquet:0",
            "crawl-00000.parquet:000",
            "crawl-00000.parquet:7",
            "crawl-00000.parquet:359",
            "crawl-00000.parquet:360",
            "x.parquet:1/a b%=é.parquet:2",
            "a.parquet:1.parquet:3",
            ".parquet:999999999",
            "crawl-00000.parquet:1000000000",
            "crawl-00000.parquet:1\n",
            "crawl-00000.parquet:٣",
            "crawl-00000.parquet:2/",
            " crawl-00000.parquet:3",
            "",
            None,
        ]
    ),
    "output_listing": _build_rows(
        [
            "2024-03-01 10:00:00   1 crc_x_1.parquet_00.parquet \r\n",
            "1\x0bcrc_x_1.parquet_0.parquet",
            "crc_x_1.parquet_4.parquet",
            "1 crawl-00000.parquet_0.parquet",
            "1 old-crawl-00000.parquet_0.parquet",
            "1 crawl-00000.parquet_0.parquet.crc",
            "1 crawl-00000.parquet_0.parquet x",
            "1 _0.parquet",
            "   ",
            None,
        ]
    ),
    "documents": _build_rows(
        range(20),
        [*TEXTS, "die Katze " * 5000],
        LANGUAGES[:6],
        ["web", None],
        [FLOAT_UNSAFE_INT],
    ),
}
