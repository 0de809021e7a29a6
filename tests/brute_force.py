"""Python reference implementations for results that cannot be expressed in SQL.

Also provides assertions for approximate or nondeterministic results.
"""

import io
import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np

MATRIX_PATH = re.compile(r"([^/]+)/(img|text)_emb/\2_emb_([0-9]{1,18})\.npy")


def sort_nan_last(values) -> list:
    """Sort values in ascending order, with NaN last."""
    return sorted(values, key=lambda value: (math.isnan(value), value))


def deciles(values) -> list[tuple]:
    """Return ``(decile, n, value)`` for the nine deciles, or an empty list for empty input."""
    ordered = sort_nan_last(values)
    return [
        (d, len(ordered), ordered[d * (len(ordered) // 10)])
        for d in range(1, 10)
        if ordered
    ]


def shard_sizes(n_rows: int, n_shards: int) -> list[int]:
    """Return the row counts of a file's non-empty shards."""
    return [
        len(shard) for shard in np.array_split(range(n_rows), n_shards) if len(shard)
    ]


def load_matrices(files: dict[str, bytes]) -> dict[tuple[str, str, str], np.ndarray]:
    """Load the readable matrices, keyed by variant, modality and file ID."""
    matrices = {}
    for path, content in files.items():
        try:
            matrix = np.load(io.BytesIO(content), allow_pickle=False)
        except Exception:
            continue
        if (
            (match := MATRIX_PATH.fullmatch(path))
            and matrix.ndim == 2
            and matrix.dtype.kind == "f"
        ):
            matrices[match.groups()] = matrix
    return matrices


def matrix_vectors(files: dict[str, bytes]) -> list[tuple]:
    """Return one row per vector in each readable matrix."""
    return [
        (
            f"{variant}/{side}_emb/{side}_emb_{file_id}.npy",
            variant,
            side,
            int(file_id),
            i,
            vector,
        )
        for (variant, side, file_id), matrix in load_matrices(files).items()
        for i, vector in enumerate(matrix.astype("f4").tolist())
    ]


def matrix_statuses(files: dict[str, bytes]) -> list[tuple]:
    """Return the path, status and shape of each file."""
    matrices, statuses = load_matrices(files), []
    for path in files:
        if not (match := MATRIX_PATH.fullmatch(path)):
            statuses.append((path, "ignored", None, None))
        elif (matrix := matrices.get(match.groups())) is None:
            statuses.append((path, "unreadable", None, None))
        else:
            paired = matrices.get(
                (match[1], {"img": "text", "text": "img"}[match[2]], match[3])
            )
            if paired is None:
                statuses.append((path, "no_partner", *matrix.shape))
            else:
                status = "ok" if paired.shape == matrix.shape else "shape_mismatch"
                statuses.append((path, status, *matrix.shape))
    return statuses


def matrix_similarities(files: dict[str, bytes]) -> dict[str, list[float]]:
    """Return the similarities of all valid image-text matrix pairs, grouped by variant."""
    matrices = load_matrices(files)
    similarities = defaultdict(list)
    for (variant, side, file_id), image in matrices.items():
        text = matrices.get((variant, "text", file_id))
        if side == "img" and text is not None and text.shape == image.shape:
            similarities[variant] += (
                (image.astype("f8") * text.astype("f8")).sum(axis=1).tolist()
            )
    return similarities


def assert_one_row_per_pair(result: list[tuple], source: list[tuple]) -> None:
    """Assert that ``result`` is ``source`` deduplicated on its first two columns."""
    assert set(result) <= set(source)
    assert (
        len(result)
        == len({row[:2] for row in result})
        == len({row[:2] for row in source})
    )


def assert_near_deciles(estimates: list[tuple], values) -> None:
    """Assert each ``(decile, n, value)`` has an input value with rank error <= ``0.001 n + 10``."""
    ordered, estimates = sorted(values), sorted(estimates)
    n = len(ordered)
    assert [row[:2] for row in estimates] == [(decile, n) for decile in range(1, 10)]
    assert [row[2] for row in estimates] == sorted(row[2] for row in estimates)
    for decile, _, value in estimates:
        min_rank = bisect_left(ordered, value)
        max_rank = bisect_right(ordered, value) - 1
        assert min_rank <= max_rank
        assert (
            max(min_rank - decile * (n // 10), decile * (n // 10) - max_rank)
            <= 0.001 * n + 10
        )


def assert_near_count(estimate: int, exact: int) -> None:
    """Assert that the estimate is within 5% or 2 of the exact count, whichever is larger."""
    assert abs(estimate - exact) <= max(0.05 * exact, 2)
