"""Test folder-based and blockwise reads of embedding matrices against NumPy."""

import os
import uuid
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from polycaption.sources import matrices
from polycaption.sources.catalog import SCHEMAS
from polycaption.sources.files import list_or_read_files
from tests import brute_force
from tests.odd_tables import MATRIX_FILES, npy_bytes
from tests.support import assert_same_rows, rows_of, table


@pytest.fixture(params=["table", "local folder", "folder that only Hadoop can open"])
def files(request, spark, tmp_path):
    """Provide the same matrix files in each input form that the readers accept."""
    if request.param == "table":
        return table(spark, MATRIX_FILES.items(), SCHEMAS["embedding_files"])
    for path, content in MATRIX_FILES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    if request.param == "local folder":
        listing_df = list_or_read_files(spark, tmp_path)
        assert listing_df.columns == ["path", "location"]
        return listing_df
    mount = uuid.uuid4().hex
    spark.conf.set(f"fs.viewfs.mounttable.{mount}.link./matrices", tmp_path.as_uri())
    return list_or_read_files(spark, f"viewfs://{mount}/matrices")


def test_validation_statuses_match_numpy(files):
    statuses_df = matrices.validate_files(files).drop("problem")
    assert_same_rows(statuses_df, brute_force.matrix_statuses(MATRIX_FILES))


def test_blockwise_vectors_match_numpy(files):
    vectors_df = matrices.read_vectors(files, block_values=15)
    assert_same_rows(vectors_df, brute_force.matrix_vectors(MATRIX_FILES))


def test_blockwise_similarities_match_numpy(files):
    similarities_df = matrices.compute_file_similarities(files, block_values=15)
    expected = brute_force.matrix_similarities(MATRIX_FILES)
    assert_same_rows(
        similarities_df.select("variant", "similarity"),
        [(variant, value) for variant, values in expected.items() for value in values],
    )


@pytest.mark.parametrize("as_table", [True, False])
def test_all_float_widths_byte_orders_and_layouts_match_numpy(
    spark, tmp_path, as_table
):
    vectors, similarities = [], []
    for file_index, (width, byte_order, layout) in enumerate(
        product("248", "<>", "CF")
    ):
        matrix = np.array(
            np.arange(15).reshape(5, 3) + file_index,
            f"{byte_order}f{width}",
            order=layout,
        )
        for modality in ("img", "text"):
            path = (
                tmp_path / "v" / f"{modality}_emb" / f"{modality}_emb_{file_index}.npy"
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            np.save(path, matrix)
            vectors += [
                (modality, file_index, *row)
                for row in enumerate(np.load(path).tolist())
            ]
        dot_products = (np.load(path).astype(float) ** 2).sum(axis=1)
        similarities += [
            ("v", file_index, *row) for row in enumerate(dot_products.tolist())
        ]
    files_df = list_or_read_files(spark, tmp_path)
    if as_table:
        file_rows = [
            (name, (tmp_path / name).read_bytes()) for name, _ in files_df.collect()
        ]
        files_df = table(spark, file_rows, SCHEMAS["embedding_files"])
    assert rows_of(
        matrices.read_vectors(files_df, 6).drop("path", "variant")
    ) == sorted(vectors)
    assert rows_of(matrices.compute_file_similarities(files_df, 6)) == similarities


class UnsafePicklePayload:
    """Synthetic test payload that creates a folder if it is unpickled."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def __reduce__(self):
        return os.mkdir, (self.folder,)


def test_pickled_content_is_never_loaded(spark, tmp_path):
    content = npy_bytes(np.array([[UnsafePicklePayload(tmp_path / "sprung")]], object))
    files_df = table(
        spark, [("v/img_emb/img_emb_0.npy", content)], SCHEMAS["embedding_files"]
    )
    assert not matrices.read_vectors(files_df).collect()
    assert rows_of(matrices.validate_files(files_df).select("status", "problem")) == [
        ("unreadable", "holds object, not floats of up to 64 bits")
    ]
    assert not (tmp_path / "sprung").exists()
