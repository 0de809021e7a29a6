"""Test temporary session config and the package archive shipped to executors."""

import weakref
import zipfile
from urllib.parse import unquote, urlsplit

from polycaption import session
from polycaption.settings import configured, get_unset_defaults
from polycaption.sources.scratch import scratch_scope


def test_package_archive_persists_after_scratch_cleanup(spark, monkeypatch):
    shipped_uris = []
    monkeypatch.setattr(session, "_supplied", weakref.WeakSet())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", shipped_uris.append)
    with scratch_scope():
        session.ship_package(spark)
    session.ship_package(spark)
    (uri,) = shipped_uris
    with zipfile.ZipFile(unquote(urlsplit(uri).path)) as archive:
        assert "polycaption/translators/base.py" in archive.namelist()


def test_defaults_do_not_override_session_config_and_are_reverted(spark):
    unset_key = "spark.sql.files.openCostInBytes"
    explicit_key = "spark.sql.shuffle.partitions"
    with configured(
        spark, get_unset_defaults(spark, {unset_key: "1k", explicit_key: "99"})
    ):
        assert [spark.conf.get(unset_key), spark.conf.get(explicit_key)] == ["1k", "4"]
    assert spark.conf.get(unset_key, None) is None
