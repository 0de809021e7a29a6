"""Fixtures for the text operators."""

import pytest

from polycaption.operators import joins
from polycaption.sources import scratch


@pytest.fixture
def without_broadcasts(like_big_data, monkeypatch):
    """Disable broadcasts so that every lookup uses the shuffle join path for large tables."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
