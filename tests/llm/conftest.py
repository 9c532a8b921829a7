"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest

from glyphtide.session import default_settings
from glyphtide.sources import scratch


@pytest.fixture
def no_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcasts so small tables use the same shuffle and salted joins as large ones."""
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join_plan(request) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
