import pytest

from cupel.llm import frames
from tests.support import settings


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins so that query plans match those for a large corpus."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
