from collections.abc import Iterator

import pytest

from ratewake.operators import frames


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch) -> str:
    """Run a test once with broadcast joins, and once with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    return request.param


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Simulate large-table query plans by disabling broadcast joins and AQE partition coalescing."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
