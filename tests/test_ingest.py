"""Tests for Bronze ingestion. The malformed files are synthetic."""

import json
from dataclasses import replace

import pytest

from ratewake.plans.deliveries import BARS
from ratewake.sources.files import s3_options
from tests.rows import timestamp_at, day, make_price_csv, table

CSV_WITHIN_GAP_LIMIT = make_price_csv(day(0), day(5), "oops")
CSV_EXCEEDING_GAP_LIMIT = make_price_csv(day(0), day(6), "oops")


@pytest.fixture
def landing(folder):
    return BARS.landing(folder / "landing")


def test_s3_options_reads_per_bucket_config_from_session(spark):
    # The endpoint and credentials are dummy values.
    settings = {
        "endpoint": "store.example",
        "access.key": "a",
        "secret.key": "b",
        "connection.ssl.enabled": "false",
    }
    for name, value in settings.items():
        spark._jsc.hadoopConfiguration().set(f"fs.s3a.bucket.private.{name}", value)
    expected = {
        "scheme": "http",
        "endpoint_override": "store.example",
        "access_key": "a",
        "secret_key": "b",
    }
    assert s3_options(spark, "private") == expected and s3_options(spark, "other") == {
        "scheme": "https"
    }
