import json
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat, concat_ws, lit, repeat, to_json

from ratewake.datasets import DATE, DOUBLE, INSTANT, INT, TEXT, columns
from ratewake.functions import dates, documents, numbers, text
from ratewake.session import create_small_dataframe
from tests.rows import day
from tests.support import collect_as_dict


def assert_maps(spark, column_fn, cases, input_type=TEXT):
    """Assert that ``column_fn`` maps each key in ``cases`` to its expected value."""
    inputs = list(cases)
    df = create_small_dataframe(
        spark,
        [{"n": n, "x": x} for n, x in enumerate(inputs)],
        columns(n=INT, x=input_type),
    )
    actual = collect_as_dict(df.withColumn("y", column_fn(col("x"))), "n", "y")
    assert {x: actual[n] for n, x in enumerate(inputs)} == cases


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1.5E+2": 150.0}
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "12.5d",
        "1,204.50",
        "0x10",
        "1e999",
        "1e",
        "\t1",
        "1\n",
        "١٢",
    ]
    assert_maps(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_round_half_even_matches_numpy(spark):
    values = [0.25, 0.35, -0.25, 2.5, 0.05, 0.04999999, 1234.5678]
    cases = {value: float(np.round(value, 1)) for value in values}
    assert_maps(spark, lambda x: numbers.round_half_even(x, 1), cases, DOUBLE)


def test_parse_day_accepts_only_valid_iso_dates(spark):
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-01-05T00:00:00": date(2024, 1, 5),
    }
    invalid_inputs = [
        None,
        "2023-02-29",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "2024-01-05\n",
    ]
    invalid_inputs += ["2024-01-05T00:00:01", "0000-01-01"]
    assert_maps(spark, dates.parse_day, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamps_are_normalized_to_utc(spark):
    valid_cases = {
        "2024-12-01T01:30:00+02:00": "2024-11-30T23:30:00Z",
        "2024-09-29T03:00:00.5Z": "2024-09-29T03:00:00.500000Z",
        "1969-12-31T23:59:59.000001Z": "1969-12-31T23:59:59.000001Z",
        "2024-12-01T01:30:00.000Z": "2024-12-01T01:30:00Z",
    }
    invalid_inputs = [
        "2024-12-01T01:30:00",
        "2024-12-01T24:00:00Z",
        "2024-12-01T01:30:00.1234567Z",
        "2024-02-30T00:00:00Z",
    ]
    assert_maps(
        spark,
        lambda x: dates.format_iso_timestamp(dates.parse_iso_timestamp(x)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_utc_day_ignores_session_time_zone(spark):
    cases = {
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC): date(year, 12, 31)
        for year in (1969, 2024)
    }
    assert_maps(spark, dates.utc_day, cases, INSTANT)


def test_max_gap_days_requires_two_distinct_dates(spark):
    dates_by_key = {
        1: [day(9), day(0), None, day(2), day(2)],
        2: [day(3), day(3)],
        3: [None],
    }
    df = create_small_dataframe(
        spark,
        [{"k": k, "d": d} for k in dates_by_key for d in dates_by_key[k]],
        columns(k=INT, d=DATE),
    )
    assert collect_as_dict(
        df.groupBy("k").agg(dates.max_gap_days("d").alias("gap")), "k", "gap"
    ) == {1: 7, 2: None, 3: None}


def test_parse_s3_uri_extracts_bucket_and_key(spark):
    valid_cases = {"s3://b/x/y": "b|x/y", "s3a://b///x/": "b|x/", "s3://b/x\n": "b|x\n"}
    invalid_inputs = [
        None,
        "s3://b",
        "s3://b//",
        "s3:///x",
        "S3://b/x",
        "gs://b/x",
        " s3://b/x",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs, "")
    assert_maps(spark, lambda x: concat_ws("|", *text.parse_s3_uri(x).values()), cases)


def evaluate_on_documents(spark, json_strings, expr):
    df = create_small_dataframe(
        spark,
        [{"n": n, "x": x} for n, x in enumerate(json_strings)],
        columns(n=INT, x=TEXT),
    )
    return list(
        collect_as_dict(
            documents.with_document(df, "x").withColumn("y", expr), "n", "y"
        ).values()
    )


def test_document_must_be_single_json_object(spark):
    # Synthetic JSON, intentionally malformed.
    invalid_inputs = [
        None,
        "",
        "[]",
        "null",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    cases = {'{"a":1}': True, ' \n{"a": [1, {}]}\n': True} | dict.fromkeys(
        invalid_inputs, False
    )
    assert evaluate_on_documents(spark, cases, col("document").isNotNull()) == list(
        cases.values()
    )


def test_duplicate_json_key_keeps_last_value_in_new_session(spark):
    json_strings = ['{"a": 1, "b": {"c": 2, "c": [3]}, "a": 4}']
    assert evaluate_on_documents(
        spark.newSession(), json_strings, to_json("document")
    ) == ['{"a":4,"b":{"c":[3]}}']


def test_oversized_valid_document_raises_instead_of_returning_null(spark):
    oversized_prefix = concat(
        lit('{"a": 1, "note": "'), repeat(col("id").cast("string"), 21_000_000)
    )
    truncated_df, complete_df = (
        spark.range(1).select(concat(oversized_prefix, lit(suffix)).alias("x"))
        for suffix in ('"', '"}')
    )
    assert (
        documents.with_document(truncated_df, "x").filter("document IS NULL").count()
        == 1
    )
    with pytest.raises(Exception, match="too large"):
        documents.with_document(complete_df, "x").filter("document IS NULL").count()


EDGE_CASE_STRINGS = [
    "\\",
    '"',
    "u",
    "\\u00C9",
    "É",
    "\x7f",
    "\x01",
    "\x1f",
    "\n",
    "\b",
    "/",
    "😀",
    "\u2028",
    "AB",
]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=20,
    )
)
def test_canonical_json_matches_python_json_dumps(spark, texts):
    def serialize_in_spark(value):
        return documents.canonical_json(
            {"z": array(value), "a_b": documents.json_object({"y": True, "B": value})}
        )

    cases = {
        value: json.dumps(
            {"z": [value], "a_b": {"y": True, "B": value}},
            sort_keys=True,
            separators=(",", ":"),
        )
        for value in [None, *EDGE_CASE_STRINGS, *texts]
    }
    assert_maps(spark, serialize_in_spark, cases)
