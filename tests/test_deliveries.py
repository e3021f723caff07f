"""Tests for delivery parsing and validation. All malformed files and documents are synthetic."""

import csv
import io
import json
import random

from ratewake.plans.deliveries import (
    BARS,
    RATES,
    summarize_daily_rejections,
    fingerprint_deliveries,
    is_data_row,
)
from ratewake.sources.bar_csv import HEADER_TO_COLUMN
from tests.rows import (
    CSV_HEADER,
    timestamp_at,
    day,
    deliveries,
    make_price_csv,
    make_rate_json,
)
from tests.support import collect_as_dict, collect_sorted_tuples


def parse_delivery_rows(spark, source, *contents):
    return source.parse(deliveries(spark, source, *contents)).filter(is_data_row())


def test_parsed_fields_match_python_csv_module(spark):
    rng, files, expected = random.Random(5), [], []
    for delivery_id in range(1, 31):
        header = rng.choices([*HEADER_TO_COLUMN, "note", "Close"], k=rng.randint(2, 12))
        field_values = ["", " 1 ", "a,b", 'say "x"', '"', ",", "ü", '",']
        rows = [rng.choices(field_values, k=rng.randint(2, 13)) for _ in range(5)]
        buffer = io.StringIO()
        writer_options = {"quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])}
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), **writer_options
        ).writerows([header, *rows])
        files.append(buffer.getvalue())
        for row_seq, row in enumerate(rows, 1):
            first_value_by_header = dict(reversed(list(zip(header, row))))
            expected.append(
                (
                    delivery_id,
                    row_seq,
                    *(
                        first_value_by_header.get(name) or None
                        for name in HEADER_TO_COLUMN
                    ),
                )
            )
    assert (
        collect_sorted_tuples(
            parse_delivery_rows(spark, BARS, *files), "delivery_id", "row_seq", "raw.*"
        )
        == expected
    )


def test_drops_only_empty_lines_and_byte_order_mark(spark):
    csv_text = "\ufeff\r\n\ndate,close\r\n\n# comment\n \ndate,close\n2024-01-02,5"
    parsed_df = parse_delivery_rows(spark, BARS, csv_text, None, "", CSV_HEADER)
    raw_dates = collect_sorted_tuples(parsed_df, "row_seq", "raw.observation_date")
    assert raw_dates == [(1, "# comment"), (2, " "), (3, "date"), (4, "2024-01-02")]


def test_price_rows_report_all_rejection_reasons(spark):
    cases = {
        "2024-12-01,1,2,1,1,-5": None,
        "2024-01-06T00:00:00, 1 ,-1,-2,1e0,0": None,
        "2024-12-02,1,2,1,1,5": "future_date",
        "2024-01-02,1,1,2,1,5": "high_below_low",
        "2024-01-02,0,1,2,-1,5": "open_not_positive;close_not_positive",
        '02.01.2024,NaN,inf,"1,2",,5d': "bad_date;bad_open;bad_high;bad_low;bad_close;bad_volume",
    }
    validated_df = BARS.rows(deliveries(spark, BARS, "\n".join([CSV_HEADER, *cases])))
    assert [
        reason
        for _, reason in collect_sorted_tuples(
            validated_df, "row_seq", "rejection_reason"
        )
    ] == list(cases.values())


def test_observations_preserve_document_order_and_resolve_dates(spark):
    periods = ["2024-01-01", {"name": "no id"}, {"id": ""}, None, "2024-01-05"]
    first_series = {"4": [4.5, "x"], "0": [" 1.5"], "10": [1], "04": [2], "-1": [3]}
    second_series = {"1": [], "2": None, "3": 7, "0": [[1]], "4": ["NaN"]}
    parsed_df = parse_delivery_rows(
        spark,
        RATES,
        make_rate_json(periods, first_series, "not an object", second_series),
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(parsed_df, "row_seq", "series_key", "raw.*")
    ] == [
        ("s9", "2024-01-05", 4.5),
        ("s9", "2024-01-01", 1.5),
        ("s9", None, 1.0),
        ("s9", None, 2.0),
        ("s9", None, 3.0),
        *[("s7", None, None)] * 3,
        ("s7", "2024-01-01", None),
        ("s7", "2024-01-05", None),
    ]


def test_skips_malformed_documents_without_affecting_valid_ones(spark):
    valid_json = make_rate_json([day(0)], {"0": [1]})
    parsed_df = parse_delivery_rows(
        spark,
        RATES,
        valid_json,
        valid_json[:-1],
        valid_json + "}",
        valid_json.replace('"', "'"),
        None,
        "<p>",
        '{"dataSets":[]}',
    )
    assert collect_sorted_tuples(parsed_df, "delivery_id") == [(1,)]


def test_duplicate_json_key_keeps_first_position_and_last_value(spark):
    document = """{"header": {"a": 1, "a": 2}, "dataSets": [], "dataSets": [{"series": {"x": {}}, "series": {
        "b": {"observations": {"0": [9]}}, "a": {"observations": {"0": [9]}, "observations": {"0": [3]}},
        "c": {"observations": {"0": [9]}, "observations": 7}, "b": {"observations": {"1": [9], "0": [2], "1": [1]}}
        }}, 5], "structure": {"dimensions": {"observation": [{"values": [{"id": "old", "id": "new"}]}]}}}"""
    actual = collect_sorted_tuples(
        parse_delivery_rows(spark, RATES, document), "row_seq", "series_key", "raw.*"
    )
    assert actual == [(1, "b", None, 1.0), (2, "b", "new", 2.0), (3, "a", "new", 3.0)]


def test_double_encoded_series_yield_no_observations(spark):
    valid_series = {"observations": {"0": [1]}}
    variants = [
        {"s": valid_series},
        json.dumps({"s": valid_series}),
        {"s": json.dumps(valid_series)},
        {"s": {"observations": '{"0": [1]}'}},
    ]
    documents = [json.dumps({"dataSets": [{"series": series}]}) for series in variants]
    documents.append(
        json.dumps({"dataSets": [json.dumps({"series": {"s": valid_series}})]})
    )
    assert collect_sorted_tuples(
        parse_delivery_rows(spark, RATES, *documents), "delivery_id"
    ) == [(1,)]


def test_rate_bounds_are_inclusive(spark):
    document = make_rate_json(
        [day(0), day(0), "3024-01-01", "2024"],
        {"0": [-5], "1": [20], "2": [20.01], "3": [None]},
    )
    reasons = collect_as_dict(
        RATES.rows(deliveries(spark, RATES, document)), "row_seq", "rejection_reason"
    )
    assert reasons == {
        1: None,
        2: None,
        3: "future_date;rate_out_of_range",
        4: "bad_date;bad_rate",
    }


def test_daily_rejections_count_empty_deliveries_and_break_ties_alphabetically(spark):
    csv_with_invalid_row = f"{make_price_csv(day(0))}\n2024-01-02,0,2,1,x,5"
    validated_df = BARS.rows(
        deliveries(
            spark,
            BARS,
            csv_with_invalid_row,
            None,
            {"content": "", "received_at": timestamp_at(30)},
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(summarize_daily_rejections(validated_df))
    ] == [(2, 2, 1, 0.5, "bad_close"), (1, 0, 0, None, None)]


def test_fingerprints_are_compared_with_previous_delivery(spark):
    same_timestamp = {"content": "a", "received_at": timestamp_at(3)}
    next_day = {"content": "a", "received_at": timestamp_at(24)}
    fingerprints_df = fingerprint_deliveries(
        deliveries(spark, BARS, None, "", "a", same_timestamp, "", next_day),
        BARS.series,
    )
    decisions = list(
        collect_as_dict(fingerprints_df, "delivery_id", "decision").values()
    )
    assert decisions == ["first", "skip", "changed", "skip", "changed", "first"]
