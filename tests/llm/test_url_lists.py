import random
from datetime import UTC, date, datetime, timedelta

from ratewake.llm.url_lists import classify_captures, build_validity_intervals
from tests.llm.samples import (
    assert_efficient_native_plan,
    assert_extra_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_tuples

CHANGE_SCHEMA = (
    "list_name string, action string, pattern string, changed_on date, listed boolean"
)
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def midnight(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month, tzinfo=UTC)


def verdicts(spark, captures, changes) -> list[str]:
    captures_df = table(
        spark,
        CAPTURE_SCHEMA,
        [(page_id, *capture) for page_id, capture in enumerate(captures)],
    )
    return list(
        collect_as_dict(
            classify_captures(captures_df, table(spark, CHANGE_SCHEMA, changes)),
            "page_id",
            "verdict",
        ).values()
    )


def test_builds_validity_intervals_from_change_log(spark):
    history = [
        (1, False),
        (2, True),
        (2, True),
        (3, True),
        (5, False),
        (6, False),
        (9, False),
        (9, True),
        (12, None),
    ]
    changes = [
        ("spam", "block", "HTTP://Bad.example:80/", day(day_of_month), listed)
        for day_of_month, listed in history
    ]
    changes += [
        ("spam", "block", "bad.example", None, False),
        ("spam", "watch", "a.example", day(1), True),
    ]
    changes += [
        ("spam", "block", None, day(1), True),
        (None, "allow", "a.example/x/", day(4), True),
        (None,) * 5,
    ]
    intervals_df = build_validity_intervals(
        with_conflicting_columns(table(spark, CHANGE_SCHEMA, changes), "valid_to")
    )
    assert collect_sorted_tuples(
        intervals_df, "list_name", "pattern", "valid_from", "valid_to"
    ) == [
        (None, "a.example/x", day(4), None),
        ("spam", "bad.example", day(2), day(5)),
        ("spam", "bad.example", day(9), None),
    ]


def test_classifies_captures_as_of_fetch_time(spark):
    changes = [
        ("spam", "block", "bad.example", day(day_of_month), day_of_month != 5)
        for day_of_month in (2, 5, 9)
    ]
    microsecond = timedelta(microseconds=1)
    fetch_times = [
        midnight(2) - microsecond,
        midnight(2),
        midnight(5) - microsecond,
        midnight(5),
        midnight(30),
        None,
    ]
    actual = verdicts(
        spark,
        [("https://bad.example/", fetched_at) for fetched_at in fetch_times],
        changes,
    )
    assert actual == [
        "unlisted",
        "blocked",
        "blocked",
        "unlisted",
        "blocked",
        "blocked",
    ]


def test_matches_whole_host_and_path_segments_and_prefers_most_specific_pattern(spark):
    blocked_patterns = [
        "bad.example",
        "mixed.example/ads",
        "bad.example/ok/not",
        "tie.example",
        "192.0.2.7",
        "[2001:db8::1]",
    ]
    blocked_patterns += ["2.8", "long.example/" + "a/" * 40_000]
    changes = [("b", "block", pattern, day(1), True) for pattern in blocked_patterns]
    changes += [
        ("a", "allow", pattern, day(1), True)
        for pattern in ("bad.example/ok", "tie.example")
    ]
    expected = {
        " HTTPS://user:made-up@WWW.Bad.Example.:8080/x?y#z ": "blocked",
        "bad.example": "blocked",
        "http://notbad.example/": "unlisted",
        "http://bad.example.org/": "unlisted",
        "http://bad.example@fine.example/?next=http://bad.example": "unlisted",
        "http://mixed.example//%41ds/1": "blocked",
        "http://mixed.example/adsl": "unlisted",
        "http://bad.example/ok/page": "allowed",
        "http://bad.example/ok/not/" + "deep/" * 50_000: "blocked",
        "http://tie.example/": "blocked",
        "http://192.0.2.7/": "blocked",
        "http://192.0.2.8/": "unlisted",
        "http://[2001:DB8::1]:80/": "blocked",
        "http://long.example/" + "a/" * 50_000: "blocked",
        "http://" + "a." * 200 + "bad.example": "invalid",
        "not a url": "invalid",
        "http://": "invalid",
        "": "invalid",
        None: "invalid",
    }
    assert (
        dict(
            zip(
                expected,
                verdicts(spark, [(url, midnight(3)) for url in expected], changes),
            )
        )
        == expected
    )


def test_classification_matches_log_replay_for_random_histories(spark, either_join):
    rng = random.Random(3)
    patterns = ["example", "a.example", "a.example/p", "x.a.example", "b.example"]
    changes = [
        (
            "list",
            rng.choice(["allow", "block"]),
            rng.choice(patterns),
            day(rng.randint(1, 28)),
            i % 3 == 0,
        )
        for i in range(90)
    ]
    hosts = ["x.a.example"] * 7 + ["a.example", "b.example", "c.example"]
    captures = [
        (f"{rng.choice(hosts)}/{rng.choice('pq')}", midnight(rng.randint(1, 28)))
        for _ in range(400)
    ]

    def classify_by_replay(url: str, fetched_at: datetime) -> str:
        change_log = sorted(
            (changed_on, listed, pattern, action)
            for _, action, pattern, changed_on, listed in changes
            if changed_on <= fetched_at.date()
        )
        state = {
            (pattern, action): listed
            for _, listed, pattern, action in change_log
            if f".{pattern}" in f".{url}"
        }
        active_rules = [
            (pattern.count("."), pattern.count("/"), action)
            for (pattern, action), listed in state.items()
            if listed
        ]
        return max(active_rules)[2] + "ed" if active_rules else "unlisted"

    assert verdicts(spark, captures, changes) == [
        classify_by_replay(*capture) for capture in captures
    ]


def test_handles_duplicate_rows_extra_columns_and_empty_inputs(spark):
    changes_df = table(
        spark, CHANGE_SCHEMA, [("spam", "block", "bad.example", day(1), True)]
    )
    captures_df = with_conflicting_columns(
        table(spark, CAPTURE_SCHEMA, [(None, "http://bad.example", midnight(2))] * 2),
        "pattern",
        "kept",
    )
    classified_df = classify_captures(captures_df, changes_df)
    assert (
        collect_sorted_tuples(classified_df, "kept", "pattern", "valid_from")
        == [(False, "bad.example", day(1))] * 2
    )
    assert_extra_columns_preserved(classified_df)
    assert_efficient_native_plan(classified_df)
    assert (
        collect_sorted_tuples(
            classify_captures(captures_df, table(spark, CHANGE_SCHEMA, [])), "kept"
        )
        == [(True,)] * 2
    )
    assert classify_captures(table(spark, CAPTURE_SCHEMA, []), changes_df).count() == 0
