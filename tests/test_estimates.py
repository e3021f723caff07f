"""Check that approximate reports stay within their error bounds."""

import math

from ratewake.governance.service_levels import LATENCY_QUANTILES, approx_run_latency
from ratewake.plans.audits import approx_bronze_redundancy, estimate_redundancy
from ratewake.plans.study import RETURN_QUANTILES, approx_return_quantiles
from tests.rows import bar, table
from tests.support import run_duckdb_query, run_cross_check_query, collect_sorted_tuples


def assert_within_ranks(estimates_df, exact_table, quantiles, rank_tolerance):
    """Assert that each quantile estimate is within ``rank_tolerance`` of its target relative rank.

    Both inputs start with two grouping keys, followed by the count and estimates in
    ``estimates_df`` and by the sorted values in ``exact_table``.
    """
    values_by_group = {
        (first_key, second_key): values
        for first_key, second_key, values in (
            row.values() for row in exact_table.to_pylist()
        )
    }
    estimates_by_group = {
        row[:2]: row[2:] for row in collect_sorted_tuples(estimates_df)
    }
    assert estimates_by_group.keys() == values_by_group.keys()
    for key, (count, *estimates) in estimates_by_group.items():
        assert count == len(values_by_group[key]) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = math.floor((quantile - rank_tolerance) * count)
            max_rank = math.ceil((quantile + rank_tolerance) * count) + 1
            assert (
                values_by_group[key][max(min_rank, 1) - 1]
                <= estimate
                <= values_by_group[key][min(max_rank, count) - 1]
            )


def test_return_quantiles(spark, large_dir):
    select_sql = """
        SELECT coalesce(kind, 'unknown'), year(observation_date), list(daily_return ORDER BY daily_return)
        FROM stated LEFT JOIN instruments USING (instrument_id) WHERE daily_return IS NOT NULL GROUP BY 1, 2
    """
    exact_table = run_cross_check_query(large_dir, "build_silver_bars", select_sql)
    assert_within_ranks(
        approx_return_quantiles(spark, large_dir),
        exact_table,
        RETURN_QUANTILES.values(),
        0.001,
    )


def test_run_latency(spark, small_dir):
    select_sql = """
        SELECT environment, job_name, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6))
        FROM stated JOIN (SELECT DISTINCT run_id, environment FROM run_payloads) USING (run_id)
        WHERE status = 'SUCCESS' AND ended_at >= started_at GROUP BY 1, 2
    """
    exact_table = run_cross_check_query(small_dir, "run_payload_parse", select_sql)
    assert_within_ranks(
        approx_run_latency(spark, small_dir),
        exact_table,
        LATENCY_QUANTILES.values(),
        0.005,
    )


def test_bronze_redundancy(spark, large_dir):
    query = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT instrument_id),
               count(DISTINCT (instrument_id, observation_date))
        FROM (SELECT *, strftime(ingested_at, '%Y-%m') AS month FROM bronze_bars)
        WHERE observation_date IS NOT NULL GROUP BY ROLLUP (month) ORDER BY 1
    """
    exact_rows = [
        tuple(row.values()) for row in run_duckdb_query(large_dir, query).to_pylist()
    ]
    for actual, expected in zip(
        collect_sorted_tuples(approx_bronze_redundancy(spark, large_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[4] == 1 - actual[3] / actual[1]
        assert all(
            abs(actual[i] - expected[i]) <= max(2, 0.05 * expected[i]) for i in (2, 3)
        )


def test_redundancy_with_only_null_dates(spark):
    assert collect_sorted_tuples(
        estimate_redundancy(table(spark, "bronze_bars", [bar(None, 1.0)]))
    ) == [("all", 0, 0, 0, None)]
