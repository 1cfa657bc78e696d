"""Tests that approximate queries stay within their stated error bounds."""

import math

from tests.compare import parametrize_query_results, run_sql_as_dicts
from tillworks.queries import dashboards, live


def is_within_tolerance(
    estimate: int | None, exact: int | None, rel_tol: float
) -> bool:
    if not exact:
        return estimate == exact
    return abs(estimate - exact) <= max(2, rel_tol * exact)


def assert_estimates_within_tolerance(
    result, sql: str, keys: list[str], approx_cols: list[str], rel_tol: float
) -> None:
    result.assert_matches_on(
        [name for name, _ in result.columns if name not in approx_cols], sql
    )
    for row, expected in result.beside(sql, *keys):
        assert all(
            is_within_tolerance(row[name], expected[name], rel_tol)
            for name in approx_cols
        ), (row, expected)


@parametrize_query_results(
    dashboards.approx_order_rollup, on=("sample", "odd", "empty")
)
def test_order_rollup(result):
    keys = ["grain", "sale_month", "country"]
    assert_estimates_within_tolerance(
        result, dashboards.EXACT_ORDER_ROLLUP_SQL, keys, ["total_orders"], 0.05
    )


@parametrize_query_results(
    dashboards.approx_active_customers, on=("sample", "odd", "empty")
)
def test_active_customers(result):
    sql = dashboards.EXACT_ACTIVE_CUSTOMERS_SQL
    assert_estimates_within_tolerance(
        result, sql, ["report_date"], ["active_30", "active_90"], 0.05
    )


@parametrize_query_results(dashboards.approx_order_value_quantiles)
def test_order_value_quantile_rank_error_is_within_half_a_percent(result):
    for row, expected in result.beside(
        dashboards.SORTED_ORDER_VALUES_SQL, "sale_month"
    ):
        values = expected["order_values"]
        count = row.order_count
        assert count == len(values)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            lower_bound = values[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = values[min(math.ceil((quantile + 0.005) * count), count) - 1]
            assert lower_bound - 1e-5 <= estimate <= upper_bound + 1e-5


@parametrize_query_results(live.live_order_metrics, on=("sample", "odd", "empty"))
def test_all_time_totals(result):
    assert_estimates_within_tolerance(
        result, live.EXACT_ORDER_METRICS_SQL, [], ["total_orders"], 0.15
    )


@parametrize_query_results(live.live_daily_metrics)
def test_live_daily_metrics(result):
    sql = live.EXACT_DAILY_METRICS_SQL
    assert_estimates_within_tolerance(
        result, sql, ["sale_date"], ["live_order_count"], 0.05
    )


@parametrize_query_results(live.stream_batch_reconciliation)
def test_reconciliation(result):
    sql = live.EXACT_RECONCILIATION_SQL
    assert_estimates_within_tolerance(
        result, sql, ["sale_date"], ["live_order_count"], 0.05
    )


@parametrize_query_results(live.live_order_volume, on=("sample", "odd", "empty"))
def test_order_volume_drops_only_late_messages(result):
    windows = {row.window_start: row[1:] for row in result.rows}
    assert len(windows) == len(result.rows)
    for bounds in run_sql_as_dicts(live.ORDER_VOLUME_BOUNDS_SQL, result.data_dir):
        line_count, revenue = windows.pop(bounds["window_start"], (0, 0.0))
        assert bounds["least_lines"] <= line_count <= bounds["most_lines"]
        assert (
            bounds["least_revenue"] - 1e-6 <= revenue <= bounds["most_revenue"] + 1e-6
        )
    assert not windows
