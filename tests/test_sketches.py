"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from orderlake.operators.sketches import HEAVY_HITTER_SHARE, PERCENTILES
from orderlake.queries import estimates
from tests.compare import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["large_snapshot", "awkward_snapshot", "empty_snapshot"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_is_within_tolerance_for_every_period(
    spark, snapshot
):
    customers_by_group = defaultdict(list)
    sql = "SELECT order_date, region, customer_id FROM silver_orders"
    for day, region, customer in collect_rows(run_sql(sql, snapshot)):
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ]:
            customers_by_group[*period, region].append(customer)

    estimated = collect_rows(estimates.approx_distinct_customers(spark, snapshot))
    assert_same_rows(
        [row[:4] for row in estimated],
        [(*group, len(ids)) for group, ids in customers_by_group.items()],
    )
    for *group, _, estimate in estimated:
        assert estimate == pytest.approx(len(set(customers_by_group[*group])), rel=0.05)


def test_approx_percentiles_are_input_values_within_rank_error(spark, snapshot):
    sql = """
        SELECT product_category, list(total_amount ORDER BY total_amount) FROM silver_orders
        WHERE isfinite(total_amount) GROUP BY product_category
    """
    amounts = dict(collect_rows(run_sql(sql, snapshot)))
    estimated = collect_rows(estimates.approx_amount_percentiles(spark, snapshot))
    assert_same_rows(
        [row[:2] for row in estimated],
        [(category, len(values)) for category, values in amounts.items()],
    )
    for category, count, *values in estimated:
        for quantile, value in zip(PERCENTILES.values(), values):
            lower_rank = bisect_left(amounts[category], value)
            upper_rank = bisect_right(amounts[category], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.001) * count + 1
                and upper_rank >= (quantile - 0.001) * count - 1
            )


def test_approx_heavy_customers_matches_exact_heavy_hitters(spark, snapshot):
    counts = Counter(
        run_sql("SELECT customer_id FROM silver_orders", snapshot)[
            "customer_id"
        ].to_pylist()
    )
    total = counts.total()
    expected = [
        (customer, count, total)
        for customer, count in counts.items()
        if count / total >= HEAVY_HITTER_SHARE
    ]
    assert_same_rows(estimates.approx_heavy_customers(spark, snapshot), expected)
