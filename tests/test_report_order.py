"""Test that reports are globally sorted across partitions and that ties for the top rank are broken by group key."""

from __future__ import annotations

import math
from datetime import date

import pytest

from orderlake.operators.sales_reports import get_top_group
from orderlake.operators.summaries import to_sales_facts, summary
from orderlake.queries import audits, gold, sales, silver
from tests.builders import collect_column, make_silver_row, make_silver_df
from tests.compare import collect_rows

# A leading minus means descending.
SORT_KEYS_BY_QUERY = {
    silver.silver_all_records: ["order_date", "order_id"],
    silver.silver_detail: ["order_date", "order_id"],
    silver.sales_by_status: ["-order_count"],
    silver.sales_by_date: ["order_date"],
    audits.batch_row_counts: ["source_file"],
    audits.batch_sales_totals: ["source_file"],
    audits.silver_ledger_compare: ["source_file"],
    audits.batch_processing_times: ["first_processed_time"],
    audits.batch_load_profile: ["first_processed_time"],
    audits.ledger_history: ["processed_at"],
    audits.load_run_history: ["started_at"],
    gold.daily_sales_summary: ["order_date"],
    gold.region_sales_summary: ["-total_sales"],
    gold.category_sales_summary: ["-total_sales"],
    sales.daily_recomputed: ["order_date"],
    sales.region_recomputed: ["-total_sales"],
    sales.category_recomputed: ["-total_sales"],
    sales.region_category_sales: ["region", "-total_sales"],
}


def place(value: object, key: str) -> tuple:
    """Return a sortable tuple for the value. Nulls sort last, and descending keys treat NaN as the largest number."""
    if value is None:
        return (1,)
    if not key.startswith("-"):
        return 0, value
    return (-1,) if math.isnan(value) else (0, -value)


@pytest.mark.parametrize("query", SORT_KEYS_BY_QUERY, ids=lambda query: query.__name__)
def test_report_is_sorted_by_expected_keys(spark, configure, awkward_snapshot, query):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report = query(spark, awkward_snapshot).toArrow()
    keys = SORT_KEYS_BY_QUERY[query]
    sort_values = [
        list(map(place, row, keys))
        for row in collect_rows(report.select([key.lstrip("-") for key in keys]))
    ]
    assert len(sort_values) > 1 and sort_values == sorted(sort_values)


def test_top_group_breaks_rounded_total_ties_by_ascending_key_with_nulls_last(spark):
    first_day = date(2031, 3, 1)
    second_day = date(2031, 3, 2)
    rows = [
        make_silver_row(order_date=second_day, region=None, unit_price=10.001),
        make_silver_row(order_date=first_day),
    ]
    facts_df = to_sales_facts(make_silver_df(spark, rows))
    assert collect_column(get_top_group(summary(facts_df, "daily")), "order_date") == [
        first_day
    ]
    assert collect_column(get_top_group(summary(facts_df, "region")), "region") == [
        "North"
    ]
