"""Physical plan tests: scan counts, column and partition pruning, and shuffle counts."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrame

from orderlake.operators.sales_reports import sales_cube
from orderlake.operators.summaries import summarize
from orderlake.queries import audits, estimates, orders, quality, records, sales, silver
from orderlake.sources.snapshot import open_snapshot
from tests.builders import make_silver_row, make_silver_df

# Expected (scans, shuffles, total columns read) for each report.
COSTS = {
    silver.silver_record_count: (1, 1, 0),
    silver.amount_mismatches: (1, 0, 4),
    silver.silver_all_records: (1, 1, 13),
    silver.sales_by_status: (1, 2, 2),
    audits.batch_row_counts: (1, 2, 2),
    audits.latest_batch: (1, 1, 3),
    audits.files_missing_from_ledger: (2, 2, 2),
    audits.late_arrival_profile: (1, 2, 3),
    sales.top_sales_region: (1, 1, 2),
    sales.sales_cube: (1, 3, 6),
    sales.top_customers_by_region: (1, 2, 3),
    records.order_date_normalize: (1, 0, 2),
    records.run_row_counts: (2, 3, 9),
    quality.landing_column_profile: (1, 2, 10),
    quality.csv_header_drift: (1, 1, 3),
    orders.order_status_history: (1, 3, 3),
    estimates.approx_distinct_customers: (1, 2, 3),
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> list[str]:
    return re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))


@pytest.mark.parametrize("query", COSTS, ids=lambda query: query.__name__)
def test_report_plan_has_expected_scan_shuffle_and_column_counts(
    spark, configure, small_snapshot, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(query(spark, small_snapshot))
    assert (
        count("Scan parquet", plan),
        count("Exchange", plan),
        len(get_scanned_columns(plan)),
    ) == COSTS[query]
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_summaries_share_single_scan_of_five_columns(spark, small_snapshot):
    plan = get_query_plan(summarize(open_snapshot(spark, small_snapshot).silver()))
    assert get_scanned_columns(plan) == [
        "order_date",
        "product_category",
        "region",
        "quantity",
        "total_amount",
    ]


def test_valid_rows_query_parses_order_date_once(spark, small_snapshot):
    checked_plan, valid_plan = (
        get_query_plan(query(spark, small_snapshot))
        for query in (records.checked_rows, records.valid_rows)
    )
    assert valid_plan.count("RLIKE") == checked_plan.count("RLIKE") > 0


def test_top_customers_applies_window_group_limit_before_shuffle(spark, small_snapshot):
    assert (
        count(
            "WindowGroupLimit",
            get_query_plan(sales.top_customers_by_region(spark, small_snapshot)),
        )
        == 2
    )


def test_sales_cube_subtotal_keys_exclude_customer_id(spark):
    plan = get_query_plan(
        sales_cube(
            make_silver_df(
                spark, [make_silver_row(), make_silver_row(customer_id="K2")]
            )
        )
    )
    subtotal_keys = re.findall(r"^Keys .*grouping_level.*", plan, re.MULTILINE)
    assert subtotal_keys and not any("customer_id" in keys for keys in subtotal_keys)
    assert count("Sort", plan) == 3


def test_date_filter_prunes_other_partitions(spark, lake):
    lake.silver.append(
        make_silver_df(spark, [make_silver_row(order_date=date(2031, 3, 5))])
    )
    (lake.silver.location / "order_date=2031-03-06/part-0.parquet").write_text(
        "damaged on purpose for the test"
    )
    assert lake.silver.within(lake.silver.read(), ["2031-03-05"]).count() == 1
