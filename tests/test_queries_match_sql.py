"""Compare each query against its reference SQL on a typical snapshot, an edge-case snapshot and an empty one."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from orderlake.queries import (
    Query,
    audits,
    common,
    estimates,
    gold,
    loads,
    get_named_queries,
    orders,
    quality,
    records,
    repairs,
    retention,
    sales,
    silver,
    streams,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    loads.incremental_load: loads.LOADED_SILVER_SQL,
    loads.incremental_run: loads.LOAD_COUNTS_SQL,
    loads.first_load: loads.FIRST_SUMMARIES_SQL,
    loads.successive_loads: loads.WEEKLY_LOADS_SQL,
    loads.noop_rerun: loads.UNTOUCHED_TABLES_SQL,
    loads.load_restart: loads.LOADED_FILES_SQL,
    loads.load_and_audit: loads.AUDIT_METRICS_SQL,
    loads.load_and_publish: loads.PUBLISHED_DATES_SQL,
    loads.landing_csv_scan: common.CSV_RECORDS_SQL,
    loads.quarantine_append: loads.APPENDED_QUARANTINE_SQL,
    loads.silver_partitioned_append: loads.APPENDED_DATES_SQL,
    loads.ledger_append: loads.APPENDED_LEDGER_SQL,
    loads.silver_history_scan: loads.SILVER_HISTORY_SQL,
    records.new_file_discovery: records.FILE_STATES_SQL,
    records.ledger_seen_files: records.SEEN_FILES_SQL,
    records.file_lineage: records.FILE_LINEAGE_SQL,
    records.unprocessed_rows: common.NEW_RECORDS_SQL,
    records.order_date_normalize: records.NORMALIZED_DATES_SQL,
    records.total_amount: records.RECORD_AMOUNTS_SQL,
    records.processing_stamp: records.STAMPED_RECORDS_SQL,
    records.checked_rows: common.NEW_VALIDATED_SQL,
    records.row_validation: records.ROW_VERDICTS_SQL,
    records.valid_rows: records.VALID_ROWS_SQL,
    records.invalid_rows: records.INVALID_ROWS_SQL,
    records.silver_projection: common.NEW_SILVER_ROWS_SQL,
    records.ledger_entries: records.LEDGER_ENTRIES_SQL,
    records.run_row_counts: records.RUN_ROW_COUNTS_SQL,
    records.reject_preview: records.REJECT_PREVIEW_SQL,
    records.missing_order_id: records.MISSING_ORDER_ID_SQL,
    records.missing_customer_id: records.MISSING_CUSTOMER_ID_SQL,
    records.invalid_date: records.INVALID_DATE_SQL,
    records.invalid_quantity: records.INVALID_QUANTITY_SQL,
    records.invalid_price: records.INVALID_PRICE_SQL,
    records.invalid_status: records.INVALID_STATUS_SQL,
    records.missing_batch_id: records.MISSING_BATCH_ID_SQL,
    gold.gold_refresh: common.SILVER_SUMMARIES_SQL,
    gold.gold_overwrite: common.SILVER_SUMMARIES_SQL,
    gold.gold_incremental_merge: gold.MERGED_SUMMARIES_SQL,
    gold.catalog_register: gold.REGISTERED_TABLES_SQL,
    gold.daily_sales_summary: sales.DAILY_SALES_SQL,
    gold.region_sales_summary: sales.REGION_SALES_SQL,
    gold.category_sales_summary: sales.CATEGORY_SALES_SQL,
    gold.gold_daily_report: sales.DAILY_SALES_SQL,
    gold.gold_region_report: sales.REGION_SALES_SQL,
    gold.gold_category_report: sales.CATEGORY_SALES_SQL,
    gold.stored_summary_reports: gold.STORED_REPORTS_SQL,
    silver.silver_all_records: silver.ALL_RECORDS_SQL,
    silver.silver_detail: silver.DETAIL_SQL,
    silver.silver_record_count: silver.RECORD_COUNT_SQL,
    silver.amount_mismatches: silver.AMOUNT_MISMATCHES_SQL,
    silver.sales_by_status: silver.SALES_BY_STATUS_SQL,
    silver.sales_by_date: silver.SALES_BY_DATE_SQL,
    audits.batch_row_counts: audits.BATCH_ROW_COUNTS_SQL,
    audits.batch_processing_times: audits.BATCH_PROCESSING_TIMES_SQL,
    audits.batch_sales_totals: audits.BATCH_SALES_TOTALS_SQL,
    audits.batch_load_profile: audits.BATCH_LOAD_PROFILE_SQL,
    audits.latest_batch: audits.LATEST_BATCH_SQL,
    audits.ledger_history: audits.LEDGER_HISTORY_SQL,
    audits.processed_file_count: audits.PROCESSED_FILE_COUNT_SQL,
    audits.silver_ledger_compare: audits.SILVER_LEDGER_PAIRS_SQL,
    audits.files_missing_from_ledger: audits.MISSING_FROM_LEDGER_SQL,
    audits.files_missing_from_silver: audits.MISSING_FROM_SILVER_SQL,
    audits.file_reconciliation: audits.FILE_RECONCILIATION_SQL,
    audits.batch_sequence_gaps: audits.BATCH_GAPS_SQL,
    audits.late_arrival_profile: audits.ARRIVAL_LAGS_SQL,
    audits.late_rows_restatement: audits.RESTATED_DAYS_SQL,
    audits.daily_sales_revisions: audits.SALES_REVISIONS_SQL,
    audits.thin_sales_days: audits.LOW_VOLUME_DAYS_SQL,
    audits.load_run_history: audits.RUN_HISTORY_SQL,
    sales.daily_recomputed: sales.DAILY_SALES_SQL,
    sales.region_recomputed: sales.REGION_SALES_SQL,
    sales.category_recomputed: sales.CATEGORY_SALES_SQL,
    sales.region_category_sales: sales.REGION_CATEGORY_SALES_SQL,
    sales.top_sales_day: sales.TOP_DAY_SQL,
    sales.top_sales_region: sales.TOP_REGION_SQL,
    sales.top_sales_category: sales.TOP_CATEGORY_SQL,
    sales.sales_cube: sales.SALES_CUBE_SQL,
    sales.regional_sales_trend: sales.REGIONAL_TREND_SQL,
    sales.top_customers_by_region: sales.TOP_CUSTOMERS_SQL,
    quality.rule_violations_by_file: quality.RULE_VIOLATIONS_SQL,
    quality.malformed_csv_lines: quality.MALFORMED_LINES_SQL,
    quality.csv_header_drift: quality.HEADER_DRIFT_SQL,
    quality.realigned_csv_records: quality.REALIGNED_RECORDS_SQL,
    quality.spelling_variants: quality.SPELLING_VARIANTS_SQL,
    quality.landing_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.quarantine_reason_trend: quality.REASON_TREND_SQL,
    quality.unresolved_rejects: quality.UNRESOLVED_REJECTS_SQL,
    orders.repeated_order_ids: orders.REPEATED_ORDERS_SQL,
    orders.redelivered_files: orders.REDELIVERED_FILES_SQL,
    orders.overlapping_file_groups: orders.FILE_GROUPS_SQL,
    orders.current_orders_upsert: orders.CURRENT_ORDERS_SQL,
    orders.order_status_history: orders.STATUS_HISTORY_SQL,
    orders.net_daily_sales: orders.NET_DAILY_SALES_SQL,
    orders.open_order_backlog: orders.OPEN_BACKLOG_SQL,
    orders.conflicting_order_versions: orders.CONFLICTING_VERSIONS_SQL,
    repairs.quarantine_replay: repairs.RECOVERED_ROWS_SQL,
    repairs.interrupted_run_repair: repairs.REPAIRED_FILES_SQL,
    repairs.replaced_file_reload: repairs.REPLACED_FILES_SQL,
    repairs.double_load_cleanup: repairs.DOUBLE_LOADS_SQL,
    repairs.drifted_file_reload: repairs.REALIGNED_FILES_SQL,
    repairs.last_load_rollback: repairs.LAST_LOADED_FILES_SQL,
    repairs.silver_revalidation: repairs.REVALIDATED_QUARANTINE_SQL,
    retention.silver_archival: retention.ARCHIVED_SUMMARIES_SQL,
    retention.customer_erasure: retention.RETAINED_CUSTOMERS_SQL,
    streams.stream_sales_summaries: common.SILVER_SUMMARIES_SQL,
    streams.stream_reject_monitor: streams.HOURLY_REJECTS_SQL,
    streams.stream_current_orders: streams.ORDER_STATUSES_SQL,
    streams.stream_hourly_updates: streams.HOURLY_UPDATES_SQL,
    streams.stream_incremental_load: streams.STREAMED_SILVER_SQL,
    streams.stream_drop_redelivered: streams.DISTINCT_RECORDS_SQL,
}

# These columns depend on row arrival time or order, so they are only checked for nulls.
NONDETERMINISTIC_COLUMN_BY_QUERY = {
    streams.stream_incremental_load: "etl_processed_at",
    streams.stream_drop_redelivered: "source_file_path",
}

# awkward_snapshot contains timestamps that fall in this time zone's DST gaps and overlaps.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/Los_Angeles"}


def test_only_estimate_queries_lack_reference_sql():
    assert {
        query.__module__
        for query in get_named_queries().values()
        if query not in SQL_BY_QUERY
    } == {estimates.__name__}


def compare(spark: SparkSession, query: Query, snapshot: str, settings: dict) -> None:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = query(session, snapshot)
    if nondeterministic_column := NONDETERMINISTIC_COLUMN_BY_QUERY.get(query):
        assert result_df.filter(result_df[nondeterministic_column].isNull()).isEmpty()
        result_df = result_df.drop(nondeterministic_column)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], snapshot)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, small_snapshot, awkward_snapshot, empty_snapshot
) -> Iterator[dict]:
    """Yield comparison futures per selected query. They run concurrently, as each alone would leave most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [
        (small_snapshot, {}),
        (awkward_snapshot, NON_UTC_SETTINGS),
        (empty_snapshot, {}),
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        query: [pool.submit(compare, spark, query, *case) for case in cases]
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    for future in comparisons[query]:
        future.result()
