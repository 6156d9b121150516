"""Queries that run individual load steps on a snapshot's landing records to preview their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.rules import get_rule_by_name
from orderlake.operators import ingest
from orderlake.operators.upload_quality import find_rule_violations
from orderlake.queries.common import (
    LANDED_SQL,
    NEW_VALIDATED_SQL,
    NEW_RECORDS_SQL,
    ORDER_DATE_SQL,
    RECORD_FIELDS_SQL,
    RUN_TIME,
    RUN_TIME_SQL,
)
from orderlake.sources.snapshot import open_snapshot

FILE_STATES_SQL = """
SELECT file_path, file_name, size_bytes, last_processed_at,
    CASE WHEN last_processed_at IS NULL THEN 'new' WHEN uploaded_at > last_processed_at THEN 'replaced'
        ELSE 'loaded' END AS state
FROM (
    SELECT *, (SELECT max(processed_at) FROM processed_files p WHERE p.file_name = f.file_name) AS last_processed_at
    FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM landing_files) f
)
"""


def new_file_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each landing file as new, already loaded, or replaced since it was loaded."""
    snapshot = open_snapshot(spark, sf_dir)
    return ingest.classify_files(snapshot.listing(), snapshot.ledger())


SEEN_FILES_SQL = "SELECT DISTINCT file_name FROM processed_files"


def ledger_seen_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the names of already processed files, which a load skips."""
    return ingest.get_processed_file_names(open_snapshot(spark, sf_dir).ledger())


FILE_LINEAGE_SQL = (
    f"SELECT {RECORD_FIELDS_SQL}, source_file_path, file_name FROM ({LANDED_SQL})"
)


def file_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every landing record with its source file path and name."""
    return open_snapshot(spark, sf_dir).records()


def unprocessed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landing records, valid or not, whose file is not in the ledger."""
    return open_snapshot(spark, sf_dir).new_records()


NORMALIZED_DATES_SQL = f"SELECT order_id, order_date, {ORDER_DATE_SQL} AS order_date_clean FROM landing_orders"


def order_date_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each landing record's raw and parsed order date. Unsupported formats parse to null."""
    derived_df = ingest.with_derived_columns(open_snapshot(spark, sf_dir).records())
    return derived_df.select("order_id", "order_date", "order_date_clean")


RECORD_AMOUNTS_SQL = "SELECT order_id, quantity, unit_price, quantity * unit_price AS total_amount FROM landing_orders"


def total_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each landing record's total amount, whether or not it passes validation."""
    derived_df = ingest.with_derived_columns(open_snapshot(spark, sf_dir).records())
    return derived_df.select("order_id", "quantity", "unit_price", "total_amount")


STAMPED_RECORDS_SQL = (
    f"SELECT *, {RUN_TIME_SQL} AS etl_processed_at FROM ({NEW_RECORDS_SQL})"
)


def processing_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the same run timestamp to every new record as ``etl_processed_at``."""
    return ingest.with_processed_at(unprocessed_rows(spark, sf_dir), RUN_TIME)


def checked_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the new records, adding the derived columns and ``error_reason``."""
    snapshot = open_snapshot(spark, sf_dir)
    return ingest.validate_records(snapshot.new_records(), snapshot.rules)


ROW_VERDICTS_SQL = f"""
SELECT file_name, order_id, total_amount, error_reason, error_reason = '' AS accepted FROM ({NEW_VALIDATED_SQL})
"""


def row_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each new record's validation result, with the error message of every failed rule."""
    accepted_col = ingest.is_accepted().alias("accepted")
    return checked_rows(spark, sf_dir).select(
        "file_name", "order_id", "total_amount", "error_reason", accepted_col
    )


VALID_ROWS_SQL = f"FROM ({NEW_VALIDATED_SQL}) WHERE error_reason = ''"


def valid_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records that pass all validation rules."""
    return ingest.accepted(checked_rows(spark, sf_dir))


INVALID_ROWS_SQL = f"FROM ({NEW_VALIDATED_SQL}) WHERE error_reason <> ''"


def invalid_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records that fail at least one validation rule."""
    return ingest.rejected(checked_rows(spark, sf_dir))


def silver_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that loading the new records would append to silver."""
    return ingest.silver_rows(checked_rows(spark, sf_dir), RUN_TIME)


LEDGER_ENTRIES_SQL = f"""
SELECT DISTINCT file_name, batch_id, {RUN_TIME_SQL} AS processed_at, 'SUCCESS' AS status FROM ({NEW_RECORDS_SQL})
"""


def ledger_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entries that loading the new records would append to the ledger."""
    snapshot = open_snapshot(spark, sf_dir)
    return ingest.filter_unprocessed(
        ingest.build_ledger_entries(snapshot.records(), RUN_TIME), snapshot.ledger()
    )


RUN_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM landing_orders) AS landing_rows, count(*) AS unprocessed_rows,
    count(*) FILTER (error_reason = '') AS valid_rows, count(*) FILTER (error_reason <> '') AS invalid_rows
FROM ({NEW_VALIDATED_SQL})
"""


def run_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all landing records, along with how many are new, accepted and rejected."""
    snapshot = open_snapshot(spark, sf_dir)
    return ingest.count_ingest_rows(
        ingest.validate_records(snapshot.records(), snapshot.rules), snapshot.ledger()
    )


REJECT_PREVIEW_SQL = f"""
SELECT order_id, customer_id, order_date, quantity, unit_price, order_status, batch_id, error_reason
FROM ({INVALID_ROWS_SQL}) ORDER BY ALL NULLS LAST LIMIT 20
"""


def reject_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to 20 newly rejected records with their full error reasons, for manual review."""
    return ingest.reject_preview(checked_rows(spark, sf_dir))


def _rule_violation_sql(message: str) -> str:
    return f"""
SELECT * EXCLUDE (order_date_clean, total_amount, error_reason) FROM ({NEW_VALIDATED_SQL})
WHERE list_contains(string_split(error_reason, '; '), '{message}')
"""


MISSING_ORDER_ID_SQL = _rule_violation_sql("order_id is null")
MISSING_CUSTOMER_ID_SQL = _rule_violation_sql("customer_id is null")
INVALID_DATE_SQL = _rule_violation_sql("invalid order_date")
INVALID_QUANTITY_SQL = _rule_violation_sql("quantity must be greater than 0")
INVALID_PRICE_SQL = _rule_violation_sql("unit_price must be greater than or equal to 0")
INVALID_STATUS_SQL = _rule_violation_sql("invalid order_status")
MISSING_BATCH_ID_SQL = _rule_violation_sql("batch_id is null")


def missing_order_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records whose order ID is null or empty."""
    return find_rule_violations(
        unprocessed_rows(spark, sf_dir), get_rule_by_name("order_id")
    )


def missing_customer_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records whose customer ID is null or empty."""
    return find_rule_violations(
        unprocessed_rows(spark, sf_dir), get_rule_by_name("customer_id")
    )


def invalid_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records whose order date is missing, not a valid date or in an unsupported format."""
    return find_rule_violations(
        unprocessed_rows(spark, sf_dir), get_rule_by_name("order_date")
    )


def invalid_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records whose quantity is null, zero or negative."""
    return find_rule_violations(
        unprocessed_rows(spark, sf_dir), get_rule_by_name("quantity")
    )


def invalid_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records whose unit price is null or negative."""
    return find_rule_violations(
        unprocessed_rows(spark, sf_dir), get_rule_by_name("unit_price")
    )


def invalid_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records with an unknown status. A null status passes validation."""
    return find_rule_violations(
        unprocessed_rows(spark, sf_dir), get_rule_by_name("order_status")
    )


def missing_batch_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new records whose batch ID is null or empty."""
    return find_rule_violations(
        unprocessed_rows(spark, sf_dir), get_rule_by_name("batch_id")
    )
