"""Queries that run the repair jobs on a scratch lake restored from a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.orders import ORDER_STATUSES
from orderlake.functions.rules import one_of
from orderlake.plans import repairs
from orderlake.plans.gold import ensure_summaries
from orderlake.queries.common import (
    LANDED_SQL,
    RECORD_FIELDS_SQL,
    RUN_TIME,
    RUN_TIME_SQL,
    validated_records_sql,
    silver_rows_sql,
)
from orderlake.queries.quality import REALIGNED_RECORDS_SQL
from orderlake.queries.records import FILE_STATES_SQL
from orderlake.sources.snapshot import open_snapshot

NORMALIZED_RECORDS_SQL = rf"""
SELECT * REPLACE (
    regexp_replace(regexp_replace(trim(order_date, ' '),
        '^(\d\d)\.(\d\d)\.(\d\d\d\d)$', '\3-\2-\1'), '^(\d\d\d\d)/(\d\d)/(\d\d)$', '\1-\2-\3') AS order_date,
    CASE WHEN regexp_full_match(order_status, '(?i) *pending *') THEN 'Pending'
        WHEN regexp_full_match(order_status, ' *[Ss](?i)hipped *') THEN 'Shipped'
        WHEN regexp_full_match(order_status, '(?i) *cancelled *') THEN 'Cancelled'
        ELSE order_status END AS order_status
)
FROM (SELECT file_name, {RECORD_FIELDS_SQL} FROM quarantine_orders)
"""

RECOVERED_ROWS_SQL = silver_rows_sql(NORMALIZED_RECORDS_SQL)


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move quarantined records that are valid after date and status normalization to silver, and return them."""
    return repairs.replay_quarantine(
        open_snapshot(spark, sf_dir).restore("silver", "quarantine"), RUN_TIME
    )


STORED_PER_FILE_SQL = """
SELECT file_name, count(total_amount) AS silver_before, coalesce(sum(total_amount), 0) AS sales_before,
    count(*) - count(total_amount) AS quarantine_before
FROM (
    SELECT source_file AS file_name, total_amount FROM silver_orders
    UNION ALL SELECT file_name, NULL FROM quarantine_orders
) GROUP BY file_name
"""


def _reloaded_per_file_sql(records_sql: str) -> str:
    return f"""
SELECT file_name, count(*) FILTER (error_reason = '') AS silver_after,
    coalesce(sum(total_amount) FILTER (error_reason = ''), 0) AS sales_after,
    count(*) FILTER (error_reason <> '') AS quarantine_after, count(DISTINCT [batch_id]) AS ledger_after
FROM ({validated_records_sql(records_sql)}) GROUP BY file_name
"""


REPAIRED_FILES_SQL = f"""
SELECT file_name, if(landed.file_name IS NULL, 'source_missing', 'reloaded') AS action,
    silver_before, quarantine_before, coalesce(landed.silver_after, silver_before) AS silver_after,
    coalesce(landed.quarantine_after, quarantine_before) AS quarantine_after,
    coalesce(landed.ledger_after, 0) AS ledger_after
FROM ({STORED_PER_FILE_SQL}) LEFT JOIN ({_reloaded_per_file_sql(LANDED_SQL)}) landed USING (file_name)
WHERE file_name NOT IN (SELECT file_name FROM processed_files)
"""


def interrupted_run_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back and reload files that have stored rows but no ledger entry, and return a per-file report."""
    snapshot = open_snapshot(spark, sf_dir)
    lake = snapshot.restore("silver", "quarantine", "ledger")
    return repairs.repair_interrupted_runs(lake, RUN_TIME, snapshot.records())


REPLACEMENT_RECORDS_SQL = f"""
FROM ({LANDED_SQL}) WHERE source_file_path IN (SELECT file_path FROM ({FILE_STATES_SQL}) WHERE state = 'replaced')
"""


def _replaced_files_sql(records_sql: str) -> str:
    return f"""
SELECT file_name, coalesce(silver_before, 0) AS silver_before, coalesce(sales_before, 0) AS sales_before,
    coalesce(quarantine_before, 0) AS quarantine_before, silver_after, sales_after, quarantine_after
FROM ({_reloaded_per_file_sql(records_sql)}) LEFT JOIN ({STORED_PER_FILE_SQL}) USING (file_name)
"""


REPLACED_FILES_SQL = _replaced_files_sql(REPLACEMENT_RECORDS_SQL)


def replaced_file_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload files that were re-uploaded under an already processed name, and return a per-file report."""
    snapshot = open_snapshot(spark, sf_dir)
    lake = snapshot.restore("silver", "quarantine", "ledger")
    return repairs.reload_replaced_files(
        lake, RUN_TIME, snapshot.listing(), snapshot.records()
    )


REALIGNED_FILES_SQL = _replaced_files_sql(f"""
FROM ({REALIGNED_RECORDS_SQL}) WHERE file_name NOT IN (
    SELECT file_name FROM processed_files GROUP BY file_name HAVING arg_max(status, processed_at) = 'REALIGNED'
)
""")


def drifted_file_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reparse files with layout drift using their headers, replace their stored rows, and return a per-file report."""
    lake = open_snapshot(spark, sf_dir).restore(
        "landing", "silver", "quarantine", "ledger"
    )
    return repairs.reload_drifted_files(lake, RUN_TIME)


LAST_LOADED_FILES_SQL = """
SELECT file_name, count(total_amount) AS silver_rows, count(etl_processed_at) - silver_rows AS quarantine_rows,
    any_value(entries) AS ledger_rows, sum(total_amount) AS total_sales
FROM (
    SELECT file_name, count(*) FILTER (is_last) AS entries, max(processed_at) FILTER (NOT is_last) AS kept_until
    FROM (SELECT *, processed_at = max(processed_at) OVER () AS is_last FROM processed_files)
    GROUP BY file_name HAVING entries > 0
) LEFT JOIN (
    SELECT source_file, etl_processed_at, total_amount FROM silver_orders
    UNION ALL SELECT file_name, etl_processed_at, NULL FROM quarantine_orders
) ON source_file = file_name AND etl_processed_at > coalesce(kept_until, '-infinity')
GROUP BY file_name
"""


def last_load_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the latest load in the ledger across all tables, and report what was removed per file."""
    lake = open_snapshot(spark, sf_dir).restore("silver", "quarantine", "ledger")
    (last_processed_at,) = lake.ledger.read().agg(F.max("processed_at")).first()
    return repairs.roll_back_loads(lake, last_processed_at or RUN_TIME)


DOUBLE_LOADS_SQL = """
SELECT source_file, count(DISTINCT etl_processed_at) AS load_count, kept_processed_at,
    count(*) FILTER (etl_processed_at = kept_processed_at) AS rows_kept, count(*) - rows_kept AS rows_removed,
    sum(total_amount) FILTER (etl_processed_at < kept_processed_at) AS sales_removed
FROM (SELECT *, max(etl_processed_at) OVER (PARTITION BY source_file) AS kept_processed_at FROM silver_orders)
GROUP BY source_file, kept_processed_at HAVING load_count > 1
"""


def double_load_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate loads from silver, keeping each file's latest load, and report on the affected files."""
    return repairs.remove_double_loads(open_snapshot(spark, sf_dir).restore("silver"))


# For revalidation, replace stored dates with a valid placeholder and null statuses with an invalid one.
SILVER_AS_RECORDS_SQL = """
SELECT * EXCLUDE (total_amount) REPLACE ('2000-01-01' AS order_date, coalesce(order_status, '') AS order_status),
    order_date AS day, total_amount AS amount, order_status AS status
FROM silver_orders
"""

REVALIDATED_QUARANTINE_SQL = f"""
FROM quarantine_orders
UNION ALL
SELECT source_file, order_id, customer_id, day::VARCHAR, product_category, region, quantity, unit_price, status,
    last_updated_at, batch_id, source_file, day, amount, {RUN_TIME_SQL}, error_reason
FROM ({validated_records_sql(SILVER_AS_RECORDS_SQL)}) WHERE error_reason <> ''
"""


def silver_revalidation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revalidate silver with null statuses disallowed, quarantine failing rows, and return the quarantine table."""
    lake = open_snapshot(spark, sf_dir).restore("silver", "quarantine")
    rules = [
        (
            one_of(rule.name, ORDER_STATUSES, rule.message, allow_null=False)
            if rule.name == "order_status"
            else rule
        )
        for rule in lake.rules
    ]
    repairs.revalidate_silver(lake, rules, RUN_TIME)
    ensure_summaries(lake)
    return lake.quarantine.read()
