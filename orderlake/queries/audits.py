"""Audit queries for the loads that produced a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import lateness, load_audits
from orderlake.queries.common import LANDED_SQL, NEW_SILVER_ROWS_SQL
from orderlake.queries.records import silver_projection
from orderlake.sources.snapshot import open_snapshot


def _get_batch_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_audits.profile_batches(open_snapshot(spark, sf_dir).silver())


BATCH_LOAD_PROFILE_SQL = """
SELECT source_file, batch_id, count(*) AS row_count, min(order_date) AS min_order_date,
    max(order_date) AS max_order_date, min(etl_processed_at) AS first_processed_time,
    max(etl_processed_at) AS last_processed_time
FROM silver_orders GROUP BY ALL
"""


def batch_load_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile row counts, order dates and processing times per file and batch to verify incremental loading."""
    return load_audits.batch_load_profile(_get_batch_profile(spark, sf_dir))


BATCH_ROW_COUNTS_SQL = (
    f"SELECT source_file, batch_id, row_count FROM ({BATCH_LOAD_PROFILE_SQL})"
)


def batch_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count silver rows per file and batch."""
    return load_audits.batch_row_counts(_get_batch_profile(spark, sf_dir))


BATCH_PROCESSING_TIMES_SQL = (
    f"SELECT * EXCLUDE (min_order_date, max_order_date) FROM ({BATCH_LOAD_PROFILE_SQL})"
)


def batch_processing_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last silver processing timestamps per file and batch."""
    return load_audits.batch_processing_times(_get_batch_profile(spark, sf_dir))


BATCH_SALES_TOTALS_SQL = """
SELECT source_file, batch_id, count(*) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
    sum(total_amount) AS total_sales, min(etl_processed_at) AS processed_time
FROM silver_orders GROUP BY ALL
"""


def batch_sales_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total orders, quantity and sales per file and batch."""
    return load_audits.batch_sales_totals(_get_batch_profile(spark, sf_dir))


LATEST_BATCH_SQL = """
SELECT source_file, batch_id, etl_processed_at AS latest_processed_time FROM silver_orders
ORDER BY etl_processed_at DESC, source_file DESC, batch_id DESC LIMIT 1
"""


def latest_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the file and batch most recently loaded into silver."""
    return load_audits.latest_batch(_get_batch_profile(spark, sf_dir))


LEDGER_HISTORY_SQL = (
    "SELECT file_name, batch_id, status, processed_at FROM processed_files"
)


def ledger_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger entries, oldest first."""
    return load_audits.ledger_history(open_snapshot(spark, sf_dir).ledger())


PROCESSED_FILE_COUNT_SQL = (
    "SELECT count(DISTINCT file_name) AS total_processed_files FROM processed_files"
)


def processed_file_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct files in the ledger."""
    return load_audits.processed_file_count(open_snapshot(spark, sf_dir).ledger())


SILVER_LEDGER_PAIRS_SQL = """
SELECT source_file, silver_orders.batch_id, count(*) AS silver_row_count, status, processed_at
FROM silver_orders LEFT JOIN processed_files ON file_name = source_file GROUP BY ALL
"""


def silver_ledger_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver row counts per batch with ledger status and timestamp. Rows count once per matching entry."""
    return load_audits.silver_ledger_compare(
        _get_batch_profile(spark, sf_dir), open_snapshot(spark, sf_dir).ledger()
    )


MISSING_FROM_LEDGER_SQL = (
    "SELECT source_file FROM silver_orders EXCEPT SELECT file_name FROM processed_files"
)


def files_missing_from_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that have silver rows but no ledger entry."""
    snapshot = open_snapshot(spark, sf_dir)
    return load_audits.files_missing_from_ledger(snapshot.silver(), snapshot.ledger())


MISSING_FROM_SILVER_SQL = (
    "SELECT file_name FROM processed_files EXCEPT SELECT source_file FROM silver_orders"
)


def files_missing_from_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that have a ledger entry but no silver rows."""
    snapshot = open_snapshot(spark, sf_dir)
    return load_audits.files_missing_from_silver(snapshot.silver(), snapshot.ledger())


FILE_RECONCILIATION_SQL = f"""
SELECT file_name, count(*) FILTER (origin = 'landing') AS landing_rows,
    count(*) FILTER (origin = 'silver') AS silver_rows, count(*) FILTER (origin = 'quarantine') AS quarantine_rows,
    count(*) FILTER (origin = 'ledger') AS ledger_rows,
    CASE WHEN landing_rows = count(*) THEN 'waiting'
        WHEN ledger_rows = 0 THEN 'unrecorded'
        WHEN count(DISTINCT etl_processed_at) > 1 THEN 'loaded_twice'
        WHEN landing_rows NOT IN (0, silver_rows + quarantine_rows) THEN 'count_differs'
        WHEN silver_rows = 0 THEN 'nothing_accepted'
        ELSE 'ok' END AS verdict
FROM (
    SELECT source_file AS file_name, 'silver' AS origin, etl_processed_at FROM silver_orders
    UNION ALL SELECT file_name, 'landing', NULL FROM ({LANDED_SQL})
    UNION ALL SELECT file_name, 'quarantine', NULL FROM quarantine_orders
    UNION ALL SELECT file_name, 'ledger', NULL FROM processed_files
) GROUP BY file_name
"""


def file_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile per-file row counts across landing, silver, quarantine and the ledger, and classify discrepancies."""
    snapshot = open_snapshot(spark, sf_dir)
    tables = (
        snapshot.records(),
        snapshot.silver(),
        snapshot.quarantine(),
        snapshot.ledger(),
    )
    return load_audits.file_reconciliation(*tables)


RUN_HISTORY_SQL = """
WITH writes AS (
    SELECT *, lead(step) OVER by_file AS next_step, lead(written_at) OVER by_file AS next_at,
        lag(step) OVER by_file AS last_step, lag(written_at) OVER by_file AS last_at
    FROM (
        SELECT file_name, etl_processed_at AS written_at, 1 AS step, count(*) AS n FROM quarantine_orders GROUP BY ALL
        UNION ALL SELECT source_file, etl_processed_at, 2, count(*) FROM silver_orders GROUP BY ALL
        UNION ALL SELECT DISTINCT file_name, processed_at, 3, 1 FROM processed_files
    ) WINDOW by_file AS (PARTITION BY file_name ORDER BY written_at, step)
),
placed AS (
    SELECT *, coalesce(
        min(next_at) FILTER (step = 1 AND next_step = 2) OVER one_write,
        max(last_at) FILTER (step = 3 AND last_step < 3) OVER one_write,
        written_at) AS run
    FROM writes WINDOW one_write AS (PARTITION BY step, written_at)
)
SELECT min(written_at) AS started_at, max(written_at) AS finished_at,
    sum(if(step = 2, n, 0))::BIGINT AS accepted_rows, sum(if(step = 1, n, 0))::BIGINT AS rejected_rows,
    count(*) FILTER (step = 3) AS recorded_files, recorded_files = 0 AS interrupted
FROM placed GROUP BY run
"""


def load_run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each past run's counts of accepted rows, rejected rows and recorded files, flagging interrupted runs."""
    snapshot = open_snapshot(spark, sf_dir)
    return load_audits.build_run_history(
        snapshot.silver(), snapshot.quarantine(), snapshot.ledger()
    )


BATCH_GAPS_SQL = r"""
WITH batches AS (
    SELECT DISTINCT left(batch_id, length(batch_id) - length(digits)) AS batch_prefix, digits::BIGINT AS number
    FROM (SELECT batch_id, regexp_extract(batch_id, '\d+$') AS digits FROM processed_files)
    WHERE length(digits) BETWEEN 1 AND 18
)
SELECT batch_prefix, number + 1 AS first_missing, next - 1 AS last_missing, next - number - 1 AS missing_count
FROM (SELECT *, lead(number) OVER (PARTITION BY batch_prefix ORDER BY number) AS next FROM batches)
WHERE next > number + 1
"""


def batch_sequence_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing batches from gaps in each source's batch sequence numbers."""
    return load_audits.batch_sequence_gaps(open_snapshot(spark, sf_dir).ledger())


ARRIVAL_LAGS_SQL = """
SELECT lag_days, count(*) AS row_count, sum(total_amount) AS total_sales, max(share) AS share_arrived
FROM (
    SELECT (etl_processed_at::DATE - order_date)::INTEGER AS lag_days, total_amount,
        cume_dist() OVER (ORDER BY etl_processed_at::DATE - order_date) AS share
    FROM silver_orders
) GROUP BY lag_days
"""


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the lag from order date to silver load date, to show when daily totals can be considered complete."""
    return lateness.profile_late_arrivals(open_snapshot(spark, sf_dir).silver())


RESTATED_DAYS_SQL = f"""
SELECT *, sales_before + late_sales AS sales_after
FROM (SELECT order_date, count(*) AS orders_before, sum(total_amount) AS sales_before FROM silver_orders GROUP BY ALL)
JOIN (
    SELECT order_date, count(*) AS late_orders, sum(total_amount) AS late_sales,
        count(DISTINCT source_file) AS late_files
    FROM ({NEW_SILVER_ROWS_SQL}) GROUP BY ALL
) USING (order_date)
"""


def late_rows_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published dates that late-arriving records would restate, with the size of each change."""
    return lateness.find_restated_days(
        open_snapshot(spark, sf_dir).silver(), silver_projection(spark, sf_dir)
    )


SALES_REVISIONS_SQL = """
SELECT DISTINCT ON (order_date, loaded_on) order_date, loaded_on,
    count(*) OVER that_day AS added_orders, sum(total_amount) OVER that_day AS added_sales,
    count(*) OVER so_far AS total_orders, sum(total_amount) OVER so_far AS total_sales,
    cume_dist() OVER so_far AS share_of_orders
FROM (SELECT *, etl_processed_at::DATE AS loaded_on FROM silver_orders)
WINDOW that_day AS (PARTITION BY order_date, loaded_on), so_far AS (PARTITION BY order_date ORDER BY loaded_on)
"""


def daily_sales_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cumulative orders and sales per order date as of each load date, to explain revised totals."""
    return lateness.compute_sales_revisions(open_snapshot(spark, sf_dir).silver())


LOW_VOLUME_DAYS_SQL = """
WITH days AS (SELECT region, order_date, count(*) AS orders FROM silver_orders GROUP BY ALL),
compared AS (SELECT DISTINCT region, order_date + 7 * week::INTEGER AS order_date FROM days, range(1, 5) weeks (week))
SELECT compared.region, compared.order_date, coalesce(max(orders) FILTER (week = 0), 0) AS total_orders,
    median(coalesce(orders, 0)) FILTER (week > 0) AS usual_orders
FROM compared JOIN range(5) weeks (week) ON true
LEFT JOIN days ON days.region IS NOT DISTINCT FROM compared.region
    AND days.order_date = compared.order_date - 7 * week::INTEGER
WHERE compared.order_date < (
    SELECT max(etl_processed_at)::DATE - greatest(quantile_disc(etl_processed_at::DATE - order_date, 0.9), 0)::INTEGER
    FROM silver_orders
)
GROUP BY ALL HAVING usual_orders >= 20 AND total_orders < usual_orders / 2
"""


def thin_sales_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each region's low-volume dates past the late-arrival window, which may indicate a missing delivery."""
    silver_df = open_snapshot(spark, sf_dir).silver()
    return lateness.find_low_volume_days(
        silver_df, lateness.get_last_complete_date(silver_df)
    )
