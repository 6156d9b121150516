"""Fixed run timestamp for snapshot jobs and SQL fragments shared across queries."""

from __future__ import annotations

from datetime import datetime

# Snapshot jobs use a fixed run timestamp so that their results are reproducible.
RUN_TIME = datetime(2026, 1, 1)
RUN_TIME_SQL = f"TIMESTAMP '{RUN_TIME}'"

RECORD_FIELDS_SQL = """order_id, customer_id, order_date, product_category, region, quantity, unit_price,
    order_status, last_updated_at, batch_id"""

STATUS_RANK_SQL = "CASE order_status WHEN 'Cancelled' THEN 3 WHEN 'Shipped' THEN 2 WHEN 'Pending' THEN 1 ELSE 0 END"

ORDER_DATE_SQL = r"""CASE
    WHEN order_date LIKE '%0000%' THEN NULL
    WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_strptime(order_date, '%Y-%m-%d')
    WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y')
END::DATE"""

UPDATE_TIME_SQL = r"""CASE
    WHEN last_updated_at LIKE '%0000%' THEN NULL
    WHEN regexp_full_match(last_updated_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(last_updated_at, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(last_updated_at, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(last_updated_at, '%m/%d/%Y %H:%M')
END"""

LANDED_SQL = (
    "SELECT string_split(source_file_path, '/')[-1] AS file_name, * FROM landing_orders"
)

FIELDS_AS_RECORD_SQL = r"""fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_date,
    fields[4] AS product_category, fields[5] AS region,
    CASE WHEN regexp_full_match(fields[6], '[+-]?\d+') THEN try_cast(fields[6] AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(fields[7], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|Inf|-Inf')
        THEN try_cast(fields[7] AS DOUBLE) END AS unit_price,
    fields[8] AS order_status, fields[9] AS last_updated_at, fields[10] AS batch_id"""


def _record_lines_sql(lines_sql: str) -> str:
    """Build SQL that parses the CSV lines from ``lines_sql`` into fields, skipping each file's header."""
    return rf"""
SELECT *, {FIELDS_AS_RECORD_SQL}
FROM (
    SELECT *, [
        nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(regexp_replace(line_text, '\r$', '') || ',', '("[^"]*"|[^,]*),', 1)
    ] AS fields
    FROM ({lines_sql})
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path)
)
"""


RECORD_LINES_SQL = _record_lines_sql(
    r"FROM landing_lines WHERE NOT regexp_full_match(line_text, ' *\r?')"
)

# Match the load's line splitting, which treats every carriage return as a line terminator.
LOADED_LINES_SQL = r"""
SELECT file_path, [line_no, piece] AS line_no, line_text
FROM (
    SELECT file_path, line_no, generate_subscripts(pieces, 1) AS piece, unnest(pieces) AS line_text
    FROM (SELECT file_path, line_no, string_split(line_text, chr(13)) AS pieces FROM landing_lines)
) WHERE regexp_matches(line_text, '[^\x00-\x20]')
"""

LANDED_CSV_SQL = f"""
SELECT {RECORD_FIELDS_SQL}, string_split(file_path, '/')[-1] AS file_name, file_path
FROM ({_record_lines_sql(LOADED_LINES_SQL)})
"""

CSV_RECORDS_SQL = f"SELECT * EXCLUDE (file_path) FROM ({LANDED_CSV_SQL})"


def unprocessed_records_sql(records_sql: str) -> str:
    """Build SQL that filters ``records_sql`` to rows whose file is not in the ledger."""
    return f"SELECT * FROM ({records_sql}) WHERE file_name NOT IN (SELECT file_name FROM processed_files)"


def validated_records_sql(records_sql: str) -> str:
    """Build SQL that adds the derived columns and ``error_reason`` to ``records_sql``."""
    return f"""
SELECT *, concat_ws('; ',
    if(coalesce(order_id, '') = '', 'order_id is null', NULL),
    if(coalesce(customer_id, '') = '', 'customer_id is null', NULL),
    if(order_date_clean IS NULL, 'invalid order_date', NULL),
    if(coalesce(quantity, 0) < 1, 'quantity must be greater than 0', NULL),
    if(coalesce(unit_price, -1) < 0, 'unit_price must be greater than or equal to 0', NULL),
    if(order_status NOT IN ('Pending', 'Shipped', 'Cancelled'), 'invalid order_status', NULL),
    if(coalesce(batch_id, '') = '', 'batch_id is null', NULL)) AS error_reason
FROM (SELECT *, {ORDER_DATE_SQL} AS order_date_clean, quantity * unit_price AS total_amount FROM ({records_sql}))
"""


def silver_rows_sql(records_sql: str) -> str:
    """Build SQL that projects the valid rows of ``records_sql`` to the silver schema."""
    return f"""
SELECT order_id, customer_id, order_date_clean AS order_date, product_category, region, quantity, unit_price,
    total_amount, order_status, last_updated_at, batch_id, file_name AS source_file,
    {RUN_TIME_SQL} AS etl_processed_at
FROM ({validated_records_sql(records_sql)}) WHERE error_reason = ''
"""


def summaries_sql(silver_sql: str) -> str:
    """Build SQL that unions the daily, region and category summaries of ``silver_sql``."""
    return f"""
WITH sold AS ({silver_sql})
SELECT 'daily' AS summary, strftime(order_date, '%Y-%m-%d') AS group_value, count(*) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_sales
FROM sold GROUP BY order_date
UNION ALL SELECT 'region', region, count(*), NULL, sum(total_amount) FROM sold GROUP BY region
UNION ALL SELECT 'category', product_category, count(*), NULL, sum(total_amount) FROM sold GROUP BY product_category
"""


NEW_RECORDS_SQL = unprocessed_records_sql(LANDED_SQL)
NEW_VALIDATED_SQL = validated_records_sql(NEW_RECORDS_SQL)
NEW_SILVER_ROWS_SQL = silver_rows_sql(NEW_RECORDS_SQL)
SILVER_SUMMARIES_SQL = summaries_sql("FROM silver_orders")
