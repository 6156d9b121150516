"""Data quality reports on a snapshot's uploads and quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import layouts, rejects, spellings, upload_quality
from orderlake.operators.summaries import summarize
from orderlake.queries.common import (
    FIELDS_AS_RECORD_SQL,
    LANDED_SQL,
    RECORD_LINES_SQL,
    SILVER_SUMMARIES_SQL,
    validated_records_sql,
)
from orderlake.schemas import RECORD_FIELDS
from orderlake.sources.scratch import materialize
from orderlake.sources.snapshot import open_snapshot

RULE_VIOLATIONS_SQL = f"""
SELECT file_name, count(*) AS total_rows,
    count(*) FILTER (contains(error_reason, 'order_id')) AS bad_order_id,
    count(*) FILTER (contains(error_reason, 'customer_id')) AS bad_customer_id,
    count(*) FILTER (contains(error_reason, 'order_date')) AS bad_order_date,
    count(*) FILTER (contains(error_reason, 'quantity')) AS bad_quantity,
    count(*) FILTER (contains(error_reason, 'unit_price')) AS bad_unit_price,
    count(*) FILTER (contains(error_reason, 'order_status')) AS bad_order_status,
    count(*) FILTER (contains(error_reason, 'batch_id')) AS bad_batch_id,
    count(*) FILTER (error_reason <> '') AS rejected_rows, rejected_rows / total_rows AS reject_rate
FROM ({validated_records_sql(LANDED_SQL)}) GROUP BY file_name
"""


def rule_violations_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations of each validation rule per landing file, to show senders what to fix."""
    snapshot = open_snapshot(spark, sf_dir)
    return upload_quality.count_rule_violations_by_file(
        snapshot.records(), snapshot.rules
    )


MALFORMED_LINES_SQL = f"""
SELECT file_path, line_no, line_text, len(fields)::INTEGER AS field_count,
    fields[6] IS NOT NULL AND quantity IS NULL AS bad_quantity,
    fields[7] IS NOT NULL AND unit_price IS NULL AS bad_unit_price
FROM ({RECORD_LINES_SQL}) WHERE field_count <> 10 OR bad_quantity OR bad_unit_price
"""


def malformed_csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw CSV lines that permissive parsing pads, truncates or coerces to null."""
    return upload_quality.find_malformed_lines(open_snapshot(spark, sf_dir).lines())


HEADER_DRIFT_SQL = rf"""
WITH headers AS (
    SELECT file_path, {list(RECORD_FIELDS)} AS expected, [
        translate(trim(name, ' "'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR name IN string_split(regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g'), ',')
    ] AS names
    FROM landing_lines WHERE NOT regexp_full_match(line_text, '[ \r]*')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
)
SELECT file_path, column_count, missing_count,
    CASE WHEN names = expected THEN 'match'
        WHEN missing_count = 0 THEN if(column_count = 10, 'reordered', 'extra_columns')
        ELSE if(missing_count = 10, 'unrecognized', 'missing_columns') END AS verdict
FROM (
    SELECT *, len(names)::INTEGER AS column_count, (10 - len(list_intersect(expected, names)))::INTEGER AS missing_count
    FROM headers
)
"""


def csv_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each CSV upload's header with the expected schema."""
    return upload_quality.detect_header_drift(open_snapshot(spark, sf_dir).lines())


REALIGNED_RECORDS_SQL = rf"""
WITH filled AS (
    SELECT file_path, line_no, regexp_replace(line_text, '\r$', '') AS line,
        line_no = min(line_no) OVER (PARTITION BY file_path) AS is_first
    FROM landing_lines WHERE NOT regexp_full_match(line_text, ' *\r?')
),
readings AS (
    SELECT *, [list_position(names, field) FOR field IN {list(RECORD_FIELDS)}] AS places, list_count(places) AS known
    FROM (
        SELECT *, [lower(trim(name, ' "')) FOR name IN string_split(ltrim(line, chr(65279)), mark)] AS names
        FROM filled, (VALUES (1, ','), (2, ';'), (3, chr(9)), (4, '|')) marks (preference, mark) WHERE is_first
    ) QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY known DESC, preference) = 1
),
layouts AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name, mark, if(known > 0, places, range(1, 11)) AS place,
        known = 0 AND regexp_matches(line, '^(("[^"]*"|[^,]*),){{5}}"?[+-]?\d+"?(,|$)') AS headerless
    FROM readings QUALIFY bool_or(mark <> ',' OR place <> range(1, 11) OR headerless) OVER (PARTITION BY file_name)
),
realigned AS (
    SELECT file_path, file_name, [nullif(regexp_replace(texts[n], '^"(.*)"$', '\1'), '') FOR n IN place] AS fields
    FROM (
        SELECT *, regexp_extract_all(line || mark, replace('("[^"]*"|[^#]*)[#]', '#', mark), 1) AS texts
        FROM filled JOIN layouts USING (file_path) WHERE headerless OR NOT is_first
    )
)
SELECT {FIELDS_AS_RECORD_SQL}, file_path AS source_file_path, file_name FROM realigned
"""


def realigned_csv_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse uploads with reordered columns, a different delimiter or no header using their detected layout."""
    lines = open_snapshot(spark, sf_dir).lines()
    return layouts.parse_records_by_layout(
        lines,
        layouts.filter_drifted_layouts(materialize(layouts.detect_file_layouts(lines))),
    )


SPELLING_VARIANTS_SQL = f"""
SELECT summary, group_value, first(group_value) OVER (
        PARTITION BY summary, nfc_normalize(lower(regexp_replace(trim(group_value, ' '), ' +', ' ', 'g')))
        ORDER BY total_orders DESC, group_value
    ) AS usual_spelling, total_orders, total_sales
FROM ({SILVER_SUMMARIES_SQL}) QUALIFY group_value <> usual_spelling
"""


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return regions and categories that are spelling variants of a more frequent value, with their sales."""
    return spellings.find_spelling_variants(
        materialize(summarize(open_snapshot(spark, sf_dir).silver()))
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(DISTINCT {name}) AS distinct_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM landing_orders GROUP BY {name})) AS top_value_rows,
    count(*) FILTER (regexp_full_match({name}::VARCHAR, ' *')) AS blank_count,
    (max(length({name}::VARCHAR)) FILTER (typeof({name}) = 'VARCHAR'))::INTEGER AS max_length
FROM landing_orders
""" for name in RECORD_FIELDS)


def landing_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and length for all ten landing columns, including unvalidated ones."""
    return upload_quality.column_profile(open_snapshot(spark, sf_dir).records())


REASON_TREND_SQL = """
SELECT etl_processed_at::DATE AS processed_date, reason, count(*) AS reject_count,
    count(*) FILTER (len(reasons) = 1) AS sole_reason_count, count(DISTINCT file_name) AS file_count
FROM (
    SELECT *, unnest(reasons) AS reason
    FROM (
        SELECT *, list_distinct([nullif(piece, '') FOR piece IN string_split(error_reason, '; ')]) AS reasons
        FROM quarantine_orders
    )
) GROUP BY ALL
"""


def quarantine_reason_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count quarantined records by processing date and rejection reason."""
    return rejects.compute_reject_reason_trend(
        open_snapshot(spark, sf_dir).quarantine()
    )


UNRESOLVED_REJECTS_SQL = """
FROM (
    SELECT order_id, count(*) AS reject_count, max(etl_processed_at) AS last_rejected_at,
        first(error_reason ORDER BY etl_processed_at DESC, error_reason) AS last_error_reason,
        (SELECT max(etl_processed_at) FROM silver_orders s WHERE s.order_id = q.order_id) AS last_accepted_at
    FROM quarantine_orders q WHERE order_id <> '' GROUP BY order_id
) WHERE last_accepted_at IS NULL OR last_accepted_at < last_rejected_at
"""


def unresolved_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders with no valid record since their last rejection, so that senders can resubmit them."""
    snapshot = open_snapshot(spark, sf_dir)
    return rejects.find_unresolved_rejects(snapshot.quarantine(), snapshot.silver())
