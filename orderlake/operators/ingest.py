"""Ingestion transforms: select unprocessed records, validate them, and build silver rows and ledger entries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from orderlake.functions.csv_text import extract_file_name
from orderlake.functions.dates import parse_order_date, time_literal
from orderlake.functions.evaluation import prevent_filter_pushdown
from orderlake.functions.orders import order_amount
from orderlake.functions.rules import ORDER_RULES, Rule, build_error_reason
from orderlake.operators.skew import lookup
from orderlake.schemas import QUARANTINE, SILVER

# Ledger status for a processed file, even if every row was rejected.
STATUS_SUCCESS = "SUCCESS"
# Ledger status for a file whose columns were mapped by header instead of by position.
REALIGNED = "REALIGNED"

PREVIEW_ROWS = 20
PREVIEW_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "quantity",
    "unit_price",
    "order_status",
    "batch_id",
    "error_reason",
)


def with_file_name(records: DataFrame) -> DataFrame:
    """Add a ``file_name`` column extracted from ``source_file_path``."""
    return records.withColumn("file_name", extract_file_name(col("source_file_path")))


def get_processed_file_names(ledger: DataFrame) -> DataFrame:
    """Return the distinct file names in the ledger. Loads skip these files regardless of status."""
    return ledger.select("file_name").distinct()


def filter_unprocessed(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return rows whose ``file_name`` is not in the ledger.

    The ledger keeps growing, so Spark decides whether to broadcast it based on its size. Even without a
    broadcast, the rows of a very large file are distributed across tasks.
    """
    unprocessed = lookup(
        df, get_processed_file_names(ledger), "file_name", how="left_anti"
    )
    return unprocessed.select(
        "file_name", *[name for name in df.columns if name != "file_name"]
    )


def classify_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each listed file as ``new``, ``loaded``, or ``replaced`` (re-uploaded after its last load)."""
    loads = ledger.groupBy("file_name").agg(
        F.max("processed_at").alias("last_processed_at")
    )
    state = (
        when(col("last_processed_at").isNull(), "new")
        .when(col("uploaded_at") > col("last_processed_at"), "replaced")
        .otherwise("loaded")
    )
    files = lookup(
        listing.withColumn("file_name", extract_file_name(col("file_path"))),
        loads,
        "file_name",
        how="left",
    )
    return files.select(
        "file_path",
        "file_name",
        "size_bytes",
        "last_processed_at",
        state.alias("state"),
    )


def with_derived_columns(records: DataFrame) -> DataFrame:
    """Add the parsed ``order_date_clean`` and the ``total_amount`` to all records, including rejected ones."""
    derived_columns = {
        "order_date_clean": parse_order_date(col("order_date")),
        "total_amount": order_amount(),
    }
    return records.withColumns(derived_columns)


def validate_records(
    records: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Add the derived columns and an ``error_reason`` listing every failed rule (empty for valid records)."""
    return with_derived_columns(records).withColumn(
        "error_reason", build_error_reason(rules)
    )


def with_processed_at(df: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Add the run timestamp as ``etl_processed_at``."""
    return df.withColumn(
        "etl_processed_at",
        time_literal(run_time) if isinstance(run_time, datetime) else run_time,
    )


def is_accepted() -> Column:
    """Return a predicate that is true if a validated row passed every rule. It is never null."""
    return col("error_reason") == ""


def accepted(validated: DataFrame) -> DataFrame:
    """Return rows that passed every validation rule."""
    return validated.withColumn(
        "error_reason", prevent_filter_pushdown(col("error_reason"))
    ).filter(is_accepted())


def rejected(validated: DataFrame) -> DataFrame:
    """Return rows that failed at least one validation rule."""
    return validated.filter(~is_accepted())


def silver_rows(validated: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Project accepted rows to the silver schema, replacing the raw date and path with the parsed date and name."""
    source_columns = {"order_date": "order_date_clean", "source_file": "file_name"}
    columns = [col(source_columns.get(name, name)).alias(name) for name in SILVER.names]
    return with_processed_at(accepted(validated), run_time).select(columns)


def quarantine_rows(validated: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Project rejected rows to the quarantine schema: raw values, lineage, derived columns and error reasons."""
    return with_processed_at(rejected(validated), run_time).select(QUARANTINE.names)


def build_ledger_entries(
    records: DataFrame, run_time: datetime, status: str = STATUS_SUCCESS
) -> DataFrame:
    """Build one entry per file and batch in ``records``, valid or not. A null ``batch_id`` gets its own entry."""
    audit_columns = {"processed_at": time_literal(run_time), "status": lit(status)}
    return records.select("file_name", "batch_id").distinct().withColumns(audit_columns)


def count_validation_results(validated: DataFrame, *keys: str) -> DataFrame:
    """Return ``total_rows`` and ``rejected_rows`` grouped by ``keys``."""
    return validated.groupBy(*keys).agg(
        count("*").alias("total_rows"), count_if(~is_accepted()).alias("rejected_rows")
    )


def count_ingest_rows(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return a single row with the landing, unprocessed, valid and invalid row counts.

    Rows are aggregated per file before the ledger join, so they are scanned once and only counts are shuffled.
    """
    loaded_files = get_processed_file_names(ledger).withColumn("loaded", lit(True))
    file_counts = count_validation_results(validated, "file_name").join(
        loaded_files, "file_name", "left"
    )
    is_new = col("loaded").isNull()
    total = col("total_rows")
    invalid = col("rejected_rows")
    counts = {
        "landing_rows": total,
        "unprocessed_rows": when(is_new, total),
        "valid_rows": when(is_new, total - invalid),
        "invalid_rows": when(is_new, invalid),
    }
    return file_counts.agg(
        *[coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in counts.items()]
    )


def reject_preview(validated: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``limit`` rejected rows, sorted by the preview columns for deterministic output."""
    sort_order = [asc_nulls_last(name) for name in PREVIEW_COLUMNS]
    return rejected(validated).select(*PREVIEW_COLUMNS).orderBy(sort_order).limit(limit)
