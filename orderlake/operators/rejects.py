"""Operators for rejected records: trends, unresolved orders, reject rates and repair."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    size,
    struct,
    trim,
    when,
)

from orderlake.functions.csv_text import ascii_lower
from orderlake.functions.dates import parse_order_date, truncate_to_hour, time_literal
from orderlake.functions.orders import ORDER_STATUSES
from orderlake.functions.rules import (
    ORDER_RULES,
    Rule,
    build_error_reason,
    split_reasons,
)
from orderlake.operators import ingest
from orderlake.operators.skew import lookup

# Date formats that are rejected during ingestion but can be parsed unambiguously.
REPAIRABLE_DATE_FORMATS = ("dd.MM.yyyy", "yyyy/MM/dd")

# Alert when an upload hour's reject rate exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 10


def compute_reject_reason_trend(quarantine: DataFrame) -> DataFrame:
    """Count rejects, single-reason rejects and affected files per load date and error reason."""
    return (
        quarantine.withColumn("reasons", split_reasons(col("error_reason")))
        .select(
            col("etl_processed_at").cast("date").alias("processed_date"),
            explode("reasons").alias("reason"),
            (size("reasons") == 1).alias("is_sole_reason"),
            "file_name",
        )
        .groupBy("processed_date", "reason")
        .agg(
            count("*").alias("reject_count"),
            count_if("is_sole_reason").alias("sole_reason_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )


def find_unresolved_rejects(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Return rejected orders that have not been accepted at or after their last rejection."""
    age = time_literal(datetime(1970, 1, 1)) - col("etl_processed_at")
    rejections = (
        quarantine.filter(col("order_id") != "")
        .groupBy("order_id")
        .agg(
            count("*").alias("reject_count"),
            F.max("etl_processed_at").alias("last_rejected_at"),
            F.min(struct(age.alias("age"), "error_reason"))["error_reason"].alias(
                "last_error_reason"
            ),
        )
    )
    matched_silver = lookup(
        silver, quarantine.select("order_id").distinct(), "order_id", how="left_semi"
    )
    acceptances = matched_silver.groupBy("order_id").agg(
        F.max("etl_processed_at").alias("last_accepted_at")
    )
    accepted_at = col("last_accepted_at")
    return rejections.join(acceptances, "order_id", "left").filter(
        accepted_at.isNull() | (accepted_at < col("last_rejected_at"))
    )


def repair_and_revalidate(
    quarantine: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Normalize each record's date and status, then revalidate it. ``as_stored`` preserves the original row."""
    date = trim("order_date")
    status = trim("order_status")
    status_matches = [
        when(ascii_lower(status) == name.lower(), name) for name in ORDER_STATUSES
    ]
    repaired = quarantine.withColumn(
        "as_stored", struct(*quarantine.columns)
    ).withColumns(
        {
            "order_date": coalesce(
                parse_order_date(date, REPAIRABLE_DATE_FORMATS).cast("string"), date
            ),
            "order_status": coalesce(*status_matches, status),
        }
    )
    return ingest.validate_records(repaired, rules)


def revalidate(silver: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate silver rows as landing records, keeping the stored amount and using the file name as the path."""
    landing_columns = {
        "file_name": col("source_file"),
        "source_file_path": col("source_file"),
        "order_date_clean": col("order_date"),
        "order_date": col("order_date").cast("string"),
    }
    return silver.withColumns(landing_columns).withColumn(
        "error_reason", build_error_reason(rules)
    )


def filter_still_rejected(revalidated: DataFrame) -> DataFrame:
    """Return the original quarantine rows for records that still fail validation after repair."""
    return ingest.rejected(revalidated).select("as_stored.*")


def count_by_upload_hour(validated: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each file's ``total_rows``, ``rejected_rows`` and ``upload_hour`` (null if not in ``listing``)."""
    file_counts = ingest.count_validation_results(
        validated, "source_file_path"
    ).withColumnRenamed("source_file_path", "file_path")
    upload_hour = truncate_to_hour(col("uploaded_at")).alias("upload_hour")
    return file_counts.join(listing, "file_path", "left").select(
        upload_hour, "total_rows", "rejected_rows"
    )


def compute_hourly_reject_rates(counts: DataFrame) -> DataFrame:
    """Sum counts per ``upload_hour`` and flag reject rates above the threshold. The result can be re-aggregated."""
    total = col("total_rows")
    rejects = col("rejected_rows")
    return (
        counts.groupBy("upload_hour")
        .agg(F.sum(total).alias("total_rows"), F.sum(rejects).alias("rejected_rows"))
        .withColumns(
            {
                "reject_rate": rejects / total,
                "alert": rejects * ALERT_RATE_DENOMINATOR > total,
            }
        )
    )
