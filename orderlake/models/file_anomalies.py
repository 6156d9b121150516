"""Detect anomalous uploads by comparing them with previously loaded files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    hypot,
    inline,
    least,
    lit,
    log,
    max_by,
    percentile_approx,
    sqrt,
    struct,
    unix_date,
    when,
    xxhash64,
)

from orderlake.functions.orders import is_finite
from orderlake.functions.rules import ORDER_RULES, REASON_SEPARATOR, Rule
from orderlake.operators import ingest
from orderlake.operators.skew import lookup
from orderlake.schemas import RECORD_FIELDS
from orderlake.sources.scratch import materialize

ALERT_THRESHOLD = 5.0

# Converts the interquartile range to the standard deviation of a normal distribution.
_IQR_PER_STDDEV = 1.349
# A price is extreme if it is above or below its category's geometric mean by more than this factor.
_EXTREME_PRICE_FACTOR = 20
# A row dated more than this many days from its file's most frequent order date is a date outlier.
_DATE_OUTLIER_DAYS = 7


def detect_file_anomalies(
    silver: DataFrame,
    quarantine: DataFrame,
    new_records: DataFrame,
    rules: Sequence[Rule] = ORDER_RULES,
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return one row per new file with an ``anomaly_score``, an ``alert`` flag and the ``unusual`` metrics behind it.

    The metrics cover row count, record duplication, the failure rate of each rule, date outliers and prices
    relative to each category's baseline. They also include the delay in days from a file's most frequent
    order date to its load time, or to ``uploaded_at`` for ``new_records``.

    Each metric gets a robust z-score against the median of historical files, with the scale widened by the
    sampling error expected for the file's size. A file's score is its largest absolute z-score, or 0 without history.
    """
    metrics = materialize(
        _compute_file_metrics(
            _count_by_file_and_date(silver, quarantine, new_records, rules), rules
        )
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75])
    baseline = (
        metrics.filter(~col("is_new"))
        .groupBy("measure")
        .agg(
            quartiles[1].alias("usual"),
            ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread"),
        )
    )

    row_count = col("row_count")
    median = col("usual")
    score = col("score")
    sampling_error = when(
        col("is_share"), sqrt(median * (1 - median) / row_count) + 1 / row_count
    ).otherwise(0.0)
    scale = hypot(greatest("spread", "least_spread"), sampling_error)
    reason = concat("measure", when(score > 0, " high").otherwise(" low"))
    reasons = array_sort(collect_list(when(F.abs(score) > alert_threshold, reason)))
    return (
        lookup(metrics.filter("is_new"), baseline, "measure", how="left")
        .withColumn("score", coalesce((col("value") - median) / scale, lit(0.0)))
        .groupBy("file_name", "row_count", "rejected_rows")
        .agg(
            F.max(F.abs(score)).alias("anomaly_score"),
            array_join(reasons, REASON_SEPARATOR).alias("unusual"),
        )
        .withColumn("alert", col("anomaly_score") > alert_threshold)
    )


def _count_by_file_and_date(
    silver: DataFrame,
    quarantine: DataFrame,
    new_records: DataFrame,
    rules: Sequence[Rule],
) -> DataFrame:
    """Compute additive counts per file and order date for both historical and new files."""
    record_hash = xxhash64(
        *[name for name in RECORD_FIELDS if name != "order_date"], "order_date_clean"
    ).alias("record")
    arrival_day = unix_date(col("etl_processed_at").cast("date")).alias("arrival")
    columns = (
        "file_name",
        "order_date_clean",
        "product_category",
        "unit_price",
        "error_reason",
        record_hash,
        arrival_day,
    )
    accepted = silver.withColumnsRenamed(
        {"source_file": "file_name", "order_date": "order_date_clean"}
    )
    history = (
        accepted.withColumn("error_reason", lit(""))
        .select(*columns)
        .unionByName(quarantine.select(*columns))
    )
    incoming = ingest.with_processed_at(
        ingest.validate_records(new_records, rules), col("uploaded_at")
    ).select(*columns)
    records = history.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )

    log_price = when(is_finite(col("unit_price")), log("unit_price"))
    baseline_prices = materialize(
        silver.groupBy("product_category").agg(avg(log_price).alias("usual_log_price"))
    )
    log_price_ratio = col("markup")
    limit = math.log(_EXTREME_PRICE_FACTOR)
    return (
        lookup(records, baseline_prices, "product_category", how="left")
        .withColumn("markup", coalesce(log_price - col("usual_log_price"), lit(0.0)))
        .groupBy("is_new", "file_name", unix_date("order_date_clean").alias("day"))
        .agg(
            count("*").alias("rows"),
            approx_count_distinct("record", 0.1).alias("records"),
            F.min("arrival").alias("arrival"),
            count_if(~ingest.is_accepted()).alias("rejected"),
            *[
                count_if(col("error_reason").contains(rule.message)).alias(
                    f"bad_{rule.name}"
                )
                for rule in rules
            ],
            count_if(F.abs(log_price_ratio) > limit).alias("extreme_price"),
            F.sum(least(greatest(log_price_ratio, lit(-limit)), lit(limit))).alias(
                "markup"
            ),
        )
    )


def _compute_file_metrics(daily_counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per file and metric. The ``least_spread`` floor prevents false alerts on a low-variance history."""
    day, row_count = col("day"), F.sum("rows")
    modal_day = max_by(day, when(day.isNotNull(), struct("rows", day)))
    days_from_mode = F.abs(
        day - modal_day.over(Window.partitionBy("is_new", "file_name"))
    )

    def build_metric(
        name: str, value: Column, min_stddev: Column, is_proportion: bool = False
    ) -> Column:
        fields = {
            "measure": lit(name),
            "value": value,
            "least_spread": min_stddev,
            "is_share": lit(is_proportion),
        }
        return struct(*[column.alias(field) for field, column in fields.items()])

    count_columns = [
        "rejected",
        *[f"bad_{rule.name}" for rule in rules],
        "extreme_price",
        "off_date",
    ]
    metrics = [
        build_metric("size", log(row_count), lit(0.2)),
        build_metric(
            "price_level", F.sum("markup") / row_count, 0.05 + 1 / sqrt(row_count)
        ),
        build_metric("repeats", log(row_count / F.sum("records")), lit(0.12)),
        build_metric("delay", (F.min("arrival") - modal_day).cast("double"), lit(2.0)),
        *[
            build_metric(
                f"{name}_share", F.sum(name) / row_count, lit(0.005), is_proportion=True
            )
            for name in count_columns
        ],
    ]
    return (
        daily_counts.withColumn(
            "off_date",
            when(days_from_mode > _DATE_OUTLIER_DAYS, col("rows")).otherwise(0),
        )
        .groupBy("is_new", "file_name")
        .agg(
            row_count.alias("row_count"),
            F.sum("rejected").alias("rejected_rows"),
            array(*metrics).alias("measures"),
        )
        .select("is_new", "file_name", "row_count", "rejected_rows", inline("measures"))
    )
