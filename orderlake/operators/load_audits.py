"""Load audits: metrics per file and batch, and reconciliation of the tables against the ledger.

Rows are always aggregated per file before tables are combined, so a very large file costs no more to join
than a small one. Several audits take the output of ``profile_batches``; cache it to run them all from one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lead,
    length,
    lit,
    rtrim,
    shiftright,
    substr,
    when,
)

from orderlake.operators.ingest import get_processed_file_names
from orderlake.operators.unions import union_all

BATCH_KEY = ("source_file", "batch_id")

# A run's write steps, in execution order.
_QUARANTINE, _SILVER, _LEDGER = range(3)

# Batch numbers have at most 18 digits and so fit into 60 bits.
_MAX_BATCH_DIGITS, _BATCH_BITS = 18, 60


def profile_batches(silver: DataFrame) -> DataFrame:
    """Aggregate row counts, totals, and order date and processing time ranges per file and batch."""
    return silver.groupBy(*BATCH_KEY).agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("total_sales"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.min("etl_processed_at").alias("first_processed_time"),
        F.max("etl_processed_at").alias("last_processed_time"),
    )


def batch_row_counts(profile: DataFrame) -> DataFrame:
    """Return row counts per file and batch, sorted by file."""
    return profile.select(*BATCH_KEY, "row_count").orderBy(*BATCH_KEY)


def batch_load_profile(profile: DataFrame) -> DataFrame:
    """Return row counts, order date ranges and processing times per file and batch, in load order."""
    return profile.drop("total_quantity", "total_sales").orderBy(
        "first_processed_time", *BATCH_KEY
    )


def batch_processing_times(profile: DataFrame) -> DataFrame:
    """Return row counts and processing times per file and batch, in load order."""
    return batch_load_profile(profile).drop("min_order_date", "max_order_date")


def batch_sales_totals(profile: DataFrame) -> DataFrame:
    """Return order, quantity and sales totals and the earliest processing time per file and batch, sorted by file."""
    return profile.select(
        *BATCH_KEY,
        col("row_count").alias("total_orders"),
        "total_quantity",
        "total_sales",
        col("first_processed_time").alias("processed_time"),
    ).orderBy(*BATCH_KEY)


def latest_batch(profile: DataFrame) -> DataFrame:
    """Return the last loaded file and batch. A run's files share a timestamp, so the highest batch key breaks ties."""
    load_times = profile.select(
        *BATCH_KEY, col("last_processed_time").alias("latest_processed_time")
    )
    return load_times.orderBy(
        [desc(name) for name in ("latest_processed_time", *BATCH_KEY)]
    ).limit(1)


def ledger_history(ledger: DataFrame) -> DataFrame:
    """Return all ledger entries, oldest first."""
    entries = ledger.select("file_name", "batch_id", "status", "processed_at")
    return entries.orderBy("processed_at", "file_name", asc_nulls_last("batch_id"))


def processed_file_count(ledger: DataFrame) -> DataFrame:
    """Count the distinct files in the ledger."""
    return ledger.agg(count_distinct("file_name").alias("total_processed_files"))


def silver_ledger_compare(profile: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each batch's silver row count with its file's ledger status and timestamp (null if unmatched).

    The join key is the file name alone and the count includes join fan-out, so two entries with the same
    timestamp double a file's count. Use ``batch_row_counts`` for the actual counts. The fan-out is computed by
    multiplication, without materializing the joined rows.
    """
    entry_counts = ledger.groupBy(
        col("file_name").alias("source_file"), "status", "processed_at"
    ).agg(count("*").alias("entries"))
    joined_row_count = col("row_count") * coalesce("entries", lit(1))
    return (
        profile.join(entry_counts, "source_file", "left")
        .select(
            *BATCH_KEY,
            joined_row_count.alias("silver_row_count"),
            "status",
            "processed_at",
        )
        .orderBy(*BATCH_KEY, "processed_at")
    )


def files_missing_from_ledger(silver: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files in ``silver`` (or its batch profile) with no ledger entry, which indicates an interrupted run."""
    ledger_files = get_processed_file_names(ledger).toDF("source_file")
    return (
        silver.select("source_file")
        .distinct()
        .join(ledger_files, "source_file", "left_anti")
    )


def files_missing_from_silver(silver: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files in the ledger with no rows in ``silver`` (or its batch profile), such as fully rejected files."""
    silver_files = silver.select(col("source_file").alias("file_name")).distinct()
    return get_processed_file_names(ledger).join(silver_files, "file_name", "left_anti")


def count_rows_by_file(silver: DataFrame, **other_tables: DataFrame) -> DataFrame:
    """Return one row per ``file_name`` in any input table, with a ``<table>_rows`` count for each table.

    ``total_sales`` and ``loaded_twice`` describe the file's silver rows, and are null if it has none.
    """
    table_counts = [
        silver.groupBy(col("source_file").alias("file_name")).agg(
            count("*").alias("silver_rows"),
            F.sum("total_amount").alias("total_sales"),
            (F.min("etl_processed_at") < F.max("etl_processed_at")).alias(
                "loaded_twice"
            ),
        ),
        *[
            df.groupBy("file_name").agg(count("*").alias(f"{table}_rows"))
            for table, df in other_tables.items()
        ],
    ]
    count_exprs = [
        coalesce(F.sum(f"{table}_rows"), lit(0)).alias(f"{table}_rows")
        for table in ("silver", *other_tables)
    ]
    return (
        union_all(table_counts)
        .groupBy("file_name")
        .agg(
            *count_exprs,
            F.sum("total_sales").alias("total_sales"),
            bool_or("loaded_twice").alias("loaded_twice"),
        )
    )


def file_reconciliation(
    records: DataFrame, silver: DataFrame, quarantine: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Reconcile each file across landing, silver, quarantine and the ledger, and report its first failed check."""
    count_columns = ("landing_rows", "silver_rows", "quarantine_rows", "ledger_rows")
    landing_count, silver_count, quarantine_count, ledger_count = map(
        col, count_columns
    )
    status = (
        when(silver_count + quarantine_count + ledger_count == 0, "waiting")
        .when(ledger_count == 0, "unrecorded")
        .when(col("loaded_twice"), "loaded_twice")
        .when(
            (landing_count != 0) & (landing_count != silver_count + quarantine_count),
            "count_differs",
        )
        .when(silver_count == 0, "nothing_accepted")
        .otherwise("ok")
    )
    file_counts = count_rows_by_file(
        silver, landing=records, quarantine=quarantine, ledger=ledger
    )
    return file_counts.select("file_name", *count_columns, status.alias("verdict"))


def build_run_history(
    silver: DataFrame, quarantine: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return write counts for each past run, oldest first. Runs with no ledger entries are marked ``interrupted``.

    A loader may timestamp its three writes separately, so writes are matched by file rather than by time proximity.
    Each silver timestamp defines a run. A quarantine write is assigned to the silver write that follows it for one
    of its files, and a ledger write to the write that precedes it. Unmatched writes count as separate runs.
    """
    step = col("step")
    written_at = col("written_at")
    counts = {
        _QUARANTINE: quarantine.groupBy("file_name", "etl_processed_at").count(),
        _SILVER: silver.groupBy("source_file", "etl_processed_at").count(),
        _LEDGER: ledger.select("file_name", "processed_at", lit(1)).distinct(),
    }
    file_window = Window.partitionBy("file_name").orderBy(written_at, step)
    precedes_silver_write = (step == _QUARANTINE) & (
        lead(step).over(file_window) == _SILVER
    )
    follows_data_write = (step == _LEDGER) & (lag(step).over(file_window) != _LEDGER)
    metrics = {
        "accepted_rows": _SILVER,
        "rejected_rows": _QUARANTINE,
        "recorded_files": _LEDGER,
    }
    return (
        union_all(
            df.toDF("file_name", "written_at", "n").withColumn("step", lit(step_id))
            for step_id, df in counts.items()
        )
        .withColumn(
            "next_at", when(precedes_silver_write, lead(written_at).over(file_window))
        )
        .withColumn(
            "last_at", when(follows_data_write, lag(written_at).over(file_window))
        )
        .groupBy(step, written_at)
        .agg(
            F.sum("n").alias("n"),
            coalesce(F.min("next_at"), F.max("last_at"), written_at).alias("run"),
        )
        .groupBy("run")
        .agg(
            F.min(written_at).alias("started_at"),
            F.max(written_at).alias("finished_at"),
            *[
                F.sum(when(step == step_id, col("n")).otherwise(0)).alias(name)
                for name, step_id in metrics.items()
            ],
        )
        .select(
            "started_at",
            "finished_at",
            *metrics,
            (col("recorded_files") == 0).alias("interrupted"),
        )
        .orderBy("started_at")
    )


def batch_sequence_gaps(ledger: DataFrame, block_bits: int = 20) -> DataFrame:
    """Return the missing ranges between each sender's minimum and maximum batch numbers.

    A batch ID is a prefix followed by a sequence number. Batches may be skewed towards one sender, so to avoid a
    single-task sort, gaps are found hierarchically: within blocks of numbers, then between the blocks of each
    larger block. No window partition holds more than 2 ** ``block_bits`` rows.
    """
    batch_id = col("batch_id")
    prefix = rtrim(batch_id, lit("0123456789"))
    digits = substr(batch_id, length(prefix) + 1)
    ranges = (
        ledger.filter(length(digits).between(1, _MAX_BATCH_DIGITS))
        .select(prefix.alias("batch_prefix"), digits.try_cast("long").alias("low"))
        .distinct()
        .withColumn("high", col("low"))
    )
    gaps = []
    for shift in [*range(block_bits, _BATCH_BITS, block_bits), _BATCH_BITS]:
        ranges = ranges.withColumn("block", shiftright("low", shift))
        next_low = lead("low").over(
            Window.partitionBy("batch_prefix", "block").orderBy("low")
        )
        gap_bounds = {"first_missing": col("high") + 1, "last_missing": next_low - 1}
        gaps.append(ranges.withColumns(gap_bounds).select("batch_prefix", *gap_bounds))
        ranges = ranges.groupBy("batch_prefix", "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        union_all(gaps)
        .withColumn("missing_count", col("last_missing") - col("first_missing") + 1)
        .filter(col("missing_count") > 0)
    )
