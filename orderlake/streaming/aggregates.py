"""Streaming aggregations. None uses a watermark, so a late row always updates its group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct, window
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.orders import CANCELLED, status_from_rank
from orderlake.operators import ingest, rejects, summaries
from orderlake.operators.order_versions import latest, with_update_time
from orderlake.operators.unions import union_all
from orderlake.plans.gold import store_summaries
from orderlake.plans.runs import Run, StepListener, has_finished, open_run
from orderlake.session import cached
from orderlake.sources.catalog import refresh_tables
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize
from orderlake.sources.table import Table
from orderlake.streaming.runner import LakeStream, start_silver_aggregate_stream

# Minimum number of micro-batches between compactions of the changes into the base partition.
FOLD_INTERVAL = 16
# Estimated cost of opening one micro-batch's files, in equivalent bytes scanned.
_FILE_OPEN_COST_BYTES = 4 * 2**20


def start_sales_summaries(
    lake: Lake, silver: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the three sales summaries over all rows received from the ``silver`` stream.

    The state is one row per date, region and category, regardless of order count. The archive is aggregated
    once at startup, since archiving rows stops the stream.
    """
    archive_totals = (
        [materialize(summaries.aggregate_finest_grain(lake.archive.read()))]
        if lake.archive.exists()
        else []
    )

    def write_batch(totals: DataFrame) -> None:
        store_summaries(lake, summaries.roll_up(union_all([totals, *archive_totals])))
        refresh_tables(lake)

    return start_silver_aggregate_stream(
        lake,
        "sales-summaries",
        summaries.aggregate_finest_grain(silver),
        write_batch,
        interval,
    )


def start_hourly_updates(
    lake: Lake, silver: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``hourly_updates``: updates, cancellations and sales per region and event hour.

    Rows without a parseable update time are dropped. The state is one row per region and hour.
    """
    hourly_totals = (
        with_update_time(silver)
        .groupBy(window("updated_at", "1 hour"), "region")
        .agg(
            count("*").alias("update_count"),
            count_if(col("order_status") == CANCELLED).alias("cancelled_count"),
            F.sum("total_amount").alias("total_sales"),
        )
        .withColumn("window_start", col("window.start"))
    )

    def write_batch(totals: DataFrame) -> None:
        with cached(totals):
            lake.hourly_updates.overwrite(totals)

    return start_silver_aggregate_stream(
        lake, "hourly-updates", hourly_totals, write_batch, interval
    )


def start_reject_monitor(
    lake: Lake,
    records: DataFrame,
    interval: str | None = None,
    listing: DataFrame | None = None,
    on_step: StepListener | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``hourly_rejects``: the reject rate per upload hour, with an alert.

    Upload times come from ``listing``, which defaults to a new landing folder listing for each micro-batch. Each
    micro-batch is aggregated by file before the join with the listing, then merged into the stored counts.
    """
    stream = LakeStream(lake, "reject-monitor")
    table = lake.hourly_rejects

    def merge_counts(run: Run, batch_df: DataFrame) -> None:
        if not run.resumed:
            counts = rejects.count_by_upload_hour(
                batch_df, lake.landing.listing() if listing is None else listing
            )
            existing_counts = table.read().select(counts.columns)
            run.stage_rewrite(
                table,
                rejects.compute_hourly_reject_rates(
                    counts.unionByName(existing_counts)
                ),
            )
        run.rewrite(table)

    validated = ingest.validate_records(records, lake.rules).select(
        "source_file_path", "error_reason"
    )
    return stream.start(validated, stream.as_runs(merge_counts, on_step), interval)


def start_order_statuses(
    lake: Lake,
    records: DataFrame,
    interval: str | None = None,
    on_step: StepListener | None = None,
) -> StreamingQuery:
    """Start a query that tracks each order's latest status and accepted record count for ``order_statuses``.

    Each micro-batch writes only its changed orders, as a partition of ``status_changes``. Once the changes cost
    more to read than the oldest partition, all partitions are compacted into one, which bounds write amplification.
    """
    stream = LakeStream(lake, "status-changes")
    table = lake.status_changes
    orders = (
        with_update_time(ingest.accepted(ingest.validate_records(records, lake.rules)))
        .groupBy("order_id")
        .agg(latest().alias("latest"), count("*").alias("record_count"))
        .withColumn("order_status", status_from_rank(col("latest.status_rank")))
        .select("order_id", "order_status", "latest.updated_at", "record_count")
    )

    def compact(run: Run, batch_id: int) -> None:
        if not run.resumed and _needs_compaction(table):
            run.stage_rewrite(
                table,
                order_statuses(lake).withColumn(
                    "micro_batch", lit(batch_id - 1).cast("long")
                ),
            )
        run.rewrite(table)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        # An interrupted compaction resumes here, since Spark replays the same micro-batch.
        runs_folder = stream.folder / "runs"
        run_key = f"{stream.id}-{batch_id}"
        if (
            batch_id
            and batch_id % FOLD_INTERVAL == 0
            and not has_finished(runs_folder, "fold", run_key)
        ):
            with open_run(runs_folder, "fold", key=run_key, on_step=on_step) as run:
                compact(run, batch_id)
        table.overwrite_partitions(batch_df.withColumn("micro_batch", lit(batch_id)))

    return stream.start(orders, upsert, interval, "update", large_state=True)


def order_statuses(lake: Lake) -> DataFrame:
    """Return the latest row per order from ``start_order_statuses``: the one with the highest ``record_count``."""
    latest_change = F.max(struct("record_count", "order_status", "updated_at")).alias(
        "newest"
    )
    orders = lake.status_changes.read().groupBy("order_id").agg(latest_change)
    return orders.select(
        "order_id", "newest.order_status", "newest.updated_at", "newest.record_count"
    )


def _needs_compaction(table: Table) -> bool:
    costs = (
        table.data_files()
        .groupBy("micro_batch")
        .agg((F.sum("length") + _FILE_OPEN_COST_BYTES).alias("cost"))
    )
    return bool(costs.agg(F.sum("cost") > 2 * min_by("cost", "micro_batch")).first()[0])
