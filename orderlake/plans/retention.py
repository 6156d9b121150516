"""Data retention jobs: archive old order date partitions and erase the IDs of inactive customers."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderlake.functions.dates import as_utc, time_literal
from orderlake.operators.skew import lookup
from orderlake.operators.unions import union_all
from orderlake.plans.rewrites import stage_partition_rewrite
from orderlake.plans.runs import Run, StepListener, lake_run
from orderlake.session import run_concurrently
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import create_scratch_folder, write_and_read
from orderlake.sources.storage import Location
from orderlake.sources.table import Table

ERASED = "ERASED"

_MOVED = "moved"


class IncompleteCopyError(RuntimeError):
    """Raised when a killed job left unreadable partial output that may contain IDs the erasure cannot replace."""


def archive_silver(
    lake: Lake, before: date, on_step: StepListener | None = None
) -> DataFrame:
    """Move silver rows with an order date earlier than ``before`` to the archive and return row counts by date.

    Later partitions are not read. Late-arriving rows for an archived date are loaded into silver as usual and
    archived on the next run. The summaries cover both tables, so they need no update.
    """
    with lake_run(lake, f"archive-before-{before}", on_step=on_step) as run:
        if not run.resumed:
            expired_df = run.stage(
                _MOVED, lake.silver.read().filter(col("order_date") < before)
            )
            counts_df = run.keep_findings(
                expired_df.groupBy("order_date").agg(count("*").alias("archived_rows"))
            )
            stage_partition_rewrite(run, lake.silver, counts_df, expired_df.limit(0))
            run.stage_file_list(lake.archive)
        if run.has_staged(lake.silver.name):
            run.append(lake.archive, run.staged(_MOVED))
            run.rewrite(lake.silver)
    return run.findings()


def inactive_customers(df: DataFrame, before: datetime) -> DataFrame:
    """Return each ``customer_id`` whose latest row was processed earlier than ``before``.

    IDs are matched exactly. Null, empty and already erased IDs are excluded.
    """
    last_activity_df = df.groupBy("customer_id").agg(
        F.max("etl_processed_at").alias("last_stored_at")
    )
    should_erase = (col("last_stored_at") < time_literal(before)) & ~col(
        "customer_id"
    ).isin("", ERASED)
    return last_activity_df.filter(should_erase).select("customer_id")


def erase_customers(
    lake: Lake, before: datetime, on_step: StepListener | None = None
) -> DataFrame:
    """Replace the IDs found by ``inactive_customers`` with ``ERASED`` and return the number of customers erased.

    Covers silver, the archive, quarantine, their derived tables, audit reports and any data left under
    ``control/runs`` by earlier runs. No other values change, so the summaries remain valid. Source files
    in the landing folder are owned by upstream producers and are not modified.
    """
    with lake_run(
        lake, f"erase-before-{as_utc(before):%Y%m%dT%H%M%S.%f}", on_step=on_step
    ) as run:
        main_tables = [
            lake.silver,
            lake.archive,
            lake.quarantine,
            lake.current_orders,
            lake.distinct_records,
        ]
        if not run.resumed:
            copies = _find_customer_data_copies(lake)
            run.notes["copies"] = [copy.location.path for copy in copies]
            # Do not stage the IDs to erase, because a killed run leaves its staged data behind.
            with create_scratch_folder(lake.spark, "erasure") as scratch_folder:
                activity_df = union_all(
                    [
                        lake.history(),
                        lake.quarantine.read().select(
                            "customer_id", "etl_processed_at"
                        ),
                    ]
                )
                inactive_df = write_and_read(
                    inactive_customers(activity_df, before), scratch_folder / "due"
                )
                run.keep_findings(inactive_df.agg(count("*").alias("erased_customers")))
                run_concurrently(
                    lake.spark,
                    [
                        partial(_stage_erasure, run, table, inactive_df)
                        for table in (*main_tables, *copies)
                    ],
                )
        for table in main_tables:
            run.rewrite(table, table.clustered)
        for index, path in enumerate(run.notes["copies"]):
            if run.has_staged(name := f"copy-{index}"):
                run.rewrite(
                    Table(name, Location(lake.spark, path), run.staged(name).schema)
                )
    return run.findings()


def _find_customer_data_copies(lake: Lake) -> list[Table]:
    """Return the reports, findings and leftover staged datasets that have a ``customer_id`` column."""
    copies: list[Table] = []
    for folder in (
        *lake.reports.matching("*"),
        *lake.runs.matching("*/{findings,staged-*/rows}"),
    ):
        if (folder / "_temporary").exists():
            raise IncompleteCopyError(
                f"{folder.path} was left half written and cannot be checked; remove it first"
            )
        schema = lake.spark.read.parquet(folder.literal_path).schema
        if "customer_id" in schema.names:
            copies.append(Table(f"copy-{len(copies)}", folder, schema))
    return copies


def _stage_erasure(run: Run, table: Table, due: DataFrame) -> None:
    if table.exists():
        flagged_df = lookup(
            table.read(),
            due.withColumn("erased", lit(ERASED)),
            "customer_id",
            how="left",
        )
        redacted_df = flagged_df.withColumn(
            "customer_id", coalesce("erased", "customer_id")
        ).drop("erased")
        stage_partition_rewrite(
            run, table, flagged_df.filter(col("erased").isNotNull()), redacted_df
        )
