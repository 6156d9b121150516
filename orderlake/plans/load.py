"""Incremental load of new CSV files into the quarantine, silver, summary and ledger tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error

from orderlake.operators import ingest
from orderlake.plans.gold import publish_summaries, stage_summary_merge
from orderlake.plans.runs import Run, StepListener, lake_run
from orderlake.session import cached
from orderlake.sources.lake import Lake
from orderlake.sources.table import Table

log = logging.getLogger(__name__)

VALIDATED = "checked"


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one run. ``landing_rows`` includes already loaded files and is only computed on request."""

    run_time: datetime
    accepted_rows: int
    rejected_rows: int
    landing_rows: int | None = None

    @property
    def new_rows(self) -> int:
        return self.accepted_rows + self.rejected_rows


def load_new_files(
    lake: Lake,
    run_time: datetime | None = None,
    merge_summaries: bool = False,
    on_step: StepListener | None = None,
    count_landing: bool = False,
) -> list[LoadReport]:
    """Load landing files whose names are not in the ledger and return one report per run.

    A load normally takes one run. With no new records, no run is published and nothing is written.
    An interrupted load is resumed first, as an additional run. New files are parsed once and already loaded
    files are not opened. The ledger is written last, followed by a catalog refresh if the lake is registered.

    By default, summaries are rebuilt from all of silver. ``merge_summaries`` instead merges the new rows into
    the existing summaries, if any. This avoids a full scan but assumes the summaries are up to date.

    ``count_landing`` also reads already loaded files to count all landing records, and always produces a report.
    """
    with lake_run(lake, "load", run_time, on_step=on_step) as run:
        has_rows = run.resumed or _stage_new_records(run, lake, merge_summaries)
        reports = [publish_load(run, lake)] if has_rows else []
    if run.resumed:
        reports += load_new_files(lake, run_time, merge_summaries, on_step)
    if not count_landing:
        return reports
    landing_rows = lake.landing.records().count()
    return [
        replace(report, landing_rows=landing_rows)
        for report in reports or [LoadReport(run.time, 0, 0)]
    ]


def _stage_new_records(run: Run, lake: Lake, merge_summaries: bool) -> bool:
    """Validate and stage new records in chunks. Return whether any were found."""
    chunks = lake.landing.new_records(recorded_files(lake.ledger.read()))
    validated_chunks = (
        ingest.validate_records(chunk, lake.rules)
        for chunk in chunks
        if chunk.select().take(1)
    )
    if (first_chunk := next(validated_chunks, None)) is None:
        log.info("no new records in %s", lake.landing.location.path)
        return False
    staged_df = run.stage(VALIDATED, first_chunk, validated_chunks)
    if merge_summaries and all(table.exists() for table in lake.summaries.values()):
        stage_summary_merge(run, lake, ingest.silver_rows(staged_df, run.time))
    return True


def recorded_files(ledger_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ledger's file names and ``extra_cols``. A null name fails the job to prevent duplicate loads."""
    null_name_error = raise_error(lit("the ledger has an entry without file_name"))
    return ledger_df.select(
        coalesce("file_name", null_name_error).alias("file_name"), *extra_cols
    )


def publish_rows(run: Run, lake: Lake, loaded_at: Column | None = None) -> LoadReport:
    """Append the run's staged ``VALIDATED`` rows to quarantine and silver, skipping empty writes.

    ``loaded_at`` sets the processing timestamp and defaults to the run time.
    """
    validated_df = run.staged(VALIDATED)
    loaded_at = run.time if loaded_at is None else loaded_at
    total_count, rejected_count = ingest.count_validation_results(validated_df).first()
    report = LoadReport(run.time, total_count - rejected_count, rejected_count)
    log.info(
        "%d new rows: %d accepted, %d rejected",
        report.new_rows,
        report.accepted_rows,
        report.rejected_rows,
    )
    if report.rejected_rows:
        run.append(lake.quarantine, ingest.quarantine_rows(validated_df, loaded_at))
    if report.accepted_rows:
        run.append(lake.silver, ingest.silver_rows(validated_df, loaded_at))
    return report


def publish_load(
    run: Run, lake: Lake, status: str = ingest.STATUS_SUCCESS
) -> LoadReport:
    """Publish the run's staged ``VALIDATED`` rows, update the summaries, then record the files in the ledger."""
    report = publish_rows(run, lake)
    publish_summaries(run, lake)
    run.append(
        lake.ledger,
        ingest.build_ledger_entries(run.staged(VALIDATED), run.time, status),
        stamp="processed_at",
    )
    return report


def append_if_not_empty(table: Table, df: DataFrame) -> None:
    """Append ``df`` in a single write outside a run. Skip the write if it is empty."""
    with cached(df):
        if not df.isEmpty():
            table.append(df)
