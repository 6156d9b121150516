"""Repair jobs for previously loaded data. Each job is restartable and returns a report of its changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, max_by, when

from orderlake.functions.dates import as_utc, time_literal
from orderlake.functions.rules import Rule
from orderlake.operators import ingest
from orderlake.operators.duplicates import find_superseded_loads
from orderlake.operators.layouts import (
    get_drifted_file_names,
    detect_file_layouts,
    parse_records_by_layout,
)
from orderlake.operators.load_audits import count_rows_by_file
from orderlake.operators.rejects import (
    repair_and_revalidate,
    revalidate,
    filter_still_rejected,
)
from orderlake.operators.skew import lookup
from orderlake.plans.gold import publish_summaries
from orderlake.plans.load import VALIDATED, publish_load, recorded_files
from orderlake.plans.rewrites import stage_delete, stage_partition_rewrite
from orderlake.plans.runs import Run, StepListener, lake_run
from orderlake.session import run_concurrently
from orderlake.sources.lake import Lake
from orderlake.sources.table import Table

_RELOADED, _FAILING = "reloaded", "failing"
# Maps each per-file metric column to its prefix in the before/after reports.
_METRIC_PREFIXES = {
    "silver_rows": "silver",
    "total_sales": "sales",
    "quarantine_rows": "quarantine",
    "ledger_rows": "ledger",
}


def replay_quarantine(
    lake: Lake, run_time: datetime | None = None, on_step: StepListener | None = None
) -> DataFrame:
    """Move quarantined records to silver if they pass validation after date and status normalization.

    All other records remain in quarantine unchanged. Returns the rows added to silver.
    """
    with lake_run(lake, "replay-quarantine", run_time, on_step=on_step) as run:
        if not run.resumed:
            revalidated_df = repair_and_revalidate(lake.quarantine.read(), lake.rules)
            if not run.keep_findings(
                ingest.silver_rows(revalidated_df, run.time)
            ).isEmpty():
                run.stage_rewrite(
                    lake.quarantine, filter_still_rejected(revalidated_df)
                )
        if run.has_staged(lake.quarantine.name):
            run.append(
                lake.replays, run.findings().select("etl_processed_at").distinct()
            )
            run.append(lake.silver, run.findings())
            run.rewrite(lake.quarantine)
            publish_summaries(run, lake)
    return run.findings()


def revalidate_silver(
    lake: Lake,
    rules: Sequence[Rule] | None = None,
    run_time: datetime | None = None,
    on_step: StepListener | None = None,
) -> DataFrame:
    """Move silver rows that fail any of ``rules`` (default: the lake's current rules) to quarantine.

    Other rows are unchanged, including other versions of the same order. Returns moved row counts by error reason.
    """
    with lake_run(lake, "revalidate", run_time, on_step=on_step) as run:
        if not run.resumed:
            validated_df = revalidate(
                lake.silver.read(), lake.rules if rules is None else rules
            )
            invalid_df = run.stage(
                _FAILING, ingest.quarantine_rows(validated_df, run.time)
            )
            run.keep_findings(
                invalid_df.groupBy("error_reason").agg(count("*").alias("moved_rows"))
            )
            affected_dates_df = invalid_df.select(
                col("order_date_clean").alias("order_date")
            )
            valid_df = validated_df.filter(ingest.is_accepted()).withColumn(
                "order_date", col("order_date_clean")
            )
            stage_partition_rewrite(
                run,
                lake.silver,
                affected_dates_df,
                valid_df.select(lake.silver.schema.names),
            )
            run.stage_file_list(lake.quarantine)
        if run.has_staged(lake.silver.name):
            run.append(lake.quarantine, run.staged(_FAILING))
            run.rewrite(lake.silver)
            publish_summaries(run, lake)
    return run.findings()


def remove_double_loads(lake: Lake, on_step: StepListener | None = None) -> DataFrame:
    """Deduplicate files loaded into silver more than once, keeping the latest load of each.

    Rows added later by ``replay_quarantine`` do not count as a load and are retained.

    Returns one row per affected file with the removed totals and the remaining row count.
    """
    with lake_run(lake, "remove-double-loads", on_step=on_step) as run:
        if not run.resumed:
            superseded_df = run.keep_findings(
                find_superseded_loads(lake.history(), lake.replays.read())
            )
            _stage_removal(
                run,
                lake,
                superseded_df.select(
                    col("source_file").alias("file_name"), "etl_processed_at"
                ),
            )
        if run.has_staged(lake.silver.name) or run.has_staged(lake.archive.name):
            _publish_removal(run, lake)
            publish_summaries(run, lake)

    removed_totals_df = (
        run.findings()
        .groupBy("source_file", "kept_processed_at")
        .agg(
            (count("*") + 1).alias("load_count"),
            F.sum("row_count").alias("rows_removed"),
            F.sum("total_sales").alias("sales_removed"),
        )
    )
    retained_counts_df = (
        lake.history().groupBy("source_file").agg(count("*").alias("rows_kept"))
    )
    return removed_totals_df.join(retained_counts_df, "source_file").select(
        "source_file",
        "load_count",
        "kept_processed_at",
        "rows_kept",
        "rows_removed",
        "sales_removed",
    )


def repair_interrupted_runs(
    lake: Lake,
    run_time: datetime | None = None,
    records: DataFrame | None = None,
    on_step: StepListener | None = None,
) -> DataFrame:
    """Roll back and reload files that have stored rows but no ledger entry.

    Such files result from a crash in a loader with no run record, and the next load would duplicate their rows.
    They are reloaded from ``records`` (default: the landing folder). If a source file is missing, its rows
    are retained. Returns one row per file with the ``action`` taken and the row counts before and after.
    """
    with lake_run(lake, "repair-interrupted", run_time, on_step=on_step) as run:
        if not run.resumed:
            counts_df = _get_stored_file_totals(lake).select(
                "file_name", "silver_rows", "quarantine_rows"
            )
            orphan_df = run.stage(
                "unrecorded",
                ingest.filter_unprocessed(
                    counts_df, recorded_files(lake.ledger.read())
                ),
            )
            reloaded_df = _stage_reload(
                run,
                lake,
                _get_landing_records(lake, records, orphan_df.select("file_name")),
            )
            actions_df = reloaded_df.withColumn("action", lit("reloaded"))
            run.keep_findings(
                orphan_df.join(actions_df, "file_name", "left").fillna(
                    "source_missing", "action"
                )
            )
        _publish_reload(run, lake)

    return _compare_file_totals(
        run.findings(), _get_stored_file_totals(lake, ledger=lake.ledger.read())
    ).select(
        "file_name",
        "action",
        "silver_before",
        "quarantine_before",
        "silver_after",
        "quarantine_after",
        "ledger_after",
    )


def reload_replaced_files(
    lake: Lake,
    run_time: datetime | None = None,
    listing: DataFrame | None = None,
    records: DataFrame | None = None,
    on_step: StepListener | None = None,
) -> DataFrame:
    """Replace the stored rows of files that were re-uploaded under the same name after being loaded.

    The incremental load skips these files. ``listing`` and ``records`` default to the landing folder. Files with
    no records are ignored. Returns one row per file with its row counts and sales before and after.
    """
    with lake_run(lake, "reload-replaced", run_time, on_step=on_step) as run:
        if not run.resumed:
            states_df = ingest.classify_files(
                lake.landing.listing() if listing is None else listing,
                lake.ledger.read(),
            )
            paths_df = states_df.filter(col("state") == "replaced").select(
                col("file_path").alias("source_file_path")
            )
            _stage_replacement(
                run,
                lake,
                _get_landing_records(lake, records, run.stage("replaced", paths_df)),
            )
        _publish_reload(run, lake)
    return _replacement_report(run, lake)


def reload_drifted_files(
    lake: Lake, run_time: datetime | None = None, on_step: StepListener | None = None
) -> DataFrame:
    """Reload files with reordered columns, a different delimiter or no header, using their detected layout.

    The reparsed records replace any rows already loaded from these files, and the ledger marks the files as
    realigned. Returns one row per file with its row counts and sales before and after.
    """
    with lake_run(lake, "reload-drifted", run_time, on_step=on_step) as run:
        if not run.resumed:
            status_df = (
                lake.ledger.read()
                .groupBy("file_name")
                .agg(max_by("status", "processed_at").alias("status"))
            )
            drifted_df = get_drifted_file_names(
                detect_file_layouts(lake.landing.first_lines())
            )
            lines_df = lake.landing.lines(
                ingest.filter_unprocessed(
                    drifted_df, status_df.filter(col("status") == ingest.REALIGNED)
                )
            )
            _stage_replacement(
                run,
                lake,
                parse_records_by_layout(lines_df, detect_file_layouts(lines_df)),
            )
        _publish_reload(run, lake, ingest.REALIGNED)
    return _replacement_report(run, lake)


def roll_back_loads(
    lake: Lake, since: datetime, on_step: StepListener | None = None
) -> DataFrame:
    """Roll back all loads recorded in the ledger at or after ``since``.

    Their rows and ledger entries are deleted, so the next load reprocesses the files still in the landing folder.
    A file also recorded before ``since`` retains that earlier load. Returns the removed totals per file.
    """
    with lake_run(
        lake, f"roll-back-to-{as_utc(since):%Y%m%dT%H%M%S.%f}", on_step=on_step
    ) as run:
        if not run.resumed:
            _stage_rollback(run, lake, col("processed_at") >= time_literal(since))
        if run.has_staged(lake.ledger.name):
            _publish_removal(run, lake)
            publish_summaries(run, lake)
            run.rewrite(lake.signed_ledger)
    return run.findings().drop("loaded_twice")


def _stage_rollback(run: Run, lake: Lake, should_revert: Column) -> None:
    """Stage the deletion of ledger entries matching ``should_revert`` and the rows of those loads.

    Row timestamps may precede their ledger entry, so each file's cutoff is its last retained entry.
    """
    ledger_df = lake.ledger.read()
    load_keys = ("file_name", "etl_processed_at")
    cutoff = F.max(when(~should_revert, col("processed_at"))).alias("kept_until")
    files_df = (
        ledger_df.groupBy("file_name")
        .agg(cutoff, bool_or(should_revert).alias("withdrawn"))
        .filter("withdrawn")
    )
    silver_df, quarantine_df = (
        lake.history().withColumn("file_name", col("source_file")),
        lake.quarantine.read(),
    )
    writes_df = (
        silver_df.select(*load_keys)
        .union(quarantine_df.select(*load_keys))
        .distinct()
        .join(files_df, "file_name")
    )
    # Exclude quarantine replays: they only moved rows from an earlier load and are retained with it.
    after_cutoff_df = writes_df.filter(col("etl_processed_at") > col("kept_until"))
    reloads_df = lookup(
        after_cutoff_df, lake.replays.read(), "etl_processed_at", how="left_anti"
    )
    loads_df = run.stage(
        "withdrawn",
        writes_df.filter(col("kept_until").isNull())
        .union(reloads_df)
        .select(*load_keys),
    )

    silver_df, quarantine_df = (
        lookup(df, loads_df, *load_keys, how="left_semi")
        for df in (silver_df, quarantine_df)
    )
    run.keep_findings(
        count_rows_by_file(
            silver_df, quarantine=quarantine_df, ledger=ledger_df.filter(should_revert)
        )
    )
    _stage_removal(run, lake, loads_df, lake.quarantine)
    stage_partition_rewrite(
        run,
        lake.signed_ledger,
        run.findings(),
        lake.signed_ledger.read().filter(~should_revert),
    )


def _get_stored_file_totals(lake: Lake, **extra_dfs: DataFrame) -> DataFrame:
    return count_rows_by_file(
        lake.history(), quarantine=lake.quarantine.read(), **extra_dfs
    )


def _get_landing_records(
    lake: Lake, records: DataFrame | None, files_df: DataFrame
) -> DataFrame:
    """Return the landing records for ``files_df``, matched on ``file_name`` or ``source_file_path``."""
    if records is None:
        return lake.landing.records_of(files_df)
    return lookup(records, files_df, *files_df.columns, how="left_semi")


def _stage_removal(
    run: Run, lake: Lake, files_df: DataFrame, *other_tables: Table
) -> None:
    """Stage the deletion of rows matching ``files_df`` from silver, the archive and ``other_tables``."""
    sources_df = files_df.withColumnRenamed("file_name", "source_file")
    deletes = [
        (lake.silver, sources_df),
        (lake.archive, sources_df),
        *[(table, files_df) for table in other_tables],
    ]
    run_concurrently(
        lake.spark, [partial(stage_delete, run, table, keys) for table, keys in deletes]
    )


def _publish_removal(run: Run, lake: Lake) -> None:
    for table in (lake.silver, lake.archive, lake.quarantine):
        run.rewrite(table)


def _stage_reload(run: Run, lake: Lake, records: DataFrame) -> DataFrame:
    """Stage ``records`` to replace all existing rows from the same files, and return the file names."""
    validated_df = run.stage(VALIDATED, ingest.validate_records(records, lake.rules))
    files_df = run.stage(_RELOADED, validated_df.select("file_name").distinct())
    _stage_removal(run, lake, files_df, lake.quarantine)
    return files_df


def _stage_replacement(run: Run, lake: Lake, records: DataFrame) -> None:
    """Stage the reload and save the current per-file totals for ``_replacement_report``."""
    files_df = _stage_reload(run, lake, records)
    run.keep_findings(
        files_df.join(
            _get_stored_file_totals(lake).drop("loaded_twice"), "file_name", "left"
        )
    )


def _publish_reload(run: Run, lake: Lake, status: str = ingest.STATUS_SUCCESS) -> None:
    if not run.staged(_RELOADED).isEmpty():
        _publish_removal(run, lake)
        publish_load(run, lake, status)


def _replacement_report(run: Run, lake: Lake) -> DataFrame:
    metric_cols = [
        f"{metric}_{phase}"
        for phase in ("before", "after")
        for metric in ("silver", "sales", "quarantine")
    ]
    return _compare_file_totals(run.findings(), _get_stored_file_totals(lake)).select(
        "file_name", *metric_cols
    )


def _compare_file_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Left join the before and after totals on ``file_name``, filling missing metrics with 0."""
    before_cols = {
        name: f"{prefix}_before"
        for name, prefix in _METRIC_PREFIXES.items()
        if name in before_df.columns
    }
    after_cols = {
        name: f"{prefix}_after"
        for name, prefix in _METRIC_PREFIXES.items()
        if name in after_df.columns
    }
    joined_df = before_df.withColumnsRenamed(before_cols).join(
        after_df.withColumnsRenamed(after_cols), "file_name", "left"
    )
    return joined_df.withColumns(
        {
            name: coalesce(name, lit(0))
            for name in [*before_cols.values(), *after_cols.values()]
        }
    )
