"""Maintain the gold tables: the three sales summaries and the current state of each order."""

from __future__ import annotations

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderlake.operators import sales_reports, summaries
from orderlake.operators.order_versions import latest_versions, to_order_versions
from orderlake.plans.lease import Lease
from orderlake.plans.rewrites import stage_merge
from orderlake.plans.runs import Run, StepListener, has_finished, lake_run
from orderlake.session import cached, run_concurrently
from orderlake.sources.lake import Lake

SUMMARIES_STEP = "summaries"

STORED_REPORTS = {
    "daily": ("daily", sales_reports.numbered_report),
    "region": ("region", sales_reports.numbered_report),
    "category": ("category", sales_reports.numbered_report),
    "top_day": ("daily", sales_reports.numbered_top),
    "top_region": ("region", sales_reports.numbered_top),
    "top_category": ("category", sales_reports.numbered_top),
}


def read_summaries(lake: Lake) -> DataFrame:
    """Read the three stored summaries in stacked format."""
    return summaries.stack_summaries(
        {name: table.read() for name, table in lake.summaries.items()}
    )


def reconcile_summaries(lake: Lake, silver: DataFrame) -> DataFrame:
    """Compare the stored summaries with those recomputed from ``silver`` to detect a missed refresh. Read-only."""
    return summaries.reconcile(read_summaries(lake), summaries.summarize(silver))


def store_summaries(lake: Lake, stacked: DataFrame) -> None:
    """Overwrite the three stored summaries. ``stacked`` is fully materialized before any table is written."""
    with cached(stacked):
        _overwrite_summaries(lake, stacked)


def _overwrite_summaries(lake: Lake, stacked: DataFrame) -> None:
    """Overwrite the summaries under a separate lease, since their stream runs concurrently with silver writers."""
    writes = [
        partial(table.overwrite, summaries.unstack_summary(stacked, name))
        for name, table in lake.summaries.items()
    ]
    with closing(Lease(lake.root / "control/summaries")) as lease:
        lease.wait_for_turn()
        run_concurrently(lake.spark, writes)


def store_summary(lake: Lake, name: str, silver: DataFrame) -> None:
    """Recompute one summary from ``silver`` and overwrite its table, reading only the required columns."""
    with cached(summaries.summary(summaries.to_sales_facts(silver), name)) as summary:
        lake.summaries[name].overwrite(summary)


def stage_summary_merge(run: Run, lake: Lake, new_rows: DataFrame) -> None:
    """Merge the totals of new silver rows with the stored summaries and stage the result for ``publish_summaries``."""
    run.stage(
        SUMMARIES_STEP,
        summaries.merge_summaries(read_summaries(lake), summaries.summarize(new_rows)),
    )


def publish_summaries(run: Run, lake: Lake) -> None:
    """Run the ``summaries`` step: write the staged summaries, or rebuild from the full history if none are staged."""

    def write_summaries() -> None:
        if run.has_staged(SUMMARIES_STEP):
            _overwrite_summaries(lake, run.staged(SUMMARIES_STEP))
        else:
            store_summaries(lake, summaries.summarize(lake.history()))

    run.step(SUMMARIES_STEP, write_summaries)


def refresh_summaries(lake: Lake) -> None:
    """Rebuild the summaries from the full silver history, so that late-arriving rows update earlier dates.

    If silver is missing or unreadable, the job fails and leaves the stored summaries unchanged.
    """
    with lake_run(lake, "refresh") as run:
        if not run.resumed:
            if not lake.silver.exists():
                raise FileNotFoundError(
                    f"there is no silver table in {lake.silver.location.path}"
                )
            run.stage(SUMMARIES_STEP, summaries.summarize(lake.history()))
        publish_summaries(run, lake)


def ensure_summaries(lake: Lake) -> None:
    """Build the summaries if they were never stored, as in a lake that was taken over and has had nothing to load."""
    if not all(table.exists() for table in lake.summaries.values()):
        store_summaries(lake, summaries.summarize(lake.history()))


def stored_report(lake: Lake, report_name: str) -> DataFrame:
    """Return one of ``STORED_REPORTS`` with each group's ``position``. Reads only its summary and writes nothing."""
    summary_name, rank_fn = STORED_REPORTS[report_name]
    ranked = summaries.stack_summaries(
        {summary_name: rank_fn(lake.summaries[summary_name].read())}, "position"
    )
    return ranked.select(
        lit(report_name).alias("report"), "position", "group_value", *summaries.MEASURES
    )


def merge_into_summaries(
    lake: Lake, new_rows: DataFrame, run_key: str, on_step: StepListener | None = None
) -> bool:
    """Incrementally merge a run's new silver rows into the stored summaries without reading history.

    Returns False and changes nothing if ``run_key`` has already been merged.
    """
    job = "merge-summaries"
    if has_finished(lake.runs, job, run_key):
        return False
    with lake_run(lake, job, key=run_key, on_step=on_step) as run:
        if not run.resumed:
            stage_summary_merge(run, lake, new_rows)
        publish_summaries(run, lake)
    return True


def build_current_orders(lake: Lake, silver: DataFrame) -> None:
    """Overwrite the current-orders table with the latest version of each order in ``silver``.

    A crashed build stays marked as unfinished, which blocks merges into the partially written table until it is rerun.
    """
    table = lake.current_orders
    with lake_run(lake, "build-current-orders") as run:
        run.step(
            "build",
            partial(
                table.overwrite,
                table.clustered(latest_versions(to_order_versions(silver))),
            ),
        )


def merge_current_orders(
    lake: Lake, new_rows: DataFrame, on_step: StepListener | None = None
) -> None:
    """Upsert new silver rows into the current-orders table by ``order_id``.

    The latest version is kept regardless of arrival order, so the merge is idempotent.
    """
    table = lake.current_orders
    with lake_run(lake, "merge-current-orders", on_step=on_step) as run:
        if not run.resumed:
            stage_merge(
                run, table, to_order_versions(new_rows), "order_id", latest_versions
            )
        run.rewrite(table, table.clustered)
    if run.resumed:
        merge_current_orders(lake, new_rows, on_step)
