"""Post-load audit: run the silver checks, load audits and sales reports, and write them as Parquet."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from orderlake.operators import load_audits, sales_reports, silver_checks, summaries
from orderlake.operators.unions import union_all
from orderlake.session import run_concurrently
from orderlake.sources.catalog import register_views
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import ScratchFolder, write_and_read
from orderlake.sources.storage import batched_listing, small_file_packing
from orderlake.sources.table import Table

# The ``key_figures`` metrics that are 0 in a healthy lake. A fully rejected file does not count as a failure.
FAILURE_CHECKS = (
    "amount_mismatches",
    "files_missing_from_ledger",
    "summary_groups_differing",
)


def run_audit(lake: Lake, listings: bool = True) -> dict[str, DataFrame]:
    """Register the lake's tables, write each standard report to ``reports/<name>``, and return the stored reports.

    Nearly all reports derive from two aggregates of silver, one by file and batch and one by date,
    region, category and status. The two row-level listings are full sorted copies of silver; on a
    large lake, pass ``listings=False`` to skip them.
    """
    spark = lake.spark
    with batched_listing(spark):
        view_names = register_views(lake)
        tables = dict(
            zip(
                view_names,
                run_concurrently(
                    spark, [partial(spark.table, name) for name in view_names]
                ),
            )
        )
    silver = tables[lake.silver.name]
    ledger = tables[lake.ledger.name]
    stored = {name: tables[table.name] for name, table in lake.summaries.items()}

    write_tasks = [partial(_write_reports, lake, silver, ledger, stored)]
    if listings:
        write_tasks.append(partial(_write_listings, lake, silver))
    with small_file_packing(spark):
        return {
            name: report
            for reports in run_concurrently(spark, write_tasks)
            for name, report in reports.items()
        }


def key_figures(reports: dict[str, DataFrame]) -> DataFrame:
    """Summarize the audit as six rows of ``check_name`` and ``check_value``: two totals and four discrepancy counts."""
    orders_differ = ~col("stored_orders").eqNullSafe(col("silver_orders"))
    discrepancy_reports = (
        "amount_mismatches",
        "files_missing_from_ledger",
        "files_missing_from_silver",
    )
    metrics = {
        "total_silver_records": reports["silver_record_count"],
        "total_processed_files": reports["processed_file_count"],
        **{name: reports[name].agg(count("*")) for name in discrepancy_reports},
        "summary_groups_differing": reports["gold_silver_reconcile"].agg(
            count_if(orders_differ)
        ),
    }
    rows = [
        metric.select(lit(name), "*").toDF("check_name", "check_value")
        for name, metric in metrics.items()
    ]
    return union_all(rows)


def _write_report(lake: Lake, name: str, report: DataFrame) -> DataFrame:
    table = Table(name, lake.reports / name, report.schema)
    table.overwrite(report)
    return table.read_in_order()


def _write_listings(lake: Lake, silver: DataFrame) -> dict[str, DataFrame]:
    builders = {
        "silver_all_records": silver_checks.all_records,
        "silver_detail": silver_checks.detail,
    }
    return {
        name: _write_report(lake, name, build_listing(silver))
        for name, build_listing in builders.items()
    }


def _write_reports(
    lake: Lake, silver: DataFrame, ledger: DataFrame, stored: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    aggregates = {
        "profile": load_audits.profile_batches(silver),
        "facts": summaries.sum_measures_by(
            summaries.to_sales_facts(silver),
            *summaries.DIMENSIONS.values(),
            "order_status",
        ),
    }
    with ScratchFolder(lake.runs, "audit") as scratch_dir:
        aggregate_writes = [
            partial(write_and_read, df, scratch_dir / name)
            for name, df in aggregates.items()
        ]
        profile, facts = run_concurrently(lake.spark, aggregate_writes)
        reports = (
            _silver_checks(silver, profile, facts)
            | _load_audits(profile, ledger)
            | _sales_reports(stored, facts)
        )
        recomputed = summaries.merge_summaries(
            summaries.roll_up(facts), summaries.summarize(lake.archive.read())
        )
        reports["gold_silver_reconcile"] = summaries.reconcile(
            summaries.stack_summaries(stored), recomputed
        )
        report_writes = [
            partial(_write_report, lake, name, report)
            for name, report in reports.items()
        ]
        return dict(zip(reports, run_concurrently(lake.spark, report_writes)))


def _silver_checks(
    silver: DataFrame, profile: DataFrame, facts: DataFrame
) -> dict[str, DataFrame]:
    return {
        "silver_record_count": silver_checks.record_count(silver),
        "amount_mismatches": silver_checks.amount_mismatches(silver),
        "batch_row_counts": load_audits.batch_row_counts(profile),
        "batch_processing_times": load_audits.batch_processing_times(profile),
        "sales_by_status": silver_checks.sales_by_status(facts),
        "sales_by_date": silver_checks.sales_by_date(facts),
    }


def _load_audits(profile: DataFrame, ledger: DataFrame) -> dict[str, DataFrame]:
    """Build the load audit reports. The first two are also silver checks and are written only once."""
    return {
        "batch_row_counts": load_audits.batch_row_counts(profile),
        "batch_processing_times": load_audits.batch_processing_times(profile),
        "latest_batch": load_audits.latest_batch(profile),
        "ledger_history": load_audits.ledger_history(ledger),
        "processed_file_count": load_audits.processed_file_count(ledger),
        "silver_ledger_compare": load_audits.silver_ledger_compare(profile, ledger),
        "files_missing_from_ledger": load_audits.files_missing_from_ledger(
            profile, ledger
        ),
        "files_missing_from_silver": load_audits.files_missing_from_silver(
            profile, ledger
        ),
        "batch_sales_totals": load_audits.batch_sales_totals(profile),
        "batch_load_profile": load_audits.batch_load_profile(profile),
    }


def _sales_reports(
    stored: dict[str, DataFrame], facts: DataFrame
) -> dict[str, DataFrame]:
    recomputed = {name: summaries.summary(facts, name) for name in stored}
    return {
        **{
            f"gold_{name}_report": sales_reports.sort_summary(summary)
            for name, summary in stored.items()
        },
        **{
            f"{name}_recomputed": sales_reports.sort_summary(summary)
            for name, summary in recomputed.items()
        },
        "region_category_sales": sales_reports.region_category_sales(facts),
        "top_sales_day": sales_reports.get_top_group(stored["daily"]),
        "top_sales_region": sales_reports.get_top_group(stored["region"]),
        "top_sales_category": sales_reports.get_top_group(stored["category"]),
    }
