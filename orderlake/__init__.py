"""Incremental loading, auditing and analysis of retail orders on Apache Spark."""

from orderlake.functions.rules import ORDER_RULES, Rule, must_hold, one_of, required
from orderlake.plans.audit import key_figures, run_audit
from orderlake.plans.gold import refresh_summaries, stored_report
from orderlake.plans.load import LoadReport, load_new_files
from orderlake.plans.repairs import revalidate_silver
from orderlake.plans.retention import archive_silver, erase_customers
from orderlake.sources.catalog import register_tables, register_views
from orderlake.sources.lake import Lake

__all__ = [
    "ORDER_RULES",
    "Lake",
    "LoadReport",
    "Rule",
    "archive_silver",
    "erase_customers",
    "key_figures",
    "load_new_files",
    "must_hold",
    "one_of",
    "refresh_summaries",
    "register_tables",
    "register_views",
    "required",
    "revalidate_silver",
    "run_audit",
    "stored_report",
]
