"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success, 1 on failure, 2 for invalid arguments, 3 if another run is unfinished or
overlapped with this one, and 4 if audit checks failed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.functions.dates import time_literal
from orderlake.models.cancellation import cancellation_risks
from orderlake.models.forecast import daily_forecast
from orderlake.operators.ingest import reject_preview
from orderlake.plans import audit, compaction, gold, repairs, retention
from orderlake.plans.lease import OverlappingRunError
from orderlake.plans.load import load_new_files
from orderlake.plans.runs import UnfinishedRunError, find_unfinished_run
from orderlake.queries import get_named_queries
from orderlake.session import build_session
from orderlake.sources.catalog import register_tables, register_views
from orderlake.sources.lake import Lake
from orderlake.sources.snapshot import open_snapshot
from orderlake.streaming import aggregates, ingest

OK, FAILED, OTHER_RUN, FAULTS_FOUND = 0, 1, 3, 4

REPAIRS = {
    "interrupted-runs": repairs.repair_interrupted_runs,
    "replaced-files": repairs.reload_replaced_files,
    "drifted-files": repairs.reload_drifted_files,
    "double-loads": repairs.remove_double_loads,
    "quarantine": repairs.replay_quarantine,
    "broken-rules": repairs.revalidate_silver,
}
PREDICTIONS = {"sales": daily_forecast, "cancellations": cancellation_risks}
# Streaming jobs by source: records arriving in the landing directory, and rows appended to silver.
LANDING_STREAMS = {
    "load": ingest.start_load,
    "distinct-records": ingest.start_distinct_records,
    "reject-monitor": aggregates.start_reject_monitor,
    "order-statuses": aggregates.start_order_statuses,
}
SILVER_STREAMS = {
    "sales-summaries": aggregates.start_sales_summaries,
    "hourly-updates": aggregates.start_hourly_updates,
}

# A statement ends at the next semicolon outside comments and quotes.
_SQL_COMMENT_PATTERN = r"--.*|/\*[\s\S]*?\*/"
_SQL_STATEMENT_PATTERN = re.compile(
    rf"""(?:{_SQL_COMMENT_PATTERN}|'(?:\\.|[^'\\])*'|"[^"]*"|`[^`]*`|[^;])+"""
)

Command = Callable[[argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    try:
        return args.command(args) or OK
    except (UnfinishedRunError, OverlappingRunError) as error:
        print(error, file=sys.stderr)
        return OTHER_RUN
    except (
        FileNotFoundError,
        AnalysisException,
        retention.IncompleteCopyError,
    ) as error:
        print(error, file=sys.stderr)
        return FAILED


def _load(args: argparse.Namespace) -> None:
    """Load landing files that are not yet recorded in the ledger."""
    lake = _open_lake(args)
    reports = load_new_files(
        lake, args.run_time, args.merge_summaries, count_landing=args.count_landing
    )
    if not reports:
        print("nothing to load")
    for report in reports:
        print(
            f"run of {report.run_time}: {report.accepted_rows} rows accepted, {report.rejected_rows} rejected"
        )
        if args.count_landing:
            print(
                f"{report.new_rows} of the {report.landing_rows} rows in the landing folder were new"
            )
        if report.rejected_rows:
            rejects = lake.quarantine.read().filter(
                col("etl_processed_at") == time_literal(report.run_time)
            )
            reject_preview(rejects).show(truncate=False)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the three sales summaries from the full silver table."""
    gold.refresh_summaries(_open_lake(args))


def _build_current_orders(args: argparse.Namespace) -> None:
    """Build the table with one current row per order, or merge recent loads into it."""
    lake = _open_lake(args)
    silver = lake.history()
    if args.loaded_since and lake.current_orders.exists():
        gold.merge_current_orders(
            lake,
            silver.filter(col("etl_processed_at") >= time_literal(args.loaded_since)),
        )
    else:
        gold.build_current_orders(lake, silver)


def _audit(args: argparse.Namespace) -> int:
    """Write the standard audit reports to reports/ and print their key metrics."""
    metrics = dict(
        audit.key_figures(audit.run_audit(_open_lake(args), args.listings)).collect()
    )
    for name, value in metrics.items():
        print(f"{name}: {value}")
    return FAULTS_FOUND if any(metrics[name] for name in audit.FAILURE_CHECKS) else OK


def _register(args: argparse.Namespace) -> None:
    """Register the silver, ledger and summary tables in the metastore."""
    print(*register_tables(_open_lake(args), args.database), sep="\n")


def _repair(args: argparse.Namespace) -> None:
    """Repair data written by earlier loads."""
    _output_result(REPAIRS[args.fault](_open_lake(args)), args)


def _roll_back(args: argparse.Namespace) -> None:
    """Roll back files loaded since a timestamp so that the next load reprocesses them."""
    _output_result(repairs.roll_back_loads(_open_lake(args), args.since), args)


def _archive(args: argparse.Namespace) -> None:
    """Move silver partitions with an order date before the cutoff to the archive."""
    _output_result(
        retention.archive_silver(_open_lake(args), args.before).orderBy("order_date"),
        args,
    )


def _erase(args: argparse.Namespace) -> None:
    """Permanently erase the IDs of customers whose latest row was stored before the cutoff."""
    _output_result(retention.erase_customers(_open_lake(args), args.before), args)


def _report(args: argparse.Namespace) -> None:
    """Generate a report from its summary table, without reading silver."""
    _output_result(gold.stored_report(_open_lake(args), args.name), args)


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in each silver date partition, or in the quarantine and ledger tables."""
    lake = _open_lake(args)
    target_bytes = args.file_megabytes * 2**20
    if args.side_tables:
        compaction.compact_side_tables(lake, target_bytes)
    else:
        _output_result(
            compaction.compact_silver(lake, target_bytes).orderBy("order_date"), args
        )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job."""
    lake = _open_lake(args)
    source = (
        lake.landing.stream(args.max_files)
        if args.job in LANDING_STREAMS
        else lake.silver.stream()
    )
    (LANDING_STREAMS | SILVER_STREAMS)[args.job](
        lake, source, args.interval
    ).awaitTermination()


def _show_status(args: argparse.Namespace) -> int:
    """Report whether there is an unfinished run."""
    run = find_unfinished_run(_open_lake(args).runs)
    print(
        f"run {run.run_id} of the job {run.job!r} is unfinished"
        if run
        else "no run is unfinished"
    )
    return OTHER_RUN if run else OK


def _run_sql(args: argparse.Namespace) -> None:
    """Run a SQL statement against silver, processed_files and the three summaries."""
    lake = _open_lake(args)
    register_views(lake)
    _output_result(lake.spark.sql(args.statement), args)


def _run_script(args: argparse.Namespace) -> None:
    """Run each statement in a SQL file against the lake's views and show its result."""
    lake = _open_lake(args)
    register_views(lake)
    for statement in _SQL_STATEMENT_PATTERN.findall(
        args.file.read_text(encoding="utf-8-sig")
    ):
        if re.sub(_SQL_COMMENT_PATTERN, "", statement).strip():
            print(statement.strip())
            lake.spark.sql(statement).show(args.rows, truncate=False)


def _run_query(args: argparse.Namespace) -> None:
    """Run a named report, or dry-run a named job, against a lake or an export without modifying it."""
    _output_result(
        get_named_queries()[args.name](build_session(args.master), args.root), args
    )


def _predict(args: argparse.Namespace) -> None:
    """Forecast sales or score cancellation risk, starting from the given date."""
    _output_result(
        PREDICTIONS[args.subject](_open_lake(args).silver.read(), args.first_day), args
    )


def _list_queries(args: argparse.Namespace) -> None:
    """List the names accepted by the query command."""
    for name, query in get_named_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _export(args: argparse.Namespace) -> None:
    """Export the lake's landing directory and tables as six Parquet tables."""
    open_snapshot(build_session(args.master), args.root).export(args.folder)


def _open_lake(args: argparse.Namespace) -> Lake:
    """Open the lake at ``args.root``. Raise if it is missing, so a mistyped path is not reported as no new data."""
    lake = Lake(build_session(args.master), args.root)
    if not lake.exists():
        raise FileNotFoundError(
            f"{args.root} is not a lake: it has no {lake.landing.location.path}"
        )
    return lake


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    lake_options = argparse.ArgumentParser(add_help=False)
    lake_options.add_argument("root", help="path or URI of the lake's root folder")
    lake_options.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or else this machine",
    )
    show_options = argparse.ArgumentParser(add_help=False, parents=[lake_options])
    show_options.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows of a result to show (default: %(default)s)",
    )
    output_options = argparse.ArgumentParser(add_help=False, parents=[show_options])
    output_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    load_parser = add_command("load", _load, lake_options)
    load_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC time to stamp rows with (default: now)",
    )
    load_parser.add_argument(
        "--merge-summaries",
        action="store_true",
        help="add to the summaries instead of rebuilding them",
    )
    load_parser.add_argument(
        "--count-landing",
        action="store_true",
        help="also count the rows of the files loaded before",
    )
    add_command("refresh", _refresh, lake_options)
    add_command("report", _report, output_options).add_argument(
        "name", choices=gold.STORED_REPORTS
    )
    add_command("current-orders", _build_current_orders, lake_options).add_argument(
        "--loaded-since",
        type=datetime.fromisoformat,
        help="merge only the rows loaded from this UTC time on",
    )
    add_command("audit", _audit, lake_options).add_argument(
        "--no-listings",
        dest="listings",
        action="store_false",
        help="leave out the sorted copy of silver",
    )
    add_command("register", _register, lake_options).add_argument(
        "database", help="created if it does not exist"
    )
    add_command("repair", _repair, output_options).add_argument(
        "fault", choices=REPAIRS
    )
    add_command("roll-back", _roll_back, output_options).add_argument(
        "since", type=datetime.fromisoformat, help="UTC time of the first load to undo"
    )
    add_command("archive", _archive, output_options).add_argument(
        "before", type=date.fromisoformat, help="first date to stay"
    )
    add_command("erase", _erase, output_options).add_argument(
        "before",
        type=datetime.fromisoformat,
        help="UTC time from which a row keeps its customer's id",
    )
    compact_parser = add_command("compact", _compact, output_options)
    compact_parser.add_argument(
        "--side-tables",
        action="store_true",
        help="compact quarantine and the ledger instead",
    )
    compact_parser.add_argument(
        "--file-megabytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
        help="default: %(default)s",
    )
    stream_parser = add_command("stream", _stream, lake_options)
    stream_parser.add_argument("job", choices=[*LANDING_STREAMS, *SILVER_STREAMS])
    stream_parser.add_argument(
        "--interval",
        help="keep running, such as '1 minute'; by default, catch up and stop",
    )
    stream_parser.add_argument(
        "--max-files",
        type=int,
        default=10_000,
        help="uploads per micro-batch (default: %(default)s)",
    )
    add_command("status", _show_status, lake_options)
    add_command("sql", _run_sql, output_options).add_argument("statement")
    add_command("script", _run_script, show_options).add_argument("file", type=Path)
    add_command("query", _run_query, output_options).add_argument(
        "name", choices=get_named_queries(), metavar="name"
    )
    add_command("queries", _list_queries)
    predict_parser = add_command("predict", _predict, output_options)
    predict_parser.add_argument("subject", choices=PREDICTIONS)
    predict_parser.add_argument(
        "first_day",
        type=date.fromisoformat,
        help="only orders before this day are learnt from",
    )
    add_command("export", _export, lake_options).add_argument(
        "folder", help="where to write the tables"
    )
    return parser
