"""Tests for the CLI as invoked by a scheduler or an operator."""

from __future__ import annotations

import json
from collections.abc import Callable

import pytest

from orderlake import Lake, cli, load_new_files
from orderlake.queries import get_named_queries
from orderlake.sources.snapshot import EXPORTED_TABLES, open_snapshot
from tests.builders import (
    MONDAY,
    TUESDAY,
    Crash,
    collect_column,
    crash_after,
    line,
    make_silver_row,
    make_silver_df,
    get_file_stats,
    upload,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(lake: Lake, capsys) -> Callable[..., tuple[int, str]]:
    """Provide a function that runs a CLI command on the lake and returns its exit code and captured output."""

    def run_command(command: str, *args: object) -> tuple[int, str]:
        exit_code = cli.main([command, lake.root.path, *map(str, args)])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_load_reports_counts_and_rejects_and_can_be_rolled_back(lake, run):
    upload(lake, "a.csv", line(), line(quantity=0))
    exit_code, output = run("load", "--run-time", MONDAY)
    assert (
        exit_code == cli.OK
        and "1 rows accepted, 1 rejected" in output
        and "quantity must be greater than 0" in output
    )
    assert "nothing to load" in run("load")[1]
    assert (
        "|North |1"
        in run("sql", "SELECT region, total_orders FROM region_sales_summary")[1]
    )

    assert "a.csv" in run("roll-back", MONDAY)[1]
    run("load", "--run-time", TUESDAY)
    assert collect_column(lake.silver.read(), "etl_processed_at") == [TUESDAY]


def test_custom_rule_applies_to_loads_repairs_and_reports(lake, run):
    rule = {"name": "amount", "condition": "total_amount < 100", "message": "too dear"}
    (lake.root / "control/rules.json").write_text(json.dumps([rule]))
    upload(lake, "a.csv", line(), line(quantity=50))
    assert "too dear" in run("query", "reject_preview")[1]
    assert "too dear" in run("load")[1]
    run("repair", "quarantine")
    assert collect_column(lake.silver.read(), "quantity") == [2]


def test_predictions_start_on_given_date(spark, lake, run):
    lake.silver.append(
        make_silver_df(
            spark,
            [
                make_silver_row(),
                make_silver_row(order_id="later", order_date=MONDAY.date()),
            ],
        )
    )
    assert "|North |2031-03-12|0 " in run("predict", "sales", "2031-03-06")[1]
    assert "|later " in run("predict", "cancellations", "2031-03-06")[1]


def test_audit_fails_when_file_is_missing_from_ledger(spark, lake, run):
    upload(lake, "a.csv", line())
    run("stream", "load")
    run("refresh")
    assert run("audit", "--no-listings")[0] == cli.OK
    lake.silver.append(
        make_silver_df(spark, [make_silver_row(source_file="unrecorded.csv")])
    )
    exit_code, output = run("audit", "--no-listings")
    assert exit_code == cli.FAULTS_FOUND and "files_missing_from_ledger: 1" in output


def test_unfinished_run_blocks_other_jobs_until_completed(lake, run):
    upload(lake, "a.csv", line())
    with pytest.raises(Crash):
        load_new_files(lake, on_step=crash_after("append_silver"))
    assert run("status")[0] == run("compact")[0] == cli.OTHER_RUN
    assert run("load")[0] == run("status")[0] == cli.OK


def test_invalid_root_or_sql_fails_with_error_message(lake, run):
    exit_code, output = run("load")
    assert (
        exit_code == cli.FAILED and "is not a lake" in output and not lake.root.exists()
    )
    upload(lake, "a.csv", line())
    exit_code, output = run("sql", "SELECT * FROM bronze")
    assert exit_code == cli.FAILED and "bronze" in output


def test_script_splitting_ignores_semicolons_in_comments_and_strings(
    lake, run, tmp_path
):
    upload(lake, "a.csv", line())
    script = tmp_path / "checks.sql"
    script.write_text(
        "-- it's; a note\nSELECT 'a;b' AS text;\n/* ; */ SELECT count(*) AS n FROM silver;\n-- the end"
    )
    exit_code, output = run("script", script)
    assert exit_code == cli.OK and "|a;b |" in output and "|0  |" in output


def test_dry_run_does_not_modify_lake(spark, lake, run, tmp_path):
    upload(lake, "a.csv", line(), line())
    stats_before = get_file_stats(lake.root.path)
    assert (
        run("query", "incremental_load", "--output", tmp_path / "result")[0] == cli.OK
    )
    assert collect_column(
        spark.read.parquet(str(tmp_path / "result")), "source_file"
    ) == ["a.csv", "a.csv"]
    assert get_file_stats(lake.root.path) == stats_before


def test_export_matches_lake_tables(spark, lake, run, tmp_path):
    upload(lake, "a.csv", line(), line(quantity="two"))
    run("load")
    run("export", tmp_path / "export")
    live = open_snapshot(spark, lake.root.path)
    exported = open_snapshot(spark, str(tmp_path / "export"))
    for table_name in EXPORTED_TABLES:
        assert not getattr(exported, table_name)().isEmpty()
        assert_same_rows(getattr(exported, table_name)(), getattr(live, table_name)())


def test_every_query_is_listed_with_description(capsys):
    assert cli.main(["queries"]) == cli.OK
    listed_queries = [
        text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(get_named_queries())
