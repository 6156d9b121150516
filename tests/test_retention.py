"""Test partition archival and inactive customer erasure, including crash recovery and idempotency."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlake import Lake, key_figures, load_new_files, run_audit
from orderlake.plans import gold, repairs
from orderlake.plans.retention import (
    ERASED,
    IncompleteCopyError,
    archive_silver,
    erase_customers,
)
from orderlake.sources.table import Table
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    Crash,
    assert_changes_nothing,
    assert_summaries_current,
    collect_column,
    run_with_crash_after_each_step,
    line,
    make_silver_row,
    make_silver_df,
    get_file_stats,
    upload,
)
from tests.compare import assert_same_rows, collect_rows

JANUARY = date(2031, 1, 2)
MARCH = date(2031, 3, 5)


def test_late_rows_are_appended_to_archive_and_summaries_keep_full_history(lake):
    upload(lake, "a.csv", line(), line(order_date="1/2/2031"))
    load_new_files(lake, MONDAY)
    active_partition = (lake.silver.location / f"order_date={MARCH}").path
    stats_before = get_file_stats(active_partition)
    job = partial(archive_silver, lake, MARCH)
    assert run_with_crash_after_each_step(job) == [(JANUARY, 1)]

    upload(lake, "late.csv", line(order_date="1/2/2031"))
    load_new_files(lake, TUESDAY)
    job()
    assert (
        collect_column(lake.silver.read(), "order_date") == [MARCH]
        and get_file_stats(active_partition) == stats_before
    )
    assert sorted(collect_column(lake.archive.read(), "source_file")) == [
        "a.csv",
        "late.csv",
    ]
    assert collect_rows(lake.summaries["region"].read()) == [("North", 3, 60.0)]
    assert (
        dict(collect_rows(key_figures(run_audit(lake, listings=False))))[
            "summary_groups_differing"
        ]
        == 0
    )
    assert_changes_nothing(lake, job)

    repairs.roll_back_loads(lake, TUESDAY)
    assert collect_column(lake.archive.read(), "source_file") == ["a.csv"]
    assert collect_rows(lake.summaries["region"].read()) == [("North", 2, 40.0)]


def test_archival_preserves_duplicate_rows_after_crash_during_append(
    spark, lake, monkeypatch
):
    row = make_silver_row(order_date=JANUARY)
    original_append = Table.append
    lake.archive.append(make_silver_df(spark, [row]))
    lake.silver.append(make_silver_df(spark, [row] * 3))

    def append_one_row_and_crash(table: Table, df) -> None:
        original_append(table, df.limit(1))
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Table, "append", append_one_row_and_crash)
        archive_silver(lake, MARCH)
    archive_silver(lake, MARCH)
    assert (lake.silver.read().count(), lake.archive.read().count()) == (0, 4)


def collect_all_customer_ids(lake: Lake) -> set:
    file_contents = (
        pq.ParquetFile(path).read().to_pydict()
        for path in Path(lake.root.path).rglob("*.parquet")
    )
    return {
        customer_id
        for columns in file_contents
        for customer_id in columns.get("customer_id", [])
    }


def test_erasure_removes_inactive_customer_ids_from_all_tables_and_copies_and_preserves_totals(
    spark, lake
):
    old_lines = [
        line(order_id=name, customer_id=name)
        for name in ("gone", "back", "rejected lately", " ")
    ]
    upload(
        lake,
        "a.csv",
        *old_lines,
        line(customer_id=""),
        line(customer_id="gone", quantity=0),
    )
    upload(lake, "misspelt.csv", line(customer_id="gone", order_status="SHIPPED"))
    load_new_files(lake, MONDAY)
    repairs.replay_quarantine(lake, TUESDAY)
    recent_lines = [line(customer_id=name) for name in ("back", "GONE")]
    upload(
        lake, "b.csv", *recent_lines, line(customer_id="rejected lately", quantity=0)
    )
    load_new_files(lake, WEDNESDAY)
    gold.build_current_orders(lake, lake.silver.read())
    for copy_dir in (
        lake.reports / "silver_detail",
        lake.runs / "load-killed/staged-checked-1/rows",
    ):
        lake.silver.read().write.parquet(copy_dir.path)
    expected_rows_per_table = [
        collect_rows(table.read().drop("customer_id"))
        for table in (lake.silver, lake.quarantine)
    ]

    job = partial(erase_customers, lake, WEDNESDAY)
    assert run_with_crash_after_each_step(job) == [(2,)]
    assert collect_all_customer_ids(lake) == {
        ERASED,
        None,
        "back",
        "GONE",
        "rejected lately",
    }
    for table, expected_rows in zip(
        (lake.silver, lake.quarantine), expected_rows_per_table
    ):
        assert_same_rows(table.read().drop("customer_id"), expected_rows)
    assert_summaries_current(lake)
    assert_changes_nothing(lake, job)


def test_erasure_raises_on_incomplete_staged_copy(spark, lake):
    lake.silver.append(make_silver_df(spark, [make_silver_row()]))
    (lake.runs / "load-killed/staged-checked-1/rows/_temporary/part-0").write_text(
        "cut short on purpose"
    )
    with pytest.raises(IncompleteCopyError, match="load-killed"):
        erase_customers(lake, TUESDAY)
    assert collect_column(lake.silver.read(), "customer_id") == ["K1"]
