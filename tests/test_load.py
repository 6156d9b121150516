"""Tests for the incremental load: written output, skipped files and failure recovery."""

from __future__ import annotations

import shutil
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from orderlake import (
    Lake,
    LoadReport,
    key_figures,
    load_new_files,
    refresh_summaries,
    run_audit,
    schemas,
)
from orderlake.operators import load_audits
from orderlake.plans import lease
from orderlake.plans.gold import read_summaries
from orderlake.plans.lease import OverlappingRunError
from orderlake.plans.runs import Run, UnfinishedRunError
from orderlake.queries import loads
from orderlake.session import run_concurrently
from orderlake.sources.table import Table
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    Crash,
    assert_same_lakes,
    assert_summaries_current,
    collect_column,
    crash_after,
    entry,
    make_df,
    line,
    make_silver_row,
    make_silver_df,
    get_file_stats,
    upload,
)
from tests.compare import assert_same_rows, collect_rows
from tests.snapshots import write_snapshot

STEPS = ["append_quarantine", "append_silver", "summaries", "append_processed_files"]

# Four days of orders (category, region, quantity, price, status), keyed by the raw source date string.
DAYS = {
    "7/1/2026": "Electronics Midwest 2 500 Shipped, Furniture South 1 300 Pending, Clothing West 3 40 Shipped",
    "2026-07-02": "Electronics Midwest 1 700 Shipped, Clothing East 5 30 Cancelled, Furniture South 2 250 Shipped",
    "2026-07-03": "Electronics West 1 900 Shipped, Clothing Midwest 2 60 Pending, Furniture South 1 400 Shipped",
    "2026-07-04": "Electronics East 2 650 Shipped, Clothing South 4 45 Pending, Furniture Midwest 1 550 Shipped",
}


def upload_mixed_files(lake: Lake) -> Lake:
    upload(
        lake,
        "a.csv",
        line(),
        line(),
        line(order_date="3/1/2031"),
        line(quantity=0),
        line(quantity=0),
    )
    upload(
        lake, "b.csv", line(order_id="A2", batch_id="B-2", region=""), line(batch_id="")
    )
    return lake


@pytest.fixture(scope="module")
def cleanly_loaded(spark, tmp_path_factory) -> Lake:
    lake = upload_mixed_files(Lake(spark, str(tmp_path_factory.mktemp("clean"))))
    steps = []
    assert load_new_files(lake, MONDAY, on_step=steps.append) == [
        LoadReport(MONDAY, 4, 3)
    ]
    assert steps == STEPS
    return lake


def test_daily_loads_match_hand_calculated_totals(lake):
    fields = ("product_category", "region", "quantity", "unit_price", "order_status")
    for day_no, (day, orders) in enumerate(DAYS.items(), start=1):
        parsed_orders = [
            dict(zip(fields, order.split())) for order in orders.split(", ")
        ]
        lines = [
            line(order_date=day, batch_id=f"B-{day_no}", **order)
            for order in parsed_orders
        ]
        upload(
            lake, f"day_{day_no}.csv", *lines, ending="\r\n" if day_no == 1 else "\n"
        )
        run_time = MONDAY + timedelta(days=day_no)
        assert load_new_files(lake, run_time) == [LoadReport(run_time, 3, 0)]

    reports = run_audit(lake)
    july = partial(date, 2026, 7)
    daily_totals = [
        (july(1), 3, 6, 1420.0),
        (july(2), 3, 8, 1350.0),
        (july(3), 3, 4, 1420.0),
        (july(4), 3, 7, 2030.0),
    ]
    region_totals = [
        ("Midwest", 4, 2370.0),
        ("East", 2, 1450.0),
        ("South", 4, 1380.0),
        ("West", 2, 1020.0),
    ]
    category_totals = [
        ("Electronics", 4, 3900.0),
        ("Furniture", 4, 1750.0),
        ("Clothing", 4, 570.0),
    ]
    expected = {
        **dict.fromkeys(
            ["gold_daily_report", "daily_recomputed", "sales_by_date"], daily_totals
        ),
        **dict.fromkeys(["gold_region_report", "region_recomputed"], region_totals),
        **dict.fromkeys(
            ["gold_category_report", "category_recomputed"], category_totals
        ),
        "top_sales_day": daily_totals[-1:],
        "top_sales_region": region_totals[:1],
        "top_sales_category": category_totals[:1],
        "sales_by_status": [
            ("Shipped", 8, 5470.0),
            ("Pending", 3, 600.0),
            ("Cancelled", 1, 150.0),
        ],
        "batch_row_counts": [
            (f"day_{day_no}.csv", f"B-{day_no}", 3) for day_no in (1, 2, 3, 4)
        ],
        "latest_batch": [("day_4.csv", "B-4", MONDAY + timedelta(days=4))],
    }
    assert {name: collect_rows(reports[name]) for name in expected} == expected
    assert (
        reports["silver_all_records"].count() == reports["silver_detail"].count() == 12
    )
    totals = {
        name: value for name, value in collect_rows(key_figures(reports)) if value
    }
    assert totals == {"total_silver_records": 12, "total_processed_files": 4}


def test_silver_is_partitioned_by_date_and_every_batch_is_recorded(cleanly_loaded):
    partition_dirs = sorted(
        path.name
        for path in Path(cleanly_loaded.silver.location.path).iterdir()
        if path.is_dir()
    )
    assert partition_dirs == ["order_date=2031-03-01", "order_date=2031-03-05"]
    batches = [("a.csv", "B-1"), ("b.csv", "B-2"), ("b.csv", None)]
    assert_same_rows(
        cleanly_loaded.ledger.read(), [(*batch, MONDAY, "SUCCESS") for batch in batches]
    )
    assert not list(Path(cleanly_loaded.runs.path).rglob("*.parquet"))


def test_load_supports_non_default_hadoop_file_system(spark, tmp_path, cleanly_loaded):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./data", tmp_path.as_uri()
    )
    upload_mixed_files(Lake(spark, str(tmp_path / "lake")))
    lake = Lake(spark, "viewfs://shop/data/lake")
    load_new_files(lake, MONDAY)
    assert load_new_files(lake, TUESDAY) == []
    assert_same_lakes(lake, cleanly_loaded)


def test_load_is_noop_for_replaced_empty_or_header_only_files(lake):
    upload(lake, "a.csv", line())
    load_new_files(lake, MONDAY)
    upload(lake, "a.csv", line(quantity=99))
    upload(lake, "header_only.csv")
    upload(lake, "empty.csv", header=None)
    stats_before = get_file_stats(lake.root.path)
    assert load_new_files(lake, TUESDAY) == []
    assert get_file_stats(lake.root.path) == stats_before


def test_fully_rejected_file_is_recorded_and_leaves_empty_summaries(lake):
    upload(lake, "bad.csv", line(quantity=0))
    assert load_new_files(lake, MONDAY) == [LoadReport(MONDAY, 0, 1)]
    assert not lake.silver.exists()
    assert (
        all(table.exists() for table in lake.summaries.values())
        and read_summaries(lake).isEmpty()
    )
    assert collect_rows(
        load_audits.files_missing_from_silver(lake.silver.read(), lake.ledger.read())
    ) == [("bad.csv",)]


@settings(max_examples=2, deadline=None, database=None, derandomize=True)
@given(st.permutations([0, 1, 1]), st.booleans())
def test_summaries_are_independent_of_file_batching(
    spark, tmp_path_factory, run_assignments, merge_first
):
    lake = Lake(spark, str(tmp_path_factory.mktemp("split")))
    # The second file duplicates the first under a new name, and the third contains late-arriving data.
    files = {
        "a.csv": line(),
        "again.csv": line(),
        "late.csv": line(order_date="1/2/2031", region=""),
    }
    for run_index, merge in enumerate([merge_first, not merge_first]):
        for (name, text), assigned_run in zip(files.items(), run_assignments):
            if assigned_run == run_index:
                upload(lake, name, text)
        load_new_files(lake, MONDAY + timedelta(days=run_index), merge_summaries=merge)
    assert not lake.quarantine.exists()
    assert_same_rows(
        lake.summaries["daily"].read(),
        [(date(2031, 3, 5), 2, 4, 40.0), (date(2031, 1, 2), 1, 2, 20.0)],
    )
    assert_same_rows(
        lake.summaries["region"].read(), [("North", 2, 40.0), (None, 1, 20.0)]
    )


def test_merge_falls_back_to_full_build_when_summaries_are_missing(spark, lake):
    lake.silver.append(make_silver_df(spark, [make_silver_row(source_file="old.csv")]))
    upload(lake, "a.csv", line())
    load_new_files(lake, TUESDAY, merge_summaries=True)
    assert_summaries_current(lake)


def test_corrupt_ledger_fails_load_before_any_write(lake, configure):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    upload(lake, "a.csv", line())
    (lake.ledger.location / "part-0.parquet").write_text(
        "damaged on purpose, and long enough to have a footer"
    )
    stats_before = get_file_stats(lake.root.path)
    with pytest.raises(Exception, match="part-0.parquet"):
        load_new_files(lake, MONDAY)
    assert get_file_stats(lake.root.path) == stats_before


def test_ledger_schema_mismatch_fails_load(spark, lake):
    upload(lake, "a.csv", line())
    spark.range(1).write.parquet(lake.ledger.location.path)
    with pytest.raises(Exception, match="entry without file_name"):
        load_new_files(lake, MONDAY)
    assert not lake.silver.exists()


@pytest.mark.parametrize("merge_summaries", [False, True])
def test_load_recovers_from_crash_after_any_step(
    spark, tmp_path, cleanly_loaded, merge_summaries
):
    def crash_and_restart(step: str) -> None:
        lake = upload_mixed_files(Lake(spark, str(tmp_path / step)))
        with pytest.raises(Crash):
            load_new_files(
                lake, MONDAY, merge_summaries=merge_summaries, on_step=crash_after(step)
            )
        assert lake.ledger.exists() == (step == STEPS[-1])
        assert load_new_files(Lake(spark, lake.root.path), TUESDAY) == [
            LoadReport(MONDAY, 4, 3)
        ]
        assert_same_lakes(lake, cleanly_loaded)
        assert not list(Path(lake.runs.path).rglob("*.parquet"))

    run_concurrently(spark, [partial(crash_and_restart, step) for step in STEPS])


def test_retry_after_partial_append_writes_only_missing_rows(
    lake, cleanly_loaded, monkeypatch
):
    original_append = Table.append
    crashed_tables = set()

    def append_one_row_and_crash(table: Table, df) -> None:
        if table.name in crashed_tables:
            return original_append(table, df)
        crashed_tables.add(table.name)
        original_append(
            table, df.orderBy([desc(name) for name in df.columns[2:]]).limit(1)
        )
        raise Crash

    monkeypatch.setattr(Table, "append", append_one_row_and_crash)
    upload_mixed_files(lake)
    for _ in range(3):
        with pytest.raises(Crash):
            load_new_files(lake, MONDAY)
    load_new_files(lake, TUESDAY)
    assert_same_lakes(lake, cleanly_loaded)


def test_restart_resumes_from_staged_rows_before_loading_new_files(lake):
    old_path = upload(lake, "old.csv", line(), line(quantity=0))
    with pytest.raises(Crash):
        load_new_files(lake, MONDAY, on_step=crash_after("append_quarantine"))
    with pytest.raises(UnfinishedRunError, match="'load'"):
        refresh_summaries(lake)

    old_path.write_text("")
    upload(lake, "new.csv", line())
    assert load_new_files(lake, TUESDAY) == [
        LoadReport(MONDAY, 1, 1),
        LoadReport(TUESDAY, 1, 0),
    ]
    silver_df = lake.silver.read().select("source_file", "etl_processed_at")
    assert_same_rows(silver_df, [("old.csv", MONDAY), ("new.csv", TUESDAY)])
    assert_summaries_current(lake)


def test_concurrent_loads_ingest_files_exactly_once(lake, cleanly_loaded, monkeypatch):
    original_stage = Run.stage

    def stage_after_concurrent_load(run: Run, name: str, *dfs):
        monkeypatch.undo()
        load_new_files(lake, MONDAY)
        return original_stage(run, name, *dfs)

    upload_mixed_files(lake)
    monkeypatch.setattr(Run, "stage", stage_after_concurrent_load)
    with pytest.raises(OverlappingRunError):
        load_new_files(lake, TUESDAY)
    assert_same_lakes(lake, cleanly_loaded)


def test_load_does_not_take_over_run_with_active_lease(
    lake, cleanly_loaded, monkeypatch
):
    original_append = Table.append

    def append_with_concurrent_load(table: Table, df) -> None:
        monkeypatch.setattr(Table, "append", original_append)
        with pytest.raises(OverlappingRunError, match="still"):
            load_new_files(lake, TUESDAY)
        original_append(table, df)

    monkeypatch.setattr(lease, "HEARTBEAT_SECONDS", 0.1)
    monkeypatch.setattr(Table, "append", append_with_concurrent_load)
    load_new_files(upload_mixed_files(lake), MONDAY)
    assert_same_lakes(lake, cleanly_loaded)


def test_load_aborts_after_losing_its_lease(lake, cleanly_loaded, monkeypatch):
    monkeypatch.setattr(lease, "SILENCE_SECONDS", 0)
    with pytest.raises(OverlappingRunError, match="while this one ran"):
        load_new_files(
            upload_mixed_files(lake),
            MONDAY,
            on_step=lambda _: load_new_files(lake, TUESDAY),
        )
    assert_same_lakes(lake, cleanly_loaded)


def test_ledger_checksum_mismatch_fails_load(spark, lake, configure):
    configure({"spark.sql.parquet.compression.codec": "none"})
    lake.ledger.append(make_df(spark, schemas.LEDGER, [entry("a.csv")]))
    [ledger_file] = Path(lake.ledger.location.path).glob("*.parquet")
    # Corrupt the file in a way that only a checksum can detect.
    ledger_file.write_bytes(ledger_file.read_bytes().replace(b"a.csv", b"b.csv"))
    upload(lake, "a.csv", line())
    with pytest.raises(Exception, match=ledger_file.name):
        load_new_files(lake, MONDAY)


def test_orphaned_task_output_from_killed_application_is_not_committed(spark, lake):
    lake.ledger.append(make_df(spark, schemas.LEDGER, [entry("a.csv")]))
    ledger_dir = Path(lake.ledger.location.path)
    orphaned_task_dir = (
        ledger_dir / "_temporary/0/task_203103100600000000000000000000000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        next(ledger_dir.glob("*.parquet")),
        orphaned_task_dir / "part-00000-left.parquet",
    )
    lake.ledger.append(make_df(spark, schemas.LEDGER, [entry("b.csv")]))
    assert sorted(collect_column(lake.ledger.read(), "file_name")) == ["a.csv", "b.csv"]


def test_load_supports_lake_written_by_plain_spark_with_ltz_timestamps(spark, lake):
    silver_df = make_silver_df(spark, [make_silver_row()]).withColumn(
        "etl_processed_at", col("etl_processed_at").cast("timestamp")
    )
    ledger_df = make_df(spark, schemas.LEDGER, [entry("a.csv")])
    silver_df.write.partitionBy("order_date").parquet(lake.silver.location.path)
    ledger_df.withColumn(
        "processed_at", col("processed_at").cast("timestamp")
    ).write.parquet(lake.ledger.location.path)
    upload(lake, "a.csv", line())
    upload(lake, "b.csv", line())

    assert load_new_files(lake, WEDNESDAY) == [LoadReport(WEDNESDAY, 1, 0)]
    reports = run_audit(lake, listings=False)
    assert collect_column(
        reports["batch_processing_times"], "first_processed_time"
    ) == [MONDAY, WEDNESDAY]
    assert collect_column(reports["ledger_history"], "processed_at") == [
        MONDAY,
        WEDNESDAY,
    ]


def test_summaries_are_built_for_snapshot_with_no_new_files(spark, tmp_path):
    lines = [
        {"file_path": "/in/a.csv", "line_no": line_no, "line_text": line()}
        for line_no in (1, 2)
    ]
    snapshot = write_snapshot(
        tmp_path,
        landing_lines=lines,
        silver_orders=[make_silver_row()],
        processed_files=[entry("a.csv")],
    )
    assert (
        dict(collect_rows(loads.load_and_audit(spark, snapshot)))[
            "summary_groups_differing"
        ]
        == 0
    )
    assert ("region_sales_summary", 1, 1, False) in collect_rows(
        loads.noop_rerun(spark, snapshot)
    )


def test_audit_reports_preserve_sort_order_across_part_files(spark, lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    days = [date(2031, 3, day) for day in range(1, 7)]
    rows = [(day, f"A{i:02}") for day in days for i in range(day.day**2)]
    lake.silver.append(
        make_silver_df(
            spark,
            [
                make_silver_row(order_date=day, order_id=order_id)
                for day, order_id in rows
            ],
        )
    )
    reports = run_audit(lake)
    assert collect_column(reports["sales_by_date"], "order_date") == days
    for name in ("silver_all_records", "silver_detail"):
        assert len(list(Path(lake.reports.path, name).glob("*.parquet"))) > 1
        assert collect_rows(reports[name].select("order_date", "order_id")) == rows
