"""Integration tests for streaming jobs on real directories, covering restarts and micro-batch failures."""

from __future__ import annotations

import os
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from orderlake import load_new_files, schemas
from orderlake.operators.ingest import with_file_name
from orderlake.operators.load_audits import file_reconciliation
from orderlake.plans.compaction import compact_silver
from orderlake.plans.repairs import remove_double_loads
from orderlake.plans.retention import archive_silver
from orderlake.session import run_concurrently
from orderlake.sources.table import Table
from orderlake.streaming import aggregates, ingest
from tests.builders import (
    Crash,
    assert_summaries_current,
    crash_after,
    entry,
    make_df,
    line,
    record,
    make_silver_row,
    make_silver_df,
    get_file_stats,
    upload,
)
from tests.compare import assert_same_rows, collect_rows


def crash_and_resume(start, step: str) -> None:
    with pytest.raises(StreamingQueryException, match="Crash"):
        start(on_step=crash_after(step)).awaitTermination()
    start().awaitTermination()


def die_after_the_write(monkeypatch, method: str, start) -> None:
    """Fail a micro-batch after its table write so that Spark replays it on restart."""
    original_write = getattr(Table, method)

    def write_then_crash(table: Table, df) -> None:
        original_write(table, df)
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(Table, method, write_then_crash)
        start().awaitTermination()


def test_streaming_load_writes_exactly_once_and_batch_load_skips_its_files(spark, lake):
    lake.ledger.append(make_df(spark, schemas.LEDGER, [entry("old.csv")]))
    upload(lake, "old.csv", line())
    upload(lake, "a.csv", line(), line(), line(batch_id=""))
    start = partial(ingest.start_load, lake, lake.landing.stream())
    crash_and_resume(start, "append_silver")
    upload(lake, "b.csv", line())
    start().awaitTermination()

    assert_same_rows(
        lake.silver.read().select("source_file"), [("a.csv",), ("a.csv",), ("b.csv",)]
    )
    assert collect_rows(lake.quarantine.read().select("file_name", "error_reason")) == [
        ("a.csv", "batch_id is null")
    ]
    expected_entries = [
        ("old.csv", "B-1"),
        ("a.csv", "B-1"),
        ("a.csv", None),
        ("b.csv", "B-1"),
    ]
    assert_same_rows(
        lake.ledger.read().select("file_name", "batch_id"), expected_entries
    )
    assert load_new_files(lake) == []


def test_streaming_load_skips_files_batch_loaded_while_stopped(lake):
    upload(lake, "a.csv", line())
    start = partial(ingest.start_load, lake, lake.landing.stream())
    start().awaitTermination()
    upload(lake, "b.csv", line())
    load_new_files(lake)
    start().awaitTermination()
    assert_same_rows(lake.silver.read().select("source_file"), [("a.csv",), ("b.csv",)])


def test_streaming_load_ingests_new_file_with_old_modification_time(lake):
    upload(lake, "a.csv", line())
    start = partial(ingest.start_load, lake, lake.landing.stream())
    start().awaitTermination()
    os.utime(
        upload(lake, "restored.csv", line()), (0, datetime(2001, 1, 1).timestamp())
    )
    start().awaitTermination()
    assert_same_rows(
        lake.silver.read().select("source_file"), [("a.csv",), ("restored.csv",)]
    )


def test_file_split_across_micro_batches_loads_once_despite_partial_appends(
    spark, lake, monkeypatch
):
    source = Table("inbox", lake.root / "inbox", schemas.LANDING_ORDERS)
    chunk_df = make_df(
        spark, schemas.LANDING_ORDERS, [record(), record(), record(quantity=0)]
    )
    source.append(chunk_df)
    start = partial(ingest.start_load, lake, source.stream())
    start().awaitTermination()
    source.append(chunk_df)
    original_append = Table.append
    crashed_tables = set()

    def append_with_partial_failure(table: Table, df) -> None:
        if table.name in crashed_tables:
            return original_append(table, df)
        crashed_tables.add(table.name)
        original_append(table, df.limit(1))
        raise Crash

    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", append_with_partial_failure)
        for _ in (lake.quarantine, lake.silver):
            with pytest.raises(StreamingQueryException, match="Crash"):
                start().awaitTermination()
    start().awaitTermination()

    input_dfs = (
        with_file_name(source.read()),
        lake.silver.read(),
        lake.quarantine.read(),
        lake.ledger.read(),
    )
    assert collect_rows(file_reconciliation(*input_dfs)) == [
        ("a.csv", 6, 4, 2, 1, "ok")
    ]
    assert remove_double_loads(lake).isEmpty() and lake.silver.read().count() == 4


def test_status_updates_do_not_rewrite_backfill_until_compaction(lake, monkeypatch):
    monkeypatch.setattr(aggregates, "FOLD_INTERVAL", 3)
    upload(
        lake,
        "backfill.csv",
        *(line(order_id=f"A{i}", order_status="Pending") for i in range(500)),
    )
    start = partial(aggregates.start_order_statuses, lake, lake.landing.stream())
    backfill_partition = "micro_batch=0"
    start().awaitTermination()
    stats_before = get_file_stats(
        (lake.status_changes.location / backfill_partition).path
    )

    upload(lake, "1.csv", line(order_id="A1"))
    die_after_the_write(monkeypatch, "overwrite_partitions", start)
    upload(lake, "2.csv", line(order_id="A2"))
    start().awaitTermination()
    assert (
        get_file_stats((lake.status_changes.location / backfill_partition).path)
        == stats_before
    )
    assert lake.status_changes.read().count() == 502

    upload(lake, "3.csv", line(order_id="A2", order_status="Cancelled"))
    crash_and_resume(start, "rewrite_status_changes")
    status_counts_df = (
        aggregates.order_statuses(lake).groupBy("order_status", "record_count").count()
    )
    assert_same_rows(
        status_counts_df, [("Pending", 1, 498), ("Shipped", 2, 1), ("Cancelled", 3, 1)]
    )
    assert lake.status_changes.read().count() == 501


def test_distinct_records_stream_drops_late_duplicates(lake, monkeypatch):
    upload(lake, "a.csv", line(), line(), line(unit_price="NaN", region=""))
    start = partial(ingest.start_distinct_records, lake, lake.landing.stream())
    die_after_the_write(monkeypatch, "overwrite_partitions", start)
    upload(lake, "b.csv", line(), line(unit_price="NaN", region=""), line(quantity=3))
    start().awaitTermination()
    rows = collect_rows(
        lake.distinct_records.read().select("quantity", "source_file_path")
    )
    assert sorted((quantity, path[-5:]) for quantity, path in rows) == [
        (2, "a.csv"),
        (2, "a.csv"),
        (3, "b.csv"),
    ]


def test_summaries_match_silver_after_micro_batch_replay(spark, lake, monkeypatch):
    lake.silver.append(
        make_silver_df(spark, [make_silver_row(), make_silver_row(region=None)])
    )
    start = partial(aggregates.start_sales_summaries, lake, lake.silver.stream())
    die_after_the_write(monkeypatch, "overwrite", start)
    lake.silver.append(
        make_silver_df(
            spark,
            [
                make_silver_row(),
                make_silver_row(order_date=datetime(2020, 1, 1).date()),
            ],
        )
    )
    start().awaitTermination()
    assert_summaries_current(lake)


def test_stream_does_not_read_schema_declaration_as_data(spark, lake):
    lake.silver.append(make_silver_df(spark, [make_silver_row()]))
    for _ in range(2):
        aggregates.start_sales_summaries(lake, lake.silver.stream()).awaitTermination()
        lake.silver.declare_schema()
    assert_summaries_current(lake)


def test_streaming_summaries_include_archived_rows(spark, lake):
    lake.silver.append(
        make_silver_df(
            spark, [make_silver_row(), make_silver_row(order_date=date(2020, 1, 1))]
        )
    )
    archive_silver(lake, date(2021, 1, 1))
    aggregates.start_sales_summaries(lake, lake.silver.stream()).awaitTermination()
    assert collect_rows(lake.summaries["region"].read()) == [("North", 2, 40.0)]


def test_summaries_do_not_double_count_compacted_rows(spark, lake):
    for _ in range(2):
        lake.silver.append(make_silver_df(spark, [make_silver_row()]))
    query = aggregates.start_sales_summaries(
        lake, lake.silver.stream(), interval="100 milliseconds"
    )
    query.processAllAvailable()
    compact_silver(lake)
    with pytest.raises(StreamingQueryException, match="silver was rewritten"):
        query.awaitTermination(60)

    lake.silver.append(make_silver_df(spark, [make_silver_row()]))
    aggregates.start_sales_summaries(lake, lake.silver.stream()).awaitTermination()
    assert collect_rows(lake.summaries["region"].read()) == [("North", 3, 60.0)]


def test_streams_with_separate_sinks_run_and_recover_concurrently(
    spark, lake, monkeypatch
):
    def make_status_line(status: str, hour: int, **overrides: object) -> str:
        return line(
            order_status=status, last_updated_at=f"3/5/2031 {hour}:00", **overrides
        )

    upload(
        lake,
        "a.csv",
        make_status_line("Shipped", 10),
        make_status_line("Pending", 9, order_id="A2"),
        line(quantity=0),
    )
    start_statuses = partial(
        aggregates.start_order_statuses, lake, lake.landing.stream()
    )
    start_monitor = partial(
        aggregates.start_reject_monitor, lake, lake.landing.stream()
    )
    for query in [start_statuses(), start_monitor()]:
        query.awaitTermination()
    upload(
        lake,
        "b.csv",
        make_status_line("Pending", 8),
        make_status_line("Cancelled", 11, order_id="A2"),
    )
    crash_actions = [
        partial(
            die_after_the_write, monkeypatch, "overwrite_partitions", start_statuses
        ),
        partial(crash_and_resume, start_monitor, "rewrite_hourly_rejects"),
    ]
    run_concurrently(spark, crash_actions)
    start_statuses().awaitTermination()

    expected = [
        ("A1", "Shipped", datetime(2031, 3, 5, 10), 2),
        ("A2", "Cancelled", datetime(2031, 3, 5, 11), 2),
    ]
    assert_same_rows(aggregates.order_statuses(lake), expected)
    hourly_rejects_df = lake.hourly_rejects.read().filter("upload_hour IS NOT NULL")
    assert collect_rows(
        hourly_rejects_df.groupBy().sum("total_rows", "rejected_rows")
    ) == [(5, 1)]
