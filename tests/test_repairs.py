"""Test that repair and compaction jobs change only affected data, recover from a crash after any step, and are idempotent."""

from __future__ import annotations

import os
from datetime import UTC, date, timedelta
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from orderlake import ORDER_RULES, Lake, load_new_files, must_hold, schemas
from orderlake.plans import compaction, repairs
from orderlake.plans.compaction import compact_side_tables, compact_silver
from orderlake.sources.landing import HEADER
from orderlake.sources.table import Table
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    Crash,
    assert_changes_nothing,
    assert_same_lakes,
    assert_summaries_current,
    crash_after,
    run_with_crash_after_each_step,
    entry,
    make_df,
    line,
    make_silver_row,
    make_silver_df,
    get_file_stats,
    upload,
)
from tests.compare import assert_same_rows, collect_rows

JANUARY = date(2031, 1, 2)
MARCH = date(2031, 3, 5)


def test_replay_recovers_misformatted_records_and_leaves_others_quarantined(lake):
    misformatted_line = line(order_date=" 02.01.2031", order_status="SHIPPED ")
    upload(
        lake,
        "a.csv",
        line(),
        misformatted_line,
        misformatted_line,
        line(order_date="2031/01/02", quantity=0),
    )
    load_new_files(lake, MONDAY)
    unrecoverable_rows = collect_rows(lake.quarantine.read().filter("quantity = 0"))

    job = partial(repairs.replay_quarantine, lake, TUESDAY)
    assert len(run_with_crash_after_each_step(job)) == 2
    silver_df = lake.silver.read().select(
        "order_date", "order_status", "etl_processed_at"
    )
    assert_same_rows(
        silver_df, [(MARCH, "Shipped", MONDAY), *[(JANUARY, "Shipped", TUESDAY)] * 2]
    )
    assert_same_rows(lake.quarantine.read(), unrecoverable_rows)
    assert_summaries_current(lake)
    assert_changes_nothing(lake, job)


def test_remove_double_loads_keeps_latest_load_including_its_duplicates(spark, lake):
    expected_rows = [
        make_silver_row(etl_processed_at=WEDNESDAY),
        make_silver_row(etl_processed_at=WEDNESDAY),
        make_silver_row(source_file="b.csv"),
    ]
    lake.silver.append(
        make_silver_df(
            spark,
            [
                *expected_rows,
                make_silver_row(),
                make_silver_row(order_date=JANUARY, etl_processed_at=TUESDAY),
            ],
        )
    )

    job = partial(repairs.remove_double_loads, lake)
    assert run_with_crash_after_each_step(job) == [("a.csv", 3, WEDNESDAY, 2, 2, 40.0)]
    assert_same_rows(lake.silver.read(), make_silver_df(spark, expected_rows))
    assert_summaries_current(lake)
    assert_changes_nothing(lake, job)


def test_remove_double_loads_ignores_rows_replayed_from_quarantine(lake):
    upload(lake, "a.csv", line(), line(order_status="SHIPPED"))
    load_new_files(lake, MONDAY)
    repairs.replay_quarantine(lake, TUESDAY)
    assert repairs.remove_double_loads(lake).isEmpty()
    assert_same_rows(
        lake.silver.read().select("etl_processed_at"), [(MONDAY,), (TUESDAY,)]
    )


def test_reloads_files_missing_from_ledger_if_source_exists(spark, lake):
    existing_rows = [
        make_silver_row(source_file=name)
        for name in ("half.csv", "gone.csv", "fine.csv")
    ]
    lake.silver.append(make_silver_df(spark, existing_rows))
    lake.ledger.append(make_df(spark, schemas.LEDGER, [entry("fine.csv")]))
    upload(lake, "half.csv", line(), line(order_date="1/2/2031"), line(batch_id=""))
    upload(lake, "waiting.csv", line())

    job = partial(repairs.repair_interrupted_runs, lake, TUESDAY)
    expected_report = [
        ("half.csv", "reloaded", 1, 0, 2, 1, 2),
        ("gone.csv", "source_missing", 1, 0, 1, 0, 0),
    ]
    assert_same_rows(run_with_crash_after_each_step(job), expected_report)
    expected_loads = [
        ("half.csv", TUESDAY),
        ("half.csv", TUESDAY),
        ("gone.csv", MONDAY),
        ("fine.csv", MONDAY),
    ]
    assert_same_rows(
        lake.silver.read().select("source_file", "etl_processed_at"), expected_loads
    )
    assert_summaries_current(lake)
    assert_changes_nothing(lake, job)


def test_reloading_corrected_file_replaces_its_rows_in_all_partitions(lake):
    upload(lake, "a (1).csv", line(), line(order_date="1/2/2031"), line(quantity=0))
    upload(lake, "b.csv", line(), line(quantity=-1))
    load_new_files(lake, MONDAY)
    corrected_path = upload(lake, "a (1).csv", line(quantity=7))
    os.utime(corrected_path, (0, TUESDAY.replace(tzinfo=UTC).timestamp()))

    job = partial(repairs.reload_replaced_files, lake, WEDNESDAY)
    assert run_with_crash_after_each_step(job) == [
        ("a%20(1).csv", 2, 40.0, 1, 1, 70.0, 0)
    ]
    assert_same_rows(
        lake.silver.read().select("source_file", "quantity"),
        [("a%20(1).csv", 7), ("b.csv", 2)],
    )
    assert collect_rows(lake.quarantine.read().select("file_name", "quantity")) == [
        ("b.csv", -1)
    ]
    assert lake.ledger.read().count() == 3
    assert_summaries_current(lake)
    assert_changes_nothing(lake, job)


def test_drifted_files_are_reloaded_with_detected_layout_and_skipped_by_next_load(lake):
    swapped_header = HEADER.replace(
        "product_category,region", "region,product_category"
    )
    upload(
        lake,
        "swapped.csv",
        line(product_category="North", region="Tools"),
        header=swapped_header,
    )
    upload(
        lake,
        "semicolons.csv",
        line().replace(",", ";"),
        header=HEADER.replace(",", ";"),
    )
    upload(lake, "fine.csv", line())
    load_new_files(lake, MONDAY)
    upload(lake, "headerless.csv", line(), header=None)

    job = partial(repairs.reload_drifted_files, lake, TUESDAY)
    totals_before = {
        "swapped.csv": (1, 20.0, 0),
        "semicolons.csv": (0, 0.0, 1),
        "headerless.csv": (0, 0.0, 0),
    }
    assert_same_rows(
        run_with_crash_after_each_step(job),
        [(name, *totals, 1, 20.0, 0) for name, totals in totals_before.items()],
    )
    assert collect_rows(lake.summaries["region"].read()) == [("North", 4, 80.0)]
    assert_changes_nothing(lake, job)
    assert load_new_files(lake) == []


def test_rollback_restores_previous_lake_state(spark, lake, tmp_path):
    expected_lake = Lake(spark, str(tmp_path / "earlier"))
    for target_lake in (lake, expected_lake):
        upload(target_lake, "good.csv", line(), line(quantity=0))
        load_new_files(target_lake, MONDAY)
    upload(lake, "bad.csv", line(), line(order_date="1/2/2031"), line(batch_id=""))
    load_new_files(lake, TUESDAY)

    job = partial(repairs.roll_back_loads, lake, TUESDAY)
    assert run_with_crash_after_each_step(job) == [("bad.csv", 2, 1, 2, 40.0)]
    assert_same_lakes(lake, expected_lake)
    assert_changes_nothing(lake, job)


def test_rollback_keeps_earlier_load_of_same_file(spark, lake):
    # Simulate another loader, which writes each ledger entry shortly after its rows.
    silver_rows = [
        make_silver_row(etl_processed_at=time - timedelta(minutes=1))
        for time in (MONDAY, TUESDAY)
    ]
    entries = [entry("a.csv", processed_at=time) for time in (MONDAY, TUESDAY)]
    lake.silver.append(make_silver_df(spark, silver_rows))
    lake.ledger.append(make_df(spark, schemas.LEDGER, entries))
    assert collect_rows(repairs.roll_back_loads(lake, TUESDAY)) == [
        ("a.csv", 1, 0, 1, 20.0)
    ]
    assert_same_rows(lake.silver.read(), make_silver_df(spark, silver_rows[:1]))
    assert_same_rows(lake.ledger.read(), make_df(spark, schemas.LEDGER, entries[:1]))


def test_revalidation_quarantines_rows_violating_new_rule_and_keeps_other_versions(
    lake,
):
    over_limit_line = line(order_date="1/2/2031", quantity=50)
    upload(lake, "a.csv", line(), over_limit_line, over_limit_line, line(quantity=0))
    load_new_files(lake, MONDAY)

    rules = [*ORDER_RULES, must_hold("amount", "total_amount < 100", "too dear")]
    job = partial(repairs.revalidate_silver, lake, rules, TUESDAY)
    assert run_with_crash_after_each_step(job) == [("too dear", 2)]
    assert collect_rows(
        lake.silver.read().select("order_id", "order_date", "etl_processed_at")
    ) == [("A1", MARCH, MONDAY)]
    quarantined_df = (
        lake.quarantine.read()
        .filter("quantity = 50")
        .select("source_file_path", "order_date", "etl_processed_at")
    )
    assert (
        collect_rows(quarantined_df) == [("a.csv", "2031-01-02", TUESDAY)] * 2
        and lake.quarantine.read().count() == 3
    )
    assert_summaries_current(lake)
    assert_changes_nothing(lake, job)


@pytest.fixture
def fragmented(spark, lake) -> DataFrame:
    """Write a silver table with three files in one date partition and one in another, and return its rows."""
    batches = [
        [make_silver_row(), make_silver_row()],
        [make_silver_row()],
        [make_silver_row(order_id="A2"), make_silver_row(order_date=JANUARY)],
    ]
    for rows in batches:
        lake.silver.append(make_silver_df(spark, rows))
    return make_silver_df(spark, [row for rows in batches for row in rows])


def test_compaction_rewrites_only_fragmented_partitions(lake, fragmented):
    single_file_partition = (lake.silver.location / f"order_date={JANUARY}").path
    stats_before = get_file_stats(single_file_partition)
    assert_same_rows(
        run_with_crash_after_each_step(partial(compact_silver, lake)),
        [(MARCH, 3, 1), (JANUARY, 1, 1)],
    )
    assert_same_rows(lake.silver.read(), fragmented)
    assert get_file_stats(single_file_partition) == stats_before
    assert_changes_nothing(lake, partial(compact_silver, lake))


def test_compaction_is_noop_for_empty_silver_table(spark, lake):
    lake.silver.append(make_silver_df(spark, []))
    assert compact_silver(lake).isEmpty()


def test_compaction_restores_partition_deleted_before_crash(
    lake, fragmented, monkeypatch
):
    original_overwrite = Table.overwrite_partitions

    def clear_partition_and_crash(table: Table, df: DataFrame, emptied=()) -> None:
        original_overwrite(table, df.limit(0), [str(MARCH)])
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Table, "overwrite_partitions", clear_partition_and_crash)
        compact_silver(lake)
    assert lake.silver.read().count() == 1
    compact_silver(lake)
    assert_same_rows(lake.silver.read(), fragmented)


def test_compaction_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, lake
):
    lake.silver.overwrite(
        make_silver_df(spark, [make_silver_row()] * 1200).repartition(12)
    )
    total_bytes = sum(
        length for (length,) in collect_rows(lake.silver.data_files().select("length"))
    )
    [(_, files_before, files_after)] = collect_rows(
        compact_silver(lake, target_file_bytes=total_bytes // 4 + 1)
    )
    assert files_before == 12 and 1 < files_after <= 4
    assert lake.silver.read().count() == 1200


def test_compaction_scales_task_count_with_data_size(spark, lake, monkeypatch):
    days = [
        MARCH + timedelta(offset)
        for offset in range(3 * spark.sparkContext.defaultParallelism)
    ]
    for _ in range(2):
        lake.silver.append(
            make_silver_df(spark, [make_silver_row(order_date=day) for day in days])
        )
    (min_partition_bytes,) = (
        compaction.file_counts(lake.silver).agg(F.min("bytes")).first()
    )
    original_overwrite = Table.overwrite_partitions
    rows_per_task = []

    def count_and_overwrite(table: Table, df: DataFrame, emptied=()) -> None:
        rows_per_task.extend(
            count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
        )
        original_overwrite(table, df, emptied)

    monkeypatch.setattr(compaction, "TASK_BYTES", min_partition_bytes, raising=False)
    monkeypatch.setattr(Table, "overwrite_partitions", count_and_overwrite)
    assert_same_rows(compact_silver(lake), [(day, 2, 1) for day in days])
    assert rows_per_task == [2] * len(days)


def test_compaction_writes_one_file_per_partition_when_task_spans_many_dates(
    spark, lake
):
    days = [
        MARCH + timedelta(offset)
        for offset in range(12 * spark.sparkContext.defaultParallelism)
    ]
    for _ in range(2):
        lake.silver.append(
            make_silver_df(spark, [make_silver_row(order_date=day) for day in days])
        )
    assert_same_rows(compact_silver(lake), [(day, 2, 1) for day in days])


def test_compaction_writes_exact_target_file_count_for_large_partition(spark, lake):
    lake.silver.overwrite(
        make_silver_df(spark, [make_silver_row()] * 2400).repartition(24)
    )
    total_bytes = sum(
        length for (length,) in collect_rows(lake.silver.data_files().select("length"))
    )
    assert collect_rows(
        compact_silver(lake, target_file_bytes=total_bytes // 10 + 1)
    ) == [(MARCH, 24, 10)]


def test_ledger_compaction_preserves_duplicates_and_stream_ids(spark, lake):
    entries = [entry("a.csv"), entry("a.csv"), entry("b.csv", stream_id="made up")]
    for row in entries:
        lake.signed_ledger.append(make_df(spark, schemas.LEDGER_WITH_STREAM_ID, [row]))
    with pytest.raises(Crash):
        compact_side_tables(lake, on_step=crash_after("rewrite_processed_files"))
    compact_side_tables(lake)

    assert lake.ledger.data_files().count() == 1 and not lake.quarantine.exists()
    assert_same_rows(
        lake.signed_ledger.read(),
        make_df(spark, schemas.LEDGER_WITH_STREAM_ID, entries),
    )
    assert_changes_nothing(lake, partial(compact_side_tables, lake))
