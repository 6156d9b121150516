"""Tests for gold summaries, the current-orders table, and view and metastore registration."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import closing
from datetime import date

import pytest

from orderlake import (
    Lake,
    LoadReport,
    load_new_files,
    refresh_summaries,
    register_tables,
    register_views,
    schemas,
)
from orderlake.operators.summaries import summarize
from orderlake.plans import gold
from orderlake.plans.lease import Lease
from orderlake.plans.repairs import roll_back_loads
from orderlake.plans.runs import UnfinishedRunError
from orderlake.queries import get_named_queries
from orderlake.sources.table import Table
from tests.builders import (
    MONDAY,
    TUESDAY,
    Crash,
    assert_summaries_current,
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

JANUARY = date(2031, 1, 2)
MARCH = date(2031, 3, 5)
JUNE = date(2031, 6, 7)


def test_refresh_fully_overwrites_previous_summaries(spark, lake, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    gold.store_summaries(
        lake,
        summarize(
            make_silver_df(spark, [make_silver_row(region="Gone", order_date=JANUARY)])
        ),
    )
    lake.silver.append(
        make_silver_df(spark, [make_silver_row(), make_silver_row(region=None)])
    )
    refresh_summaries(lake)
    assert_same_rows(
        lake.summaries["region"].read(), [("North", 1, 20.0), (None, 1, 20.0)]
    )
    assert_summaries_current(lake)


def test_refresh_preserves_summaries_when_silver_is_missing_or_corrupt(spark, lake):
    gold.store_summaries(lake, summarize(make_silver_df(spark, [make_silver_row()])))
    stats_before = get_file_stats((lake.root / "gold").path)
    with pytest.raises(FileNotFoundError):
        refresh_summaries(lake)
    (lake.silver.location / "order_date=2031-03-05/part-0.parquet").write_text(
        "damaged on purpose for the test"
    )
    with pytest.raises(Exception, match="part-0.parquet"):
        refresh_summaries(lake)
    assert get_file_stats((lake.root / "gold").path) == stats_before


def test_summary_merge_is_idempotent_after_crash(spark, lake):
    existing_df = make_silver_df(spark, [make_silver_row()])
    new_df = make_silver_df(
        spark, [make_silver_row(), make_silver_row(order_date=JUNE, region=None)]
    )
    gold.store_summaries(lake, summarize(existing_df))
    with pytest.raises(Crash):
        gold.merge_into_summaries(
            lake, new_df, "run/1", on_step=crash_after("summaries")
        )
    assert gold.merge_into_summaries(lake, new_df, "run/1")
    assert not gold.merge_into_summaries(lake, new_df, "run/1")
    assert_same_rows(gold.read_summaries(lake), summarize(existing_df.union(new_df)))


def test_reconciliation_flags_missing_extra_and_changed_groups_but_tolerates_rounding(
    spark, lake
):
    def make_regions_df(**prices: float):
        return make_silver_df(
            spark,
            [
                make_silver_row(region=name, unit_price=price)
                for name, price in prices.items()
            ],
        )

    gold.store_summaries(
        lake, summarize(make_regions_df(rounded=1.0, edited=1.0, extra=1.0))
    )
    reconciliation_df = gold.reconcile_summaries(
        lake, make_regions_df(rounded=1.0 + 1e-12, edited=1.01, new=1.0)
    )
    verdict_by_region = dict(
        collect_rows(
            reconciliation_df.filter("summary = 'region'").select(
                "group_value", "verdict"
            )
        )
    )
    assert verdict_by_region == {
        "rounded": "match",
        "edited": "differs",
        "extra": "differs",
        "new": "missing",
    }


def test_upsert_moves_orders_between_partitions_and_skips_unaffected_partitions(
    spark, lake
):
    def make_version(order_id: str, order_date: date, hour: int) -> dict:
        return make_silver_row(
            order_id=order_id,
            order_date=order_date,
            last_updated_at=f"3/5/2031 {hour}:00",
            quantity=hour,
        )

    existing_rows = [
        make_version("quiet", JANUARY, 9),
        make_version("moved", MARCH, 9),
        make_version("kept", JUNE, 9),
    ]
    gold.build_current_orders(lake, make_silver_df(spark, existing_rows))
    unaffected_partition = (lake.current_orders.location / f"order_date={JANUARY}").path
    stats_before = get_file_stats(unaffected_partition)

    updates_df = make_silver_df(
        spark,
        [
            make_version("moved", JUNE, 10),
            make_version("kept", MARCH, 8),
            make_version("new", JUNE, 7),
        ],
    )
    with pytest.raises(Crash):
        gold.merge_current_orders(
            lake, updates_df, on_step=crash_after("rewrite_current_orders")
        )
    gold.merge_current_orders(lake, updates_df)
    expected = [
        ("quiet", JANUARY, 9),
        ("moved", JUNE, 10),
        ("kept", JUNE, 9),
        ("new", JUNE, 7),
    ]
    assert_same_rows(
        lake.current_orders.read().select("order_id", "order_date", "quantity"),
        expected,
    )
    assert get_file_stats(unaffected_partition) == stats_before


def test_views_include_partitions_and_summaries_written_after_registration(
    spark, tmp_path
):
    session = spark.newSession()
    lake = Lake(session, str(tmp_path / "a `lake` [1]"))
    lake.silver.append(make_silver_df(session, [make_silver_row()]))
    refresh_summaries(lake)
    assert (
        register_views(lake)
        == register_views(lake)
        == [table.name for table in lake.published_tables]
    )
    assert all(
        session.table(table.name).dtypes == table.read().dtypes
        for table in lake.published_tables
    )

    lake.silver.append(make_silver_df(session, [make_silver_row(order_date=JUNE)]))
    refresh_summaries(lake)
    counts = [
        session.table(name).count()
        for name in ("silver", "daily_sales_summary", "processed_files")
    ]
    assert counts == [2, 2, 0]


def test_views_registered_on_empty_lake_read_new_rows_and_fail_on_corrupt_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    lake = Lake(session, str(tmp_path))
    register_views(lake)
    assert session.table("silver").isEmpty() and not any(
        table.exists() for table in lake.published_tables
    )

    upload(lake, "a.csv", line())
    load_new_files(lake)
    for table in lake.published_tables:
        assert session.table(table.name).dtypes == table.read().dtypes
        assert (
            collect_rows(session.table(table.name)) == collect_rows(table.read()) != []
        )
    (lake.silver.location / "order_date=2031-03-06/part-0.parquet").write_text(
        "damaged on purpose for the test"
    )
    with pytest.raises(Exception, match="part-0.parquet"):
        session.table("silver").collect()


def test_registered_tables_reflect_loads_and_rollbacks_and_landing_rows_are_counted_on_request(
    spark, lake
):
    def get_row_counts() -> list[int]:
        return [spark.table(name).count() for name in table_names]

    table_names = register_tables(lake, "published")
    assert get_row_counts() == [0] * 5
    upload(lake, "a.csv", line(), line(quantity=0))
    load_new_files(lake, MONDAY)
    upload(lake, "b.csv", line(order_date="6/7/2031"))
    assert load_new_files(lake, TUESDAY, count_landing=True) == [
        LoadReport(TUESDAY, 1, 0, landing_rows=3)
    ]
    assert load_new_files(lake, TUESDAY, count_landing=True) == [
        LoadReport(TUESDAY, 0, 0, landing_rows=3)
    ]
    assert get_row_counts() == [2, 2, 2, 1, 1]
    roll_back_loads(lake, TUESDAY)
    assert get_row_counts() == [1] * 5


def test_reports_read_from_summaries_even_when_silver_is_corrupt(spark, lake):
    rows = [
        make_silver_row(region=None),
        make_silver_row(region="South", unit_price=10.001),
        make_silver_row(order_date=JUNE),
    ]
    gold.store_summaries(lake, summarize(make_silver_df(spark, rows)))
    (lake.silver.location / "order_date=2031-03-06/part-0.parquet").write_text(
        "damaged on purpose for the test"
    )
    stats_before = get_file_stats(lake.root.path)
    rankings = {
        name: gold.stored_report(lake, name).select("position", "group_value")
        for name in ("region", "top_day")
    }
    assert_same_rows(rankings["region"], [(1, "North"), (2, "South"), (3, None)])
    assert collect_rows(rankings["top_day"]) == [(1, "2031-03-05")]
    for name, query in get_named_queries().items():
        if re.fullmatch("gold_.*_report|top_sales_.*", name):
            report_df = query(spark, lake.root.path)
            assert collect_rows(report_df) and all(
                "/gold/" in path for path in report_df.inputFiles()
            )
    assert get_file_stats(lake.root.path) == stats_before


def test_current_orders_merge_raises_after_failed_build(spark, lake, monkeypatch):
    def raise_crash(*_: object) -> None:
        raise Crash

    silver_df = make_silver_df(spark, [make_silver_row()])
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Table, "overwrite", raise_crash)
        gold.build_current_orders(lake, silver_df)
    with pytest.raises(UnfinishedRunError):
        gold.merge_current_orders(lake, silver_df)
    gold.build_current_orders(lake, silver_df)
    assert lake.current_orders.read().count() == 1


def test_summary_writer_blocks_until_lease_is_released(spark, lake):
    held_lease = Lease(lake.root / "control/summaries")
    held_lease.claim()
    with ThreadPoolExecutor(1) as pool:
        with closing(held_lease):
            future = pool.submit(
                gold.store_summaries,
                lake,
                summarize(make_silver_df(spark, [make_silver_row()])),
            )
            assert (
                not wait([future], timeout=3).done and not (lake.root / "gold").exists()
            )
        future.result()
    assert gold.read_summaries(lake).count() == 3


def test_writer_blocks_while_lease_file_is_partially_written(lake):
    lease_dir = lake.root / "control/summaries"
    (lease_dir / "writer").write_text()
    with closing(Lease(lease_dir)) as lease, ThreadPoolExecutor(1) as pool:
        future = pool.submit(lease.wait_for_turn)
        assert not wait([future], timeout=1.1).done
        (lease_dir / "writer").write_text("another job signed off")
        future.result()


def test_reregistering_adds_new_partitions_to_metastore(spark, lake, tmp_path):
    lake.silver.append(make_silver_df(spark, [make_silver_row()]))
    register_tables(lake, "shop")
    lake.silver.append(make_silver_df(spark, [make_silver_row(order_date=JUNE)]))
    lake.ledger.append(make_df(spark, schemas.LEDGER, [entry("a.csv")]))
    register_tables(lake, "shop")
    assert_same_rows(
        spark.table("shop.silver").select(schemas.SILVER.names), lake.silver.read()
    )
    assert spark.table("shop.processed_files").count() == 1

    with pytest.raises(ValueError, match="already exists"):
        register_tables(Lake(spark, str(tmp_path / "other")), "shop")
