"""Compare operators with non-trivial distributed implementations against simple references. All input is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id, spark_partition_id
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.functions.fingerprints import fingerprint
from orderlake.functions.orders import ORDER_STATUSES
from orderlake.operators import layouts
from orderlake.operators.components import find_component_roots
from orderlake.operators.duplicates import find_conflicting_versions
from orderlake.operators.lateness import (
    get_last_complete_date,
    compute_sales_revisions,
    find_low_volume_days,
)
from orderlake.operators.load_audits import batch_sequence_gaps, build_run_history
from orderlake.operators.order_versions import (
    latest_versions,
    summarize_open_backlog,
    to_order_versions,
    build_status_history,
)
from orderlake.operators.sales_reports import sales_cube
from orderlake.operators.skew import subtract_evenly
from orderlake.operators.spellings import find_spelling_variants
from orderlake.operators.summaries import summarize
from orderlake.sources.landing import HEADER
from tests.builders import (
    MONDAY,
    TUESDAY,
    entry,
    make_df,
    line,
    make_lines_df,
    record,
    make_records_df,
    make_silver_row,
    make_silver_df,
)
from tests.compare import assert_same_rows, collect_rows


def test_finds_connected_components_with_small_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    nodes = random.Random(2).sample(range(1000), 150)
    chain = nodes[:70]
    ring = nodes[70:100]
    star = nodes[100:]
    edges = [
        *pairwise(chain),
        *pairwise(ring + ring[:1]),
        *((max(star), node) for node in star),
        (1000, 1000),
    ]
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        find_component_roots(
            spark.createDataFrame(edges + edges[:9], "a long, b long")
        ),
        expected,
    )


def test_fingerprint_equality_matches_grouping_semantics(spark):
    texts = [None, "", "a", "ab", "b"]
    numbers = [None, 0.0, -0.0, math.nan, -math.nan, 1.0]
    rows = [{"a": a, "b": b, "x": x} for a in texts for b in texts for x in numbers]
    df = make_df(spark, StructType.fromDDL("a string, b string, x double"), rows)
    assert (
        df.select(fingerprint("a", "b", "x")).distinct().count()
        == df.distinct().count()
        == 5 * 5 * 4
    )


def test_subtract_evenly_computes_multiset_difference_and_distributes_skewed_rows(
    spark,
):
    skewed_row = make_silver_row()
    null_nan_row = make_silver_row(region=None, unit_price=math.nan)
    removed_row = make_silver_row(order_id="A2")
    df = make_silver_df(spark, [skewed_row] * 1000 + [null_nan_row] * 3 + [removed_row])
    remaining_df = subtract_evenly(
        df,
        make_silver_df(
            spark,
            [skewed_row] * 7
            + [null_nan_row, removed_row, removed_row, make_silver_row(order_id="A3")],
        ),
    )
    assert_same_rows(
        remaining_df, make_silver_df(spark, [skewed_row] * 993 + [null_nan_row] * 2)
    )
    assert remaining_df.select(spark_partition_id()).distinct().count() >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_status_history_merges_periods_across_days(spark):
    rng, rows, expected = random.Random(4), [], []
    for order_id in map(str, range(40)):
        times = sorted(
            MONDAY + timedelta(hours=hour)
            for hour in rng.sample(range(120), rng.randint(1, 40))
        )
        versions = list(
            zip(times, rng.choices(ORDER_STATUSES, [6, 2, 1], k=len(times)))
        )
        rows += [
            make_silver_row(
                order_id=order_id, last_updated_at=str(time), order_status=status
            )
            for time, status in versions
        ]
        changes = [
            next(group)
            for _, group in groupby(versions, key=lambda version: version[1])
        ]
        boundaries = [(None, None), *changes, (None, None)]
        expected += [
            (order_id, start, end, status, previous_status)
            for (_, previous_status), (start, status), (end, _) in zip(
                boundaries, boundaries[1:], boundaries[2:]
            )
        ]
    assert_same_rows(
        build_status_history(make_silver_df(spark, rows + rows[::3])), expected
    )


def test_finds_batch_gaps_within_and_across_sequence_blocks(spark):
    batch_numbers = [
        0,
        1,
        5,
        2**20 - 1,
        2**20,
        2**20 + 2,
        2**21 + 1,
        2**40 - 2,
        2**40,
        2**41,
        10**18 - 1,
    ]
    ledger_df = make_df(
        spark,
        schemas.LEDGER,
        [entry("a.csv", batch_id=f"S{number:03}") for number in batch_numbers],
    )
    expected_gaps = [
        ("S", low + 1, high - 1, high - low - 1)
        for low, high in pairwise(batch_numbers)
        if high - low > 1
    ]
    assert_same_rows(batch_sequence_gaps(ledger_df), expected_gaps)


def test_run_history_groups_slow_run_and_separates_quick_retry(spark):
    def at_minute(minutes: int) -> datetime:
        return MONDAY + timedelta(minutes=minutes)

    quarantine_writes = [
        ("slow", 0),
        ("retried", 99),
        ("retried", 102),
        ("hopeless", 200),
    ]
    silver_writes = [
        ("slow", 15),
        ("slow", 15),
        ("clean", 15),
        ("retried", 100),
        ("retried", 103),
    ]
    ledger_writes = [
        ("slow", 60),
        ("slow", 60),
        ("clean", 60),
        ("retried", 104),
        ("hopeless", 201),
    ]
    history_df = build_run_history(
        make_silver_df(
            spark,
            [
                make_silver_row(source_file=name, etl_processed_at=at_minute(minute))
                for name, minute in silver_writes
            ],
        ),
        make_df(
            spark,
            schemas.QUARANTINE,
            [
                {"file_name": name, "etl_processed_at": at_minute(minute)}
                for name, minute in quarantine_writes
            ],
        ),
        make_df(
            spark,
            schemas.LEDGER,
            [
                entry(name, processed_at=at_minute(minute))
                for name, minute in ledger_writes
            ],
        ),
    )
    assert collect_rows(history_df) == [
        (at_minute(0), at_minute(60), 3, 1, 2, False),
        (at_minute(99), at_minute(100), 1, 1, 0, True),
        (at_minute(102), at_minute(104), 1, 1, 1, False),
        (at_minute(200), at_minute(201), 0, 1, 1, False),
    ]


def test_low_volume_check_skips_incomplete_days_and_flags_missing_delivery(spark):
    days = [MONDAY - timedelta(days_ago) for days_ago in range(40)]
    missing_delivery_day = MONDAY - timedelta(3)
    deliveries = [
        (day, day + timedelta(lag), count)
        for day in days
        for lag, count in ((0, 8), (1, 2), (2, 20))
    ]
    rows = [
        make_silver_row(order_date=day.date(), etl_processed_at=loaded_at)
        for day, loaded_at, count in deliveries
        for _ in range(count)
        if loaded_at <= MONDAY and (day, count) != (missing_delivery_day, 20)
    ]
    silver_df = make_silver_df(spark, rows)
    assert collect_rows(
        find_low_volume_days(silver_df, get_last_complete_date(silver_df))
    ) == [("North", missing_delivery_day.date(), 10, 30.0)]


def test_revisions_backlog_and_conflicts_match_hand_computed_values(spark):
    def make_version(
        order_id: str, status: str, hour: int, **overrides: object
    ) -> dict:
        return make_silver_row(
            order_id=order_id,
            order_status=status,
            last_updated_at=f"3/5/2031 {hour}:00",
            **overrides,
        )

    versions = [
        *[make_version("waiting", "Pending", 9)] * 2,
        make_version("disputed", "Pending", 9),
        make_version("disputed", "Shipped", 10, etl_processed_at=TUESDAY),
        make_version("disputed", "Shipped", 10, etl_processed_at=TUESDAY, quantity=5),
    ]
    silver_df = make_silver_df(spark, versions)
    day = versions[0]["order_date"]
    expected_revisions = [
        (day, MONDAY.date(), 3, 60.0, 3, 60.0, 0.6),
        (day, TUESDAY.date(), 2, 70.0, 5, 130.0, 1.0),
    ]
    assert_same_rows(compute_sales_revisions(silver_df), expected_revisions)
    backlog_df = summarize_open_backlog(
        latest_versions(to_order_versions(silver_df)), day + timedelta(20)
    )
    assert collect_rows(backlog_df) == [("North", 2, 1, 20.0)]
    assert collect_rows(find_conflicting_versions(silver_df)) == [
        ("disputed", datetime(2031, 3, 5, 10), 2, 20.0, 50.0)
    ]


def test_finds_low_volume_and_missing_days_without_false_positive_after_spike(spark):
    mondays = [MONDAY.date() + timedelta(weeks=week) for week in range(9)]
    order_counts_by_region = {
        None: [30, 30, 30, 300, 30, 0, 30, 14, 15],
        "Small": [5, 5, 5, 5, 0, 5, 5, 5, 5],
    }
    rows = [
        make_silver_row(region=region, order_date=day)
        for region, counts in order_counts_by_region.items()
        for day, count in zip(mondays, counts)
        for _ in range(count)
    ]
    low_volume_df = find_low_volume_days(make_silver_df(spark, rows), until=mondays[-1])
    assert_same_rows(
        low_volume_df, [(None, mondays[5], 0, 30.0), (None, mondays[7], 14, 30.0)]
    )


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(spark):
    canonical = "Caf\xe9 Bar"
    variants = ["CAF\xc9 BAR", " Caf\xe9  Bar ", "Cafe\N{COMBINING ACUTE ACCENT} Bar"]
    silver_df = make_silver_df(
        spark,
        [
            make_silver_row(region=name)
            for name in (canonical, canonical, *variants, "Cafe Bar", None)
        ],
    )
    assert_same_rows(
        find_spelling_variants(summarize(silver_df)),
        [("region", name, canonical, 1, 20.0) for name in variants],
    )


def test_record_round_trips_through_every_drifted_layout(spark):
    expected_record = record(product_category='Nuts; "bolts", a|b', region=None)

    def to_csv_lines(separator: str, columns: list[str]) -> list[str]:
        fields = [
            '"' + str(expected_record.get(name) or "").replace('"', '""') + '"'
            for name in columns
        ]
        return [
            separator.join(columns).upper() + "\r",
            " ",
            separator.join(fields) + "\r",
        ]

    columns = list(schemas.RECORD_FIELDS)
    drifted_files = {
        **{
            f"/in/{i}.csv": to_csv_lines(separator, columns[::-1])
            for i, separator in enumerate(layouts.SEPARATORS)
        },
        "/in/inserted.csv": to_csv_lines(",", ["channel", *columns]),
        "/in/shortened.csv": to_csv_lines(
            ",", [name for name in columns if name != "region"]
        ),
        "/in/headerless.csv": to_csv_lines(",", columns)[1:],
    }
    standard_files = {
        f"/in/fine_{i}.csv": [header, line()]
        for i, header in enumerate([HEADER + ",more", "a,b,c"])
    }
    lines_df = make_lines_df(spark, drifted_files | standard_files)
    parsed_df = layouts.parse_records_by_layout(
        lines_df, layouts.filter_drifted_layouts(layouts.detect_file_layouts(lines_df))
    )
    assert_same_rows(
        parsed_df,
        make_records_df(
            spark,
            [expected_record | {"source_file_path": path} for path in drifted_files],
        ),
    )


def test_sales_cube_counts_distinct_customers_per_group_including_null_keys(spark):
    rng = random.Random(7)
    dimensions = {
        "order_date": [MONDAY.date() + timedelta(days) for days in range(4)],
        "region": [None, "", "North", "north"],
        "product_category": [None, "Toys", "Toys "],
    }
    rows = [
        make_silver_row(
            customer_id=f"K{rng.randrange(1 + i // 4)}",
            **{name: rng.choice(dimensions[name]) for name in dimensions},
        )
        for i in range(300)
    ]
    silver_df = make_silver_df(spark, rows)
    expected_df = silver_df.cube(*dimensions).agg(
        F.count("*"),
        F.sum("quantity"),
        F.sum("total_amount"),
        count_distinct("customer_id"),
        grouping_id(),
    )
    assert_same_rows(
        sales_cube(silver_df),
        [(level, *values) for *values, level in collect_rows(expected_df)],
    )
