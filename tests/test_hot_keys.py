"""Test that no single task receives all rows of a hot key, even with broadcast joins disabled.

The jobs run on synthetic tables in which one order, one customer, one file, one date and one record each account
for a third of all rows. Spark's size thresholds are scaled down with the data, so that it plans as it would for
a large table. Per-task shuffle read counts come from the event log. Event logging can only be enabled for
a whole application, so the jobs run in a separate process.
"""

from __future__ import annotations

import json
import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    from_unixtime,
    get,
    lit,
    pmod,
    when,
)

from orderlake import load_new_files, schemas
from orderlake.functions.dates import time_literal
from orderlake.functions.orders import ORDER_STATUSES
from orderlake.operators import ingest
from orderlake.operators.load_audits import batch_sequence_gaps
from orderlake.operators.skew import subtract_evenly
from orderlake.queries import get_named_queries
from orderlake.queries.estimates import HOLDOUT_START
from orderlake.session import build_session, run_concurrently
from orderlake.sources.snapshot import EXPORTED_TABLES, Snapshot, open_snapshot
from tests.builders import MONDAY, SESSION_SETTINGS, TUESDAY, WEDNESDAY

ROWS = 90_000
MAX_ROWS_PER_TASK = ROWS // 5

SETTINGS = SESSION_SETTINGS | {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.shuffle.compress": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "256k",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxRecordsPerFile": "4000",
}

QUERIES = """
silver_all_records unprocessed_rows silver_partitioned_append late_rows_restatement silver_ledger_compare
file_reconciliation sales_cube top_customers_by_region landing_column_profile malformed_csv_lines realigned_csv_records
unresolved_rejects repeated_order_ids redelivered_files overlapping_file_groups current_orders_upsert
order_status_history net_daily_sales replaced_file_reload cancellation_risk customer_segments unusual_file_alerts
new_file_discovery last_load_rollback conflicting_order_versions price_outlier_rows
stream_incremental_load stream_drop_redelivered stream_current_orders
""".split()


def upload_and_load(tables: Snapshot) -> DataFrame:
    lake = tables.restore()
    lake.landing.upload(tables.lines(), lines_per_part=1000)
    load_new_files(lake)
    return lake.silver.read()


# The upload part size and the batch number block size are scaled down like Spark's thresholds.
OPERATORS = {
    "upload_and_load": upload_and_load,
    "batch_sequence_gaps": lambda tables: batch_sequence_gaps(
        tables.ledger(), block_bits=10
    ),
    "subtract_evenly": lambda tables: subtract_evenly(
        tables.silver(), tables.silver().filter("quantity = 2")
    ),
}


def write_hot_snapshot(spark: SparkSession, folder: Path) -> None:
    row_id = col("id")

    def skewed_value(cardinality: int, *hot_thirds: int) -> Column:
        """Return a hashed value from 1 to `cardinality`, or the hot key 0 for rows in `hot_thirds`."""
        value = 1 + pmod(F.hash(row_id, lit(cardinality)), lit(cardinality))
        return when((row_id % 3).isin(*hot_thirds), 0).otherwise(value)

    # One third of the rows are duplicates of one record; another third are versions of one order in one file.
    landed_df = spark.range(ROWS, numPartitions=8).select(
        concat(lit("A"), skewed_value(ROWS, 0, 1)).alias("order_id"),
        concat(lit("K"), skewed_value(ROWS // 3, 0, 1)).alias("customer_id"),
        date_sub(lit(HOLDOUT_START), skewed_value(4, 0, 1))
        .cast("string")
        .alias("order_date"),
        concat(lit("C"), skewed_value(5, 0, 1)).alias("product_category"),
        concat(lit("R"), skewed_value(3, 0, 2)).alias("region"),
        (1 + skewed_value(9, 0)).alias("quantity"),
        (1.0 + skewed_value(999, 0)).alias("unit_price"),
        get(lit(list(ORDER_STATUSES)), skewed_value(2, 0)).alias("order_status"),
        from_unixtime(skewed_value(30 * 86_400, 0)).alias("last_updated_at"),
        lit("B-1").alias("batch_id"),
        concat(lit("/in/"), skewed_value(200, 1)).alias("source_file_path"),
        row_id.alias("line_no"),
    )
    validated_df = ingest.validate_records(ingest.with_file_name(landed_df))
    path = col("source_file_path").alias("file_path")
    listing_columns = {
        "size_bytes": lit(1).cast("long"),
        "uploaded_at": time_literal(WEDNESDAY),
    }
    extra_field_line = concat_ws(",", *schemas.RECORD_FIELDS, lit("extra"))
    tables = {
        "listing": landed_df.select(path).distinct().withColumns(listing_columns),
        "lines": landed_df.select(path, "line_no", extra_field_line.alias("line_text")),
        "landed": landed_df.union(
            landed_df.withColumn("source_file_path", concat(path, lit("-new")))
        ).drop("line_no"),
        "silver": ingest.silver_rows(validated_df, MONDAY),
        "quarantine": ingest.quarantine_rows(
            validated_df.withColumn("error_reason", lit("made up")), TUESDAY
        ),
        "ledger": ingest.build_ledger_entries(
            validated_df.withColumn("batch_id", concat(lit("B-"), "line_no")), TUESDAY
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(str(folder / EXPORTED_TABLES[table_name][0]))


def run_with_event_log(folder: Path) -> None:
    (folder / "events").mkdir()
    spark = build_session(
        "local[8]", SETTINGS | {"spark.eventLog.dir": str(folder / "events")}
    )
    spark.sparkContext.setLogLevel("OFF")
    write_hot_snapshot(spark, folder)
    jobs = {
        name: partial(get_named_queries()[name], spark, str(folder)) for name in QUERIES
    }
    jobs |= {
        name: partial(operator, open_snapshot(spark, str(folder)))
        for name, operator in OPERATORS.items()
    }
    jobs["gather_by_order"] = (
        lambda: open_snapshot(spark, str(folder)).silver().repartition("order_id")
    )

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty("tested", name)
        jobs[name]().write.format("noop").mode("append").save()

    run_concurrently(spark, [partial(run_job, name) for name in jobs])
    spark.stop()


@pytest.fixture(scope="module")
def busiest_task(tmp_path_factory) -> Counter[str]:
    """Return the maximum number of shuffle records read by a single task, for each job."""
    folder = tmp_path_factory.mktemp("hot")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_with_event_log, folder).result()

    job_by_stage, max_records_read = {}, Counter()
    with next((folder / "events").glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                    "tested"
                )
            elif "Task Metrics" in event:
                job = job_by_stage[event["Stage ID"]]
                max_records_read[job] = max(
                    max_records_read[job],
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"],
                )
    return max_records_read


def test_plain_repartition_by_key_exceeds_task_row_limit(busiest_task):
    assert busiest_task["gather_by_order"] >= ROWS // 3 > MAX_ROWS_PER_TASK


@pytest.mark.parametrize("query", [*QUERIES, *OPERATORS])
def test_shuffle_reads_stay_within_task_row_limit(busiest_task, query):
    assert 0 < busiest_task[query] <= MAX_ROWS_PER_TASK
