"""Streaming ingestion of landed records: continuous load and deduplication of redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import time_literal
from orderlake.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from orderlake.operators import ingest
from orderlake.operators.skew import lookup
from orderlake.plans.load import VALIDATED, publish_rows, recorded_files
from orderlake.plans.runs import Run, StepListener
from orderlake.schemas import LANDING_ORDERS, RECORD_FIELDS
from orderlake.sources.lake import Lake
from orderlake.streaming.runner import LakeStream


def start_load(
    lake: Lake,
    records: DataFrame,
    interval: str | None = None,
    on_step: StepListener | None = None,
) -> StreamingQuery:
    """Load a stream of landed records into quarantine, silver and the ledger with exactly-once semantics.

    Files recorded in the ledger by any other job are skipped. The stream's own entries do not cause a skip,
    since its checkpoint tracks what it has read, so a file split across micro-batches is fully loaded and
    recorded once. All its rows get the timestamp of its first micro-batch, so they count as a single load.
    """
    stream = LakeStream(lake, "load")
    ledger = lake.signed_ledger

    def load_batch(run: Run, batch_df: DataFrame) -> None:
        if not run.resumed:
            # Fetch the skip flag and the start time in one join. Two consecutive joins would share a shuffle,
            # in which a skewed file's partition is not split.
            is_own_entry = col("stream_id").eqNullSafe(stream.id)
            agg_exprs = bool_or(~is_own_entry).alias("skipped"), F.min(
                "processed_at"
            ).alias("begun_at")
            file_status_df = (
                recorded_files(ledger.read(), "stream_id", "processed_at")
                .groupBy("file_name")
                .agg(*agg_exprs)
            )
            new_records_df = lookup(
                ingest.with_file_name(batch_df), file_status_df, "file_name", how="left"
            ).filter("skipped IS NOT TRUE")
            staged_df = run.stage(
                VALIDATED,
                ingest.validate_records(new_records_df.drop("skipped"), lake.rules),
            )
            if not staged_df.filter(col("begun_at").isNotNull()).isEmpty():
                run.stage_file_list(lake.silver)
                run.stage_file_list(lake.quarantine)
        if publish_rows(
            run, lake, coalesce("begun_at", time_literal(run.time))
        ).new_rows:
            entries_df = ingest.build_ledger_entries(run.staged(VALIDATED), run.time)
            join_keys = ("file_name", "batch_id")
            new_entries_df = lookup(
                entries_df,
                ledger.read().select(*join_keys),
                *join_keys,
                how="left_anti",
            )
            run.append(
                ledger,
                new_entries_df.withColumn("stream_id", lit(stream.id)),
                stamp="processed_at",
            )
            run.announce(lake)

    return stream.start(
        records, stream.as_runs(load_batch, on_step, lake.runs), interval
    )


def start_distinct_records(
    lake: Lake, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each record to ``distinct_records``, regardless of its file name.

    There is no watermark, so duplicates are dropped however late they arrive. To stay small, the state holds
    only each record's fingerprint and the timestamps of the first and last micro-batch that contained it. When
    these differ, the stream emits a duplicate marker alongside the records, and the sink drops marked records.

    Both steps are aggregations, so partial aggregation merges duplicates before the shuffle.
    ``dropDuplicates`` would send every duplicate of a record to one task.
    """
    fingerprinted_df = records.select(
        *fingerprint(*RECORD_FIELDS), struct(*LANDING_ORDERS.names).alias("record")
    )
    duplicate_markers_df = (
        fingerprinted_df.withColumn("batch_time", current_timestamp())
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg((F.min("batch_time") < F.max("batch_time")).alias("seen_before"))
        .filter("seen_before")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = (
            batch_df.groupBy(*FINGERPRINT_COLUMNS)
            .agg(
                any_value("record", True).alias("record"),
                count("seen_before").alias("markers"),
            )
            .filter(col("markers") == 0)
            .select("record.*", lit(batch_id).alias("micro_batch"))
        )
        # Each micro-batch overwrites its own partition, so retries are idempotent.
        lake.distinct_records.overwrite_partitions(new_records_df)

    combined_df = fingerprinted_df.unionByName(
        duplicate_markers_df, allowMissingColumns=True
    )
    return LakeStream(lake, "distinct-records").start(
        combined_df, write_batch, interval, "update", large_state=True
    )
