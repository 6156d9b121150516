"""Compact the small files that repeated loads leave in silver's date partitions, quarantine and the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from orderlake.plans.runs import StepListener, lake_run
from orderlake.session import session_defaults
from orderlake.sources.lake import Lake
from orderlake.sources.table import Table

TARGET_FILE_BYTES = 256 * 2**20

# Small files are packed into one task up to this on-disk size. Rows are about 12x larger in memory than in Parquet.
TASK_BYTES = 16 * 2**20

# With a single output writer, a task must first sort all its rows by date, even if they all go to one large file.
# With concurrent writers, only tasks that write many small date partitions need to sort.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": 8}


def file_counts(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Return ``files``, ``bytes`` and the target count ``files_wanted`` per partition, without opening any file."""
    partitions = table.data_files().groupBy(
        [table.partition_by] if table.partition_by else []
    )
    target = greatest(ceil(F.sum("length") / target_file_bytes), lit(1))
    return partitions.agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        target.alias("files_wanted"),
    )


def _is_fragmented() -> Column:
    return col("files") >= 2 * col("files_wanted")


def _repartition_by_output_file(
    rows: DataFrame, partition_stats: DataFrame, target_file_bytes: int
) -> DataFrame:
    """Repartition so that one task writes each ``new_file``, using ``partition_stats`` from ``file_counts``.

    Output files get cumulative byte offsets, and each task writes the files that start in its byte range. A range
    is no larger than one file of a multi-file date, so two such files never share a task, which would merge them.
    ``partition_stats`` stays small because it has one row per date.
    """
    (total_bytes,) = partition_stats.agg(F.sum("bytes")).first()
    bytes_per_core = total_bytes // rows.sparkSession.sparkContext.defaultParallelism
    task_bytes = max(min(TASK_BYTES, target_file_bytes // 2, bytes_per_core), 1)
    offsets = partition_stats.select(
        "order_date",
        (F.sum("bytes").over(Window.orderBy("order_date")) - col("bytes")).alias(
            "start"
        ),
        floor(col("bytes") / col("files_wanted")).alias("file_bytes"),
    )
    task_id = floor((col("start") + col("new_file") * col("file_bytes")) / task_bytes)
    return rows.join(broadcast(offsets), "order_date").repartitionById(
        total_bytes // task_bytes + 1, task_id.cast("int")
    )


def compact_silver(
    lake: Lake,
    target_file_bytes: int = TARGET_FILE_BYTES,
    on_step: StepListener | None = None,
) -> DataFrame:
    """Compact each date partition that has at least twice its target file count. Row data is unchanged.

    Rows are shuffled by output file rather than by date, so a very large partition is spread across the cluster.
    Returns ``files_before`` and ``files_after`` for every date.
    """
    silver = lake.silver
    with lake_run(lake, "compact", on_step=on_step) as run:
        if not run.resumed:
            fragmented = run.keep_findings(
                file_counts(silver, target_file_bytes)
            ).filter(_is_fragmented())
            if dates := silver.partitions_of(fragmented):
                # Assign output files by source file and row index: spreads duplicates evenly and is stable on retry.
                position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
                rows = (
                    silver.within(silver.read(), dates)
                    .withColumn("place", position_hash)
                    .join(fragmented.select("order_date", "files_wanted"), "order_date")
                    .select(
                        *silver.schema.names,
                        pmod("place", "files_wanted").alias("new_file"),
                    )
                )
                run.stage_rewrite(silver, rows, dates)

        def repartition_for_write(rows: DataFrame) -> DataFrame:
            return _repartition_by_output_file(
                rows, run.findings().filter(_is_fragmented()), target_file_bytes
            )

        with session_defaults(lake.spark, _WRITE_UNSORTED):
            run.rewrite(silver, repartition_for_write)

    before = run.findings().select("order_date", col("files").alias("files_before"))
    return before.join(
        file_counts(silver).select("order_date", col("files").alias("files_after")),
        "order_date",
    )


def compact_side_tables(
    lake: Lake,
    target_file_bytes: int = TARGET_FILE_BYTES,
    on_step: StepListener | None = None,
) -> None:
    """Compact the quarantine and ledger tables, which every load reads and every micro-batch appends a file to."""
    tables = (lake.quarantine, lake.signed_ledger)
    with lake_run(lake, "compact-side-tables", on_step=on_step) as run:
        for table in [] if run.resumed else tables:
            if (
                fragmented := file_counts(table, target_file_bytes)
                .filter(_is_fragmented())
                .first()
            ):
                run.stage_rewrite(
                    table, table.read().repartition(fragmented.files_wanted)
                )
        for table in tables:
            run.rewrite(table, lambda rows: rows.coalesce(len(rows.inputFiles())))
