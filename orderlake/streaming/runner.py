"""Start streams with a checkpoint in the lake, and replay a stored table as a stream."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.runs import (
    Run,
    StepListener,
    get_table_generation,
    has_finished,
    open_run,
)
from orderlake.session import session_defaults
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.storage import WRITE_OPTIONS, Location

BatchWriter = Callable[[DataFrame, int], None]

# State that grows with the data is stored off-heap in RocksDB, with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class SilverRewrittenError(RuntimeError):
    """Silver was compacted or repaired while a stream was reading it. Restart the stream to recover."""


class LakeStream:
    """A named stream that writes to a lake and resumes from its checkpoint under ``control/streams``."""

    def __init__(self, lake: Lake, name: str) -> None:
        self.name = name
        self.folder = lake.root / "control/streams" / name
        self._checkpoint = self.folder / "checkpoint"

    @cached_property
    def id(self) -> str:
        """The query id that Spark stored in the checkpoint on first start. It is stable across restarts."""
        return json.loads((self._checkpoint / "metadata").read_text())["id"]

    def start(
        self,
        df: DataFrame,
        write_batch: BatchWriter,
        interval: str | None,
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute"); if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        with session_defaults(
            df.sparkSession, _ROCKSDB_STATE_SETTINGS if large_state else {}
        ):
            return writer.option("checkpointLocation", self._checkpoint.path).start()

    def as_runs(
        self,
        process_batch: Callable[[Run, DataFrame], None],
        on_step: StepListener | None = None,
        runs_dir: Location | None = None,
    ) -> BatchWriter:
        """Return a writer that processes each micro-batch as a restartable run, making retries idempotent.

        A stream that writes only its own table has its own runs directory, so it can run concurrently with
        other jobs. A stream that shares tables with other jobs must also share their ``runs_dir``.
        """
        job_name, runs_dir = f"stream-{self.name}", runs_dir or self.folder / "runs"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart at 0 with a new checkpoint, so the run key also includes the query id.
            run_key = f"{self.id}-{batch_id}"
            if has_finished(runs_dir, job_name, run_key):
                _materialize_batch(batch_df)
                return
            with open_run(runs_dir, job_name, key=run_key, on_step=on_step) as run:
                if run.resumed:
                    _materialize_batch(batch_df)
                process_batch(run, batch_df)

        return write_batch


def start_silver_aggregate_stream(
    lake: Lake,
    name: str,
    aggregate_df: DataFrame,
    write_aggregate: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that passes the complete silver aggregate to ``write_aggregate`` after each micro-batch.

    Spark would double-count the rows of a rewritten file, so each generation of silver has its own checkpoint.
    A running stream fails when the generation changes, and the next start recomputes the aggregate from scratch.
    """
    generation = get_table_generation(lake.runs, lake.silver)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if get_table_generation(lake.runs, lake.silver) != generation:
            raise SilverRewrittenError(
                f"silver was rewritten; start the stream {name!r} again"
            )
        write_aggregate(batch_df)

    return LakeStream(lake, f"{name}/{generation}").start(
        aggregate_df, write_batch, interval, "complete"
    )


def _materialize_batch(batch_df: DataFrame) -> None:
    """Evaluate a micro-batch and discard its rows, since Spark only commits state when the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay ``df`` through a streaming job in ``num_batches`` batches, restarting the job for each.

    Rows are assigned to batches at random, so files and duplicates span batches and versions arrive out of order.
    ``start_query`` takes the streaming DataFrame and must return a query that stops once it has caught up.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    batched_df = df.withColumn("delivery", floor(rand(seed=0) * num_batches))
    batched_df.write.options(**WRITE_OPTIONS).partitionBy("delivery").parquet(
        staging_dir.path
    )
    input_dir.make_folder()
    stream_df = spark.readStream.schema(df.schema).parquet(
        input_dir.literal_path, recursiveFileLookup=True
    )
    # Replay state never outgrows the current cluster, so one shuffle partition per core is enough.
    with session_defaults(
        spark, {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    ):
        for batch_index in range(num_batches):
            partition_dir = staging_dir / f"delivery={batch_index}"
            if partition_dir.exists():
                partition_dir.move_to(input_dir / str(batch_index))
                start_query(stream_df).awaitTermination()
