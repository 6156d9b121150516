"""Scratch folders and intermediate tables on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.storage import STRICT_READ_OPTIONS, WRITE_OPTIONS, Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ScratchFolder(Location):
    """A new, uniquely named temporary folder. These are the only paths that the library deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).path)
        self.make_folder()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory, from ``spark.checkpoint.dir`` or the SparkContext.

    Only local mode falls back to the system temp directory, since its executors run on the same machine.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if spark.sparkContext.master.startswith("local"):
        return Location(
            spark, f"file:{Path(tempfile.gettempdir()).resolve().as_posix()}"
        )
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create a shared folder that is kept until the application exits, since lazy DataFrames may still read it."""
    folder = ScratchFolder(get_shared_folder(spark), f"orderlake-{purpose}")
    folder.remove_on_exit()
    return folder


def write_and_read(
    frame: DataFrame, location: Location, more: Iterable[DataFrame] = ()
) -> DataFrame:
    """Write ``frame`` to a new Parquet folder, append each DataFrame in ``more``, and read the result back."""
    frame.write.options(**WRITE_OPTIONS).parquet(location.path)
    for chunk in more:
        chunk.write.options(**WRITE_OPTIONS).parquet(location.path, "append")
    return (
        location.spark.read.schema(frame.schema)
        .options(**STRICT_READ_OPTIONS)
        .parquet(location.literal_path)
    )


def materialize(frame: DataFrame, more: Iterable[DataFrame] = ()) -> DataFrame:
    """Materialize ``frame`` and ``more`` to shared storage, truncating lineage. The result survives executor loss.

    Spark then knows the actual size of the result, and broadcasts it only if it is under the threshold.
    """
    return write_and_read(
        frame, create_scratch_folder(frame.sparkSession, "table") / "rows", more
    )
