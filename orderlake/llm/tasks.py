"""Run NumPy and Arrow functions on the executors in batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

import orderlake
from orderlake.llm.arrays import slice_by_size
from orderlake.sources.scratch import create_scratch_folder

BATCH_BYTES = 2**20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_COUNTERS_PER_BLOCK = 2**15


def distribute_package() -> None:
    """Make this package importable on the executors, even if it is not installed there, and limit the Arrow batch size.

    Larger batches would only use more memory in both the JVM and Python. Because evaluation is lazy, the limit is set
    for the whole session, unless the user has already configured it.
    """
    spark = SparkSession.active()
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, 8 * BATCH_BYTES)
    _distribute_package_once(spark.sparkContext)


@lru_cache(maxsize=1)
def _distribute_package_once(context: SparkContext) -> None:
    package_dir = Path(orderlake.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Use a unique name: two threads may get here concurrently, and Spark rejects a second file with the same name.
    folder = create_scratch_folder(SparkSession.active(), "package")
    archive_path = folder / f"{folder.name}.zip"
    archive_path.write_bytes(buffer.getvalue())
    context.addPyFile(archive_path.qualified())


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes``, to bound the size of arrays derived from them."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of ``text`` as an Arrow UDF and return the resulting column."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts)]
        )
        _release_memory()
        return results

    distribute_package()
    return arrow_udf(apply, return_type)(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func``, which yields dictionaries of columns, to each record batch."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.record_batch, func(batch))
            _release_memory()

    distribute_package()
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dictionary of columns, to each group. The caller must bound the group size."""
    distribute_package()
    return df.groupBy(key).applyInArrow(lambda group: pa.table(func(group)), schema)


def flat_map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``map_groups``, but ``func`` yields its output in chunks because it may be much larger than the group."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(pa.record_batch, func(pa.Table.from_batches(batches)))
        _release_memory()

    distribute_package()
    return df.groupBy(key).applyInArrow(apply, schema)


def compress(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def decompress(compressed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), dtype)


def aggregate_counters(
    df: DataFrame,
    update_counters: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Build a counter matrix by calling ``update_counters`` on every batch of ``df``, which must have a ``text`` column.

    Each task computes a partial matrix. These are summed block by block on the executors, so
    the driver collects only one matrix regardless of the number of tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(shape, np.int64)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                update_counters(counters, batch[chunk])
            _release_memory()
        starts = range(0, counters.size, _COUNTERS_PER_BLOCK)
        yield _blocks_to_record_batch(
            {
                start: counters.ravel()[start : start + _COUNTERS_PER_BLOCK]
                for start in starts
            }
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(*batch.to_pydict().values()):
                sums[start] = sums.get(start, 0) + decompress(block, np.int64)
        yield _blocks_to_record_batch(sums)

    distribute_package()
    schema = "start long, block binary"
    totals = np.zeros(shape, np.int64)
    for start, block in (
        df.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
        .collect()
    ):
        totals.ravel()[start : start + _COUNTERS_PER_BLOCK] = decompress(
            block, np.int64
        )
    return totals


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_blocks = [
        {"start": start, "block": compress(block)}
        for start, block in blocks.items()
        if block.any()
    ]
    return pa.RecordBatch.from_pylist(
        nonzero_blocks, pa.schema({"start": pa.int64(), "block": pa.binary()})
    )
