"""Filter out shingles that occur in only one set (the majority) before exploding them into rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size, zeroifnull

from orderlake.llm.arrays import find_run_starts, mix64, slice_by_size
from orderlake.llm.tasks import map_batches, map_groups

_ENTRIES_PER_CHUNK = 2**19


def find_shared_shingles(sketches_df: DataFrame) -> DataFrame:
    """Return a (``set``, ``shingle``) row for each ``sketch`` entry also found in another set. A row may appear twice.

    Entries are shuffled as arrays, bucketed by shingle hash. Each batch sends at most two sets per shingle to that
    bucket, which is enough to prove it is shared. The rest are salted across overflow buckets to avoid skew.
    """
    (num_entries,) = sketches_df.agg(zeroifnull(F.sum(size("sketch")))).first()
    buckets = max(
        num_entries // _ENTRIES_PER_CHUNK,
        sketches_df.sparkSession.sparkContext.defaultParallelism,
    )
    packed_df = map_batches(
        sketches_df,
        partial(_partition_shingles, buckets),
        "bucket long, shingles array<long>, sets array<long>",
    )
    return map_groups(
        packed_df,
        "bucket",
        partial(_filter_shared_entries, buckets),
        "set long, shingle long",
    )


def _deduplicate_entries(
    shingles: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((set_ids, shingles))
    shingles = shingles[order]
    set_ids = set_ids[order]
    duplicate_indices = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (set_ids[1:] == set_ids[:-1])
    )
    return np.delete(shingles, duplicate_indices), np.delete(set_ids, duplicate_indices)


def _partition_shingles(buckets: int, batch: pa.RecordBatch) -> Iterator[dict]:
    sketch_sizes = batch["sketch"].value_lengths().to_numpy()
    for chunk in slice_by_size(sketch_sizes, _ENTRIES_PER_CHUNK):
        entry_set_ids = np.repeat(batch["set"][chunk].to_numpy(), sketch_sizes[chunk])
        shingles, set_ids = _deduplicate_entries(
            batch["sketch"][chunk].flatten().to_numpy(), entry_set_ids
        )
        is_overflow = np.zeros(len(shingles), bool)
        is_overflow[2:] = shingles[2:] == shingles[:-2]
        bucket_ids = (
            mix64(shingles + is_overflow * set_ids) % np.uint64(buckets)
        ).astype(np.int64) + is_overflow * buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(2 * buckets)), stable=True
        )
        bucket_starts = find_run_starts(bucket_ids[order])
        offsets = np.append(bucket_starts, len(order)).astype(np.int32)
        yield {
            "bucket": bucket_ids[order[bucket_starts]],
            "shingles": pa.ListArray.from_arrays(offsets, shingles[order]),
            "sets": pa.ListArray.from_arrays(offsets, set_ids[order]),
        }


def _filter_shared_entries(buckets: int, packs: pa.Table) -> dict:
    shingles, set_ids = _deduplicate_entries(
        *(pc.list_flatten(packs[name]).to_numpy() for name in ("shingles", "sets"))
    )
    set_counts = np.diff(find_run_starts(shingles), append=len(shingles))
    is_shared = np.repeat(set_counts > 1, set_counts) | (
        packs["bucket"][0].as_py() >= buckets
    )
    return {"set": set_ids[is_shared], "shingle": shingles[is_shared]}
