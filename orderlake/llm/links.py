"""Similarity search helpers: tiling to bound comparisons per task, and link counting without materializing pairs.

A search compares the members of a ``region``. Each member has an ``id`` and represents ``copies`` identical rows.
A task emits one row per linked member, with the number of ``links`` found and the ``root`` of its local connected
component. Output size therefore scales with members rather than pairs, while still accounting for every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    map_filter,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.operators.components import find_component_roots
from orderlake.operators.skew import lookup

LINK_COUNTS_SCHEMA = "id long, links long, root long"

# Members on this side are compared with the entire region. All other sides skip same-side comparisons.
SELF_JOIN_SIDE = 0


class LinkCounter:
    """Track link counts and connected components (union-find) for one task's ``members``."""

    def __init__(self, members: pa.Table) -> None:
        self._ids = members["id"].to_numpy()
        self._copies = members["copies"].to_numpy()
        self._links = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a link between rows ``left[i]`` and ``right[i]``. Each pair must appear only once across calls."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def columns(self) -> dict[str, np.ndarray]:
        linked = np.flatnonzero(self._links)
        return {
            "id": self._ids[linked],
            "links": self._links[linked],
            "root": self._ids[self._roots[linked]],
        }


def iter_side_pairs(members: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices for each pair of sides to compare. The self-join pair holds the same array object twice."""
    sides = members["side"].to_numpy()
    rows_by_side = {side: np.flatnonzero(sides == side) for side in set(sides.tolist())}
    if SELF_JOIN_SIDE in rows_by_side:
        yield rows_by_side[SELF_JOIN_SIDE], rows_by_side[SELF_JOIN_SIDE]
    yield from combinations(rows_by_side.values(), 2)


def assign_tiles(
    members: DataFrame,
    slice_fraction: Column,
    should_compare: Callable[[Column], Column],
) -> DataFrame:
    """Split each ``region`` into tiles and set ``side`` so that each candidate pair is compared in exactly one tile.

    Members of each ``kind`` are hash-partitioned into slices, with each member taking up ``slice_fraction`` of a
    slice. A tile contains one or two slices. ``should_compare`` returns whether a member must be compared with a
    given kind.
    """
    # Decimal sums are order-independent, so slice assignment is deterministic across task retries.
    n_slices = ceil(F.sum(slice_fraction.cast("decimal(20,15)"))).cast("int")
    slice_counts = members.groupBy("region", "kind").agg(n_slices.alias("slices"))
    region_kinds = slice_counts.groupBy("region").agg(
        map_from_entries(collect_list(struct("kind", "slices"))).alias("kinds")
    )
    slice_idx = pmod(xxhash64("region", "id"), col("kinds")[col("kind")])
    slice_key = concat(col("kind").cast("string"), slice_idx)
    other_key = concat(col("key").cast("string"), "other_slice")
    tile_columns = {
        "region": concat_ws(
            "/", "region", least(slice_key, other_key), greatest(slice_key, other_key)
        ),
        "side": when(slice_key == other_key, SELF_JOIN_SIDE)
        .when(slice_key < other_key, 1)
        .otherwise(2),
    }
    return (
        lookup(members, region_kinds, "region")
        .select("*", explode(map_filter("kinds", lambda kind, _: should_compare(kind))))
        .withColumn("other_slice", explode(sequence(lit(0), col("value") - 1)))
        .withColumns(tile_columns)
        .drop("kind", "kinds", "key", "value", "other_slice")
    )


def count_clique_links(members: DataFrame, clique_col: str) -> DataFrame:
    """Return link counts and roots for members known to be linked to all others with the same ``clique_col`` value."""
    totals = members.groupBy(clique_col).agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    return lookup(members, totals, clique_col).select(
        "id", (col("total") - col("copies")).alias("links"), "root"
    )


def deduplicate_by_content(df: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate on non-null ``content_cols``, returning each group's minimum ``id`` and row count as ``copies``."""
    return (
        df.dropna(subset=content_cols)
        .groupBy(*content_cols)
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )


def with_components(
    df: DataFrame, members: DataFrame, link_counts: DataFrame, *content_cols: str
) -> DataFrame:
    """Add ``n_links`` (including exact duplicates) and ``component_id`` (the connected component's minimum id)."""
    link_totals = link_counts.groupBy("id").agg(F.sum("links").alias("links"))
    roots = find_component_roots(link_counts.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    components_df = (
        members.join(link_totals, "id", "left")
        .join(roots, "id", "left")
        .select(
            *content_cols,
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("root", "id").alias("component_id"),
        )
    )
    singleton_defaults = {
        "n_links": zeroifnull("n_links"),
        "component_id": coalesce("component_id", "id"),
    }
    return lookup(df, components_df, *content_cols, how="left").withColumns(
        singleton_defaults
    )
