"""An exact similarity join in the metric space of sets under the Jaccard distance.

Follows Jacox and Samet, "Metric Space Similarity Joins" (TODS 2008). Pivots partition a region into
Voronoi regions. A set whose distances to its own and another pivot differ by at most twice the join radius
lies in the window between the two, and is replicated there. Regions and windows are then joined recursively:
by Spark while they are too large for a task, and by ``RegionJoin`` after that.

A member has a ``region``, an ``id``, a ``size``, a number of ``copies`` and a ``side``, as in ``links``.
Its ``met_in`` column lists earlier regions; two members that share one have already been compared there.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_position,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    least,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake.llm.links import (
    SELF_JOIN_SIDE,
    LINK_COUNTS_SCHEMA,
    count_clique_links,
    assign_tiles,
)
from orderlake.llm.region_join import ROUNDING_TOLERANCE, RegionJoin
from orderlake.llm.tables import Store
from orderlake.llm.tasks import map_groups
from orderlake.operators.skew import lookup
from orderlake.operators.unions import union_all

MAX_SETS_PER_REGION = 512

_MEMBER_COLUMNS = ["region", "id", "size", "copies", "side", "met_in"]
_MAX_PIVOTS = 16
_SHINGLES_PER_SET = 4096
_CORE_SIDE = 3


def voronoi_join(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    store: Store,
    max_sets: int = MAX_SETS_PER_REGION,
) -> DataFrame:
    """Count all links within the regions of ``members``, using the ``shingles`` in ``sets``.

    A task joins at most ``max_sets`` sets at a time, and fewer if they are large.
    """
    if max_sets < 8:
        raise ValueError("a region must be able to hold 8 sets")
    weight = least(ceil(col("size") / _SHINGLES_PER_SET), lit(max_sets // 8))
    radius = float(1 - threshold)
    remaining_sets = sets
    leaf_regions = []
    core_link_counts = []
    while True:
        members = store(_with_region_weight(members, weight))
        leaf_regions.append(members.filter(col("region_weight") <= max_sets))
        oversized = members.filter(col("region_weight") > max_sets)
        if oversized.isEmpty():
            break
        # A tile spans two slices and should fit in one task, with headroom for random variation in size.
        num_slices = least(
            ceil(2.5 * col("region_weight") / max_sets), lit(_MAX_PIVOTS)
        )
        remaining_sets = store(
            remaining_sets.join(store(oversized.select("id").distinct()), "id")
        )
        assigned = store(
            _assign_to_pivots(
                oversized.join(remaining_sets, "id"),
                _select_pivots(oversized, remaining_sets, num_slices),
                radius,
            )
        )
        core_link_counts.append(
            count_clique_links(
                assigned.filter(col("kind.side") == _CORE_SIDE), "region"
            )
        )
        slice_fraction = weight * num_slices / col("region_weight")
        members = assign_tiles(
            assigned, slice_fraction, lambda kind: _needs_comparison(kind, radius)
        ).select(_MEMBER_COLUMNS)

    leaf_members = union_all(leaf_regions).select(_MEMBER_COLUMNS).join(sets, "id")
    leaf_link_counts = map_groups(
        leaf_members,
        "region",
        lambda region: RegionJoin(region, threshold).tallies(),
        LINK_COUNTS_SCHEMA,
    )
    return union_all([leaf_link_counts, *core_link_counts])


def _with_region_weight(members: DataFrame, weight: Column) -> DataFrame:
    """Add ``region_weight`` and drop regions that have no candidate pairs."""
    is_one_sided = (F.min("side") == F.max("side")) & (F.min("side") != SELF_JOIN_SIDE)
    aggregations = [
        F.sum(weight).alias("region_weight"),
        ((count("*") > 1) & ~is_one_sided).alias("has_pairs"),
    ]
    return lookup(
        members,
        members.groupBy("region")
        .agg(*aggregations)
        .filter("has_pairs")
        .drop("has_pairs"),
        "region",
    )


def _select_pivots(
    members: DataFrame, sets: DataFrame, num_pivots: Column
) -> DataFrame:
    """Sample up to ``num_pivots`` sets per region and prepend a consensus pivot, the majority vote of the first three.

    Among near-duplicates, voting on shingles cancels out the edits, so the consensus is more central than any member.
    """
    sample_key = xxhash64("id", "region")
    sampled = members.groupBy("region", pmod(sample_key, num_pivots)).agg(
        min_by("id", sample_key).alias("id"), F.min(sample_key).alias("lot")
    )
    sorted_sets = sort_array(collect_list(struct("lot", "shingles")))["shingles"]
    first, second, third = (
        coalesce(get("pivots", index), get("pivots", 0)) for index in range(3)
    )
    consensus = array_union(
        array_intersect(first, array_union(second, third)),
        array_intersect(second, third),
    )
    pivots = sampled.join(sets, "id").groupBy("region").agg(sorted_sets.alias("pivots"))
    return pivots.withColumn("pivots", concat(array(consensus), "pivots"))


def _assign_to_pivots(
    members: DataFrame, pivots: DataFrame, radius: float
) -> DataFrame:
    """Add each member's pivot ``distances`` and its ``kind``, a struct of its ``side`` and nearest pivot (``home``).

    Sets within half the radius of the consensus pivot form the core. The core is a clique,
    so even a huge cluster of near-duplicates is resolved without pairwise comparisons.
    """
    overlaps = transform(
        "pivots", lambda pivot: size(array_intersect("shingles", pivot))
    )
    distances = zip_with(
        "pivots",
        overlaps,
        lambda pivot, overlap: 1 - overlap / (col("size") + size(pivot) - overlap),
    )
    is_core_eligible = (col("side") == SELF_JOIN_SIDE) & (size("met_in") == 0)
    in_core = is_core_eligible & (
        get("distances", 0) <= radius / 2 - ROUNDING_TOLERANCE
    )
    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    side = when(in_core, _CORE_SIDE).otherwise(col("side"))
    return (
        lookup(members, pivots, "region")
        .withColumn("distances", distances)
        .withColumn("kind", struct(side.alias("side"), nearest.alias("home")))
        .drop("shingles", "pivots")
    )


def _needs_comparison(kind: Column, radius: float) -> Column:
    """Check whether a member can pair with the join side of ``kind`` and lies in the window toward its pivot."""
    can_pair = (kind["side"] != col("kind.side")) | (kind["side"] == SELF_JOIN_SIDE)
    distance_diff = get("distances", kind["home"]) - get("distances", col("kind.home"))
    return can_pair & (distance_diff <= 2 * radius + ROUNDING_TOLERANCE)
