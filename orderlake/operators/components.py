"""Connected components using alternating large-star and small-star iterations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the path length, and the edge count never increases. Each task also
contracts its edges locally, which shortens paths and reduces the number of iterations.

Edges are directed from a ``child`` to a ``parent`` with a smaller ID.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from orderlake.operators.skew import lookup
from orderlake.sources.scratch import materialize


def find_component_roots(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to the ``root`` of its connected component.

    The root is the smallest node in the component and has no output row of its own.
    """
    left, right = undirected_edges.columns
    edges = undirected_edges.filter(col(left) != col(right)).select(
        greatest(left, right).alias("child"), least(left, right).alias("parent")
    )
    edges = materialize(_contract_edges(edges.distinct()))
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(_small_star(_large_star(edges))))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's smallest neighbour, if that neighbour is smaller than the parent."""
    min_neighbours = edges.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return lookup(edges, min_neighbours, "parent", how="left").select(
        "child", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each child's smallest parent and attach its other parents to that node."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("least"))
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    return (
        lookup(edges, min_parents, "child")
        .select(new_child.alias("child"), col("least").alias("parent"))
        .distinct()
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run union-find on each Arrow batch, attaching every node to the smallest node in its local component."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict = {}

        def find_root(node: object) -> object:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for batch in batches:
            parents.clear()
            for edge in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            yield pa.record_batch(
                {"child": list(parents), "parent": list(map(find_root, parents))},
                schema=batch.schema,
            )

    return edges.mapInArrow(contract_batches, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has degree 1, meaning it has one parent and no children."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return nodes.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
