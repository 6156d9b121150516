"""Find near-duplicate embeddings with an inverted multi-index, verifying candidates by exact cosine similarity."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from orderlake.llm import links
from orderlake.llm.multi_index import MultiIndex
from orderlake.llm.tables import deduplicate_by_key, workspace
from orderlake.llm.tasks import map_batches, map_groups
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_ROWS_PER_CELL = 1024
_MIN_CODEWORDS, _MAX_CODEWORDS = 8, 2048
_ROWS_PER_CHUNK = 512
_CROWD_SAMPLE, _MIN_CROWD = 2048, 16
_NO_DENSE_CLUSTER = -1


def near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.99,
    sample_rows: int = 32_768,
    slice_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the connected component's minimum id) and ``kept`` for each ``vec_id``.

    Codebooks are trained on at most ``sample_rows`` distinct vectors, then all vectors are indexed. Each vector
    probes enough of its nearest cells to reach ``target_recall`` for pairs exactly at ``threshold``; recall is
    higher for more similar pairs. Pairs below the threshold are never linked. Each task compares two slices of
    about ``slice_rows`` vectors at a time, regardless of cell size.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, has no links.
    Identical valid embeddings are always linked, and shorter ones are zero-padded. Rows with a null id are
    dropped, and duplicate ids keep the maximum embedding. Other columns are ignored, and empty input produces
    empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "the threshold and the target recall must be above 0 and at most 1"
        )
    # Spark sorts numbers much faster than arrays, so put a hash before the vector in the join key.
    vectors_df = _nullify_invalid_vectors(embeddings).withColumn(
        "hash", xxhash64("vector")
    )
    with workspace(embeddings.sparkSession) as store:
        distinct_df = store(links.deduplicate_by_content(vectors_df, "hash", "vector"))
        count, width = distinct_df.agg(
            F.count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()
        sample_table = (
            distinct_df.orderBy(xxhash64("id", lit(seed))).limit(sample_rows).toArrow()
        )
        sample, rng = (
            _normalize_vectors(sample_table["vector"], width)
            if count
            else np.ones((1, 1))
        ), np.random.default_rng(seed)
        n_codewords = min(
            max(math.isqrt(count // _ROWS_PER_CELL), _MIN_CODEWORDS), _MAX_CODEWORDS
        )
        centres = _find_dense_cluster_centres(sample, threshold)
        # Collapse each dense cluster to its centre so it does not skew the codebooks and slow down every search.
        sample = np.vstack(
            [centres, sample[(sample @ centres.T < threshold).all(axis=1)]]
        )
        index = MultiIndex.fit(sample, n_codewords, rng)
        n_probes = index.cells_for_recall(sample, threshold, target_recall, rng)
        log.info(
            "%d distinct vectors visit %d of %d cells each",
            count,
            n_probes,
            n_codewords**2,
        )

        assign_cells = partial(_assign_cells, index, n_probes, centres, threshold)
        probes_df = store(
            map_batches(
                distinct_df,
                assign_cells,
                "id long, copies long, crowd long, region long, at_home boolean",
            )
        )
        members = probes_df.select(
            "id", "copies", "region", struct("at_home", "crowd").alias("kind")
        )
        tiles = links.assign_tiles(members, lit(1 / slice_rows), _needs_comparison)
        tiles = tiles.join(distinct_df.select("id", "vector"), "id")
        verified_links = map_groups(
            tiles,
            "region",
            partial(_verify_tile_pairs, width, threshold),
            links.LINK_COUNTS_SCHEMA,
        )
        cluster_links = links.count_clique_links(
            probes_df.filter(col("at_home") & (col("crowd") != _NO_DENSE_CLUSTER)),
            "crowd",
        )
        components_df = links.with_components(
            vectors_df,
            distinct_df,
            store(verified_links.unionByName(cluster_links)),
            "hash",
            "vector",
        )
        is_root = col("id") == col("component_id")
        return materialize(
            components_df.select(
                col("id").alias("vec_id"),
                "n_links",
                "component_id",
                is_root.alias("kept"),
            )
        )


def link_recall(
    embeddings: DataFrame,
    queries: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 4096,
) -> float:
    """Compute link recall for ``queries``, a subset of the ``near_duplicate_embeddings`` output.

    Ground truth is computed by brute force, comparing about ``block_rows`` queries at a time against all
    ``embeddings``. Returns 1 if the queries have no true links.
    """
    valid_df = _nullify_invalid_vectors(embeddings).filter(col("vector").isNotNull())
    query_df = materialize(
        valid_df.join(queries.select(col("vec_id").alias("id"), "n_links"), "id")
    )
    n_queries, found_links = query_df.agg(F.count("*"), F.sum("n_links")).first()
    (width,) = valid_df.agg(F.max(size("vector"))).first()
    n_blocks = math.ceil(n_queries / block_rows)
    true_links = 0
    for block_idx in range(n_blocks):
        block = query_df.filter(
            pmod(xxhash64("id"), lit(n_blocks)) == block_idx
        ).toArrow()
        broadcast_block = valid_df.sparkSession.sparkContext.broadcast(
            (block["id"].to_numpy(), _normalize_vectors(block["vector"], width))
        )
        link_counts = map_batches(
            valid_df, partial(_count_links, broadcast_block, threshold), "links long"
        )
        true_links += link_counts.agg(F.sum("links")).first()[0]
        broadcast_block.destroy()
    return found_links / true_links if true_links else 1.0


def _count_links(
    queries: Broadcast, threshold: float, batch: pa.RecordBatch
) -> Iterator[dict]:
    query_ids, query_vectors = queries.value
    for start in range(0, len(batch), _ROWS_PER_CHUNK):
        chunk = batch[start : start + _ROWS_PER_CHUNK]
        is_match = (
            _normalize_vectors(chunk["vector"], query_vectors.shape[1])
            @ query_vectors.T
            >= threshold
        )
        yield {
            "links": [
                np.count_nonzero(
                    is_match & (chunk["id"].to_numpy()[:, None] != query_ids)
                )
            ]
        }


def _nullify_invalid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``id``, replacing vectors that cannot be normalized with null."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    vector = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    deduplicated_df = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("long").alias("id"), "embedding"), "id"
    )
    return deduplicated_df.select("id", vector.alias("vector"))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_dense_cluster_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the centres of near-duplicate clusters that contain roughly 1% or more of the sample."""
    sample, centres = sample[:_CROWD_SAMPLE], []
    adjacency = sample @ sample.T >= threshold
    while (
        cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_CROWD:
        centre = sample[cluster_mask].sum(axis=0)
        centres.append(centre / np.linalg.norm(centre))
        adjacency[:, cluster_mask] = False
    return np.reshape(centres, (-1, sample.shape[1]))


def _assign_cells(
    index: MultiIndex,
    cells: int,
    centres: np.ndarray,
    threshold: float,
    batch: pa.RecordBatch,
) -> Iterator[dict]:
    """Assign each vector to its nearest cell and to probed cells with a higher id, so no pair is compared twice.

    Vectors within half the threshold angle of a centre form a dense cluster. They are guaranteed to be linked to
    each other, so even a very large cluster of near-duplicates needs no internal comparisons.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    for start in range(0, len(batch), _ROWS_PER_CHUNK):
        chunk = batch[start : start + _ROWS_PER_CHUNK]
        vectors = _normalize_vectors(chunk["vector"], centres.shape[1])
        cluster_ids = np.where(
            vectors @ centres.T >= half_angle_cosine,
            np.arange(len(centres)),
            _NO_DENSE_CLUSTER,
        )
        nearest_cells = np.column_stack(list(islice(index.traverse(vectors), cells)))
        row, rank = np.nonzero(nearest_cells >= nearest_cells[:, :1])
        yield {
            "id": chunk["id"].take(row),
            "copies": chunk["copies"].take(row),
            "crowd": cluster_ids.max(axis=1, initial=_NO_DENSE_CLUSTER)[row],
            "region": nearest_cells[row, rank],
            "at_home": rank == 0,
        }


def _needs_comparison(kind: Column) -> Column:
    same_cluster = (kind["crowd"] == col("kind.crowd")) & (
        kind["crowd"] != _NO_DENSE_CLUSTER
    )
    return (kind["at_home"] | col("kind.at_home")) & ~same_cluster


def _verify_tile_pairs(width: int, threshold: float, tile: pa.Table) -> dict:
    vectors = _normalize_vectors(tile["vector"], width)
    counter = links.LinkCounter(tile)
    for left, right in links.iter_side_pairs(tile):
        for start in range(0, len(left), _ROWS_PER_CHUNK):
            is_match = (
                vectors[left[start : start + _ROWS_PER_CHUNK]] @ vectors[right].T
                >= threshold
            )
            rows, cols = np.divmod(
                np.flatnonzero(
                    np.triu(is_match, start + 1) if left is right else is_match
                ),
                len(right),
            )
            counter.link(left[start + rows], right[cols])
    return counter.columns()
