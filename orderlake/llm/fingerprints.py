"""SimHash fingerprinting and near-duplicate search, based on Manku, Jain and Das Sarma (WWW 2007)."""

from __future__ import annotations

from functools import partial
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from orderlake.llm import links
from orderlake.llm.tables import deduplicate_by_key, workspace
from orderlake.llm.tasks import map_groups, map_texts
from orderlake.llm.words import split_words
from orderlake.operators.skew import lookup
from orderlake.sources.scratch import materialize

BITS = 64

_FULL_WEIGHT_BYTES = 8
_ROWS_PER_SHARD = 4096
# Lookup table from byte value to per-bit votes, least significant bit first: +1 if set, otherwise -1.
_BYTE_VOTES = 2.0 * ((np.arange(256)[:, None] >> np.arange(8)) & 1) - 1


def simhash(text: Column | str) -> Column:
    """Compute the 64-bit SimHash of a text without truncation. Similar texts have a small Hamming distance.

    Each distinct ASCII-lowercased word adds its weight at the set bits of its hash and subtracts it at the rest.
    The weight is the bit length of the word's count times its byte length capped at 8, which downweights short,
    common words. Ties resolve to a 0 bit, so a null text or one without words hashes to 0. The fingerprint
    depends only on the text, so it can be stored and compared across runs.
    """
    return map_texts(text, _compute_simhashes, "long")


def _compute_simhashes(texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    terms, counts = np.unique(words.owners() << 32 | words.codes, return_counts=True)
    bin_offsets = (terms >> 32) * 256
    word_ids = terms & 0xFFFFFFFF
    lengths = np.minimum(
        pc.binary_length(words.vocabulary).to_numpy(), _FULL_WEIGHT_BYTES
    )
    weights = np.frexp(counts)[1] * lengths[word_ids].astype(float)
    hashes = words.hashes().astype("<u8")[word_ids]
    # Aggregate weights by byte value first, so each hash byte takes one pass instead of eight.
    votes = [
        np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ _BYTE_VOTES
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(np.packbits(np.hstack(votes) > 0, bitorder="little").view("<i8"))


def likeness(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(fingerprint.bitwiseXOR(other)) / BITS


def build_table_masks(radius: int, key_blocks: int) -> np.ndarray:
    """Build a key mask per permuted table, one for each choice of ``key_blocks`` of ``radius + key_blocks`` blocks.

    Fingerprints within Hamming distance ``radius`` match on at least ``key_blocks`` blocks, so they share a key
    in at least one table.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > BITS:
        raise ValueError(
            f"a radius of {radius} with {key_blocks} key blocks does not fit {BITS} bits"
        )
    masks = [
        2**stop - 2**start
        for start, stop in pairwise(
            BITS * block // n_blocks for block in range(n_blocks + 1)
        )
    ]
    return np.array(
        [sum(key_masks) for key_masks in combinations(masks, key_blocks)], np.uint64
    ).view(np.int64)


def near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, key_blocks: int = 3, slice_rows: int = 256
) -> DataFrame:
    """Link all documents whose ``fingerprint`` values are within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint``, ``n_links`` and ``component_id`` (the connected component's minimum id).
    Increasing ``key_blocks`` gives more tables with longer keys; the defaults give 20 tables with roughly 32-bit
    keys. Buckets with more than ``slice_rows`` distinct fingerprints are split across tasks.

    Null fingerprints have no links, and identical fingerprints are linked. Rows with a null id are dropped, and
    duplicate ids keep the maximum fingerprint. Other columns are ignored, and empty input produces empty output.
    """
    masks = build_table_masks(radius, key_blocks)
    docs_df = deduplicate_by_key(
        fingerprints.select(col("doc_id").cast("long").alias("id"), "fingerprint"), "id"
    )
    with workspace(docs_df.sparkSession) as store:
        distinct_df = store(links.deduplicate_by_content(docs_df, "fingerprint"))
        bucket_keys = array(
            [col("fingerprint").bitwiseAND(lit(mask)) for mask in masks.tolist()]
        )
        entries = distinct_df.select(
            "*", posexplode(bucket_keys).alias("table", "lead")
        )
        candidate_buckets = (
            entries.groupBy("table", "lead")
            .count()
            .filter(col("count") > 1)
            .drop("count")
        )
        bucket_columns = {"region": concat_ws(":", "table", "lead"), "kind": lit("")}
        members = store(
            lookup(entries, candidate_buckets, "lead", "table")
            .withColumns(bucket_columns)
            .drop("lead")
        )
        tiles = store(
            links.assign_tiles(members, lit(1 / slice_rows), lambda _: lit(True))
        )
        # Most tiles have only two or three rows, so batch many tiles into each task.
        shard = pmod(xxhash64("region"), lit(1 + tiles.count() // _ROWS_PER_SHARD))
        link_counts = map_groups(
            tiles.withColumn("shard", shard),
            "shard",
            partial(_compare, masks, radius),
            links.LINK_COUNTS_SCHEMA,
        )
        components_df = links.with_components(
            docs_df, distinct_df, store(link_counts), "fingerprint"
        )
        return materialize(components_df.withColumnRenamed("id", "doc_id"))


def _compare(masks: np.ndarray, radius: int, tiles: pa.Table) -> dict:
    """Compare rows pairwise within each tile, counting a pair only in the first table where its keys match."""
    tiles = tiles.sort_by("region")
    tile_ids = tiles["region"].combine_chunks().dictionary_encode().indices.to_numpy()
    fingerprint, table, side = (
        tiles[name].to_numpy() for name in ("fingerprint", "table", "side")
    )
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    rows = np.arange(len(tile_ids))
    counter = links.LinkCounter(tiles)
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            break
        diff_bits = fingerprint[rows] ^ fingerprint[rows + offset]
        is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= radius
        is_match &= (side[rows] != side[rows + offset]) | (
            side[rows] == links.SELF_JOIN_SIDE
        )
        first_table = (diff_bits[is_match, None] & masks == 0).argmax(axis=1)
        linked_rows = rows[is_match][first_table == table[rows[is_match]]]
        counter.link(linked_rows, linked_rows + offset)
    return counter.columns()
