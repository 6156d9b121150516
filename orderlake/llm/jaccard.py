"""Run an exact Jaccard similarity self-join on word shingles and group documents into connected components."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, struct, when

from orderlake.llm.links import SELF_JOIN_SIDE, deduplicate_by_content, with_components
from orderlake.llm.shingles import shingle_set, shingle_sketch, with_neighbourhoods
from orderlake.llm.tables import select_document_texts, join_to_texts, workspace
from orderlake.llm.voronoi_join import MAX_SETS_PER_REGION, voronoi_join
from orderlake.operators.skew import lookup
from orderlake.sources.scratch import materialize


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    region_sets: int = MAX_SETS_PER_REGION,
) -> DataFrame:
    """Return ``n_shingles``, ``n_links`` and ``component_id`` (the connected component's minimum id) per ``doc_id``.

    Two documents are linked if the Jaccard similarity of their shingles is at least ``threshold``. Identical sets
    are deduplicated first, and ``voronoi_join`` finds all links between distinct sets. Unrelated texts are all at
    distance 1 from each other and from every pivot, so distance windows cannot separate them. The initial regions
    therefore come from ``with_neighbourhoods``, which only separates sets that cannot be linked.

    A null text or one without words has no shingles and no links. Texts are never truncated. Rows with a null id
    are dropped, and duplicate ids keep the maximum text. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_document_texts(documents).toDF("id", "text")
    with workspace(documents.sparkSession) as store:
        sketch = shingle_sketch("text", shingle_words, exact_threshold)
        sketches = store(texts.select("id", sketch.alias("set")).select("id", "set.*"))
        distinct_df = store(deduplicate_by_content(sketches, "digest"))
        sizes = sketches.select("id", "size", "digest")
        candidates = store(
            with_neighbourhoods(
                sizes.join(distinct_df, ["id", "digest"]),
                sketches,
                exact_threshold,
                store,
            )
        )
        candidate_texts = join_to_texts(texts, candidates.select("id"), "id")
        shingle_sets = store(
            candidate_texts.select(
                "id", shingle_set("text", shingle_words).alias("shingles")
            )
        )
        link_counts = store(
            voronoi_join(
                _build_initial_regions(candidates),
                shingle_sets,
                exact_threshold,
                store,
                region_sets,
            )
        )
        components_df = with_components(
            sizes, distinct_df, link_counts, "digest"
        ).select("id", "size", "n_links", "component_id")
        return materialize(
            components_df.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})
        )


def _build_initial_regions(candidates: DataFrame) -> DataFrame:
    """Build one region per neighbourhood.

    In each region, the largest group of members from the same earlier neighbourhood is assigned its own side, so
    those members are not compared with each other again.
    """
    members = (
        candidates.select("*", posexplode("neighbourhoods").alias("earlier", "region"))
        .withColumn("met_in", F.slice("neighbourhoods", 1, col("earlier")))
        .withColumn("party", get("met_in", 0))
    )
    group_counts = (
        members.filter(col("party").isNotNull()).groupBy("region", "party").count()
    )
    largest_groups = group_counts.groupBy("region").agg(
        F.max(struct("count", "party"))["party"].alias("largest_party")
    )
    side = when(col("party") == col("largest_party"), 1).otherwise(SELF_JOIN_SIDE)
    return lookup(members, largest_groups, "region", how="left").select(
        col("region").cast("string"),
        "id",
        "size",
        "copies",
        side.alias("side"),
        "met_in",
    )
