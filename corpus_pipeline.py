"""Corpus preprocessing pipeline: filter, deduplicate, remove repeated passages and pack into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory, whose ``documents``
and ``labels`` tables are used to train the classifiers. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from orderlake.llm import (
    QualityClassifier,
    ToxicityClassifier,
    jaccard_join,
    pack_documents,
    repeated_spans,
    without_spans,
)
from orderlake.llm.queries import (
    END_OF_DOCUMENT,
    GOOD_FROM,
    PACKING_TOKENIZER,
    TOXIC_FROM,
    read_table,
    resolve_tokenizer_path,
)
from orderlake.llm.tables import join_to_texts, deduplicate_by_key, workspace
from orderlake.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. Rows are scored independently, and null text is scored as empty."""
    classifier = QualityClassifier.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score("text") >= GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Rows are scored independently, and null text is scored as empty."""
    classifier = ToxicityClassifier.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score("text") < TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, plus all documents with no words.

    ``doc_id`` is unique from this stage on: null IDs are dropped, and the row that sorts last is kept for each ID.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    representatives = jaccard_join(docs).filter(col("doc_id") == col("component_id"))
    return join_to_texts(
        docs, representatives.select("doc_id"), "doc_id", "left_semi"
    ).select(docs["*"])


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes, at character boundaries, and update ``n_chars``.

    Fully duplicated documents are dropped. Documents with no repeated passages are unchanged, even if null or empty.
    Null and duplicate IDs are handled as in ``drop_near_duplicates``.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    spans_df = repeated_spans(docs).toDF("doc_id", "spans")
    spans = spans_df["spans"]
    joined = join_to_texts(docs, spans_df, "doc_id", "left")
    cleaned_text = without_spans(docs["text"], spans, whole_characters=True).cast(
        "string"
    )
    first_span = get(spans, 0)
    should_keep = spans.isNull() | (
        first_span["stop"] - first_span["start"] < octet_length(docs["text"])
    )
    row = struct(docs["*"]).alias("row")
    updated_text = when(spans.isNotNull(), cleaned_text).alias("rest")
    updates = {"text": col("rest"), "n_chars": length("rest")}
    columns = [
        coalesce(updates.get(name, lit(None)), col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return joined.filter(should_keep).select(row, updated_text).select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs as chunks with their packed sequence positions; see ``pack_documents``."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("quality_filter", drop_low_quality),
    ("toxicity_filter", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
