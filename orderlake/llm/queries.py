"""Queries that run the corpus operators. Each takes a Spark session and the folder containing the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from orderlake.llm.embedding_dedup import near_duplicate_embeddings
from orderlake.llm.jaccard import jaccard_join
from orderlake.llm.language_id import LanguageProfiles
from orderlake.llm.packing import pack_documents
from orderlake.llm.piece_sampling import sample_segmentations
from orderlake.llm.quality import QualityClassifier
from orderlake.llm.suffix_dedup import remove_repeats
from orderlake.llm.toxicity import ToxicityClassifier
from orderlake.sources.storage import Location

GOOD_FROM, TOXIC_FROM = 0.5, 0.7
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB SQL that computes the same links and connected components as ``near_duplicate_documents``.
SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, root FROM reached JOIN links ON one = doc_id WHERE root < other
)
SELECT doc_id, n_shingles, min(root) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, str(folder)) / f"{name}.parquet").literal_path
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    components = jaccard_join(read_table(spark, folder, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings with a cosine similarity of 0.9 or more, and keep the first of each group."""
    return near_duplicate_embeddings(read_table(spark, folder, "embeddings"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, returning a checksum instead of each piece's token ids."""
    documents = read_table(spark, folder, "documents")
    return pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).drop("ids")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to three distinct segmentations of every document, and check that each decodes to its text."""
    return sample_segmentations(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit language profiles on three quarters of the documents, and predict the language of every document."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    profiles = LanguageProfiles.fit(documents.filter(~held_out))
    predicted = documents.select(
        "doc_id", held_out.alias("held_out"), profiles.predict("text").alias("closest")
    )
    return predicted.select(
        "doc_id", "held_out", col("closest.lang").alias("lang_pred"), "closest.score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels, and score every document."""
    return _score_documents(spark, folder, QualityClassifier, GOOD_FROM)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels, and score every document."""
    return _score_documents(spark, folder, ToxicityClassifier, TOXIC_FROM)


def _score_documents(
    spark: SparkSession,
    folder: str,
    classifier_cls: type[QualityClassifier | ToxicityClassifier],
    threshold: float,
) -> DataFrame:
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    classifier = classifier_cls.fit(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings, returning a digest instead of each document's remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
