"""Deduplicate inputs by id and checkpoint intermediate tables to the shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from orderlake.operators.skew import lookup
from orderlake.session import session_defaults
from orderlake.sources.scratch import materialize, create_scratch_folder, write_and_read

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame by writing it to the shared scratch folder and reading it back.

    Losing an executor then only requires recomputing the current step. Each step's shuffle files are released once its
    table is written. The tables are deleted on exit, so ``materialize`` anything that must outlive the context.
    """
    folder = create_scratch_folder(spark, "steps")
    step_ids = count()
    try:
        with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            yield lambda df: write_and_read(df, folder / str(next(step_ids)))
    finally:
        folder.remove()


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, compared column by column.

    If there are no duplicates, only the keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys_df = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_keys_df = materialize(duplicate_keys_df)
    max_rows_df = (
        lookup(df, duplicate_keys_df, key, how="left_semi")
        .groupBy(key)
        .agg(F.max(struct(df.columns)).alias("row"))
    )
    return lookup(df, duplicate_keys_df, key, how="left_anti").unionByName(
        max_rows_df.select("row.*")
    )


def select_document_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, keeping one row per id with ``deduplicate_by_key``."""
    return deduplicate_by_key(
        documents_df.select(col("doc_id").cast("long"), col("text").cast("string")),
        "doc_id",
    )


def join_to_texts(
    documents_df: DataFrame, metadata_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow ``metadata_df`` with at most one row per document. It grows with the corpus, so is never broadcast.

    A shuffle hash join streams the texts, whereas a sort-merge join would sort and spill them.
    """
    return documents_df.join(metadata_df.hint("shuffle_hash"), key, how)
