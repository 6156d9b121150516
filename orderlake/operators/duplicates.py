"""Operators for detecting and diagnosing duplicates in silver, which is never deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, min_by, struct

from orderlake.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from orderlake.operators.components import find_component_roots
from orderlake.operators.order_versions import with_update_time
from orderlake.operators.skew import lookup
from orderlake.schemas import RECORD_FIELDS
from orderlake.sources.scratch import materialize

# Fields that distinguish versions of an order. batch_id is excluded because it is only delivery metadata.
VERSION_FIELDS = tuple(
    name for name in RECORD_FIELDS if name not in ("order_id", "batch_id")
)


def find_duplicate_orders(silver: DataFrame) -> DataFrame:
    """Return orders with multiple rows. A ``version_count`` of 1 means all rows duplicate the same version.

    Files and versions are deduplicated on composite keys before being counted per order. This spreads a
    hot key, such as a placeholder order ID, across the cluster.
    """
    by_file = silver.select("order_id", "source_file", "total_amount")
    by_version = silver.select("order_id", *fingerprint(*VERSION_FIELDS))
    return (
        by_file.unionByName(by_version, allowMissingColumns=True)
        .groupBy("order_id", "source_file", *FINGERPRINT_COLUMNS)
        .agg(count("source_file").alias("rows"), F.sum("total_amount").alias("sales"))
        .groupBy("order_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("source_file").alias("file_count"),
            count(FINGERPRINT_COLUMNS[0]).alias("version_count"),
            F.sum("sales").alias("counted_sales"),
        )
        .filter(col("row_count") > 1)
    )


def find_conflicting_versions(silver: DataFrame) -> DataFrame:
    """Return each order and update time with multiple distinct versions, which only a tie-breaker can resolve."""
    content_fields = [name for name in VERSION_FIELDS if name != "last_updated_at"]
    return (
        with_update_time(silver)
        .groupBy("order_id", "updated_at", *fingerprint(*content_fields))
        .agg(
            F.min("total_amount").alias("least"),
            F.max("total_amount").alias("greatest"),
        )
        .groupBy("order_id", "updated_at")
        .agg(
            count("updated_at").alias("version_count"),
            F.min("least").alias("least_amount"),
            F.max("greatest").alias("greatest_amount"),
        )
        .filter(col("version_count") > 1)
    )


def find_superseded_loads(silver: DataFrame, replays: DataFrame) -> DataFrame:
    """Return row counts and sales for all but each file's latest load, whose timestamp is ``kept_processed_at``.

    Rows whose ``etl_processed_at`` is in ``replays`` are excluded because they only supplement an earlier load.
    The window processes one row per run that loaded the file.
    """
    return (
        silver.groupBy("source_file", "etl_processed_at")
        .agg(count("*").alias("row_count"), F.sum("total_amount").alias("total_sales"))
        .transform(lookup, replays, "etl_processed_at", how="left_anti")
        .withColumn(
            "kept_processed_at",
            F.max("etl_processed_at").over(Window.partitionBy("source_file")),
        )
        .filter(col("etl_processed_at") < col("kept_processed_at"))
    )


def redelivered_files(silver: DataFrame) -> DataFrame:
    """Return files with the same set of records as an earlier file, identified by ``original_file``.

    A file's signature is its distinct record count and the XOR of those records' fingerprints. This is a
    regular aggregation, so it avoids both collecting a file in one task and comparing files pairwise.
    """
    signature_columns = ("record_count", *FINGERPRINT_COLUMNS)
    files = materialize(
        silver.groupBy("source_file", *fingerprint(*RECORD_FIELDS))
        .agg(F.min("etl_processed_at").alias("loaded_at"))
        .groupBy("source_file")
        .agg(
            count("*").alias("record_count"),
            *[bit_xor(name).alias(name) for name in FINGERPRINT_COLUMNS],
            F.min("loaded_at").alias("loaded_at"),
        )
    )
    originals = (
        files.groupBy(*signature_columns)
        .agg(
            min_by("source_file", struct("loaded_at", "source_file")).alias(
                "original_file"
            ),
            count("*").alias("deliveries"),
        )
        .filter(col("deliveries") > 1)
    )
    return (
        lookup(files, originals, *signature_columns)
        .filter(col("source_file") != col("original_file"))
        .select("source_file", "original_file", "record_count")
    )


def overlapping_file_groups(silver: DataFrame) -> DataFrame:
    """Group files transitively connected by shared records, labelling each group with its smallest file name.

    Files that share a record each get an edge to the one with the smallest name, so a record in *n* files
    produces *n* - 1 edges rather than one per pair.
    """
    file_records = silver.select(*fingerprint(*RECORD_FIELDS), "source_file")
    shared_records = materialize(
        file_records.groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.min("source_file").alias("least_file"),
            F.max("source_file").alias("greatest_file"),
        )
        .filter(col("least_file") < col("greatest_file"))
        .drop("greatest_file")
    )
    roots = find_component_roots(
        lookup(file_records, shared_records, *FINGERPRINT_COLUMNS).select(
            "source_file", "least_file"
        )
    )

    group_sizes = roots.groupBy(col("root").alias("group_file")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        silver.select("source_file")
        .distinct()
        .join(roots.withColumnRenamed("node", "source_file"), "source_file", "left")
        .select("source_file", coalesce("root", "source_file").alias("group_file"))
    )
    return lookup(members, group_sizes, "group_file", how="left").fillna(
        1, "group_size"
    )
