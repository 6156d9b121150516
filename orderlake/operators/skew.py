"""Skew-resistant join, sort and multiset difference that distribute hot keys across the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
)


def lookup(
    rows: DataFrame, facts: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``facts``, which has few rows per key, using null-safe equality.

    Spark broadcasts ``facts`` only if it is below the broadcast threshold. Otherwise adaptive query execution
    splits a hot key across tasks, but skips that optimization if the join shares a shuffle with an upstream or
    downstream aggregate. A null-safe join is partitioned differently from any aggregate, so it never shares one.
    """
    key_aliases = {key: f"{key}_of_fact" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(facts.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def sort_with_salt(rows: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Sort globally, salting with the input partition ID so that a hot sort key is spread across tasks."""
    salted = rows.withColumn("input_partition", spark_partition_id())
    return salted.orderBy(*sort_cols, "input_partition").drop("input_partition")


def subtract_evenly(rows: DataFrame, rows_to_remove: DataFrame) -> DataFrame:
    """Return the multiset difference of ``rows`` minus ``rows_to_remove``.

    ``exceptAll`` would generate all remaining duplicates of a row in one task. Here *n* duplicates are first
    distributed across tasks as about sqrt(*n*) chunks of about sqrt(*n*) rows each.
    """
    copy_count = col("copies")
    chunk_start = col("bundle")
    chunk_size = ceil(sqrt(copy_count))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("copies", lit(1))
        .unionByName(rows_to_remove.withColumn("copies", lit(-1)))
        .groupBy(rows.columns)
        .agg(F.sum(copy_count).alias("copies"))
        .filter(copy_count > 0)
        .withColumn("bundle", explode(sequence(lit(0), copy_count - 1, chunk_size)))
        .repartition(num_partitions, *rows.columns, chunk_start)
        .withColumn(
            "copy",
            explode(
                sequence(chunk_start + 1, least(chunk_start + chunk_size, copy_count))
            ),
        )
        .select(rows.columns)
    )
