"""Deletes and upserts on plain Parquet tables, staged as rewrites of only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderlake.operators.skew import lookup
from orderlake.plans.runs import Run
from orderlake.sources.table import Table


def stage_partition_rewrite(
    run: Run, table: Table, affected_df: DataFrame, updated_df: DataFrame
) -> None:
    """Stage a rewrite of the partitions in ``affected_df``, if any, taking their new contents from ``updated_df``."""
    if not table.partition_by:
        if not affected_df.isEmpty():
            run.stage_rewrite(table, updated_df)
    elif partitions := table.partitions_of(affected_df):
        run.stage_rewrite(table, table.within(updated_df, partitions), partitions)


def stage_delete(run: Run, table: Table, keys: DataFrame) -> None:
    """Stage the deletion of any rows matching ``keys``, using all of its columns as the join key.

    ``keys`` should be a staged DataFrame so that Spark knows its size and can broadcast it if it is small,
    avoiding a shuffle of the remaining rows.
    """
    if table.exists():
        target_df = table.read()
        target_keys_df = target_df.select(
            *filter(None, [table.partition_by]), *keys.columns
        ).distinct()
        affected_df = lookup(target_keys_df, keys, *keys.columns, how="left_semi")
        stage_partition_rewrite(
            run,
            table,
            affected_df,
            lookup(target_df, keys, *keys.columns, how="left_anti"),
        )


def stage_merge(
    run: Run,
    table: Table,
    updates_df: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> None:
    """Stage an upsert of ``updates_df`` into the table, using ``deduplicate`` to keep one row per ``key``.

    An update may move a row to another partition, so the key column is scanned to find its current partition too.
    """
    updates_df = run.stage("changes", deduplicate(updates_df))
    target_df = table.read()
    if partitions := table.partitions_of(
        target_df.join(updates_df, key, "left_semi").unionByName(updates_df)
    ):
        run.stage_rewrite(
            table,
            deduplicate(table.within(target_df, partitions).unionByName(updates_df)),
            partitions,
        )
