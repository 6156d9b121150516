"""A plain Parquet table with a declared schema and at most one partition column."""

from __future__ import annotations

import io
import secrets
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, split_part, substring_index
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.operators.unions import union_all
from orderlake.session import run_concurrently, session_defaults
from orderlake.sources.storage import (
    STRICT_READ_OPTIONS,
    STRICT_STREAM_OPTIONS,
    WRITE_OPTIONS,
    Location,
    batched_listing,
)

# A few late rows can span many date partitions, each needing its own file. Keep such small writes parallel.
_SMALL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4kb"
}

_FILE_FIELDS = "path string, modificationTime timestamp_ltz, length long"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files. ``name`` identifies the table in SQL and run records."""

    name: str
    location: Location
    schema: StructType
    partition_by: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def exists(self) -> bool:
        """Return whether the table has been written. An empty or schema-only folder does not count."""
        return (self.location / "_SUCCESS").exists() or any(
            self.location.matching("[!_.]*")
        )

    def declare_schema(self) -> None:
        """Write the schema to a Parquet ``_common_metadata`` file if missing. Readers prefer it to the data files."""
        buffer = io.BytesIO()
        metadata_file = self.location / "_common_metadata"
        if not metadata_file.exists():
            pq.write_metadata(to_arrow_schema(self.schema), buffer)
            metadata_file.write_bytes(buffer.getvalue())

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never written. Other read errors propagate."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        with batched_listing(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .options(**STRICT_READ_OPTIONS)
                .parquet(self.location.literal_path)
            )
        return df.select(self.schema.names)

    def read_in_order(self) -> DataFrame:
        """Read the table, preserving the row order of the last ``overwrite``."""
        file_name = col("_metadata.file_name")
        task_id = split_part(file_name, lit("-"), lit(2)).cast("int")
        return self.read().orderBy(
            task_id, length(file_name), file_name, "_metadata.row_index"
        )

    def read_outside(self, excluded_files: DataFrame) -> DataFrame:
        """Read the rows from files that are not in ``excluded_files``, an earlier result of ``data_files``."""
        if not self.exists():
            return self.read()
        df = self.read().withColumn("data_file", col("_metadata.file_name"))
        excluded_names = excluded_files.select(
            substring_index("path", "/", -1).alias("data_file")
        )
        return df.join(excluded_names, "data_file", "left_anti").select(
            self.schema.names
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream that picks up appended files. Rewritten files are treated as new rows."""
        reader = self.spark.readStream.schema(self.schema).options(
            **STRICT_STREAM_OPTIONS
        )
        return reader.parquet(self.location.literal_path).select(self.schema.names)

    def data_files(self) -> DataFrame:
        """List each data file's path, length, modification time and partition value without opening it."""
        listing_schema = StructType.fromDDL(_FILE_FIELDS)
        if self.partition_by:
            listing_schema.add(self.schema[self.partition_by])
        if not self.exists():
            return create_empty_df(self.spark, listing_schema)
        with batched_listing(self.spark):
            files = self.spark.read.load(self.location.literal_path, "binaryFile")
        # Ensure the partition column exists, since Spark cannot discover it when there are no files.
        files = union_all([files, create_empty_df(self.spark, listing_schema)])
        return files.select(
            [col(field.name).cast(field.dataType) for field in listing_schema]
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings. They are dates, so few enough to collect."""
        values = (
            df.select(self.partition_by)
            .distinct()
            .select(col(self.partition_by).cast("string"))
        )
        return sorted(value for (value,) in values.collect())

    def within(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter ``df`` to the given partitions. On a table scan, the other partitions are pruned."""
        return df.where(col(self.partition_by).cast("string").isin(list(partitions)))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write a few evenly sized files per partition. Spark splits skewed partitions."""
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )

    def append(self, df: DataFrame) -> None:
        self._write(self.clustered(df), "append")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def overwrite_partitions(
        self, df: DataFrame, to_truncate: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate those listed in ``to_truncate``."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        empty_df = create_empty_df(self.spark, self.schema).drop(self.partition_by)
        folders = [
            (self.location / f"{self.partition_by}={value}").path
            for value in to_truncate
        ]
        run_concurrently(
            self.spark,
            [
                partial(empty_df.write.parquet, folder, "overwrite")
                for folder in folders
            ],
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.select(self.schema.names).write.options(**WRITE_OPTIONS, **options)
        # Writes share the staging folder _temporary/0 by default, so a write would also commit task output
        # left there by a killed application. A random attempt ID isolates each write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
        )
        with session_defaults(
            df.sparkSession, _SMALL_WRITE_SETTINGS if self.partition_by else {}
        ):
            writer.parquet(self.location.path, mode, self.partition_by)
