"""List uploads in the landing folder and read them as parsed records or raw lines.

An upload is either a top-level CSV file or a folder of part files, as described in ``uploads``. Other
subfolders are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from orderlake.functions.csv_text import (
    get_field,
    is_blank_line,
    parse_numeric_columns,
    split_fields,
)
from orderlake.functions.dates import to_utc_ntz
from orderlake.operators.ingest import get_processed_file_names, with_file_name
from orderlake.schemas import LANDING_ORDERS, RECORD_FIELDS
from orderlake.sources.scratch import materialize
from orderlake.sources.storage import (
    STRICT_READ_OPTIONS,
    STRICT_STREAM_OPTIONS,
    Location,
    batched_listing,
)
from orderlake.sources.table import create_empty_df
from orderlake.sources.uploads import (
    FOLDER_PREFIX,
    LINES_PER_PART,
    with_upload_path,
    write_uploads,
)

HEADER = ",".join(RECORD_FIELDS)
FILES_PER_CHUNK = 100_000

# Use the CSV reader only to drop headers and blank lines. Lines never contain a carriage return, so none is split.
# Its own field parsing would fail on lines with too many fields and accept Java literals as numbers.
_RECORD_LINE_READ_OPTIONS = {
    "format": "csv",
    "schema": "line string",
    "header": "true",
    "sep": "\r\r",
    "quote": "\r",
}
_TEXT_READ_OPTIONS = {"format": "text", "lineSep": "\n"}

# The files to read, or None to read the whole folder.
_Files = list[Location] | None


@dataclass(frozen=True)
class Landing:
    """A landing folder. Selected uploads are read by path, in chunks of ``files_per_chunk`` files."""

    location: Location
    files_per_chunk: int = FILES_PER_CHUNK

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def listing(self) -> DataFrame:
        """Return ``file_path``, ``size_bytes`` and ``uploaded_at`` for each non-empty upload."""
        aggs = [
            F.sum("length").alias("size_bytes"),
            to_utc_ntz(F.max("modificationTime")).alias("uploaded_at"),
        ]
        return (
            self._stored_files()
            .groupBy(col("source_file_path").alias("file_path"))
            .agg(*aggs)
        )

    def records(self) -> DataFrame:
        """Read the records from all uploads, with their ``source_file_path`` and ``file_name``.

        A carriage return ends a line, and blank lines (no character above U+0020) are skipped. Parsing is permissive:
        short records are padded with nulls, extra fields are dropped, and unparseable numbers become null.
        """
        return self._records(None)

    def new_records(self, ledger: DataFrame) -> Iterator[DataFrame]:
        """Read uploads whose name is not in ``ledger``, one DataFrame per chunk. Processed files are not opened."""
        return map(
            self._records, self._chunks(get_processed_file_names(ledger), "left_anti")
        )

    def records_of(self, uploads: DataFrame) -> DataFrame:
        """Read the records from ``uploads``, identified by ``file_name`` or ``source_file_path``."""
        return self._read_and_store(self._records, uploads)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the records as a stream that picks up new uploads."""
        rate_limit = (
            {"maxFilesPerTrigger": max_files_per_trigger}
            if max_files_per_trigger
            else {}
        )
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, **STRICT_STREAM_OPTIONS, **rate_limit
        )
        scan = reader.load(self.location.literal_path, **_RECORD_LINE_READ_OPTIONS)
        return _parse_csv_lines(self._with_lineage(scan.filter(self._is_upload())))

    def lines(self, uploads: DataFrame | None = None) -> DataFrame:
        """Read the raw lines of ``uploads`` (all by default) as ``file_path``, ``line_no`` and ``line_text``.

        Carriage returns are preserved. Headers repeated in an upload's later part files are dropped.
        """
        # Positions depend on how files are packed into tasks, so materialize them before they are used twice.
        raw_lines = (
            materialize(self._text(None))
            if uploads is None
            else self._read_and_store(self._text, uploads)
        )
        return _add_line_numbers(
            raw_lines.withColumnRenamed("source_file_path", "file_path")
        )

    def first_lines(self) -> DataFrame:
        """Return each upload's first non-blank line as line 1. Unlike ``lines``, this materializes nothing."""
        first_line = min_by("line_text", struct("part", "block", "position"))
        return (
            self._text(None)
            .filter(~is_blank_line(col("line_text")))
            .groupBy(col("source_file_path").alias("file_path"))
            .agg(lit(1).cast("long").alias("line_no"), first_line.alias("line_text"))
        )

    def upload(self, lines: DataFrame, lines_per_part: int = LINES_PER_PART) -> None:
        """Write ``lines`` to the landing folder as uploads."""
        write_uploads(lines, self.location, lines_per_part)

    def _is_upload(self) -> Column:
        """Return a predicate matching uploads and their part files. Spark prunes other files without opening them."""
        uri = col("_metadata.file_path")
        folder = f"{self.location.uri_path()}/"
        return uri.contains(folder + FOLDER_PREFIX) | uri.endswith(
            concat(lit(folder), "_metadata.file_name")
        )

    def _scan(self, files: _Files, **read_options: object) -> DataFrame:
        is_full_scan = files is None
        if is_full_scan:
            files = [self.location] if self.location.exists() else []
        with batched_listing(self.spark):
            reader = self.spark.read.options(
                recursiveFileLookup=True, **STRICT_READ_OPTIONS
            )
            scan = reader.load([file.literal_path for file in files], **read_options)
        return self._with_lineage(
            scan.filter(self._is_upload()) if is_full_scan else scan
        )

    def _with_lineage(self, scan: DataFrame) -> DataFrame:
        return with_file_name(with_upload_path(scan, self.location, "source_file_path"))

    def _stored_files(self) -> DataFrame:
        """Return one row of metadata per file or part file, without opening any."""
        return self._scan(None, format="binaryFile").drop("content")

    def _records(self, files: _Files) -> DataFrame:
        if files == []:
            return with_file_name(create_empty_df(self.spark, LANDING_ORDERS))
        return _parse_csv_lines(self._scan(files, **_RECORD_LINE_READ_OPTIONS))

    def _text(self, files: _Files) -> DataFrame:
        return self._scan(files, **_TEXT_READ_OPTIONS).select(
            "source_file_path",
            col("_metadata.file_name").alias("part"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )

    def _chunks(self, uploads: DataFrame, how: str) -> Iterator[list[Location]]:
        """Join the file listing with ``uploads`` and yield the resulting files in chunks, fetching paths lazily."""
        paths = (
            self._stored_files()
            .join(uploads, uploads.columns, how)
            .select("path")
            .hint("rebalance", "path")
        )
        for chunk in batched(paths.toLocalIterator(), self.files_per_chunk):
            yield [Location(self.spark, path) for (path,) in chunk]

    def _read_and_store(
        self, read: Callable[[_Files], DataFrame], uploads: DataFrame
    ) -> DataFrame:
        chunks = self._chunks(uploads, "left_semi")
        return materialize(read(next(chunks, [])), map(read, chunks))


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV fields by position, ignoring header names. Backslashes are literal, as in RFC 4180."""
    fields = [
        get_field(col("fields"), index).alias(name)
        for index, name in enumerate(RECORD_FIELDS)
    ]
    tokenized = lines.withColumn("fields", split_fields(col("line")))
    return tokenized.select(*fields, "source_file_path", "file_name").withColumns(
        parse_numeric_columns()
    )


def _add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Convert each line's scan ``position`` to its ``line_no`` within the upload.

    Positions are consecutive within the file block that one task reads. Offsets come from a per-file running
    total of block line counts, which avoids sorting the lines of a large file.
    """
    position = col("position")
    block_keys = ["file_path", "part", "block"]
    file_window = Window.partitionBy("file_path").orderBy("part", "block")
    part_window = Window.partitionBy("file_path", "part").orderBy("block")
    header_position = first("first_filled", ignorenulls=True)
    block_offsets = (
        raw_lines.groupBy(block_keys)
        .agg(
            count("*").alias("lines"),
            F.max(position).alias("last"),
            F.min(when(~is_blank_line(col("line_text")), position)).alias(
                "first_filled"
            ),
        )
        .select(
            *block_keys,
            (F.sum("lines").over(file_window) - col("last")).alias("shift"),
            nullif(
                header_position.over(part_window), header_position.over(file_window)
            ).alias("repeated_header"),
        )
    )
    return (
        raw_lines.join(block_offsets, block_keys)
        .filter(~position.eqNullSafe(col("repeated_header")))
        .select("file_path", (position + col("shift")).alias("line_no"), "line_text")
    )
