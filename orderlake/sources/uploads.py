"""Uploads stored as part files, so that multiple tasks can write one logical CSV file.

Each upload is a folder named ``upload=<escaped path>``. A path too long for one folder name continues in nested
folders ``more1=-<...>``, ``more2=-<...>`` and so on. Each part file starts with the upload's header, and together
the parts are treated as one file with that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    try_url_decode,
    url_encode,
    when,
    zeroifnull,
)

from orderlake.sources.storage import WRITE_OPTIONS, Location

LINES_PER_PART = 200_000

_UPLOAD, _MORE = "upload", "more"
FOLDER_PREFIX = f"{_UPLOAD}="
_PATH_BYTES_PER_NAME = 240
# Matches the header as a load detects it: the first carriage-return-delimited text with a character above U+0020.
_HEADER = r"(?<![^\r])[\x00-\x20&&[^\r]]*+[^\x00-\x20][^\r]*"


def write_uploads(
    lines: DataFrame, folder: Location, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write ``lines`` (``file_path``, ``line_no``, ``line_text``) as one upload per ``file_path``.

    A large file is distributed across tasks in chunks of ``lines_per_part`` lines, and each task writes
    one part file.
    """
    file_stats = lines.groupBy("file_path").agg(
        count("*").alias("lines"), F.max("line_no").alias("last")
    )
    encoded = _encode_path(col("file_path"))
    aggs = F.sum("lines"), F.max("last"), F.max(length(encoded))
    line_count, max_line_no, max_path_length = file_stats.agg(
        *map(zeroifnull, aggs)
    ).first()

    num_tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        2,
        line_count // lines_per_part,
    )
    chunk_index = greatest(floor(col("line_no") / lines_per_part), lit(0))
    part_lines = lines.withColumn(
        "part", pmod(F.hash("file_path") + chunk_index, lit(num_tasks)).cast("int")
    )
    if max_line_no >= lines_per_part:
        part_lines = part_lines.unionByName(_replicate_headers(part_lines))
    partition_cols = {_UPLOAD: encoded.substr(1, _PATH_BYTES_PER_NAME)}
    for level, start in enumerate(
        range(_PATH_BYTES_PER_NAME, max_path_length, _PATH_BYTES_PER_NAME), start=1
    ):
        partition_cols[f"{_MORE}{level}"] = concat(
            lit("-"), encoded.substr(start + 1, _PATH_BYTES_PER_NAME)
        )
    (
        part_lines.repartitionById(num_tasks, "part")
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.mode("append")
        .options(maxRecordsPerFile=0, **WRITE_OPTIONS)
        .partitionBy(*partition_cols)
        .text(folder.path)
    )


def with_upload_path(scan: DataFrame, folder: Location, output_col: str) -> DataFrame:
    """Add each scanned file's upload path as ``output_col``. Decoding is expensive, so it runs only where needed."""
    uri = col("_metadata.file_path")
    suffix = col("below")
    declared_path = col("declared")
    prefix = f"{folder.uri_path()}/{FOLDER_PREFIX}"
    nested = when(
        suffix.contains(f"/{_MORE}1="),
        regexp_replace(suffix, rf"/{_MORE}\d+=-|/[^/]*$", ""),
    )
    encoded = nested.when(suffix.contains("/"), substring_index(suffix, "/", 1))
    decoded = when(
        declared_path.contains("~"),
        try_url_decode(replace(declared_path, lit("~"), lit("%"))),
    )
    return (
        scan.withColumn(
            "below", when(uri.contains(prefix), substring_index(uri, prefix, -1))
        )
        .withColumn("declared", replace(encoded, lit("+"), lit("/")))
        .withColumn(output_col, coalesce(decoded, declared_path, uri))
        .drop("below", "declared")
    )


def _encode_path(path: Column) -> Column:
    """Percent-encode a path, using ~ for % and + for a slash so that it is not escaped again downstream."""
    encoded = url_encode(path)
    for old, new in (("*", "%2A"), ("+", "%20"), ("%2F", "+"), ("%", "~")):
        encoded = replace(encoded, lit(old), lit(new))
    return encoded


def _replicate_headers(part_lines: DataFrame) -> DataFrame:
    """Return a copy of the file's header for each part that lacks it. The window processes only one row per part."""
    first_line = col("first")
    header = col("header")
    return (
        part_lines.withColumn("line_text", regexp_extract("line_text", _HEADER, 0))
        .filter(col("line_text") != "")
        .groupBy("file_path", "part")
        .agg(F.min(struct("line_no", "line_text")).alias("first"))
        .withColumn("header", F.min(first_line).over(Window.partitionBy("file_path")))
        .filter(first_line["line_no"] > header["line_no"])
        .select(
            "file_path",
            "part",
            (first_line["line_no"] - 1).alias("line_no"),
            "header.line_text",
        )
    )
