"""Detect layout drift and parse uploads by header when positional column mapping fails.

A standard load rejects every record in a semicolon-delimited file, drops the first record of a headerless file,
and silently accepts a file with two text columns swapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from orderlake.functions import csv_text
from orderlake.functions.evaluation import prevent_filter_pushdown
from orderlake.operators.skew import lookup
from orderlake.schemas import RECORD_FIELDS

SEPARATORS = (",", ";", "\t", "|")

_STANDARD_POSITIONS = list(range(1, len(RECORD_FIELDS) + 1))


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer each file's layout and set ``drifts`` if it differs from the standard layout.

    ``separator`` is the delimiter that yields the most known field names in the first line. ``positions`` holds
    each field's 1-based index, or 0 if it is missing. If no field name matches, the standard layout applies,
    and a first line with a parsable quantity is treated as data, leaving ``header_line`` null.
    """
    line = col("first_text")
    positions = col("reading.positions")

    def score_layout(header_names: Column, sep_index: Column) -> Column:
        fields = lit(list(RECORD_FIELDS))
        field_positions = transform(
            fields, lambda field: array_position(header_names, field).cast("int")
        )
        return struct(
            size(array_except(fields, header_names)),
            sep_index.alias("choice"),
            field_positions.alias("positions"),
        )

    candidates = transform(
        array(*[csv_text.parse_header_names(line, sep) for sep in SEPARATORS]),
        score_layout,
    )
    has_known_fields = array_max(positions) > 0
    quantity = csv_text.unquote(
        get(csv_text.split_fields(line), RECORD_FIELDS.index("quantity"))
    )
    layouts = (
        lines.filter(~csv_text.is_blank_line(col("line_text")))
        .groupBy("file_path")
        .agg(
            F.min("line_no").alias("first_line"),
            csv_text.strip_line_ending(min_by("line_text", "line_no")).alias(
                "first_text"
            ),
        )
        .withColumn("reading", prevent_filter_pushdown(array_min(candidates)))
        .select(
            "file_path",
            csv_text.extract_file_name(col("file_path")).alias("file_name"),
            get(lit(list(SEPARATORS)), "reading.choice").alias("separator"),
            when(has_known_fields, positions)
            .otherwise(lit(_STANDARD_POSITIONS))
            .alias("positions"),
            when(
                has_known_fields | csv_text.parse_quantity(quantity).isNull(),
                col("first_line"),
            ).alias("header_line"),
        )
    )
    is_standard = (col("separator") == ",") & (
        col("positions") == lit(_STANDARD_POSITIONS)
    )
    return layouts.withColumn("drifts", ~is_standard | col("header_line").isNull())


def get_drifted_file_names(layouts: DataFrame) -> DataFrame:
    """Return the distinct names of files that a standard load would parse incorrectly."""
    return layouts.filter("drifts").select("file_name").distinct()


def filter_drifted_layouts(layouts: DataFrame) -> DataFrame:
    """Return layouts for drifted uploads and any that share their name, since the lake identifies files by name."""
    return lookup(
        layouts, get_drifted_file_names(layouts), "file_name", how="left_semi"
    )


def parse_records_by_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the files in ``layouts`` with the same output schema and permissive handling as the landing reader."""
    line = csv_text.strip_line_ending(col("line_text"))
    fields = coalesce(
        *[
            when(col("separator") == sep, csv_text.split_fields(line, sep))
            for sep in SEPARATORS
        ]
    )
    raw_columns = [
        csv_text.get_field(col("fields"), col("positions")[index] - 1).alias(name)
        for index, name in enumerate(RECORD_FIELDS)
    ]
    return (
        lookup(lines, layouts, "file_path")
        .filter(
            ~csv_text.is_blank_line(col("line_text"))
            & ~col("line_no").eqNullSafe(col("header_line"))
        )
        .withColumn("fields", fields)
        .select(*raw_columns, col("file_path").alias("source_file_path"), "file_name")
        .withColumns(csv_text.parse_numeric_columns())
    )
