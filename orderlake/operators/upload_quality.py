"""Data quality checks on uploads: rule violations, malformed lines, header drift and column profiling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    length,
    lit,
    ltrim,
    min_by,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orderlake.functions import csv_text
from orderlake.functions.evaluation import prevent_filter_pushdown
from orderlake.functions.rules import ORDER_RULES, Rule
from orderlake.operators.ingest import with_derived_columns
from orderlake.schemas import ORDER_RECORD, RECORD_FIELDS


def find_rule_violations(records: DataFrame, rule: Rule) -> DataFrame:
    """Return the records that violate ``rule``, regardless of other violations, with their original columns."""
    return with_derived_columns(records).filter(rule.is_broken).select(records.columns)


def count_rule_violations_by_file(
    records: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Count the rows per file that violate each rule (``bad_<rule>``) and those that violate any rule."""
    violation_flags = {f"bad_{rule.name}": rule.is_broken for rule in rules}
    return (
        with_derived_columns(records)
        .withColumns(violation_flags)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_rows"),
            *[count_if(flag).alias(flag) for flag in violation_flags],
            count_if(greatest(lit(False), *violation_flags)).alias("rejected_rows"),
        )
        .withColumn("reject_rate", col("rejected_rows") / col("total_rows"))
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that permissive parsing pads, truncates or partly nulls out, with their raw text."""
    fields = col("fields")

    def is_unparseable(name: str, parse: Callable[[Column], Column]) -> Column:
        field = csv_text.unquote(get(fields, RECORD_FIELDS.index(name)))
        return coalesce((field != "") & parse(field).isNull(), lit(False))

    non_blank_lines = lines.filter(~csv_text.is_blank_line(col("line_text")))
    headers = non_blank_lines.groupBy("file_path").agg(
        F.min("line_no").alias("line_no")
    )
    raw_fields = prevent_filter_pushdown(
        csv_text.split_fields(csv_text.strip_line_ending(col("line_text")))
    )
    diagnostic_cols = {
        "field_count": size(fields),
        "bad_quantity": is_unparseable("quantity", csv_text.parse_quantity),
        "bad_unit_price": is_unparseable("unit_price", csv_text.parse_price),
    }
    return (
        non_blank_lines.withColumn("fields", raw_fields)
        .withColumns(diagnostic_cols)
        .filter(
            (col("field_count") != len(RECORD_FIELDS))
            | col("bad_quantity")
            | col("bad_unit_price")
        )
        .join(headers, ["file_path", "line_no"], "left_anti")
        .select("file_path", "line_no", "line_text", *diagnostic_cols)
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the schema. Fields map by position, so a file with drift loads incorrectly."""
    headers = (
        lines.filter(btrim("line_text", lit(" \r")) != "")
        .groupBy("file_path")
        .agg(min_by("line_text", "line_no").alias("header"))
    )
    header_names = csv_text.parse_header_names(
        csv_text.strip_line_ending(col("header"))
    )
    expected = lit(list(RECORD_FIELDS))
    missing_count = col("missing_count")
    verdict = (
        when(col("names") == expected, "match")
        .when(
            (missing_count == 0) & (col("column_count") == len(RECORD_FIELDS)),
            "reordered",
        )
        .when(missing_count == 0, "extra_columns")
        .when(missing_count == len(RECORD_FIELDS), "unrecognized")
        .otherwise("missing_columns")
    )
    return (
        headers.withColumn("names", header_names)
        .withColumns(
            {
                "column_count": size("names"),
                "missing_count": size(array_except(expected, "names")),
            }
        )
        .select("file_path", "column_count", "missing_count", verdict.alias("verdict"))
    )


def column_profile(records: DataFrame, schema: StructType = ORDER_RECORD) -> DataFrame:
    """Return one row per field with exact counts of nulls, blanks, distinct values and the most frequent value.

    All fields are counted in one pass, by field and value, so frequent values are combined before the shuffle.
    """

    def cast_to_string(field: StructField) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0.
        value = (
            col(field.name) + 0.0 if field.dataType == DoubleType() else col(field.name)
        )
        return value.cast("string")

    value_counts = (
        records.select(
            posexplode(array(*map(cast_to_string, schema))).alias("position", "value")
        )
        .groupBy("position", "value")
        .agg(count("*").alias("rows"))
    )
    # Add a zero-count null placeholder for each field so that an empty table still produces a profile.
    placeholders = records.sparkSession.range(0, len(schema), numPartitions=1).select(
        col("id").cast("int").alias("position"), lit(0).alias("rows")
    )
    value, frequency = col("value"), col("rows")
    is_string = get(
        lit([field.dataType == StringType() for field in schema]), "position"
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(get(lit(schema.names), "position").alias("column_name"))
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), frequency).otherwise(0)).alias(
                "top_value_rows"
            ),
            F.sum(when(ltrim(value) == "", frequency).otherwise(0)).alias(
                "blank_count"
            ),
            F.max(when(is_string, length(value))).alias("max_length"),
        )
    )
