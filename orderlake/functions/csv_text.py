"""Column expressions for parsing raw CSV input: file names, lines, fields and numeric values."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    get,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_PRICE_PATTERN = r"\A(?: *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)? *|NaN|-?Inf)\z"
# Matches one field and its separator. Possessive quantifiers keep matching linear-time on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^{separator}]*+){separator}'
_BOM_PATTERN = r"\A\x{FEFF}"


def extract_file_name(path: Column) -> Column:
    """Return the base name that identifies a file, preserving percent-encoding."""
    return substring_index(path, "/", -1)


def parse_quantity(field: Column) -> Column:
    """Parse an optionally signed 32-bit integer with no spaces or decimal point. Return null if invalid."""
    return when(field.rlike(_INTEGER_PATTERN), field).try_cast("int")


def parse_price(field: Column) -> Column:
    """Parse a decimal number, NaN, Inf or -Inf. Return null otherwise, including for Java literals like ``12f``."""
    return when(field.rlike(_PRICE_PATTERN), field).try_cast("double")


def parse_numeric_columns() -> dict[str, Column]:
    """Return expressions that parse the ``quantity`` and ``unit_price`` string columns, keyed by column name."""
    return {
        "quantity": parse_quantity(col("quantity")),
        "unit_price": parse_price(col("unit_price")),
    }


def strip_line_ending(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_blank_line(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces, ignoring its line ending."""
    return ltrim(line).isin("", "\r")


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line on ``separator``, except inside double-quoted fields. Quotes are preserved."""
    escaped_sep = re.escape(separator)
    quote_aware = regexp_extract_all(
        concat(line, lit(separator)),
        lit(_FIELD_PATTERN.format(separator=escaped_sep)),
        1,
    )
    return when(line.contains('"'), quote_aware).otherwise(split(line, escaped_sep))


def parse_header_names(header: Column, separator: str = ",") -> Column:
    """Parse a header into lowercase column names, stripping the byte-order mark, quotes and surrounding spaces."""
    names = split(
        ascii_lower(regexp_replace(header, _BOM_PATTERN, "")), re.escape(separator)
    )
    return transform(names, lambda name: btrim(name, lit(' "')))


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a quoted field and unescape doubled quotes inside it."""
    unquoted = replace(
        regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def get_field(fields: Column, index: int | Column) -> Column:
    """Return the unquoted field at ``index`` of a ``split_fields`` result, or null if it is missing or empty."""
    return nullif(unquote(get(fields, index)), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` would also map homoglyphs such as the Kelvin sign to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
