"""Strict parsing of the date and timestamp formats used by source systems."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

# Accepted formats. A single letter matches one or two digits, so M/d/yyyy covers MM/dd/yyyy.
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
UPDATE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")

_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Regex for each format token, keyed by token length. Year 0000 is not a valid calendar year.
_DIGIT_PATTERNS = {1: r"\d\d?", 2: r"\d\d", 4: r"(?!0000)\d\d\d\d"}


def _format_to_regex(date_format: str) -> str:
    """Build an anchored regex that matches strings in ``date_format``."""
    pattern = re.sub(
        "[yMdHms]+",
        lambda match: _DIGIT_PATTERNS[len(match.group())],
        re.escape(date_format),
    )
    return rf"\A{pattern}\z"


def _to_iso_string(text: Column, date_format: str) -> Column:
    """Convert a string from ``date_format`` to year-month-day order, leaving any time after a space unchanged."""
    if _ISO_FORMAT.startswith(date_format):
        return text
    date_part_format, _, time_format = date_format.partition(" ")
    if time_format:
        date_part, time_part = (substring_index(text, " ", count) for count in (1, -1))
        return concat_ws(" ", _to_iso_string(date_part, date_part_format), time_part)
    separator = date_part_format.strip("yMd")[0]
    fields = {
        token[0]: substring_index(
            substring_index(text, separator, position), separator, -1
        )
        for position, token in enumerate(date_part_format.split(separator), start=1)
    }
    return concat_ws("-", fields["y"], fields["M"], fields["d"])


def parse_exactly(text: Column, formats: Sequence[str], data_type: str) -> Column:
    """Parse ``text`` as ``data_type`` if it fully matches one of the numeric ``formats``; otherwise return null.

    Matching strings are normalized to ISO format and cast. Unlike chaining formatters, this avoids an
    exception per mismatch and is independent of ANSI mode, the parser policy and the time zone.
    """
    candidates = [
        when(text.rlike(_format_to_regex(fmt)), _to_iso_string(text, fmt))
        for fmt in formats
    ]
    return coalesce(*candidates).try_cast(data_type)


def parse_order_date(
    text: Column, formats: Sequence[str] = ORDER_DATE_FORMATS
) -> Column:
    """Parse an order date. Return null unless it is valid and exactly matches an accepted format."""
    return parse_exactly(text, formats, "date")


def parse_update_time(text: Column) -> Column:
    """Parse an order's update timestamp. Return null unless it is valid and exactly matches an accepted format."""
    return parse_exactly(text, UPDATE_TIME_FORMATS, "timestamp_ntz")


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the system and session time zones."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), time_literal(datetime(1970, 1, 1))
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
