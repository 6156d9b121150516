"""Test the data quality rules and the parsers they depend on. All malformed values are synthetic."""

from __future__ import annotations

import itertools
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from orderlake import ORDER_RULES, Rule
from orderlake.functions.dates import parse_order_date, parse_update_time
from orderlake.functions.rules import must_hold, one_of
from orderlake.operators import ingest
from tests.builders import (
    collect_column,
    make_df,
    line,
    record,
    make_records_df,
    upload,
)
from tests.compare import collect_rows

TEXT_SCHEMA = StructType([StructField("text", StringType())])

BAD_DATES = ["", "junk", "2/30/2031", "13/5/2031", "2031-3-5", "3/5/31"]
BAD_DATES += ["2031-03-05 10:00:00", " 3/5/2031", "3/5/2031 "]
ERROR_REASON_BY_LINE = {
    **{line(order_id=text): "order_id is null" for text in ["", '""']},
    line(order_id=" "): "",
    line(customer_id=""): "customer_id is null",
    **{line(order_date=text): "" for text in ["2031-03-05", "3/5/2031", "03/05/2031"]},
    **{line(order_date=text): "invalid order_date" for text in BAD_DATES},
    **{
        line(quantity=text): "quantity must be greater than 0"
        for text in ["", "0", "-1", "2.5", "3000000000", " 2"]
    },
    **{
        line(unit_price=text): "unit_price must be greater than or equal to 0"
        for text in ["", "-0.01", "abc", "-Inf"]
    },
    **{line(unit_price=text): "" for text in ["0", "NaN", "Inf"]},
    **{
        line(order_status=text): "invalid order_status"
        for text in ["Returned", "shipped"]
    },
    line(order_status=""): "",
    line(region="", product_category=""): "",
    line(batch_id=""): "batch_id is null",
    line().rsplit(",", 1)[0]: "batch_id is null",
    line() + ",extra": "",
    line(
        quantity=-1, order_status="shipped"
    ): "quantity must be greater than 0; invalid order_status",
    ",,,,,,,Lost,,": "; ".join(rule.message for rule in ORDER_RULES),
}


def test_error_reason_lists_violated_rules_for_each_line(lake):
    upload(lake, "edges.csv", *ERROR_REASON_BY_LINE)
    reasons = collect_column(
        ingest.validate_records(lake.landing.records()), "error_reason"
    )
    assert dict(zip(ERROR_REASON_BY_LINE, reasons, strict=True)) == ERROR_REASON_BY_LINE


def test_quarantined_rows_keep_total_amount_and_raw_date(spark):
    validated_df = ingest.validate_records(
        make_records_df(spark, [record(quantity=-3, order_date="3/5/2031")])
    )
    quarantined_df = ingest.quarantine_rows(validated_df, datetime(2031, 3, 10))
    assert collect_rows(
        quarantined_df.select("order_date", "order_date_clean", "total_amount")
    ) == [("3/5/2031", date(2031, 3, 5), -30.0)]


def test_custom_rules_are_applied_in_order(spark):
    rules = [
        must_hold("amount", "total_amount < 100", "too dear"),
        one_of("region", ["North", "Land's End\\"], "unknown region", allow_null=False),
    ]
    rows = [
        record(),
        record(region="Land's End\\"),
        record(region=None, quantity=50),
        record(quantity=None),
    ]
    reasons = collect_column(
        ingest.validate_records(make_records_df(spark, rows), rules), "error_reason"
    )
    assert reasons == ["", "", "too dear; unknown region", "too dear"]


@pytest.mark.parametrize("message", ["", "one; two"])
def test_rule_rejects_message_that_is_empty_or_contains_separator(message):
    with pytest.raises(ValueError, match="needs a message"):
        Rule("name", message, "true")


def parse_date(text: str) -> date | None:
    iso_match = re.fullmatch(
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)", text, re.ASCII
    )
    date_match = iso_match or re.fullmatch(
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})", text, re.ASCII
    )
    try:
        return (
            date(**{name: int(value) for name, value in date_match.groupdict().items()})
            if date_match
            else None
        )
    except ValueError:
        return None


def parsed(spark, parser, texts) -> dict:
    df = make_df(spark, TEXT_SCHEMA, [{"text": text} for text in texts])
    return dict(collect_rows(df.select("text", parser(col("text")).alias("parsed"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_order_date_handles_calendar_edge_cases(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    years = [
        "0000",
        "0001",
        "1582",
        "1900",
        "2000",
        "2031",
        "2032",
        "9999",
        "31",
        "12031",
    ]
    months = ["0", "1", "02", "2", "10", "11", "12", "13"]
    days = ["0", "1", "01", "10", "29", "30", "31", "32", "001"]
    texts = [
        template.format(y=y, m=m, d=d)
        for y, m, d in itertools.product(years, months, days)
        for template in ("{y}-{m}-{d}", "{m}/{d}/{y}", "{y}-{m}-{d}\n", "{y}-{m}-{d}T")
    ]
    assert parsed(spark, parse_order_date, texts) == {
        text: parse_date(text) for text in texts
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(r" ?\d{1,4}[-/.]\d{1,2}[-/.]\d{1,4}\s?", fullmatch=True)
        | st.text(),
        min_size=30,
    )
)
def test_parse_order_date_handles_arbitrary_text(spark, texts):
    assert parsed(spark, parse_order_date, texts) == {
        text: parse_date(text) for text in texts
    }


def test_parse_update_time_is_strict_and_timezone_naive(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    expected = {
        "2031-03-09 02:30:00": datetime(2031, 3, 9, 2, 30),
        "3/9/2031 2:30": datetime(2031, 3, 9, 2, 30),
        "12/31/2031 23:59": datetime(2031, 12, 31, 23, 59),
        **dict.fromkeys(
            [
                None,
                "2031-03-09",
                "2031-03-09 24:00:00",
                "2031-03-09 02:30:00Z",
                "3/9/2031 2:3",
            ]
        ),
    }
    assert parsed(spark, parse_update_time, expected) == expected
