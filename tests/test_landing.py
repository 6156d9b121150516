"""Tests for listing, reading and writing uploads in a landing directory."""

from __future__ import annotations

import gzip
import os
from dataclasses import replace
from datetime import UTC
from pathlib import Path
from urllib.parse import quote

import pytest

from orderlake import Lake, LoadReport, load_new_files, schemas
from orderlake.sources.landing import HEADER
from tests.builders import (
    MONDAY,
    collect_column,
    entry,
    make_df,
    line,
    make_lines_df,
    upload,
)
from tests.compare import assert_same_rows, collect_rows


def test_missing_directory_reads_as_empty(lake):
    assert (
        lake.landing.listing().isEmpty()
        and lake.landing.records().isEmpty()
        and lake.landing.lines().isEmpty()
    )


def test_file_names_are_uri_encoded_and_not_treated_as_globs(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "my lake [1]"))
    for name in ("a (1).csv", "b[1].csv", "b1.csv", "c*.csv", "100%.csv"):
        upload(lake, name, line())
    ledger_df = make_df(spark, schemas.LEDGER, [entry("b1.csv")])
    [records_df] = lake.landing.new_records(ledger_df)
    file_names = sorted(collect_column(records_df, "file_name"))
    assert file_names == ["100%25.csv", "a%20(1).csv", "b%5B1%5D.csv", "c*.csv"]


def test_line_endings_blank_lines_and_compression_do_not_affect_records(lake):
    plain_path = upload(lake, "plain.csv", line())
    upload(
        lake, "windows.csv", "  ", HEADER, "", line(), " ", header=None, ending="\r\n"
    )
    plain_path.with_name("packed.csv.gz").write_bytes(
        gzip.compress(plain_path.read_bytes())
    )
    records = collect_rows(lake.landing.records().select(*schemas.RECORD_FIELDS))
    assert len(records) == 3 and len(set(records)) == 1


def test_subdirectories_and_hidden_files_are_ignored(lake):
    for name in ("a.csv", "archive/b.csv", "_partial.csv", ".hidden.csv"):
        upload(lake, name, line())
    assert collect_column(lake.landing.records(), "file_name") == ["a.csv"]
    assert lake.landing.listing().count() == 1


def test_listing_returns_file_sizes_and_utc_timestamps(lake, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    path = upload(lake, "a.csv", line())
    os.utime(path, (0, MONDAY.replace(tzinfo=UTC).timestamp()))
    assert collect_rows(lake.landing.listing()) == [
        (f"file:{path}", path.stat().st_size, MONDAY)
    ]


def test_processed_files_are_not_opened(spark, lake):
    # Not valid gzip, so reading it would fail.
    upload(lake, "old.csv.gz", line())
    upload(lake, "new.csv", line())
    [records_df] = lake.landing.new_records(
        make_df(spark, schemas.LEDGER, [entry("old.csv.gz", status="FAILED")])
    )
    assert [Path(path).name for path in records_df.inputFiles()] == ["new.csv"]
    assert records_df.count() == 1


def test_new_files_are_read_in_chunks_without_opening_processed_files(spark, lake):
    # Not valid gzip, so reading it would fail.
    upload(lake, "old.csv.gz", line())
    lake.ledger.append(make_df(spark, schemas.LEDGER, [entry("old.csv.gz")] * 2))
    for name in "abcde":
        upload(lake, f"{name}.csv", line(), line())
    lake.landing = replace(lake.landing, files_per_chunk=2)
    assert [
        len(chunk_df.inputFiles())
        for chunk_df in lake.landing.new_records(lake.ledger.read())
    ] == [2, 2, 1]
    assert load_new_files(lake, MONDAY) == [LoadReport(MONDAY, 10, 0)]

    file_names_df = lake.silver.read().select("source_file").toDF("file_name")
    assert (
        lake.landing.records_of(file_names_df).count(),
        lake.landing.lines(file_names_df).count(),
    ) == (10, 15)


@pytest.mark.parametrize("lines_per_part", [2, 100])
def test_parses_control_characters_carriage_returns_and_wide_rows(
    spark, lake, lines_per_part
):
    content = [
        "\t",
        f" \r{HEADER}\r{line(order_id='after the header')}",
        "\t\x0b \x01",
        'broken,"in\rtwo",K2',
        line(order_id="wide") + ",x" * 21_000,
        line(order_id='"wide, ""quoted"""') + ',"x"' * 21_000,
        "\x00nul,\tK3 ",
    ]
    lake.landing.upload(make_lines_df(spark, {"/in/a.csv": content}), lines_per_part)
    complete_rows = [
        (order_id, "K1", "B-1")
        for order_id in ("after the header", "wide", 'wide, "quoted"')
    ]
    incomplete_rows = [
        ("broken", '"in', None),
        ('two"', "K2", None),
        ("\x00nul", "\tK3 ", None),
    ]
    assert_same_rows(
        lake.landing.records().select("order_id", "customer_id", "batch_id"),
        complete_rows + incomplete_rows,
    )


def test_line_numbers_are_consecutive_across_input_splits(lake, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    content = [
        "",
        HEADER,
        *(line(order_id=order_id) for order_id in range(200)),
        "",
        HEADER,
    ]
    upload(lake, "long.csv", *content, header=None, ending="\r\n")
    expected = [(line_no, text + "\r") for line_no, text in enumerate(content, start=1)]
    assert_same_rows(lake.landing.lines().select("line_no", "line_text"), expected)


@pytest.mark.parametrize("leading_blanks", [0, 25])
def test_large_upload_is_written_in_parts_and_read_as_one_file(
    spark, lake, leading_blanks
):
    content = [
        *[" "] * leading_blanks,
        "any header",
        *(line(order_id=order_id) for order_id in range(200)),
    ]
    lake.landing.upload(
        make_lines_df(spark, {"/in/long%20one.csv": content}), lines_per_part=10
    )

    records_df = lake.landing.records()
    assert len(records_df.inputFiles()) > 1
    assert_same_rows(
        records_df.select("file_name", "order_id"),
        [("long%20one.csv", str(n)) for n in range(200)],
    )
    assert collect_column(lake.landing.listing(), "file_path") == ["/in/long%20one.csv"]
    assert sorted(collect_column(lake.landing.lines(), "line_text")) == sorted(content)
    assert collect_column(lake.landing.first_lines(), "line_text") == ["any header"]


def test_long_source_paths_are_preserved_in_quarantine(spark, lake):
    paths = [
        f"/{'x' * 400}/a.csv",
        f"/{'x' * 399}y/a.csv",
        f"/in/{quote('заказы_' * 6)}.csv",
        "/more1=-/upload=b.csv",
    ]
    lake.landing.upload(
        make_lines_df(spark, dict.fromkeys(paths, [HEADER, line(quantity=0)]))
    )
    load_new_files(lake)
    assert sorted(collect_column(lake.quarantine.read(), "source_file_path")) == sorted(
        paths
    )
