"""Snapshot builders for tests. All data is synthetic, and malformed text is intentional."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from orderlake import ORDER_RULES, schemas
from orderlake.sources.landing import HEADER
from tests.builders import make_arrow_table, entry, line

SCHEMAS = {
    "landing_files": schemas.LANDING_FILES,
    "landing_lines": schemas.LANDING_LINES,
    "landing_orders": schemas.LANDING_ORDERS,
    "silver_orders": schemas.SILVER,
    "quarantine_orders": schemas.QUARANTINE,
    "processed_files": schemas.LEDGER,
}

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = [" ", "9", "10", "a", "A", "a ", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
CATEGORIES = [
    None,
    "",
    "Tools",
    "tools",
    "Tools ",
    "Caf\xe9",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "a, b",
    "x" * 3000,
]
REGIONS = [None, "", " ", "North", "NORTH", "South", "null"]
STATUSES = [None, "Pending", "Shipped", "Cancelled"]
BAD_STATUSES = [
    "",
    "shipped",
    " CANCELLED ",
    "Returned",
    "\N{LATIN SMALL LETTER LONG S}hipped",
    "Pending\t",
]
DATES = [
    "2025-11-09",
    "11/9/2025",
    "11/10/2025",
    "2025-11-02",
    "03/09/2025",
    "2024-02-29",
    "1582-10-10",
    "1/1/9999",
]
BAD_DATES = [
    *(
        None,
        "",
        "junk",
        "2025-9-5",
        "11/31/2025",
        "13/5/2025",
        "3/5/25",
        "2025-02-29",
        "0000-01-01",
        "+2025-11-09",
    ),
    *(
        " 2025-11-09",
        "11/9/2025 ",
        "2025-11-09 00:00:00",
        "09.11.2025",
        " 2025/11/09 ",
        "31.11.2025",
        "9.11.2025",
    ),
]
TIMES = [
    *(
        "2025-11-09 09:00:00",
        "11/9/2025 9:00",
        "11/09/2025 09:00",
        "2025-11-09 09:59:59",
        "2025-11-09 23:59:59",
    ),
    *(
        "11/10/2025 0:00",
        "2025-11-12 08:30:00",
        "2025-03-09 02:30:00",
        "11/2/2025 1:30",
        "1969-12-31 23:30:00",
    ),
    *(
        None,
        "",
        "n/a",
        "0000-00-00 00:00:00",
        "2025-11-09",
        "2025-11-09T09:00:00",
        "11/9/2025 9:0",
        "11/9/2025 25:00",
    ),
]
BATCHES = [
    "B-1",
    "B-001",
    "B-4",
    "B-2097153",
    "b-3",
    "7",
    "12",
    "X",
    "B-" + "9" * 18,
    "B-" + "1" * 19,
    "2B-5",
    "2B-8",
]
QUANTITY_TEXTS = [
    "",
    '""',
    "0",
    "-1",
    "+3",
    "007",
    '"4"',
    " 2",
    "2 ",
    "2.0",
    "two",
    "2147483647",
    "2147483648",
]
PRICE_TEXTS = [
    *(
        "",
        "0",
        "-0",
        "-0.01",
        " 1.5 ",
        "1e2",
        "1.E-1",
        ".5",
        "5.",
        "+2",
        '"7.5"',
        '"19,99"',
        "NaN",
        "Inf",
        "-Inf",
    ),
    *("$5", "12f", "1d", "0x1p3", "Infinity", "+Inf", "nan", " NaN", ".", "1e", " "),
]
HEADERS = [
    *(
        HEADER,
        HEADER.upper(),
        "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER,
        HEADER + ",",
        HEADER.replace(",", ";"),
    ),
    *(
        HEADER.replace("region,", ""),
        ",".join(reversed(schemas.RECORD_FIELDS)),
        HEADER.replace(",", '" , "'),
        line(),
    ),
]
CSV_PATHS = [
    *(
        "/in/plain.csv",
        "/other/plain.csv",
        "no_slash.csv",
        "/in/_under.csv",
        "/in/.dot.csv",
        "/in/a%20(1).csv",
    ),
    *(
        "/in/b c+d~.csv",
        "/in/e[1]*{x}?.csv",
        "/in/t=12:30%.csv.gz",
        "/in/caf\xe9%41.csv",
        "/in/old_0.csv",
    ),
]


def write_snapshot(snapshot_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all six snapshot tables as Parquet. Tables with no rows provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 1) -> str:
    """Write a small snapshot with many nulls, ties, duplicates, non-finite numbers and special characters in names."""
    rng = random.Random(seed)
    pick = rng.choice

    def sample_value(typical_values: list, edge_cases: list) -> object:
        return pick(edge_cases if rng.random() < 0.12 else typical_values)

    def generate_landing_row(path: str) -> dict:
        region = pick(REGIONS)
        # Limit non-finite prices to one region so that the other regions' sums stay meaningful.
        edge_case_prices = [
            None,
            -1.0,
            -0.0,
            *([math.nan, math.inf, -math.inf] if region == "South" else []),
        ]
        return {
            "order_id": sample_value([*IDS, *(f"A{n}" for n in range(25))], [None, ""]),
            "customer_id": sample_value(
                [*IDS, *(f"K{n}" for n in range(9))], [None, ""]
            ),
            "order_date": sample_value(DATES, BAD_DATES),
            "product_category": pick(CATEGORIES),
            "region": region,
            "quantity": sample_value([1, 2, 3], [None, 0, -1, 2**31 - 1]),
            "unit_price": sample_value([0.0, 0.25, 2.5, 10.0], edge_case_prices),
            "order_status": sample_value(STATUSES, BAD_STATUSES),
            "last_updated_at": pick(TIMES),
            "batch_id": sample_value(BATCHES[:2], [None, ""]),
            "source_file_path": path,
        }

    def generate_silver_row(file_name: str, loaded_at: datetime) -> dict:
        row = generate_landing_row(file_name)
        defaults = {
            "order_id": " ",
            "customer_id": "",
            "quantity": 1,
            "unit_price": 1.0,
            "batch_id": "B-9",
        }
        row |= {key: value for key, value in defaults.items() if row[key] is None}
        amount = sample_value(
            [row["quantity"] * row["unit_price"]], [0.0, math.nextafter(5.0, 6)]
        )
        order_date = sample_value(
            [date(2025, 11, day) for day in (2, 3, 9, 10, 16)],
            [date(2000, 1, 1), date(2026, 6, 1)],
        )
        lineage = {"source_file": file_name, "etl_processed_at": loaded_at}
        return row | {"order_date": order_date, "total_amount": amount} | lineage

    def generate_csv_line() -> str:
        edge_case_lines = [
            line(quantity=pick(QUANTITY_TEXTS)),
            *(line(unit_price=pick(PRICE_TEXTS)), line(unit_price=pick(PRICE_TEXTS))),
            line(
                product_category=pick(
                    [
                        '"a, b"',
                        '"back\\\\slash\\"',
                        "c:\\x",
                        " padded ",
                        '""',
                        "#hash",
                        "null",
                    ]
                )
            ),
            line(
                order_id=pick(["", " ", "#1"]),
                order_date=pick(BAD_DATES[1:] + DATES),
                batch_id=pick(["", "B-2"]),
            ),
            pick(
                [
                    "",
                    "   ",
                    HEADER,
                    ",,,,,,,,,",
                    "A1,K1",
                    line() + ",extra",
                    line()[:-4],
                    line().replace(",", ";"),
                ]
            ),
        ]
        return pick(
            [
                *edge_case_lines,
                line(
                    order_id=pick(IDS), order_date=pick(DATES), region=pick(REGIONS[1:])
                ),
            ]
        )

    old_files = [f"old_{n}.csv" for n in range(12)]
    load_times = {
        name: datetime(2025, 11, 15 + n // 2 * 2, 2, 30, 0, n // 2)
        for n, name in enumerate(old_files)
    }
    silver = [
        generate_silver_row(name, load_times[name])
        for name in old_files[:11]
        for _ in range(rng.randint(1, 40))
    ]

    def copy_file_rows(file_name: str, **overrides: object) -> list[dict]:
        return [row | overrides for row in silver if row["source_file"] == file_name]

    silver += rng.sample(silver, 20)
    silver += copy_file_rows(old_files[1], source_file="Copy.csv") + 2 * copy_file_rows(
        old_files[1], source_file="copy.csv"
    )
    silver += copy_file_rows(old_files[2], source_file="more.csv") + [
        generate_silver_row("more.csv", load_times[old_files[2]])
    ]
    silver += [
        row
        for day in (1, 2)
        for row in copy_file_rows(
            old_files[3], etl_processed_at=load_times[old_files[3]] + timedelta(day)
        )
    ]
    silver += [
        copy_file_rows(name)[0] | {"source_file": next_name}
        for name, next_name in zip(old_files[5:9], old_files[6:10])
    ]

    reasons = [rule.message for rule in ORDER_RULES] + ["", "Unknown;reason"]
    quarantine = [
        generate_landing_row(f"/in/{name}")
        | {
            "file_name": name,
            "etl_processed_at": load_times[name],
            "order_date": pick(BAD_DATES + DATES),
        }
        | {"error_reason": "; ".join(rng.choices(reasons, k=rng.randint(1, 3)))}
        for name in rng.choices(old_files, k=150)
    ]
    ledger = [
        entry(
            name,
            batch_id=pick([None, *BATCHES]),
            processed_at=load_times[name] + timedelta(pick([0, 0, 1])),
        )
        | {"status": status}
        for name in [*old_files[:8], old_files[11]]
        for status in rng.choices(["SUCCESS", "SUCCESS", "FAILED"], k=rng.randint(1, 5))
    ]

    paths = ["/in/new.csv", "/other/new.csv", "/in/NEW.csv", "bare.csv", "/in/"]
    paths += [f"/in/{old_files[n]}" for n in (1, 4, 9, 11)]
    records = [
        generate_landing_row(pick([*paths, "/unlisted/old_4.csv"])) for _ in range(400)
    ]
    records += [
        row | {"source_file_path": pick(paths)} for row in rng.choices(records, k=60)
    ]

    lines_by_path = {
        "/in/only_header.csv": [HEADER],
        "/in/only_blanks.csv": ["", " \r"],
    }
    for index, path in enumerate(CSV_PATHS):
        content = [
            *pick([[], [], ["", "  "]]),
            HEADERS[index % len(HEADERS)],
            *(generate_csv_line() for _ in range(45)),
        ]
        line_ending = pick(["", "\r"])
        lines_by_path[path] = [text + line_ending for text in content]
    lines = [
        {"file_path": path, "line_no": 3 + 2 * index, "line_text": text}
        for path, content in lines_by_path.items()
        for index, text in enumerate(content)
    ]
    rng.shuffle(lines)

    upload_times = [datetime(2025, 12, day) for day in (1, 8, 14, 22, 30)] + [
        datetime(2025, 3, 9, 2, 30),
        load_times[old_files[4]],
    ]
    listing = [
        {"file_path": path, "size_bytes": 0, "uploaded_at": pick(upload_times)}
        for path in paths + CSV_PATHS[:-2]
    ]
    return write_snapshot(
        snapshot_dir,
        landing_files=listing,
        landing_lines=lines,
        landing_orders=records,
        silver_orders=silver,
        quarantine_orders=quarantine + quarantine[:10],
        processed_files=ledger,
    )
