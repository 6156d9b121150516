"""Read-only snapshots of a lake's data.

A snapshot reads from the lake itself or from an export, a folder that stores the same data in six Parquet tables.
Reports query a snapshot directly. Jobs that write use a scratch lake restored from it, which allows dry runs
on real data without modifying the lake or the export.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.functions.rules import ORDER_RULES, Rule
from orderlake.operators.ingest import filter_unprocessed, with_file_name
from orderlake.operators.summaries import to_sales_facts, summary
from orderlake.session import run_concurrently
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.storage import Location
from orderlake.sources.table import Table, create_empty_df

# The export name and schema for each dataset in a snapshot.
EXPORTED_TABLES = {
    "listing": ("landing_files.parquet", schemas.LANDING_FILES),
    "lines": ("landing_lines.parquet", schemas.LANDING_LINES),
    "landed": ("landing_orders.parquet", schemas.LANDING_ORDERS),
    "silver": ("silver_orders.parquet", schemas.SILVER),
    "quarantine": ("quarantine_orders.parquet", schemas.QUARANTINE),
    "ledger": ("processed_files.parquet", schemas.LEDGER),
}

Reader = Callable[[], DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """Readers for the landing folder (file ``listing``, raw ``lines``, ``landed`` records) and the loaded tables."""

    spark: SparkSession
    listing: Reader
    lines: Reader
    landed: Reader
    silver: Reader
    quarantine: Reader
    ledger: Reader
    rules: Sequence[Rule] = ORDER_RULES
    summaries: Mapping[str, Table] = field(default_factory=dict)

    def summary(self, name: str) -> DataFrame:
        """Read a stored sales summary, or compute it from silver if none is stored, as in an export."""
        table = self.summaries.get(name)
        return (
            table.read()
            if table and table.exists()
            else summary(to_sales_facts(self.silver()), name)
        )

    def records(self) -> DataFrame:
        """Return the unvalidated landing records with a ``file_name`` column."""
        return with_file_name(self.landed())

    def new_records(self) -> DataFrame:
        """Return the landing records from files that are not in the ledger."""
        return filter_unprocessed(self.records(), self.ledger())

    def restore(self, *datasets: str) -> Lake:
        """Copy any of ``landing``, ``silver``, ``quarantine`` and ``ledger`` to a scratch lake with the same rules."""
        lake = create_scratch_lake(self.spark, self.rules)
        copy_ops = {
            "landing": (self.lines, lake.landing.upload),
            "silver": (self.silver, lake.silver.append),
            "quarantine": (self.quarantine, lake.quarantine.overwrite),
            "ledger": (self.ledger, lake.ledger.overwrite),
        }
        run_concurrently(
            self.spark,
            [
                partial(write, read())
                for read, write in (copy_ops[name] for name in datasets)
            ],
        )
        return lake

    def export(self, folder: str) -> None:
        """Write the six tables to ``folder``, failing if any already exists."""
        for dataset, (name, _) in EXPORTED_TABLES.items():
            getattr(self, dataset)().write.parquet(
                (Location(self.spark, folder) / name).path
            )


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Open a snapshot of ``folder``, which is either a lake root or an export."""
    lake = Lake(spark, str(folder))
    if lake.exists():
        return Snapshot(
            spark,
            listing=lake.landing.listing,
            lines=lake.landing.lines,
            landed=lambda: lake.landing.records().drop("file_name"),
            silver=lake.silver.read,
            quarantine=lake.quarantine.read,
            ledger=lake.ledger.read,
            rules=lake.rules,
            summaries=lake.summaries,
        )
    if not lake.root.exists():
        raise FileNotFoundError(f"{folder} is neither a lake nor an export")

    def read_exported_table(dataset: str) -> DataFrame:
        name, schema = EXPORTED_TABLES[dataset]
        return spark.read.schema(schema).parquet((lake.root / name).literal_path)

    return Snapshot(
        spark,
        **{
            dataset: partial(read_exported_table, dataset)
            for dataset in EXPORTED_TABLES
        },
    )


def read_incoming_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records awaiting screening from ``incoming_orders.parquet``. The result is empty if it is missing."""
    location = Location(spark, str(folder)) / "incoming_orders.parquet"
    if not location.exists():
        return create_empty_df(spark, schemas.INCOMING_ORDERS)
    return spark.read.schema(schemas.INCOMING_ORDERS).parquet(location.literal_path)


def create_scratch_lake(
    spark: SparkSession, rules: Sequence[Rule] = ORDER_RULES
) -> Lake:
    """Create an empty lake in a shared scratch folder that is deleted when the application exits."""
    return Lake(spark, create_scratch_folder(spark, "lake").path, rules)
