"""Data lake layout: a landing folder and tables under a common root."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.functions.rules import ORDER_RULES, Rule, rules_from_json
from orderlake.sources.landing import Landing
from orderlake.sources.storage import Location
from orderlake.sources.table import Table


class Lake:
    """The folders and tables under ``root``. The constructor does not access storage."""

    def __init__(
        self, spark: SparkSession, root: str, rules: Sequence[Rule] | None = None
    ) -> None:
        self.spark = spark
        self._given_rules = rules
        self.root = Location(spark, root)
        self.landing = Landing(self.root / "landing/orders")
        self.runs = self.root / "control/runs"
        self.reports = self.root / "reports"

        self.silver = Table(
            "silver", self.root / "silver/orders", schemas.SILVER, "order_date"
        )
        self.quarantine = Table(
            "quarantine", self.root / "quarantine/orders", schemas.QUARANTINE
        )
        self.ledger = Table(
            "processed_files", self.root / "control/processed_files", schemas.LEDGER
        )
        self.signed_ledger = replace(self.ledger, schema=schemas.LEDGER_WITH_STREAM_ID)
        self.summaries = {
            name: self._table("gold", f"{name}_sales_summary", schema)
            for name, schema in schemas.SUMMARIES.items()
        }

        # Optional tables, created on the first run of the job that maintains them.
        self.archive = Table(
            "archive", self.root / "archive/orders", schemas.SILVER, "order_date"
        )
        self.replays = self._table("control", "quarantine_replays", schemas.REPLAYS)
        self.current_orders = self._table(
            "gold", "current_orders", schemas.CURRENT_ORDERS, "order_date"
        )
        self.distinct_records = self._table(
            "live", "distinct_records", schemas.DISTINCT_RECORDS, "micro_batch"
        )
        self.status_changes = self._table(
            "live", "status_changes", schemas.STATUS_CHANGES, "micro_batch"
        )
        self.hourly_rejects = self._table(
            "live", "hourly_rejects", schemas.HOURLY_REJECTS
        )
        self.hourly_updates = self._table(
            "live", "hourly_updates", schemas.HOURLY_UPDATES
        )

    def _table(
        self, layer: str, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        return Table(name, self.root / layer / name, schema, partition_by)

    @cached_property
    def rules(self) -> Sequence[Rule]:
        """The rules that every job applies: those given, or else the standard ones and ``control/rules.json``."""
        if self._given_rules is not None:
            return self._given_rules
        rules_file = self.root / "control/rules.json"
        return (
            (*ORDER_RULES, *rules_from_json(rules_file.read_text()))
            if rules_file.exists()
            else ORDER_RULES
        )

    def exists(self) -> bool:
        """Return whether the landing folder or the silver table exists."""
        return self.landing.location.exists() or self.silver.exists()

    def history(self) -> DataFrame:
        """Return all accepted rows from silver and the archive. The summaries cover both."""
        return (
            self.silver.read().unionByName(self.archive.read())
            if self.archive.exists()
            else self.silver.read()
        )

    @property
    def loaded_tables(self) -> list[Table]:
        """The tables that a load writes."""
        return [self.silver, self.quarantine, self.ledger, *self.summaries.values()]

    @property
    def published_tables(self) -> list[Table]:
        """The tables that analysts query by name."""
        return [self.silver, self.ledger, *self.summaries.values()]
