"""Register a lake's silver, ledger and summary tables in the Spark SQL catalog."""

from __future__ import annotations

import json
from functools import partial
from itertools import product
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from orderlake.session import run_concurrently
from orderlake.sources.lake import Lake
from orderlake.sources.storage import STRICT_READ_OPTIONS, Location, batched_listing
from orderlake.sources.table import Table

_DATABASES = "control/databases.json"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_views(lake: Lake) -> list[str]:
    """Register the published tables as temporary views and return the view names.

    Each query lists the table's folder again, so a view includes data written after registration, even if the
    table was empty at the time. The view uses the schema declared in the folder.
    """
    with batched_listing(lake.spark):
        run_concurrently(
            lake.spark,
            [partial(_register_view, table) for table in lake.published_tables],
        )
    return [table.name for table in lake.published_tables]


def _register_view(table: Table) -> None:
    try:
        table.declare_schema()
    except Py4JJavaError:
        # With read-only access, still create the view: the data files' schema is cast to the declared one.
        if not table.exists():
            raise
    options = ", ".join(
        f"'{key}' = '{value}'" for key, value in STRICT_READ_OPTIONS.items()
    )
    source = (
        f"parquet.{_quote_identifier(table.location.literal_path)} WITH ({options})"
    )
    columns = ", ".join(
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in table.schema
    )
    table.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {table.name} AS SELECT {columns} FROM {source}"
    )


def register_tables(lake: Lake, database: str) -> list[str]:
    """Register the published tables as external tables in the metastore and return their qualified names.

    The metastore tracks silver's date partitions, so a query filtered by date lists only the matching folders.
    The database name is saved in the lake so that later jobs refresh its tables automatically. If a table with
    the same name points to another location, it is left unchanged and ``ValueError`` is raised.
    """
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    names = [
        _register_table(table, f"{_quote_identifier(database)}.{table.name}")
        for table in lake.published_tables
    ]
    if database not in (registered := get_registered_databases(lake)):
        (lake.root / _DATABASES).write_text(json.dumps([*registered, database]))
    return names


def get_registered_databases(lake: Lake) -> list[str]:
    return json.loads((lake.root / _DATABASES).text_or_empty() or "[]")


def refresh_tables(lake: Lake) -> None:
    """Refresh partition and file metadata for the registered tables that exist in this session's metastore."""
    for database, table in product(
        get_registered_databases(lake), lake.published_tables
    ):
        if lake.spark.catalog.tableExists(
            name := f"{_quote_identifier(database)}.{table.name}"
        ):
            _refresh_table(table, name)


def _register_table(table: Table, name: str) -> str:
    spark = table.spark
    folder = table.location.qualified()
    if spark.catalog.tableExists(name):
        location_row = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            .filter(col("col_name") == "Location")
            .first()
        )
        if (
            location_row is None
            or Location(spark, unquote(location_row.data_type)).qualified() != folder
        ):
            raise ValueError(f"{name} already exists and is not stored in {folder}")
    else:
        table.location.make_folder()
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet {partition_clause} LOCATION :folder",
            args={"folder": folder},
        )
    _refresh_table(table, name)
    return name


def _refresh_table(table: Table, name: str) -> None:
    if table.partition_by:
        table.spark.catalog.recoverPartitions(name)
    table.spark.catalog.refreshTable(name)
