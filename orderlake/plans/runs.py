"""Restartable runs: multi-table writes that recover from failure at any point without losing or duplicating rows.

A run first *stages* its results as Parquet in its own folder under ``control/runs``. No table has changed
at this point, so a failure during staging needs no recovery. It then records itself as the lake's latest
run and *publishes* one step at a time, writing a completion marker after each. If the same job restarts
before the run has finished, it resumes at the first step without a marker, using the staged data and the
original run time.

A lake supports one writer at a time; see ``lease``. Readers can see a partially published run.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.functions.dates import as_utc, time_literal
from orderlake.operators.skew import subtract_evenly
from orderlake.plans.lease import Lease
from orderlake.sources.catalog import refresh_tables, get_registered_databases
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import ScratchFolder, write_and_read
from orderlake.sources.storage import STRICT_READ_OPTIONS, Location, small_file_packing
from orderlake.sources.table import Table

log = logging.getLogger(__name__)

# Callback invoked with the name of each completed step. Raising an exception stops the run at that point.
StepListener = Callable[[str], None]

_LATEST = "latest.json"
_FINISHED = "finished"
_FINDINGS = "findings"

# Staging folders of this application's failed runs, keyed by run path. Removed if it later finishes the run.
_RETAINED_STAGING_FOLDERS: dict[str, list[ScratchFolder]] = {}


class UnfinishedRunError(RuntimeError):
    """Raised when another run was interrupted while publishing and its job must be restarted first."""


@dataclass
class RunRecord:
    """Persisted state needed to resume a run."""

    job: str
    key: str | None
    run_id: str
    run_time: str
    # Path of each staged DataFrame, relative to the run's folder.
    staged: dict[str, str] = field(default_factory=dict)
    # Partitions to overwrite, by table name. None means a full table overwrite.
    rewrites: dict[str, list[str] | None] = field(default_factory=dict)
    # Job-specific metadata preserved across restarts.
    notes: dict[str, list[str]] = field(default_factory=dict)


class Run:
    """A single execution of a job. Create instances with ``open_run``."""

    def __init__(
        self,
        runs: Location,
        record: RunRecord,
        resumed: bool,
        lease: Lease,
        on_step: StepListener | None,
    ) -> None:
        self.time = datetime.fromisoformat(record.run_time)
        self.resumed = resumed
        self.notes = record.notes
        self._runs = runs
        self._folder = runs / record.run_id
        self._record = record
        self._on_step = on_step
        self._publishing = resumed
        self._lease = lease
        self._own_staging = _RETAINED_STAGING_FOLDERS.pop(self._folder.path, [])
        self._frames: dict[str, DataFrame] = {}

    def stage(
        self, name: str, df: DataFrame, extra_dfs: Iterable[DataFrame] = ()
    ) -> DataFrame:
        """Materialize ``df`` and any ``extra_dfs`` until the run finishes, and return the staged copy."""
        folder = ScratchFolder(self._folder, f"staged-{name}")
        self._own_staging.append(folder)
        return self._store(name, df, f"{folder.name}/rows", extra_dfs)

    def keep_findings(self, df: DataFrame) -> DataFrame:
        """Save the job's findings. Unlike staged data, they are retained after the run as an audit record."""
        return self._store(_FINDINGS, df, _FINDINGS)

    def stage_rewrite(
        self, table: Table, df: DataFrame, partitions: list[str] | None = None
    ) -> None:
        """Stage ``df`` to overwrite the given ``partitions``, or the whole table by default."""
        self.stage(table.name, df)
        self._record.rewrites[table.name] = partitions

    def stage_file_list(self, table: Table) -> None:
        """Snapshot the table's file list so ``append`` can resume for rows not timestamped with the run time."""
        self.stage(f"files-of-{table.name}", table.data_files().select("path"))

    def has_staged(self, name: str) -> bool:
        return name in self._record.staged

    def staged(self, name: str) -> DataFrame:
        if name not in self._frames:
            folder = self._folder / self._record.staged[name]
            self._frames[name] = folder.spark.read.options(
                **STRICT_READ_OPTIONS
            ).parquet(folder.literal_path)
        return self._frames[name]

    def findings(self) -> DataFrame:
        return self.staged(_FINDINGS)

    def step(self, name: str, action: Callable[[], None]) -> None:
        """Run a publish step unless a previous attempt completed it. ``action`` must be idempotent."""
        done_marker = self._folder / f"{name}.done"
        if self.resumed and done_marker.exists():
            return
        self._lease.claim()
        if not self._publishing:
            self._publishing = True
            (self._runs / _LATEST).write_text(json.dumps(asdict(self._record)))
        action()
        done_marker.write_text()
        log.info("%s: %s done", self._record.run_id, name)
        if self._on_step:
            self._on_step(name)

    def append(
        self, table: Table, df: DataFrame, stamp: str = "etl_processed_at"
    ) -> None:
        """Append ``df`` idempotently as the ``append_<table>`` step.

        Either the ``stamp`` column must hold the run time, or ``stage_file_list`` must have been called.
        A previous attempt that failed during this step may have left a partial write. In that case only
        the missing rows are appended, preserving duplicate counts.
        """
        step_name = f"append_{table.name}"
        file_list_name = f"files-of-{table.name}"

        def read_appended_rows() -> DataFrame:
            if self.has_staged(file_list_name):
                return table.read_outside(self.staged(file_list_name))
            return table.read().filter(col(stamp) == time_literal(self.time))

        def append_missing() -> None:
            start_marker = self._folder / f"{step_name}.begun"
            missing_df = df.select(table.schema.names)
            if (
                self.resumed
                and start_marker.exists()
                and not (appended_df := read_appended_rows()).isEmpty()
            ):
                missing_df = subtract_evenly(missing_df, appended_df)
            start_marker.write_text()
            table.append(missing_df)

        self.step(step_name, append_missing)

    def rewrite(
        self,
        table: Table,
        repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Apply any staged rewrite as the ``rewrite_<table>`` step, calling ``repartition`` before the write."""
        if table.name not in self._record.rewrites:
            return

        def overwrite() -> None:
            df = self.staged(table.name)
            partitions = self._record.rewrites[table.name]
            _get_generation_file(self._runs, table).write_text(
                f"during-{self._record.run_id}"
            )
            if partitions is None:
                table.overwrite(repartition(df))
            else:
                table.overwrite_partitions(
                    repartition(df), set(partitions) - set(table.partitions_of(df))
                )
            _get_generation_file(self._runs, table).write_text(
                f"after-{self._record.run_id}"
            )

        self.step(f"rewrite_{table.name}", overwrite)

    def announce(self, lake: Lake) -> None:
        """Refresh the metastore tables as the ``catalog`` step, if the run wrote data and the lake is registered."""
        if self._publishing and get_registered_databases(lake):
            self.step("catalog", partial(refresh_tables, lake))

    def _store(
        self, name: str, df: DataFrame, folder: str, extra_dfs: Iterable[DataFrame] = ()
    ) -> DataFrame:
        if self._publishing:
            raise RuntimeError(f"{name} must be staged before the run's first step")
        self._frames[name] = write_and_read(df, self._folder / folder, extra_dfs)
        self._record.staged[name] = folder
        return self._frames[name]

    def _close(self, succeeded: bool) -> None:
        if self._publishing and not succeeded:
            _RETAINED_STAGING_FOLDERS[self._folder.path] = self._own_staging
            return
        if self._publishing:
            (self._folder / _FINISHED).write_text()
        for folder in self._own_staging:
            folder.remove()
        if self.resumed and not self._own_staging:
            log.warning(
                "finished an interrupted run; its staged rows in %s are no longer needed",
                self._folder.path,
            )


def _get_generation_file(runs: Location, table: Table) -> Location:
    return runs / f"{table.name}.edition"


def get_table_generation(runs: Location, table: Table) -> str:
    """Return the table's generation ID, which is stable across appends and changes when a run rewrites the table."""
    return _get_generation_file(runs, table).text_or_empty() or "first"


def _build_run_id(job: str, key: str) -> str:
    return f"{job}-{quote(key, safe='')}"


def has_finished(runs: Location, job: str, key: str) -> bool:
    """Return whether the job has finished publishing a run with this idempotency key."""
    return (runs / _build_run_id(job, key) / _FINISHED).exists()


def find_unfinished_run(runs: Location) -> RunRecord | None:
    """Return the record of the run that started publishing but has not finished, if any."""
    # The record is written before the first step, so an empty file means the run changed nothing.
    record_json = (runs / _LATEST).text_or_empty()
    record = RunRecord(**json.loads(record_json)) if record_json else None
    return (
        record if record and not (runs / record.run_id / _FINISHED).exists() else None
    )


@contextmanager
def open_run(
    runs: Location,
    job: str,
    run_time: datetime | None = None,
    key: str | None = None,
    on_step: StepListener | None = None,
) -> Iterator[Run]:
    """Resume the job's unfinished run, or start a new one at ``run_time`` (default: now).

    ``key`` is an idempotency key for input that must be applied at most once; see ``has_finished``. A run
    that stages and publishes nothing leaves no files behind.
    """
    lease = Lease(runs)
    record = find_unfinished_run(runs)
    resumed = record is not None
    if record is None:
        utc_time = as_utc(run_time or datetime.now(UTC))
        run_id = (
            f"{job}-{utc_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            if key is None
            else _build_run_id(job, key)
        )
        record = RunRecord(job, key, run_id, utc_time.isoformat())
    elif (record.job, record.key) != (job, key):
        raise UnfinishedRunError(
            f"run {record.run_id} is unfinished; start the job {record.job!r} again first"
        )
    else:
        lease.make_sure_writer_is_gone()

    run = Run(runs, record, resumed, lease, on_step)
    succeeded = False
    with closing(lease), small_file_packing(runs.spark):
        try:
            yield run
            succeeded = True
        finally:
            run._close(succeeded)


@contextmanager
def lake_run(
    lake: Lake,
    job: str,
    run_time: datetime | None = None,
    key: str | None = None,
    on_step: StepListener | None = None,
) -> Iterator[Run]:
    """Wrap ``open_run`` for a job on the lake's main tables, refreshing the metastore after its writes."""
    with open_run(lake.runs, job, run_time, key, on_step) as run:
        yield run
        run.announce(lake)
