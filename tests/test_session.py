"""Tests for scoped session defaults, concurrent actions, and scratch storage locations."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from orderlake.session import run_concurrently, session_defaults
from orderlake.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchFolder,
    get_shared_folder,
)
from orderlake.sources.storage import Location
from tests.builders import Crash

SETTING = "spark.sql.files.maxPartitionNum"


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given settings."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_session_defaults_persist_until_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(session_defaults(spark, {SETTING: 5}))
    first.close()
    assert spark.conf.get(SETTING, None) == "5"
    second.close()
    assert spark.conf.get(SETTING, None) is None


def test_session_defaults_do_not_override_user_config(spark, configure):
    configure({SETTING: "7"})
    with session_defaults(spark, {SETTING: 5}):
        assert spark.conf.get(SETTING) == "7"
    assert spark.conf.get(SETTING) == "7"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    def fail() -> None:
        raise Crash

    counts = []
    with pytest.raises(Crash):
        run_concurrently(spark, [fail, lambda: counts.append(spark.range(3).count())])
    assert counts == [3]


def test_shared_folder_on_cluster_uses_checkpoint_dir_without_local_fallback():
    assert (
        get_shared_folder(
            make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_cluster_session({}))


def test_removing_scratch_folder_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    folder = ScratchFolder(Location(spark, str(tmp_path)), "work")
    (folder / "rows").write_text("temporary")
    folder.remove()
    assert list(Path(tmp_path).iterdir()) == [tmp_path / "kept"]
