"""Test checkpoint and temporary directories, session settings and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quayside.session import run_concurrently, session_settings, get_checkpoint_dir
from quayside.sources.files import temporary_folder


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession, since a real one cannot change its master or checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_checkpoint_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master, {}))


def test_local_mode_reuses_one_temporary_checkpoint_dir():
    session = make_fake_session("local[2]", {})
    assert Path(get_checkpoint_dir(session)).is_dir() and get_checkpoint_dir(
        session
    ) == get_checkpoint_dir(session)


def test_temporary_folder_is_deleted_and_parent_is_preserved(spark):
    with temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
    path = Path(urlparse(folder).path)
    assert not path.exists() and path.parent.is_dir()


def test_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "1", "spark.quayside.hotKeyRows": "1"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: finished.append(spark.range(6 // divisor).count()),
            [0, 2, 3],
        )
    assert sorted(finished) == [2, 3]
