"""Tests for checkpointing intermediate results and cleaning up scratch directories."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.staging import (
    new_scratch_path,
    scratch_scope,
    get_checkpoint_root,
    stage_and_count,
)


def test_staging_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    staged_df, count = stage_and_count(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert count == staged_df.count() == 10


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = Path(new_scratch_path(spark, "outside"))
    unscoped_dir.mkdir()
    with scratch_scope(spark):
        steps = {name: lambda: new_scratch_path(spark, "inside") for name in "ab"}
        scoped_dirs = [Path(path) for path in run_concurrently(spark, steps).values()]
        for directory in scoped_dirs:
            directory.mkdir()
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists()
    assert not any(directory.exists() for directory in scoped_dirs)


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    failure_event = threading.Event()
    wait_results = []

    def fail():
        failure_event.set()
        raise KeyError("first")

    with pytest.raises(KeyError):
        run_concurrently(
            spark,
            {
                "fails": fail,
                "waits": lambda: wait_results.append(failure_event.wait(10)),
            },
        )
    assert wait_results == [True]
