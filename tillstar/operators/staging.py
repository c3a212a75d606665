"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A staged result is computed once and outlives the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from tillstar.filesystem import TemporaryFolder, literal_path

_application_folders: dict[str, str] = {}
_application_folders_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            folder = TemporaryFolder(spark, get_checkpoint_root(spark), "tillstar")
            folder.remove_at_exit()
            _application_folders[app_id] = folder.location
    return _application_folders[app_id]


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the enclosing scope or application ends."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch paths on exit so they don't accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_current_folder(spark), "scope")
    token = _scope_folder.set(folder.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame as a reliable checkpoint, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_application_folder(df.sparkSession))
    return df.checkpoint()


def stage_as_table(df: DataFrame) -> DataFrame:
    """Stage as Parquet: costlier to write than ``stage``, but gives column pruning and a known size."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def stage_and_observe(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    staged_df = stage(df.observe(observation, *agg_exprs))
    return staged_df, observation.get


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage the DataFrame and return it with its row count."""
    staged_df, metrics = stage_and_observe(df, count=count(lit(1)))
    return staged_df, metrics["count"]
