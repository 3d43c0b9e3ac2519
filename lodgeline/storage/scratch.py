"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lodgeline.errors import LodgelineError
from lodgeline.storage.files import TemporaryFolder

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")

_folders_by_application: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise LodgelineError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgeline-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _folders_by_application:
        _folders_by_application[app_id] = TemporaryFolder(
            spark, _shared_folder(spark), "lodgeline"
        ).path
    return _folders_by_application[app_id]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir`, which lasts as long as the application or `scratch_scope`."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so that they don't accumulate across batches."""
    scope_dir = TemporaryFolder(spark, _application_folder(spark), "scope")
    token = _scope_folder.set(scope_dir.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so that it is computed only once.

    This truncates the lineage and gives the planner an actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observing(
    df: DataFrame, prefix: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with the value of a small aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, aggregate.alias("value")), prefix
    )
    return materialized_df, observation.get["value"]
