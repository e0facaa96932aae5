"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of a loop, and gives the optimizer real sizes
to choose joins by. Everything lies in one folder per application, which goes when the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from planwright.sources.files import ManagedFolder, make_unique_path

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    size: int


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(_get_application_folder(spark, tempfile.gettempdir()))
    return context.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "planwright")
    folder.delete_on_exit()
    return folder.path


def _get_current_folder(spark: SparkSession) -> str:
    return _current_scope.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return make_unique_path(_get_current_folder(spark), label)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a scratch folder under the shared folder. The caller may delete it early."""
    return ManagedFolder(spark, _get_current_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they don't accumulate in long-running services."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "planwright")
    token = _current_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.delete()


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes `aggregates` during the next write of `rows`, without an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        observation,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they are computed only once."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with the aggregates computed during the write."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def materialize_with_count(rows: DataFrame) -> MaterializedResult:
    """Materialize `rows` and return the result with its row count."""
    rows, metrics = materialize_with_metrics(rows, size=count("*"))
    return MaterializedResult(rows, metrics["size"])
