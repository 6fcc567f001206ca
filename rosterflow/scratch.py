"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rosterflow.folders import create_temp_folder, temporary_folder
from rosterflow.session import temporary_settings

# Without this setting, shuffle files stay on executor disks until the JVM garbage-collects the plan that wrote them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SaveFn = Callable[[DataFrame], DataFrame]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names. It is gone when the application ends."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared = f"file://{tempfile.gettempdir()}"
    return _create_application_folder(context, shared)


@functools.cache
def _create_application_folder(context: SparkContext, shared: str) -> str:
    return create_temp_folder(SparkSession(context), shared)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` once and return a DataFrame backed by a scratch table.

    Unlike a cache, the table survives executor loss, so requests are not resent and random values do not change. It
    also truncates the lineage and gives Spark accurate size statistics.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Provide scratch storage scoped to a ``with`` block.

    Yields a function like ``materialize`` whose tables are deleted on exit. Within the block, each step's shuffle
    files are cleaned up as soon as the step finishes. Use ``materialize`` for results that must outlive the block.
    """
    with temporary_folder(spark, _scratch_root(spark)) as folder, temporary_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda rows: _write_and_reload(rows, f"{folder}/{uuid.uuid4().hex[:12]}")


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes. The DataFrame must be deterministic, as Spark may recompute it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
