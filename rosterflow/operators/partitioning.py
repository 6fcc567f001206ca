"""Partition sizing for work whose cost scales with rows rather than bytes, such as one request or decode per row."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.scratch import materialize

ROWS_PER_PARTITION = 800
# Row limit for a delivery task. Larger partitions mean fewer tasks and files, but a retried task resends all its rows.
MAX_ROWS_PER_PARTITION = 50_000

# Below this size, task startup overhead exceeds processing time.
_MIN_TASK_BYTES = 64 * 1024


class RepartitionResult(NamedTuple):
    """An evenly repartitioned DataFrame with its row and partition counts."""

    rows: DataFrame
    total_rows: int
    partition_count: int


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which Spark also uses to choose broadcast joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files, since each may be a single row group read by one task.

    Other inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        size_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    is_underpartitioned = (
        size_bytes < spark._jconf.filesMaxPartitionBytes()
        and 0 < len(df.inputFiles()) < num_tasks
    )
    return df.repartition(num_tasks) if is_underpartitioned else df


def count_rows(df: DataFrame) -> DataFrame:
    """Return one row with the ``row_count`` of the input."""
    return df.agg(F.count("*").alias("row_count"))


def partition_count(
    total_rows: int, rows_per_partition: int = ROWS_PER_PARTITION
) -> int:
    """Return the partition count for ``total_rows``, rounded half to even, with a minimum of one."""
    return max(1, round(total_rows / rows_per_partition))


def repartition_evenly(
    df: DataFrame, rows_per_partition: int | None = None, total_rows: int | None = None
) -> RepartitionResult:
    """Count the rows and repartition them round-robin, so that skewed values cannot skew the partitions.

    By default, ``rows_per_partition`` targets one partition per shuffle task, clamped between ``ROWS_PER_PARTITION``
    and ``MAX_ROWS_PER_PARTITION``. Pass ``total_rows`` to skip the count if it is already known.
    """
    if total_rows is None:
        total_rows = df.count()
    if rows_per_partition is None:
        rows_per_task = total_rows // get_shuffle_partitions(df.sparkSession)
        rows_per_partition = min(
            max(rows_per_task, ROWS_PER_PARTITION), MAX_ROWS_PER_PARTITION
        )
    num_partitions = partition_count(total_rows, rows_per_partition)
    return RepartitionResult(df.repartition(num_partitions), total_rows, num_partitions)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column. Large counts are split across tasks."""
    chunk_offsets = F.sequence(
        F.lit(0), F.col(count_column) - 1, F.lit(MAX_ROWS_PER_PARTITION)
    )
    chunks = df.where(F.col(count_column) > 0).withColumn(
        "_first", F.explode(chunk_offsets)
    )
    copy_indices = F.sequence(
        F.lit(1),
        F.least(F.col(count_column) - F.col("_first"), F.lit(MAX_ROWS_PER_PARTITION)),
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn(count_column, F.explode(copy_indices)).drop(
        count_column, "_first"
    )


def split_into_batches(
    df: DataFrame, max_tasks: int, rows_per_task: int = MAX_ROWS_PER_PARTITION
) -> Iterator[DataFrame]:
    """Yield all rows in batches of ``max_tasks`` partitions, which caps concurrency when processed sequentially."""
    repartitioned = repartition_evenly(df, rows_per_task)
    if repartitioned.partition_count <= max_tasks:
        yield df.repartition(max_tasks)
        return
    for files in itertools.batched(
        map(unquote, materialize(repartitioned.rows).inputFiles()), max_tasks
    ):
        yield df.sparkSession.read.schema(df.schema).parquet(*files).repartition(
            max_tasks
        )


def profile_partitions(repartitioned: RepartitionResult) -> DataFrame:
    """Return the actual row count of each non-empty partition."""
    by_partition = repartitioned.rows.select(
        F.spark_partition_id().alias("partition_no")
    ).groupBy("partition_no")
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.lit(repartitioned.partition_count).alias("partition_count"),
        F.lit(repartitioned.total_rows).cast("bigint").alias("total_rows"),
    )
