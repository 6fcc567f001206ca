"""Parquet readers and writers for input tables and job output snapshots."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterflow.folders import find_last_glob_match
from rosterflow.schemas import TABLE_SCHEMAS

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return spark.range(0).select().to(StructType.fromDDL(TABLE_SCHEMAS[table_name]))


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data that has no declared schema, merging the schemas of all its files."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_snapshot(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new timestamped subfolder and return a DataFrame that reads from it.

    Earlier snapshots are retained, so reruns are safe and a failed run cannot corrupt existing output.
    """
    return write_snapshot_in_batches([rows], folder)


def write_snapshot_in_batches(batches: Sequence[DataFrame], folder: str) -> DataFrame:
    """Write one snapshot, like ``write_snapshot``, from batches that must be evaluated sequentially."""
    snapshot_path = (
        f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    )
    last_df = batches[-1]
    for batch_df in batches:
        batch_df.write.mode("append").option(
            _SUCCESS_MARKER_OPTION, batch_df is last_df
        ).parquet(snapshot_path)
    return last_df.sparkSession.read.schema(last_df.schema).parquet(snapshot_path)


def get_snapshot_folder(snapshot_df: DataFrame) -> str:
    """Return the subfolder that a snapshot is read from. Even an empty snapshot has one file."""
    return unquote(snapshot_df.inputFiles()[0]).rpartition("/")[0]


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete snapshot in the folder."""
    success_marker = find_last_glob_match(spark, f"{folder}/*/_SUCCESS")
    if not success_marker:
        raise FileNotFoundError(f"there is no complete snapshot in {folder}")
    return spark.read.parquet(success_marker.removesuffix("/_SUCCESS"))
