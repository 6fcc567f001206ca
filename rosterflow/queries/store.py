"""Queries that modify and inspect the keyed customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.attributes import infer_schema
from rosterflow.operators.writes import apply_writes_until
from rosterflow.plans import store
from rosterflow.plans.erasure import ERASED_TABLES, erase_deleted
from rosterflow.queries.targets import create_stored_table
from rosterflow.scratch import scratch_path
from rosterflow.sources.parquet import read_table


def keyed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full keyed table, whose columns are derived from its records."""
    return create_stored_table(spark, data_dir).read()


def keyed_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged puts into the keyed table and return the resulting table."""
    return store.put_records(
        read_table(spark, data_dir, "store_writes"),
        create_stored_table(spark, data_dir).path,
    )


def keyed_apply_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged puts, updates and deletes to the keyed table and return the resulting table."""
    return store.apply_writes(
        read_table(spark, data_dir, "store_writes"),
        create_stored_table(spark, data_dir).path,
    )


def keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record with its validity period (SCD Type 2)."""
    stored_df = read_table(spark, data_dir, "stored_customers")
    writes_df = read_table(spark, data_dir, "store_writes")
    return store.write_history(stored_df, writes_df, scratch_path(spark, "history"))


def keyed_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table as of a week before its last write, for auditing or rolling back a bad batch."""
    stored_df = read_table(spark, data_dir, "stored_customers")
    writes_df = read_table(spark, data_dir, "store_writes")
    cutoff = writes_df.agg(F.max("written_at") - F.expr("INTERVAL 7 DAYS")).scalar()
    return apply_writes_until(stored_df, writes_df, cutoff)


def keyed_scan_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the attributes of the schemaless table export, with their counts and types."""
    return infer_schema(read_table(spark, data_dir, "store_export"))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored customers, returning one record per group of exact duplicates with the group size."""
    return store.remove_copies(
        spark, create_stored_table(spark, data_dir).path, scratch_path(spark, "id_map")
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers from the tables and logs, returning one erasure receipt per customer."""
    tables = {name: read_table(spark, data_dir, name) for name in ERASED_TABLES}
    return erase_deleted(tables, scratch_path(spark, "erasure"))
