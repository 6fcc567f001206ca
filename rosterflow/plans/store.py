"""Jobs that maintain the keyed customer table. Each job's changes are applied atomically in a single commit."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.identity import deduplicate_records, get_removed_duplicates
from rosterflow.operators.writes import (
    get_latest_puts,
    compact_writes,
    build_record_history,
)
from rosterflow.scratch import materialize
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.parquet import write_snapshot


def put_records(writes: DataFrame, table_path: str) -> DataFrame:
    """Upsert the latest put for each id, and return the updated table."""
    table = KeyedTable(writes.sparkSession, table_path)
    table.put(get_latest_puts(writes))
    return table.read()


def apply_writes(writes: DataFrame, table_path: str) -> DataFrame:
    """Apply a log of puts, updates and deletes, and return the updated table."""
    table = KeyedTable(writes.sparkSession, table_path)
    table.apply(compact_writes(writes).drop("last_written_at"))
    return table.read()


def write_history(
    records: DataFrame, writes: DataFrame, history_folder: str
) -> DataFrame:
    """Write and return the version history produced by applying the writes to the records."""
    return write_snapshot(build_record_history(records, writes), history_folder)


def remove_copies(spark: SparkSession, table_path: str, id_map_path: str) -> DataFrame:
    """Deduplicate records with identical fields, and return the retained records with their ``copy_count``.

    The mapping from removed to retained ids is first upserted into the keyed table at ``id_map_path``, so no id is
    left dangling.
    """
    table = KeyedTable(spark, table_path)
    records = table.read()
    deduplicated = materialize(deduplicate_records(records))
    duplicates = materialize(get_removed_duplicates(records, deduplicated))
    KeyedTable(spark, id_map_path, key=["removed_id"]).put(duplicates)
    table.put(
        duplicates.selectExpr("removed_id AS id", "true AS is_copy"), deleted="is_copy"
    )
    return deduplicated
