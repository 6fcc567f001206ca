"""Change data capture (CDC) from the keyed table's write log to a warehouse table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.writes import compact_writes
from rosterflow.sources.keyed_table import BatchId
from rosterflow.sources.parquet import get_snapshot_folder, write_snapshot
from rosterflow.sources.warehouse import CUSTOMERS, Warehouse
from rosterflow.streaming.runner import FileStreamConfig


def sync_warehouse(
    spark: SparkSession,
    feed: FileStreamConfig,
    staging_folder: str,
    warehouse: Warehouse,
    table_name: str = CUSTOMERS,
) -> StreamingQuery:
    """Merge each micro-batch into the table so that it reflects all writes so far in event-time order.

    The state holds one net write per ID, with the time each field was last set. A late write therefore sets only the
    fields that no newer write has changed, and applying a batch is idempotent.
    """

    def apply_batch(batch_df: DataFrame, _: BatchId) -> None:
        staged_df = write_snapshot(batch_df, staging_folder)
        warehouse.apply(table_name, staged_df, get_snapshot_folder(staged_df))

    return feed.start(compact_writes(feed.read_log(spark, "store_writes")), apply_batch)
