"""Streaming aggregations of delivery health and endpoint traffic.

Both jobs count duplicate rows once and accept arbitrarily late data, so they set no watermark. Each micro-batch upserts
only the affected windows.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.attempts import health_windows
from rosterflow.operators.request_reports import hourly_traffic
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.streaming.runner import FileStreamConfig


def monitor_deliveries(
    spark: SparkSession, feed: FileStreamConfig, table_path: str
) -> StreamingQuery:
    """Aggregate the sender's log into successes, failures and alerts per run and five-minute window."""
    table = KeyedTable(spark, table_path, key=["run_id", "window_start"])
    return feed.start(
        health_windows(feed.read_log(spark, "send_attempts")),
        lambda batch_df, _: table.put(batch_df),
    )


def monitor_traffic(
    spark: SparkSession, feed: FileStreamConfig, table_path: str
) -> StreamingQuery:
    """Aggregate the endpoint's log into request, rejection and byte counts per sender and hour."""
    table = KeyedTable(spark, table_path, key=["sender_id", "hour_start"])
    return feed.start(
        hourly_traffic(feed.read_log(spark, "api_requests")),
        lambda batch_df, _: table.put(batch_df),
    )
