"""Streaming ingestion of create-customer requests into a keyed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.ids import content_id, random_id
from rosterflow.operators.requests import accepted, parse_requests, filter_rejected
from rosterflow.plans.ingestion import ingest
from rosterflow.schemas import CUSTOMER_FIELDS
from rosterflow.scratch import cached
from rosterflow.sources.keyed_table import BatchId, KeyedTable
from rosterflow.streaming.runner import FileStreamConfig


def ingest_continuously(
    spark: SparkSession, feed: FileStreamConfig, table_path: str, quarantine_path: str
) -> StreamingQuery:
    """Append each accepted request as a new record with a random ID and its ``request_id``. The query is stateless."""
    table = KeyedTable(spark, table_path)
    quarantine = KeyedTable(spark, quarantine_path, key=["request_id"])

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(parse_requests(batch_df)) as parsed_df:
            quarantine.append(filter_rejected(parsed_df), batch_id)
            table.append(
                accepted(parsed_df).select(
                    "request_id", random_id().alias("id"), *CUSTOMER_FIELDS
                ),
                batch_id,
            )

    return feed.start(
        feed.read_log(spark, "api_requests").select("request_id", "body"), write_batch
    )


def ingest_each_customer_once(
    spark: SparkSession, feed: FileStreamConfig, table_path: str, quarantine_path: str
) -> StreamingQuery:
    """Deduplicate requests on the customer fields and upsert each customer with its ``first_received_at``.

    Customers already seen are tracked in streaming state, so no batch reads the table. The ID is derived from the
    fields, so it is stable when a late request has an earlier timestamp. A rejected request is quarantined once.
    """
    table = KeyedTable(spark, table_path)
    quarantine = KeyedTable(spark, quarantine_path, key=["request_id"])
    parsed_df = parse_requests(
        feed.read_log(spark, "api_requests").select("request_id", "received_at", "body")
    )
    first_seen_df = (
        accepted(parsed_df)
        .groupBy(*CUSTOMER_FIELDS)
        .agg(F.min("received_at").alias("first_received_at"))
    )
    # Rejected requests bypass the aggregation, so their bodies never enter the state store.
    rejected_df = filter_rejected(parsed_df).select(
        F.struct("request_id", "body", "verdict").alias("reject")
    )

    def upsert_batch(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df):
            customers_df = batch_df.where(F.isnull("reject")).drop("reject")
            table.put(customers_df.select(content_id(CUSTOMER_FIELDS).alias("id"), "*"))
            quarantine.put(
                batch_df.where(F.isnotnull("reject")).select("reject.*").distinct()
            )

    return feed.start(
        first_seen_df.unionByName(rejected_df, allowMissingColumns=True), upsert_batch
    )
