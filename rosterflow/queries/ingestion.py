"""Queries that parse, ingest and report on create-customer requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.ids import derived_id, random_id
from rosterflow.functions.json_text import deduplicate_members, to_json_object
from rosterflow.operators import request_reports
from rosterflow.operators.requests import (
    accepted,
    with_acknowledgements,
    decode_bodies,
    parse_requests,
)
from rosterflow.plans import ingestion
from rosterflow.queries.targets import create_stored_table
from rosterflow.scratch import materialize, scratch_path
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.parquet import read_table


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode request bodies that are JSON objects into their top-level keys and values."""
    members = F.inline(deduplicate_members(F.col("members"))).alias(
        "json_key", "json_value"
    )
    return decode_bodies(read_table(spark, data_dir, "api_requests")).select(
        "request_id", members
    )


def project_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer fields of each accepted request, defaulting missing fields to ``''``."""
    return accepted(
        parse_requests(
            read_table(spark, data_dir, "api_requests").select("request_id", "body")
        )
    )


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the request log as compact single-line JSON."""
    payload = to_json_object(
        ["request_id", "sender_id", "cross_origin", "languages", "body"]
    )
    return read_table(spark, data_dir, "api_requests").select(
        "request_id", payload.alias("payload")
    )


def assign_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new customer a random id and a deterministic id that is stable across runs."""
    id_cols = {"id": random_id(), "stable_id": derived_id(F.col("row_id"))}
    return (
        read_table(spark, data_dir, "new_customers")
        .select("row_id")
        .withColumns(id_cols)
    )


def materialize_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign random ids to new customers and materialize the result so the ids are stable across reads."""
    return materialize(
        read_table(spark, data_dir, "new_customers").withColumn("id", random_id())
    )


def response_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the acknowledgement response for each stored record."""
    return with_acknowledgements(
        read_table(spark, data_dir, "stored_customers")
    ).select("id", "statusCode", "response_body")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation result and HTTP status code."""
    return ingestion.validate(
        read_table(spark, data_dir, "api_requests"), scratch_path(spark, "quarantine")
    )


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request log and return the record and acknowledgement for each accepted request."""
    requests = read_table(spark, data_dir, "api_requests")
    return ingestion.ingest(
        requests, scratch_path(spark, "customers"), scratch_path(spark, "quarantine")
    )


def ingest_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and then replay the request log, and return the keyed table with one record per accepted request."""
    requests = read_table(spark, data_dir, "api_requests")
    table_path = scratch_path(spark, "customers")
    quarantine_path = scratch_path(spark, "quarantine")
    ingestion.ingest_replayable(requests, table_path, quarantine_path)
    ingestion.ingest_replayable(requests, table_path, quarantine_path)
    return KeyedTable(spark, table_path).read()


def ingest_upsert_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requests into the stored customers by email, and return the merged table."""
    requests = read_table(spark, data_dir, "api_requests")
    return ingestion.merge_by_email(
        requests,
        create_stored_table(spark, data_dir).path,
        scratch_path(spark, "quarantine"),
    )


def request_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the JSON keys and value types that senders use, and which of them ingestion drops."""
    return request_reports.summarize_key_usage(
        read_table(spark, data_dir, "api_requests")
    )


def request_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that resend an identical body, and link each to its original request."""
    return request_reports.find_resends(read_table(spark, data_dir, "api_requests"))


def sender_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected bodies and missing or invalid contact details per sender."""
    return request_reports.summarize_sender_quality(
        read_table(spark, data_dir, "api_requests")
    )


def heavy_senders_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the senders that account for a large share of the traffic (heavy hitters)."""
    return request_reports.find_heavy_senders(
        read_table(spark, data_dir, "api_requests")
    )
