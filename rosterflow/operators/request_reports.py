"""Reports on the ingestion endpoint's request log. Rows with the same ``request_id`` are duplicates of one request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.clock import floor_to_minutes, seconds_between
from rosterflow.functions.json_text import json_members
from rosterflow.functions.records import digest
from rosterflow.operators.attributes import explode_key_types
from rosterflow.operators.conformance import validate_contacts
from rosterflow.operators.keys import deduplicate_by_key
from rosterflow.operators.ordered import OrderedGroups, Previous, SumBefore
from rosterflow.operators.requests import ACCEPTED, parse_requests
from rosterflow.schemas import CUSTOMER_FIELDS

RESEND_WITHIN_SECONDS = 600
HEAVY_SENDER_SHARE = 0.005


def summarize_key_usage(requests: DataFrame) -> DataFrame:
    """Summarize usage per top-level JSON key and value type.

    Reports request and sender counts, first and last seen times, and whether ingestion stores the key.
    """
    distinct_requests = requests.select(
        "request_id", "sender_id", "received_at", "body"
    ).distinct()
    return (
        explode_key_types(distinct_requests, "body")
        .groupBy("json_key", "value_kind")
        .agg(
            F.col("json_key").isin(*CUSTOMER_FIELDS).alias("is_stored"),
            F.count("*").alias("request_count"),
            F.count_distinct("sender_id").alias("sender_count"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )


def find_resends(
    requests: DataFrame, within_seconds: int = RESEND_WITHIN_SECONDS
) -> DataFrame:
    """Return requests received within ``within_seconds`` of the previous one with the same sender and body.

    Each resend is linked to the original request in its chain. Bodies are hashed to reduce shuffle size.
    """
    candidates = requests.where(F.isnotnull("sender_id") & F.isnotnull("body"))
    hashed = candidates.select(
        "request_id",
        "sender_id",
        "received_at",
        digest(F.col("body")).alias("body_digest"),
    )
    gap_seconds = seconds_between(F.col("previous_at"), F.col("received_at"))
    is_resend = gap_seconds.isNotNull() & (gap_seconds <= within_seconds)
    resend_chains = (
        OrderedGroups.of(
            hashed.distinct(),
            ["sender_id", "body_digest"],
            ["received_at", "request_id"],
            hashed,
        )
        .scan(previous_at=Previous(F.col("received_at")), position=SumBefore(F.lit(1)))
        .scan(original=Previous(F.when(~is_resend, F.struct("request_id", "position"))))
    )
    return resend_chains.rows.where(is_resend).select(
        "request_id",
        "sender_id",
        F.col("original.request_id").alias("original_request_id"),
        (F.col("position") - F.col("original.position")).alias("resend_no"),
        F.floor(gap_seconds * 1000).cast("bigint").alias("gap_ms"),
    )


def find_heavy_senders(
    requests: DataFrame, min_share: float = HEAVY_SENDER_SHARE
) -> DataFrame:
    """Return senders that account for at least ``min_share`` of the rows with a non-null sender, duplicates included.

    The counts are exact. With partial aggregation, a heavy sender adds only one row per task to the shuffle, which is
    cheaper than merging a sketch from every task.
    """
    with_sender = requests.where(F.isnotnull("sender_id"))
    counts = with_sender.groupBy("sender_id").agg(F.count("*").alias("row_estimate"))
    total_rows = requests.agg(F.count("sender_id")).scalar()
    share = F.col("row_estimate") / F.col("total_rows")
    return counts.withColumn("total_rows", total_rows).where(share >= min_share)


def summarize_sender_quality(requests: DataFrame) -> DataFrame:
    """Count each sender's requests that were rejected, stored with no email, or stored with an invalid contact."""
    validated = validate_contacts(
        parse_requests(requests.select("request_id", "sender_id", "body"))
    )
    is_stored = F.col("verdict") == ACCEPTED
    issue_flags = {
        "rejected_count": ~is_stored,
        "no_email_count": is_stored & (F.col("email_check") == "missing"),
        "invalid_contact_count": is_stored & ~F.col("is_sendable"),
    }
    flagged = (
        validated.withColumns(issue_flags)
        .select("request_id", "sender_id", *issue_flags)
        .distinct()
    )
    counts = [F.count_if(name).alias(name) for name in issue_flags]
    return flagged.groupBy("sender_id").agg(
        F.count("*").alias("request_count"), *counts
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate requests, rejections and bytes per sender and clock hour. Supports batch and streaming input."""
    request_metrics = requests.select(
        "request_id",
        "sender_id",
        floor_to_minutes(F.col("received_at"), 60).alias("hour_start"),
        json_members(F.col("body")).isNull().alias("is_rejected"),
        F.zeroifnull(F.octet_length("body")).alias("size"),
    )
    return (
        deduplicate_by_key(request_metrics, "request_id")
        .groupBy("sender_id", "hour_start")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("is_rejected").alias("rejected_count"),
            F.sum("size").alias("body_bytes"),
        )
    )
