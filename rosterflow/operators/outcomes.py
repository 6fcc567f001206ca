"""Summarize, normalize and reconcile delivery outcomes: rows of ``status``, ``payload`` and ``status_code``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.evaluation import evaluate_once
from rosterflow.functions.json_text import get_member_values
from rosterflow.functions.outcomes import (
    FAILED,
    FAILURE_LABELS,
    SUCCESS,
    failure_reason,
    extract_http_code,
)
from rosterflow.functions.payloads import payload_format, parse_payload_members
from rosterflow.functions.records import fingerprint
from rosterflow.operators.partitioning import repartition_small_input
from rosterflow.operators.requests import extract_customer_fields
from rosterflow.schemas import CUSTOMER_FIELDS, STAGED_FIELDS


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one row of ``success_count``, ``failure_count`` and ``TotalCount``. Other statuses only add to the total."""
    return outcomes.agg(
        F.count_if(F.col("status") == SUCCESS).alias("success_count"),
        F.count_if(F.col("status") == FAILED).alias("failure_count"),
        F.count("*").alias("TotalCount"),
    )


def count_failure_reasons(outcomes: DataFrame) -> DataFrame:
    """Return the count and share of each run's failures by reason."""
    counts = (
        outcomes.where(F.col("status").isin(*FAILURE_LABELS))
        .groupBy("run_id", failure_reason(F.col("status_code")).alias("reason"))
        .agg(F.count("*").alias("failure_count"))
    )
    # A run has at most one row per three-digit code plus three others, so window partitions stay small.
    run_total = F.sum("failure_count").over(Window.partitionBy("run_id"))
    return counts.withColumn("share", F.col("failure_count") / run_total)


def normalize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Normalize legacy and current outcomes to one schema.

    Unifies the failure labels, separates the HTTP status from the error text and flattens the payload into columns.
    ``unreadable_payload`` holds the raw text of each unparseable payload. Id columns are preserved if present.
    """
    status = F.col("status")
    status_code = F.col("status_code")
    http_code = extract_http_code(status_code)
    return _decode_payloads(outcomes).select(
        *[
            name
            for name in ("outcome_id", "row_id", "run_id")
            if name in outcomes.columns
        ],
        F.when(status.isin(*FAILURE_LABELS), FAILED).otherwise(status).alias("status"),
        http_code.cast("int").alias("http_status"),
        F.nullif(status_code, http_code).alias("error_text"),
        "payload_format",
        *[
            value.alias(field)
            for field, value in get_member_values(
                F.col("members"), STAGED_FIELDS
            ).items()
        ],
        F.when(F.col("members").isNull(), F.col("payload")).alias("unreadable_payload"),
    )


def filter_unparseable_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes whose payload cannot be parsed, unchanged."""
    return outcomes.where(payload_format(F.col("payload")) == "unreadable")


def find_undelivered_customers(outcomes: DataFrame) -> DataFrame:
    """Return customers with failures and no successes, with ``earlier_failures`` and the last failed ``outcome_id``."""
    is_failure = F.col("status").isin(*FAILURE_LABELS)
    return (
        _extract_sent_customers(outcomes)
        .groupBy(*CUSTOMER_FIELDS)
        .agg(
            F.max(F.when(is_failure, F.col("outcome_id"))).alias("outcome_id"),
            F.count_if(is_failure).alias("earlier_failures"),
            F.count_if(F.col("status") == SUCCESS).alias("successes"),
        )
        .where((F.col("earlier_failures") > 0) & (F.col("successes") == 0))
        .select("outcome_id", *CUSTOMER_FIELDS, "earlier_failures")
    )


def extract_delivered_fields(outcomes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract ``fields`` from each successful outcome with a parseable payload. Missing fields are null."""
    successes = _decode_payloads(
        outcomes.where(F.col("status") == SUCCESS).select("payload")
    ).dropna(subset="members")
    return successes.select(
        *[
            value.alias(name)
            for name, value in get_member_values(F.col("members"), fields).items()
        ]
    )


def count_pending_deliveries(staged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each distinct staged row with its ``staged_count``, ``earlier_successes`` and pending ``posted_count``."""
    successes = extract_delivered_fields(outcomes, staged.columns)
    combined = staged.withColumn("_is_staged", F.lit(True)).union(
        successes.withColumn("_is_staged", F.lit(False))
    )
    counts = combined.groupBy(*staged.columns).agg(
        F.count_if("_is_staged").alias("staged_count"),
        F.count_if(~F.col("_is_staged")).alias("earlier_successes"),
    )
    pending_count = F.greatest(
        F.col("staged_count") - F.col("earlier_successes"), F.lit(0)
    )
    return counts.where(F.col("staged_count") > 0).withColumn(
        "posted_count", pending_count
    )


def reconcile_with_store(outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile each sent customer's successful delivery count against its stored record count."""
    customer_key = fingerprint(CUSTOMER_FIELDS).alias("customer")
    sent_counts = (
        _extract_sent_customers(outcomes)
        .groupBy(customer_key)
        .agg(
            F.min("outcome_id").alias("first_outcome_id"),
            F.count("*").alias("sent_count"),
            F.count_if(F.col("status") == SUCCESS).alias("success_count"),
        )
    )
    stored_counts = stored.groupBy(customer_key).agg(F.count("*").alias("stored_count"))
    stored_count = F.col("stored_count")
    reconciliation_status = (
        F.when(stored_count < F.col("success_count"), "lost")
        .when(stored_count == F.col("success_count"), "matched")
        .when(stored_count <= F.col("sent_count"), "stored_despite_failure")
        .otherwise("surplus")
    )
    return (
        sent_counts.join(stored_counts, "customer", "left")
        .fillna(0, "stored_count")
        .withColumn("verdict", reconciliation_status)
        .drop("customer")
    )


def _decode_payloads(outcomes: DataFrame) -> DataFrame:
    payload = F.col("payload")
    with_format = repartition_small_input(outcomes).withColumn(
        "payload_format", payload_format(payload)
    )
    return with_format.withColumn(
        "members",
        evaluate_once(parse_payload_members(payload, F.col("payload_format"))),
    )


def _extract_sent_customers(outcomes: DataFrame) -> DataFrame:
    """Return the parseable outcomes, with the customer fields as ingestion would have stored them."""
    return (
        _decode_payloads(outcomes)
        .dropna(subset="members")
        .withColumns(extract_customer_fields(F.col("members")))
    )
