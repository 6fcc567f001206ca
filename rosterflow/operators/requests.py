"""Parse and validate the JSON ``body`` of create-customer requests, and build their acknowledgements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.contacts import email_key
from rosterflow.functions.evaluation import evaluate_once
from rosterflow.functions.json_text import (
    JSON_WHITE_SPACE,
    is_non_object_json,
    json_members,
    to_json_object,
    get_member_values,
)
from rosterflow.operators.partitioning import repartition_small_input
from rosterflow.schemas import CUSTOMER_FIELDS

ACCEPTED = "accepted"
CREATED_MESSAGE = "Customer created"
HTTP_OK, HTTP_BAD_REQUEST = 200, 400


def decode_bodies(requests: DataFrame) -> DataFrame:
    """Parse each body into ``members`` and add a ``verdict``: accepted, missing, not_object or malformed."""
    body = F.col("body")
    verdict = (
        F.when(F.col("members").isNotNull(), ACCEPTED)
        .when(body.isNull() | (F.btrim(body, F.lit(JSON_WHITE_SPACE)) == ""), "missing")
        .when(is_non_object_json(body), "not_object")
        .otherwise("malformed")
    )
    return (
        repartition_small_input(requests)
        .withColumn("members", evaluate_once(json_members(body)))
        .withColumn("verdict", verdict)
    )


def extract_customer_fields(members: Column) -> dict[str, Column]:
    """Extract the customer fields from a parsed object, ignoring other keys. Missing keys give ``''``; nulls are kept."""
    return get_member_values(members, CUSTOMER_FIELDS, absent="")


def parse_requests(requests: DataFrame, require_email: bool = False) -> DataFrame:
    """Add the ``verdict`` and the customer fields. Only rejected requests keep their ``body``, for quarantining.

    With ``require_email``, an object without a usable email gets the verdict ``no_email``.
    """
    parsed = (
        decode_bodies(requests)
        .withColumns(extract_customer_fields(F.col("members")))
        .drop("members")
    )
    is_accepted = F.col("verdict") == ACCEPTED
    if require_email:
        is_missing_email = is_accepted & F.isnull(email_key(F.col("email")))
        parsed = parsed.withColumn(
            "verdict", F.when(is_missing_email, "no_email").otherwise(F.col("verdict"))
        )
    return parsed.withColumn("body", F.when(~is_accepted, F.col("body")))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the accepted requests from the output of ``parse_requests``."""
    return parsed.where(F.col("verdict") == ACCEPTED).drop("verdict", "body")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected requests from the output of ``parse_requests``, with their ``body`` and ``verdict``."""
    return parsed.where(F.col("verdict") != ACCEPTED).drop(*CUSTOMER_FIELDS)


def status_code(verdict: Column) -> Column:
    """Map a request's verdict to its HTTP response status code."""
    return F.when(verdict == ACCEPTED, HTTP_OK).otherwise(HTTP_BAD_REQUEST)


def with_acknowledgements(records: DataFrame) -> DataFrame:
    """Add the HTTP response for each stored record: ``statusCode`` and a ``response_body`` that echoes the record."""
    body = to_json_object(
        [
            F.lit(CREATED_MESSAGE).alias("message"),
            F.struct("id", *CUSTOMER_FIELDS).alias("item"),
        ]
    )
    return records.withColumns({"statusCode": F.lit(HTTP_OK), "response_body": body})
