"""Schemas for customer records and related logs."""

from collections.abc import Iterable

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# All fields are strings, which preserves leading zeros in phone numbers and zip codes.
CUSTOMER_FIELDS = (
    "firstname",
    "lastname",
    "email",
    "phone",
    "city",
    "state",
    "country",
    "zipcode",
)
STAGED_FIELDS = (*CUSTOMER_FIELDS, "country_id")


def string_schema(columns: Iterable[str], nullable: bool = True) -> StructType:
    """Build a schema of string columns with the given names."""
    return StructType([StructField(name, StringType(), nullable) for name in columns])


GENERATED_CUSTOMER_SCHEMA = string_schema(CUSTOMER_FIELDS, nullable=False)
RANKED_CUSTOMER_SCHEMA = StructType(
    [*GENERATED_CUSTOMER_SCHEMA.fields, StructField("country_id", IntegerType(), False)]
)

_CUSTOMER_FIELDS_DDL = ", ".join(f"{name} string" for name in CUSTOMER_FIELDS)

# Timestamps are stored without a time zone and interpreted as UTC.
TABLE_SCHEMAS = {
    "word_lists": "word_id bigint, field_name string, word string",
    "new_customers": f"row_id bigint, {_CUSTOMER_FIELDS_DDL}",
    "staged_customers": f"row_id bigint, run_id bigint, {_CUSTOMER_FIELDS_DDL}, country_id string",
    "staged_lines": "file_id bigint, line_no bigint, line_text string",
    "send_attempts": (
        "attempt_id bigint, run_id bigint, row_id bigint, sent_at timestamp_ntz, "
        "latency_ms int, http_status int, error_text string"
    ),
    "delivery_outcomes": "outcome_id bigint, run_id bigint, status string, payload string, status_code string",
    "api_requests": (
        "request_id bigint, sender_id bigint, received_at timestamp_ntz, "
        "cross_origin boolean, languages array<string>, body string"
    ),
    "stored_customers": f"id string, {_CUSTOMER_FIELDS_DDL}",
    "store_writes": f"write_id bigint, id string, written_at timestamp_ntz, write_kind string, {_CUSTOMER_FIELDS_DDL}",
    "store_export": "id string, item_json string",
    "warehouse_customers": f"id string, {_CUSTOMER_FIELDS_DDL}, loaded_at timestamp_ntz",
    "match_labels": "pair_id bigint, left_id string, right_id string, same_person boolean",
}
