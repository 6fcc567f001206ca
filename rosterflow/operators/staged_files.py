"""Parse and audit raw CSV files represented as ``(file_id, line_no, line_text)`` rows.

Each file has its own header, which is joined to its lines so that no file has to be processed in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.csv_text import BACKSLASH, parse_csv_fields, is_blank_line
from rosterflow.functions.evaluation import evaluate_once
from rosterflow.operators.skew import lookup_join
from rosterflow.schemas import STAGED_FIELDS
from rosterflow.scratch import materialize


def split_lines(lines: DataFrame, escape: str = BACKSLASH) -> DataFrame:
    """Add each line's ``role``, its parsed ``fields`` and its file's ``header_fields``.

    The role is ``blank``, ``header``, ``repeated_header`` or ``data``. A line with malformed quoting has null fields.
    """
    text = F.col("line_text")
    # Materialize the headers so their size is known. If they can be broadcast, the lines are not shuffled.
    headers = materialize(
        lines.where(~is_blank_line(text))
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by(text, "line_no").alias("header_text"),
        )
        .withColumn("header_fields", parse_csv_fields(F.col("header_text"), escape))
    )
    role = (
        F.when(is_blank_line(text), "blank")
        .when(F.col("line_no") == F.col("header_no"), "header")
        .when(text == F.col("header_text"), "repeated_header")
        .otherwise("data")
    )
    return lookup_join(lines, headers, ["file_id"], "left").select(
        *lines.columns,
        "header_fields",
        role.alias("role"),
        evaluate_once(parse_csv_fields(text, escape)).alias("fields")
    )


def parse_valid_rows(
    parsed_lines: DataFrame, columns: Sequence[str] = STAGED_FIELDS
) -> DataFrame:
    """Map valid data lines from ``split_lines`` to string columns by header name. Missing or empty fields are null."""
    return _filter_valid_lines(parsed_lines).select(
        "file_id",
        "line_no",
        *[_get_field_value(F.lit(name)).alias(name) for name in columns]
    )


def build_json_payloads(parsed_lines: DataFrame) -> DataFrame:
    """Return ``(file_id, payload)`` with each valid data line as a JSON object keyed by its file's header names.

    Duplicate header names use the first occurrence. Missing or empty fields are null, and extra fields are dropped.
    """
    entries = F.transform(
        F.array_distinct("header_fields"),
        lambda name: F.struct(name, _get_field_value(name)),
    )
    return _filter_valid_lines(parsed_lines).select(
        "file_id", F.to_json(F.map_from_entries(entries)).alias("payload")
    )


def _filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where(F.col("role") == "data").dropna(
        subset=["fields", "header_fields"]
    )


def _get_field_value(name: Column) -> Column:
    value = F.get("fields", F.array_position("header_fields", name).cast("int") - 1)
    return F.when(value != "", value)


def filter_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return lines from ``split_lines`` with malformed quoting in the line or its header, each with a ``reason``."""
    reason = F.when(F.col("header_fields").isNull(), "broken_header").when(
        F.col("fields").isNull(), "broken_line"
    )
    with_reason = parsed_lines.where(F.col("role") != "blank").select(
        "file_id", "line_no", "line_text", reason.alias("reason")
    )
    return with_reason.dropna(subset="reason")


def audit_files(
    lines: DataFrame, expected_header: Sequence[str] = STAGED_FIELDS
) -> DataFrame:
    """Return one row per file with the header check result, line counts by type and ``is_ready``."""
    role, fields = F.col("role"), F.col("fields")
    field_count = F.when(role == "data", F.array_size(fields))
    counts = (
        split_lines(lines)
        .groupBy("file_id")
        .agg(
            F.bool_or(
                (role == "header") & fields.eqNullSafe(F.lit(list(expected_header)))
            ).alias("header_ok"),
            F.count_if(role == "data").alias("data_lines"),
            F.count_if(role == "blank").alias("blank_lines"),
            F.count_if(role == "repeated_header").alias("repeated_headers"),
            F.count_if((role == "data") & fields.isNull()).alias("broken_lines"),
            F.count_if(field_count < len(expected_header)).alias("short_lines"),
            F.count_if(field_count > len(expected_header)).alias("long_lines"),
        )
    )
    invalid_line_count = (
        F.col("broken_lines") + F.col("short_lines") + F.col("long_lines")
    )
    return counts.withColumn("is_ready", F.col("header_ok") & (invalid_line_count == 0))
