"""Operators for schemaless records: rows with an ``id`` key and an ``item_json`` object of other attributes."""

import hashlib
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.evaluation import evaluate_once
from rosterflow.functions.json_text import (
    deduplicate_members,
    json_members,
    get_tagged_type,
    parse_tagged_members,
    get_tagged_key,
)
from rosterflow.functions.records import join_matching_names
from rosterflow.operators.partitioning import repartition_small_input
from rosterflow.schemas import string_schema

JSON_VALUE_TYPES = ("array", "boolean", "number", "object", "string")

_SAFE_NAME_PATTERN = re.compile(r"(?!.*__)[a-z][a-z0-9_]{0,39}")


def explode_key_types(df: DataFrame, json_column: str) -> DataFrame:
    """Explode a JSON object column into one row per top-level ``json_key``, with its last ``value_kind``."""
    decoded = df.withColumn(
        json_column, evaluate_once(parse_tagged_members(F.col(json_column)))
    )
    entries = decoded.select(
        "*",
        F.inline(deduplicate_members(F.col(json_column))).alias(
            "json_key", "value_kind"
        ),
    )
    untagged_columns = {
        "json_key": get_tagged_key(F.col("json_key")),
        "value_kind": get_tagged_type(F.col("value_kind")),
    }
    return entries.withColumns(untagged_columns).drop(json_column)


def infer_schema(items: DataFrame) -> DataFrame:
    """Return the item count, null count and non-null JSON types of each attribute, skipping malformed items."""
    value_type = F.col("value_kind")
    return (
        explode_key_types(
            repartition_small_input(items.select("item_json")), "item_json"
        )
        .groupBy(F.col("json_key").alias("attribute"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(value_type == "null").alias("null_count"),
            join_matching_names(
                {name: F.bool_or(value_type == name) for name in JSON_VALUE_TYPES}
            ).alias("kinds"),
        )
    )


def decode_items(items: DataFrame) -> DataFrame:
    """Parse ``item_json`` into a ``members`` column, which is null unless the input is exactly one JSON object."""
    return repartition_small_input(items).withColumn(
        "members", evaluate_once(json_members(F.col("item_json")))
    )


def to_safe_column_name(attribute: str) -> str:
    """Return a warehouse-safe column name that is stable across loads and unique per case-sensitive attribute."""
    if _SAFE_NAME_PATTERN.fullmatch(attribute):
        return attribute
    prefix = (
        re.sub(r"[^a-z0-9]+", "_", attribute.lower()).lstrip("_0123456789")[:40]
        or "attribute"
    )
    return f"{prefix}__{hashlib.sha256(attribute.encode()).hexdigest()[:16]}"


def infer_attribute_columns(
    decoded: DataFrame, max_columns: int | None = None
) -> dict[str, str]:
    """Map column names to the attributes from ``decode_items``. Raise if they plus ``id`` exceed ``max_columns``."""
    names = (
        decoded.select(F.explode("members.names").alias("name"))
        .where(F.col("name") != "id")
        .distinct()
    )
    attributes = sorted(
        row.name
        for row in (names.take(max_columns) if max_columns else names.collect())
    )
    if len(attributes) == max_columns:
        raise ValueError(
            f"the records hold more different attributes than fit a table of {max_columns} columns"
        )
    return {to_safe_column_name(attribute): attribute for attribute in attributes}


def to_wide_rows(decoded: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row per valid item, with a string column per attribute.

    The JSON parser writes each member directly to its column, which avoids scanning the item once per column.
    """
    valid_items = decoded.dropna(subset="members")
    if not columns:
        return valid_items.select("id")
    members_json = F.to_json(F.map_from_entries(deduplicate_members(F.col("members"))))
    cells = F.from_json(
        members_json,
        string_schema(columns.values()),
        {"columnNameOfCorruptRecord": uuid.uuid4().hex},
    )
    return valid_items.select(
        "id", F.inline(F.array(cells.cast(string_schema(columns))))
    )


def unpivot_to_cells(wide_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Unpivot non-null cells to ``(id, attribute, cell_value)``. Columns not mapped in ``columns`` keep their names."""
    names = [name for name in wide_df.columns if name != "id"]
    attributes = F.lit([columns.get(name, name) for name in names])
    cells = F.zip_with(
        attributes,
        F.array(*names),
        lambda name, value: F.when(value.isNotNull(), F.struct(name, value)),
    )
    return wide_df.select(
        "id", F.inline(F.array_compact(cells)).alias("attribute", "cell_value")
    )
