"""Compact a write log, apply it to records and build record history.

Writes apply per ``id`` in order of ``written_at`` and ``write_id``. A ``put`` sets every field, an ``update`` upserts
its non-null fields, and a ``delete`` removes the record. Any other ``write_kind`` is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.keys import latest_per_key
from rosterflow.operators.ordered import Next, OrderedGroups, Previous, SumBefore
from rosterflow.schemas import CUSTOMER_FIELDS

PUT, UPDATE, DELETE = "put", "update", "delete"
WRITE_ORDER = ("written_at", "write_id")


def get_latest_puts(writes: DataFrame) -> DataFrame:
    """Return the record from the latest put for each id, ignoring other write kinds."""
    puts = writes.where(F.col("write_kind") == PUT).select(
        "id", *CUSTOMER_FIELDS, *WRITE_ORDER
    )
    return latest_per_key(puts, ["id"], WRITE_ORDER).drop(*WRITE_ORDER)


def compact_writes(writes: DataFrame) -> DataFrame:
    """Compact each id's writes into one equivalent write, with their ``last_written_at``.

    Each field comes from the last write that sets it. As a plain aggregation, this reduces hot ids before the shuffle,
    is unaffected by duplicates or arrival order, and also works on a stream.
    """
    aggregates = build_net_write_aggregates(
        "write_kind", F.struct(*WRITE_ORDER), CUSTOMER_FIELDS
    )
    return (
        _filter_supported_writes(writes)
        .groupBy("id")
        .agg(*aggregates, F.max("written_at").alias("last_written_at"))
    )


def build_net_write_aggregates(
    kind_column: str, order_key: Column, fields: Sequence[str]
) -> list[Column]:
    """Build aggregates that reduce a record's ordered writes to the kind and fields of one equivalent write."""
    kind = F.col(kind_column)
    is_update = kind == UPDATE
    has_values = kind != DELETE
    net_kind = (
        F.when(F.max_by(kind, order_key) == DELETE, DELETE)
        .when(F.bool_and(is_update), UPDATE)
        .otherwise(PUT)
    )

    def get_latest_value(value: Column) -> Column:
        return F.max_by(
            F.when(has_values, value), F.when(value.isNotNull() | ~is_update, order_key)
        )

    return [
        net_kind.alias(kind_column),
        *[get_latest_value(F.col(f"`{field}`")).alias(field) for field in fields],
    ]


def apply_writes_until(
    records: DataFrame, writes: DataFrame, as_of: Column
) -> DataFrame:
    """Apply writes up to and including ``as_of`` to the records, without building their history."""
    changes = compact_writes(writes.where(F.col("written_at") <= as_of))
    joined = records.join(
        changes.select("id", "write_kind", F.struct(*CUSTOMER_FIELDS).alias("new")),
        "id",
        "full",
    )
    kind = F.coalesce("write_kind", F.lit(UPDATE))
    values = [
        F.coalesce(f"new.{field}", F.when(kind == UPDATE, F.col(field))).alias(field)
        for field in CUSTOMER_FIELDS
    ]
    return joined.where(kind != DELETE).select("id", *values)


def build_record_history(records: DataFrame, writes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every record, with ``version_no``, ``valid_from`` and ``valid_to``.

    ``records`` is the table before the first write; its versions have a null ``valid_from``. No-op writes do not create
    a version. Records with no writes skip the sort.
    """
    records = records.select("id", *CUSTOMER_FIELDS)
    write_log = _filter_supported_writes(writes).select(
        "id", "write_kind", *WRITE_ORDER, *CUSTOMER_FIELDS
    )
    written_ids = write_log.select("id").distinct()
    initial_puts = records.join(written_ids, "id", "left_semi").withColumn(
        "write_kind", F.lit(PUT)
    )
    field_updates = _build_field_updates()
    events = write_log.distinct().unionByName(initial_puts, allowMissingColumns=True)
    events = events.withColumns(
        {**field_updates, "exists": F.col("write_kind") != DELETE}
    )
    changes = (
        OrderedGroups.of(events, ["id"], WRITE_ORDER, probe=write_log)
        .scan(
            **{
                f"earlier_{name}": Previous(F.col(name))
                for name in [*field_updates, "exists"]
            }
        )
        .then(_drop_noop_events)
        .scan(
            earlier_versions=SumBefore(F.col("exists").cast("int")),
            valid_to=Next(F.col("written_at")),
        )
    )
    versions = changes.rows.where(F.col("exists")).select(
        "id",
        (F.col("earlier_versions") + 1).alias("version_no"),
        "record.*",
        F.col("written_at").alias("valid_from"),
        "valid_to",
    )
    unmodified = records.join(written_ids, "id", "left_anti").withColumn(
        "version_no", F.lit(1)
    )
    return versions.unionByName(unmodified, allowMissingColumns=True)


def records_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the versions from ``build_record_history`` valid at ``as_of``, including writes at that exact time."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    has_not_ended = F.isnull("valid_to") | (F.col("valid_to") > as_of)
    return history.where(has_started & has_not_ended)


def _drop_noop_events(events: DataFrame) -> DataFrame:
    """Keep only events that change their record, and add the resulting state as ``record``."""
    old = F.struct(
        *[F.expr(f"earlier_{field}.value AS {field}") for field in CUSTOMER_FIELDS]
    )
    new = F.struct(
        *[
            F.expr(f"coalesce({field}, earlier_{field}).value AS {field}")
            for field in CUSTOMER_FIELDS
        ]
    )
    is_change = (F.col("exists") != F.coalesce("earlier_exists", F.lit(False))) | (
        F.col("record") != old
    )
    return events.withColumn("record", new).where(is_change)


def _filter_supported_writes(writes: DataFrame) -> DataFrame:
    return writes.where(F.col("write_kind").isin(PUT, UPDATE, DELETE))


def _build_field_updates() -> dict[str, Column]:
    """Map each field to a struct holding the written ``value``, or to null if the write does not set the field.

    A delete sets every field to null, so earlier values are not carried forward.
    """
    is_update = f"write_kind = '{UPDATE}'"
    is_delete = f"write_kind = '{DELETE}'"
    return {
        field: F.expr(
            f"if({is_update} AND {field} IS NULL, NULL, struct(if({is_delete}, NULL, {field}) AS value))"
        )
        for field in CUSTOMER_FIELDS
    }
