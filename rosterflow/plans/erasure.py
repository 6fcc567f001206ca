"""Erase deleted customers from every table that still holds their data.

A delete removes a record from the keyed table, but the customer's data remains in the write log, old warehouse loads,
logged requests and delivery results. The first three are matched by record id. The last two are matched by email,
unless a retained customer shares that email.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.contacts import email_key
from rosterflow.functions.evaluation import let, evaluate_once
from rosterflow.functions.json_text import get_member_values, get_string_member
from rosterflow.functions.payloads import payload_format, parse_payload_members
from rosterflow.operators.partitioning import repartition_small_input
from rosterflow.operators.skew import lookup_join
from rosterflow.operators.writes import DELETE, compact_writes
from rosterflow.scratch import SaveFn, workspace
from rosterflow.sources.parquet import write_snapshot

TABLES_WITH_IDS = ("store_writes", "stored_customers", "warehouse_customers")
# Tables with customer data in raw payloads: table name -> (payload column, count column in the receipts).
TABLES_WITH_PAYLOADS = {
    "api_requests": ("body", "blanked_requests"),
    "delivery_outcomes": ("payload", "blanked_outcomes"),
}
ERASED_TABLES = (*TABLES_WITH_IDS, *TABLES_WITH_PAYLOADS)


def erase_deleted(tables: Mapping[str, DataFrame], output_folder: str) -> DataFrame:
    """Write the ``ERASED_TABLES`` without the customers whose last write is a delete, and return one receipt for each.

    Their rows are removed, and payloads with their emails are set to null. The output is checked for residual data
    before writing the ``receipts``, which contain only an id, a timestamp and counts. The input is not modified, so
    rerunning an interrupted call gives the same result. Expire the input once the receipts have been written.
    """
    with workspace(tables["store_writes"].sparkSession) as save:
        deletes = compact_writes(tables["store_writes"]).where(
            F.col("write_kind") == DELETE
        )
        erased = save(
            deletes.select("id", F.col("last_written_at").alias("deleted_at"))
        )
        id_emails = reduce(
            DataFrame.union,
            [tables[name].select("id", "email") for name in TABLES_WITH_IDS],
        )
        row_counts, exclusive_keys = _find_mentions_and_exclusive_keys(
            id_emails, erased, save
        )
        payload_tables = {
            name: save(_with_email_key(tables[name], column))
            for name, (column, _) in TABLES_WITH_PAYLOADS.items()
        }
        payload_counts = save(
            _count_payloads_by_key(payload_tables).join(
                exclusive_keys, "_key", "left_semi"
            )
        )

        erase_flag = F.lit(True).alias("_erase")
        erased_ids = erased.select("id", erase_flag)
        payload_keys = payload_counts.select("_key", erase_flag)
        residuals = []
        for name in TABLES_WITH_IDS:
            retained = (
                lookup_join(tables[name], erased_ids, ["id"], "left")
                .where(F.isnull("_erase"))
                .drop("_erase")
            )
            snapshot = write_snapshot(retained, f"{output_folder}/{name}")
            residuals.append(
                snapshot.select("id").distinct().join(erased_ids, "id", "left_semi")
            )
        for name, (column, _) in TABLES_WITH_PAYLOADS.items():
            redacted_payload = F.when(F.isnull("_erase"), F.col(column))
            redacted = lookup_join(
                payload_tables[name], payload_keys, ["_key"], "left"
            ).withColumn(column, redacted_payload)
            snapshot = write_snapshot(
                redacted.drop("_key", "_erase"), f"{output_folder}/{name}"
            )
            residuals.append(
                _with_email_key(snapshot, column)
                .select("_key")
                .distinct()
                .join(exclusive_keys, "_key", "left_semi")
            )
        if not reduce(DataFrame.union, residuals).isEmpty():
            raise RuntimeError(
                f"the tables in {output_folder} still hold erased customers; no receipts were written"
            )

        count_aggs = [
            F.zeroifnull(F.sum(count_col)).alias(count_col)
            for _, count_col in TABLES_WITH_PAYLOADS.values()
        ]
        joined_counts = lookup_join(row_counts, payload_counts, ["_key"], "left")
        receipts = joined_counts.groupBy("id", "deleted_at").agg(
            F.sum("count").alias("removed_rows"), *count_aggs
        )
        return write_snapshot(receipts, f"{output_folder}/receipts")


def _find_mentions_and_exclusive_keys(
    id_emails: DataFrame, erased: DataFrame, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return the row ``count`` per erased id and ``_key``, and the keys used only by erased ids, in a single pass."""
    is_erased = F.isnotnull("deleted_at")
    group_cols = ["_key", "id", "deleted_at"]
    flagged = lookup_join(
        id_emails.select("id", email_key(F.col("email")).alias("_key")),
        erased.dropna(),
        ["id"],
        "left",
    )
    totals = flagged.groupingSets([group_cols, ["_key"]], *group_cols).agg(
        (F.grouping("id") == 1).alias("is_key_total"),
        F.count("*").alias("count"),
        F.every(is_erased).alias("all_erased"),
    )
    # The first filter is applied before the shuffle, so retained customers are grouped by key only.
    erased_totals = save(
        totals.where(is_erased | F.col("is_key_total")).where("all_erased")
    )
    exclusive_keys = save(erased_totals.where("is_key_total").select("_key").dropna())
    return erased_totals.where(is_erased).select(*group_cols, "count"), exclusive_keys


def _count_payloads_by_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the payloads per ``_key`` in each of the ``TABLES_WITH_PAYLOADS``."""
    payload_keys = reduce(
        DataFrame.union,
        [df.select("_key", F.lit(name).alias("table")) for name, df in tables.items()],
    )
    count_aggs = [
        F.count_if(F.col("table") == name).alias(count_col)
        for name, (_, count_col) in TABLES_WITH_PAYLOADS.items()
    ]
    return payload_keys.groupBy("_key").agg(*count_aggs)


def _with_email_key(rows: DataFrame, column: str) -> DataFrame:
    email = (
        get_string_member(F.col(column), "email")
        if column == "body"
        else _extract_payload_email(F.col(column))
    )
    return repartition_small_input(rows).withColumn(
        "_key", evaluate_once(let(email, email_key))
    )


def _extract_payload_email(payload: Column) -> Column:
    members = let(
        payload_format(payload), lambda fmt: parse_payload_members(payload, fmt)
    )
    return let(
        members,
        lambda parsed_members: get_member_values(parsed_members, ["email"])["email"],
    )
