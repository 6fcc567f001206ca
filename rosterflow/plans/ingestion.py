"""Jobs that ingest create-customer requests into a keyed table. Invalid bodies are quarantined and never fail a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.contacts import email_key
from rosterflow.functions.ids import derived_id, random_id
from rosterflow.functions.records import fingerprint
from rosterflow.operators.keys import latest_per_key, null_safe_anti_join
from rosterflow.operators.requests import (
    accepted,
    with_acknowledgements,
    parse_requests,
    filter_rejected,
    status_code,
)
from rosterflow.operators.skew import fits_broadcast, lookup_join
from rosterflow.schemas import CUSTOMER_FIELDS
from rosterflow.scratch import materialize, workspace
from rosterflow.sources.keyed_table import BatchId, KeyedTable
from rosterflow.sources.parquet import write_snapshot


def validate(requests: DataFrame, quarantine_folder: str) -> DataFrame:
    """Return each request's ``verdict`` and ``statusCode``, and quarantine rejected requests with their bodies."""
    validated = materialize(
        parse_requests(requests).select("request_id", "verdict", "body").distinct()
    )
    write_snapshot(filter_rejected(validated), quarantine_folder)
    return validated.select(
        "request_id", "verdict", status_code(F.col("verdict")).alias("statusCode")
    )


def ingest(
    requests: DataFrame,
    table_path: str,
    quarantine_path: str,
    stamp: BatchId | None = None,
) -> DataFrame:
    """Store each accepted request's customer fields under a random id, and return the records with acknowledgements.

    ``requests`` must have a ``body`` column; an optional ``request_id`` is passed through to the acknowledgement. Ids
    are materialized before use, so acknowledged ids always match the stored ones. A batch with a batch id (``stamp``)
    may have been committed by an earlier call, so its acknowledgements are built from the table's columns only.
    """
    spark = requests.sparkSession
    request_id_cols = [name for name in requests.columns if name == "request_id"]
    parsed = materialize(
        parse_requests(requests.select(*request_id_cols, "body")).withColumn(
            "id", random_id()
        )
    )
    KeyedTable(spark, quarantine_path, key=request_id_cols).append(
        filter_rejected(parsed).drop("id"), stamp
    )
    records = accepted(parsed).select(*request_id_cols, "id", *CUSTOMER_FIELDS)
    stored = KeyedTable(spark, table_path).append(records.drop(*request_id_cols), stamp)
    return with_acknowledgements(stored if stamp else records)


def ingest_replayable(
    requests: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Store or quarantine each request exactly once, under an id derived from its ``request_id``.

    Requests already in either table are dropped before their bodies are parsed, so replays are idempotent.
    """
    table, quarantine = (
        KeyedTable(requests.sparkSession, path)
        for path in (table_path, quarantine_path)
    )
    deduplicated = requests.select("request_id", "body").distinct()
    requests_with_ids = deduplicated.select(
        derived_id(F.col("request_id")).alias("id"), "*"
    )
    with workspace(requests.sparkSession) as save:
        parsed = save(
            parse_requests(quarantine.unknown(table.unknown(requests_with_ids)))
        )
        quarantine.append(filter_rejected(parsed))
        table.append(accepted(parsed))


def merge_by_email(
    requests: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert the latest request for each email: replace all records with that email, or insert a new record.

    Only changed and new records are written. Returns the full merged table, with ``stored_id`` (null for a new
    record) and the latest ``request_id`` (null for a record that no request matched).
    """
    spark = requests.sparkSession
    table = KeyedTable(spark, table_path)
    quarantine = KeyedTable(spark, quarantine_path, key=["request_id"])
    match_key = email_key(F.col("email")).alias("match_key")
    with workspace(spark) as save:
        parsed = save(
            parse_requests(
                requests.select("request_id", "received_at", "body"), require_email=True
            )
        )
        quarantine.append(quarantine.unknown(filter_rejected(parsed).distinct()))
        latest = latest_per_key(
            accepted(parsed).select(match_key, "*"),
            ["match_key"],
            ["received_at", "request_id"],
        )
        stored = table.read().select("id", match_key, *CUSTOMER_FIELDS)
        matches = materialize(_match_by_email(stored, latest)).withColumn(
            "id", F.coalesce("id", "new_id")
        )
    table.put(matches.where("is_change").select("id", *CUSTOMER_FIELDS))

    # A small upsert is cheap to read back. Duplicate ids also require a re-read: an upsert replaces every record with
    # a given id, so only the table shows which records remain.
    if fits_broadcast(matches) or _may_have_duplicate_ids(stored):
        request_lookup = matches.select(match_key, "request_id", "new_id").distinct()
        records = table.read().select("id", match_key, *CUSTOMER_FIELDS)
        merged = lookup_join(
            records, request_lookup, ["match_key"], "left", probe=stored
        )
    else:
        unmatched = null_safe_anti_join(
            stored, matches.where(F.isnull("new_id")), ["id"]
        )
        merged = matches.unionByName(unmatched, allowMissingColumns=True)
    return merged.select(
        "id",
        F.nullif("id", "new_id").alias("stored_id"),
        "request_id",
        *CUSTOMER_FIELDS,
    )


def _match_by_email(stored: DataFrame, latest_requests: DataFrame) -> DataFrame:
    """Join each request to the ``id`` of every record with its ``match_key``. Unmatched requests get a ``new_id``.

    ``is_change`` is false where the record already has the request's values.
    """
    row_hash = fingerprint(CUSTOMER_FIELDS)
    stored_hashes = stored.select(
        "id", "match_key", row_hash.alias("stored_content")
    ).where(F.isnotnull("match_key"))
    is_new = F.isnull("stored_content")
    return lookup_join(stored_hashes, latest_requests, ["match_key"], "right").select(
        "id",
        F.when(is_new, random_id()).alias("new_id"),
        (is_new | (F.col("stored_content") != row_hash)).alias("is_change"),
        "request_id",
        *CUSTOMER_FIELDS,
    )


def _may_have_duplicate_ids(records: DataFrame) -> bool:
    """Return False only if all ids are unique. Comparing their hashes is sufficient and shuffles less data."""
    return (
        not records.groupBy(F.xxhash64("id"))
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    )
