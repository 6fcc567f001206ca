"""Tests for request ingestion into the keyed table and for table maintenance jobs."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.requests import accepted, parse_requests
from rosterflow.operators.writes import (
    build_record_history,
    records_as_of,
    apply_writes_until,
)
from rosterflow.plans import ingestion, store
from rosterflow.queries import ingestion_sql
from rosterflow.queries.ingestion import (
    assign_uuid,
    ingest_upsert_by_email,
    materialize_once,
)
from rosterflow.queries.targets import create_stored_table
from rosterflow.schemas import CUSTOMER_FIELDS
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.parquet import read_snapshot, read_table
from tests.support import (
    UUID4,
    assert_matches_sql,
    assert_random_ids,
    to_multiset,
    customer,
    physical_plan,
    table,
)


def test_request_with_only_names_is_stored_and_acknowledged(spark, tmp_path):
    requests = spark.createDataFrame(
        [('{"firstname":"Ada", "lastname":"Quill", "id":"x"}',)], "body string"
    )
    (response,) = ingestion.ingest(
        requests, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    ).collect()

    item = {
        "id": response.id,
        **dict.fromkeys(CUSTOMER_FIELDS, ""),
        "firstname": "Ada",
        "lastname": "Quill",
    }
    assert response.statusCode == 200 and re.fullmatch(UUID4, response.id)
    assert json.loads(response.response_body) == {
        "message": "Customer created",
        "item": item,
    }
    assert [
        row.asDict() for row in KeyedTable(spark, f"{tmp_path}/table").read().collect()
    ] == [item]


def test_every_request_is_stored_or_quarantined(spark, data_dir, tmp_path):
    requests = read_table(spark, data_dir, "api_requests")
    responses = ingestion.ingest(
        requests, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    records, rejects = (
        KeyedTable(spark, f"{tmp_path}/{name}").read()
        for name in ("table", "quarantine")
    )

    assert_matches_sql(
        responses.select("request_id", *CUSTOMER_FIELDS),
        ingestion_sql.REQUESTED_CUSTOMERS,
        data_dir,
    )
    assert_random_ids(records)
    acknowledged = [
        json.loads(row.response_body)["item"].values() for row in responses.collect()
    ]
    assert (
        to_multiset(acknowledged)
        == to_multiset(records)
        == to_multiset(responses.select("id", *CUSTOMER_FIELDS))
    )
    not_stored = requests.join(responses, "request_id", "left_anti")
    assert to_multiset(rejects.select("request_id", "body")) == to_multiset(
        not_stored.select("request_id", "body")
    )


def test_bodies_are_parsed_once_without_python_udf_or_shuffle(spark, awkward_dir):
    plan = physical_plan(
        accepted(parse_requests(read_table(spark, awkward_dir, "api_requests")))
    )
    assert plan.count("MapType") == 1
    assert not re.search("Python|Exchange", plan)


def test_validation_quarantines_each_rejected_request_once(spark, tmp_path):
    # Synthetic request bodies, intentionally invalid except for the first.
    rows = [(1, "{}"), (2, "{bad"), (2, "{bad"), (3, "[]"), (4, None)]
    ingestion.validate(
        spark.createDataFrame(rows, "request_id bigint, body string"), str(tmp_path)
    )
    expected = [(2, "malformed", "{bad"), (3, "not_object", "[]"), (4, "missing", None)]
    assert to_multiset(read_snapshot(spark, str(tmp_path))) == to_multiset(expected)


def test_replay_ingests_only_new_requests(spark, awkward_dir, tmp_path):
    requests = read_table(spark, awkward_dir, "api_requests")
    for batch in (requests.where("request_id < 20"), requests, requests):
        ingestion.ingest_replayable(
            batch, f"{tmp_path}/table", f"{tmp_path}/quarantine"
        )
    records, rejects = (
        KeyedTable(spark, f"{tmp_path}/{name}").read()
        for name in ("table", "quarantine")
    )

    assert_matches_sql(records, ingestion_sql.RECORDS_WITH_DERIVED_IDS, awkward_dir)
    processed_ids = records.select("request_id").union(rejects.select("request_id"))
    assert to_multiset(processed_ids) == to_multiset(
        requests.select("request_id").distinct()
    )


def test_merge_by_email_is_idempotent(spark, data_dir, tmp_path):
    requests = read_table(spark, data_dir, "api_requests")
    customers = create_stored_table(spark, data_dir)
    quarantine = KeyedTable(spark, str(tmp_path))
    merged = ingestion.merge_by_email(requests, customers.path, quarantine.path)

    assert_matches_sql(
        merged.drop("id"), ingestion_sql.MERGED_BY_EMAIL_WITHOUT_IDS, data_dir
    )
    assert_random_ids(merged.where("stored_id IS NULL"))
    assert merged.where("id <> stored_id").isEmpty()
    records = to_multiset(customers.read())
    rejects = to_multiset(quarantine.read())
    assert records == to_multiset(merged.drop("stored_id", "request_id"))
    without_email = requests.where("body = '{}'").selectExpr(
        "request_id", "received_at", "body", "'no_email'"
    )
    assert to_multiset(without_email.distinct()) <= rejects

    ingestion.merge_by_email(requests, customers.path, quarantine.path)
    assert (to_multiset(customers.read()), to_multiset(quarantine.read())) == (
        records,
        rejects,
    )
    assert spark.read.parquet(customers.live_folders()[-1]).isEmpty()


@pytest.mark.usefixtures("as_at_scale")
def test_merge_by_email_with_hot_key_splitting(spark, awkward_dir):
    merged = ingest_upsert_by_email(spark, awkward_dir)
    assert_matches_sql(
        merged.drop("id"), ingestion_sql.MERGED_BY_EMAIL_WITHOUT_IDS, awkward_dir
    )


@pytest.mark.usefixtures("as_at_scale")
def test_merge_by_email_does_not_reread_large_upsert(spark, awkward_dir, tmp_path):
    requests = read_table(spark, awkward_dir, "api_requests")
    customers = create_stored_table(spark, awkward_dir)
    merged = ingestion.merge_by_email(requests, customers.path, str(tmp_path))
    put_files = spark.read.parquet(customers.live_folders()[-1]).inputFiles()
    assert put_files and set(put_files).isdisjoint(merged.inputFiles())


def merge_city_requests(spark, base_dir, updates):
    """Merge one request per ``(email, city)``, and return the table's ``(stored_id, request_id, email, city)``."""
    bodies = [
        json.dumps(dict(zip(CUSTOMER_FIELDS, customer(email=email, city=city))))
        for email, city in updates
    ]
    log = [(n, 1, None, None, None, body) for n, body in enumerate([*bodies, None, ""])]
    merged = ingestion.merge_by_email(
        table(spark, "api_requests", log * 2),
        f"{base_dir}/table",
        f"{base_dir}/quarantine",
    )
    assert to_multiset(merged.drop("stored_id", "request_id")) == to_multiset(
        KeyedTable(spark, f"{base_dir}/table").read()
    )
    return to_multiset(merged.select("stored_id", "request_id", "email", "city"))


def write_stored_customers(spark, base_dir, records):
    rows = [
        (record_id, *customer(email=email, city=city))
        for record_id, email, city in records
    ]
    KeyedTable(spark, f"{base_dir}/table").replace(
        table(spark, "stored_customers", rows)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_merge_by_email_handles_null_and_empty_values(spark, tmp_path):
    # The email addresses are synthetic.
    stored = [
        ("a", "a@b.test", "A"),
        ("b", None, "B"),
        ("c", "", ""),
        (None, " D@b.test", "D"),
        ("e", "e@b.test", ""),
    ]
    write_stored_customers(spark, tmp_path, stored)
    updates = [
        ("a@b.test", "A"),
        ("d@b.test", "X"),
        ("e@b.test", None),
        ("f@b.test", "F"),
        (None, "X"),
        ("", "X"),
    ]
    merged_rows = [
        ("a", 0, *updates[0]),
        (None, 1, *updates[1]),
        ("e", 2, *updates[2]),
        (None, 3, *updates[3]),
    ]
    assert merge_city_requests(spark, tmp_path, updates) == to_multiset(
        [*merged_rows, ("b", None, None, "B"), ("c", None, "", "")]
    )


@pytest.mark.usefixtures("as_at_scale")
def test_merge_by_email_handles_duplicate_ids_in_target(spark, tmp_path):
    # The email addresses are synthetic.
    exact_duplicates = [("a", "a@b.test", "A")] * 2
    id_collisions = [
        ("b", "b@b.test", "B"),
        ("b", "b2@b.test", "B"),
        ("c", "c@b.test", "C"),
        ("c", "c2@b.test", "C"),
    ]
    write_stored_customers(spark, tmp_path, exact_duplicates + id_collisions)
    updates = [("a@b.test", "X"), ("b@b.test", "X"), ("c@b.test", "C")]
    expected = [
        ("a", 0, *updates[0]),
        ("b", 1, *updates[1]),
        ("c", 2, *updates[2]),
        ("c", None, "c2@b.test", "C"),
    ]
    assert merge_city_requests(spark, tmp_path, updates) == to_multiset(
        [expected[0], *expected]
    )
    assert merge_city_requests(spark, tmp_path, updates) == to_multiset(expected)


def test_new_customers_get_random_and_stable_ids(spark, awkward_dir):
    first_run = assign_uuid(spark, awkward_dir)
    second_run = assign_uuid(spark, awkward_dir)
    assert_random_ids(first_run.union(second_run))
    assert to_multiset(first_run.drop("id")) == to_multiset(second_run.drop("id"))
    assert_random_ids(materialize_once(spark, awkward_dir))


def test_applying_write_log_is_idempotent(spark, awkward_dir):
    writes = read_table(spark, awkward_dir, "store_writes")
    for job in (store.put_records, store.apply_writes):
        path = create_stored_table(spark, awkward_dir).path
        assert to_multiset(job(writes, path)) == to_multiset(job(writes, path))


def test_record_history_and_point_in_time_reads(spark):
    days = [datetime(2025, 3, day) for day in range(1, 7)]
    records = table(spark, "stored_customers", [("a", *customer(city="A", state="S"))])
    log = enumerate(
        [("update", "A"), ("update", ""), ("delete", None), ("update", None)], 1
    )
    writes = table(
        spark,
        "store_writes",
        [(-n, "a", days[n], kind, *customer(city=city)) for n, (kind, city) in log],
    )
    history = build_record_history(records, writes)

    assert to_multiset(
        history.select("version_no", "city", "state", "valid_from", "valid_to")
    ) == to_multiset(
        [
            (1, "A", "S", None, days[2]),
            (2, "", "S", days[2], days[3]),
            (3, None, None, days[4], None),
        ]
    )
    timestamps = [F.to_timestamp_ntz(F.lit(str(day))) for day in days]
    versions = [
        [row.version_no for row in records_as_of(history, as_of).collect()]
        for as_of in timestamps
    ]
    assert versions == [[1], [1], [2], [], [3], [3]]
    snapshots = [
        apply_writes_until(records, writes, as_of).select("city", "state")
        for as_of in timestamps[1:5]
    ]
    assert [snapshot.collect() for snapshot in snapshots] == [
        [("A", "S")],
        [("", "S")],
        [],
        [(None, None)],
    ]
    assert "Window" not in physical_plan(snapshots[0])


def test_deduplication_maps_removed_ids_to_surviving_id(spark, tmp_path):
    rows = [
        ("b", *customer()),
        ("a", *customer()),
        ("c", *customer()),
        ("d", *customer(city="")),
    ]
    customers = KeyedTable(spark, f"{tmp_path}/table")
    customers.replace(table(spark, "stored_customers", rows))

    for expected_count in (3, 1):
        deduplicated = store.remove_copies(spark, customers.path, f"{tmp_path}/map")
        assert to_multiset(deduplicated.select("id", "copy_count")) == to_multiset(
            [("a", expected_count), ("d", 1)]
        )
        assert to_multiset(customers.read()) == to_multiset([rows[1], rows[3]])
        assert to_multiset(KeyedTable(spark, f"{tmp_path}/map").read()) == to_multiset(
            [("b", "a"), ("c", "a")]
        )


def test_very_long_number_is_valid_json(spark):
    bodies = spark.createDataFrame([(f'{{"zipcode":{"7" * 1200}}}',)], "body string")
    assert parse_requests(bodies).select("verdict", "zipcode").first() == (
        "accepted",
        "7" * 1200,
    )
