"""Tests that every query expressible in SQL matches its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterflow.queries import (
    delivery,
    delivery_sql,
    identity,
    identity_sql,
    ingestion,
    ingestion_sql,
    staging,
    staging_sql,
    store,
    store_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    staging.stage_customers_by_country: staging_sql.RANKED_NEW_CUSTOMERS,
    staging.csv_sink: staging_sql.RANKED_NEW_CUSTOMERS_AS_TEXT,
    staging.csv_round_trip: staging_sql.STORED_CUSTOMERS,
    staging.csv_scan: staging_sql.VALID_LINES,
    staging.staged_file_audit: staging_sql.FILE_AUDIT,
    staging.apply_schema: staging_sql.TYPED_ROWS,
    staging.validate_contacts: staging_sql.CONTACT_CHECKS,
    staging.dense_rank_id: staging_sql.COUNTRY_RANKS,
    staging.dense_rank_many_values: staging_sql.EMAIL_RANKS,
    staging.country_ids_extend: staging_sql.EXTENDED_REGISTRY,
    staging.country_id_drift: staging_sql.COUNTRY_ID_CONFLICTS,
    staging.customer_field_profile: staging_sql.FIELD_PROFILE,
    staging.row_count: staging_sql.STAGED_ROW_COUNT,
    staging.repartition_by_rows: staging_sql.STAGED_CUSTOMERS,
    delivery.payload_text: delivery_sql.STAGED_PAYLOADS,
    delivery.classify_outcome: delivery_sql.CLASSIFIED_ATTEMPTS,
    delivery.delivery_summary: delivery_sql.OUTCOME_COUNTS,
    delivery.outcomes_migrate: delivery_sql.TYPED_OUTCOMES,
    delivery.delivery_failure_reasons: delivery_sql.FAILURE_REASONS,
    delivery.delivery_store_reconcile: delivery_sql.STORE_RECONCILIATION,
    delivery.delivery_run_report: delivery_sql.RUN_REPORT,
    delivery.delivery_row_state: delivery_sql.ROW_STATES,
    delivery.delivery_outages: delivery_sql.OUTAGES,
    delivery.delivery_retry_yield: delivery_sql.RETRY_YIELD,
    ingestion.json_parse: ingestion_sql.BODY_ENTRIES,
    ingestion.project_defaults: ingestion_sql.REQUESTED_CUSTOMERS,
    ingestion.row_to_json: ingestion_sql.REQUESTS_AS_JSON,
    ingestion.response_envelope: ingestion_sql.ACKNOWLEDGEMENTS,
    ingestion.validate_requests: ingestion_sql.REQUEST_VERDICTS,
    ingestion.ingest_idempotent: ingestion_sql.RECORDS_WITH_DERIVED_IDS,
    ingestion.request_key_report: ingestion_sql.KEY_USAGE,
    ingestion.request_resends: ingestion_sql.RESENDS,
    ingestion.sender_quality_report: ingestion_sql.SENDER_QUALITY,
    ingestion.heavy_senders_estimate: ingestion_sql.HEAVY_SENDERS,
    store.keyed_scan: store_sql.STORED_RECORDS,
    store.keyed_put: store_sql.TABLE_AFTER_PUTS,
    store.keyed_apply_writes: store_sql.TABLE_AFTER_WRITES,
    store.keyed_history: store_sql.RECORD_VERSIONS,
    store.keyed_as_of: store_sql.TABLE_A_WEEK_EARLIER,
    store.keyed_scan_schema: store_sql.DISCOVERED_SCHEMA,
    store.duplicate_customers: store_sql.DEDUPLICATED_RECORDS,
    store.erase_deleted_customers: store_sql.ERASURE_RECEIPTS,
    identity.customer_identity_clusters: identity_sql.CONTACT_CLUSTERS,
    identity.customer_golden_records: identity_sql.GOLDEN_RECORDS,
}

# Queries that use a different code path when there are hot keys and no input is small enough to broadcast.
SKEW_SENSITIVE_QUERIES = [
    staging.csv_scan,
    staging.staged_file_audit,
    staging.stage_customers_by_country,
    staging.dense_rank_id,
    staging.dense_rank_many_values,
    staging.country_id_drift,
    delivery.delivery_outages,
    ingestion.request_resends,
    store.keyed_history,
    store.duplicate_customers,
    identity.customer_golden_records,
]


def compare(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Return a future for each selected query's comparison. They run concurrently, as one query leaves most cores idle."""
    selected = {
        test.callspec.params["query"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare, spark, query, data_dir) for query in selected
        }


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_sample_edge_case_and_empty_tables(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", SKEW_SENSITIVE_QUERIES)
@pytest.mark.usefixtures("as_at_scale")
def test_matches_sql_with_hot_key_splitting(spark, awkward_dir, query):
    compare(spark, query, awkward_dir)
