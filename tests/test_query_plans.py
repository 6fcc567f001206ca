"""Tests for column pruning, predicate pushdown and shuffle counts in physical plans."""

import re

import pytest

from rosterflow.queries import delivery, ingestion, staging
from tests.support import physical_plan


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (
            ingestion.row_to_json,
            {"request_id", "sender_id", "cross_origin", "languages", "body"},
            0,
        ),
        (
            ingestion.request_resends,
            {"request_id", "sender_id", "received_at", "body"},
            2,
        ),
        (
            delivery.classify_outcome,
            {"attempt_id", "row_id", "http_status", "error_text"},
            1,
        ),
        (delivery.delivery_failure_reasons, {"run_id", "status", "status_code"}, 2),
        (
            delivery.delivery_latency_quantiles,
            {"attempt_id", "run_id", "latency_ms"},
            2,
        ),
        (staging.row_count, set(), 1),
    ],
)
def test_column_pruning_and_shuffle_count(spark, awkward_dir, query, columns, shuffles):
    plan = physical_plan(query(spark, awkward_dir))
    assert (
        set(
            re.findall(
                r"(\w+)#\d+", "".join(re.findall(r"FileScan parquet \[.*?\]", plan))
            )
        )
        == columns
    )
    assert plan.count("Exchange") == shuffles


def test_filters_are_pushed_down_to_scan(spark, awkward_dir):
    assert "PushedFilters: [In(status" in physical_plan(
        delivery.delivery_failure_reasons(spark, awkward_dir)
    )


def test_country_id_assignment_avoids_hash_shuffle(spark, awkward_dir):
    assert "Exchange hashpartitioning" not in physical_plan(
        staging.dense_rank_id(spark, awkward_dir)
    )
