"""Tests for loading both warehouse types and for the end-to-end warehouse pipeline."""

import json
from collections import defaultdict

import pytest
from rosterflow.operators.warehouse_reports import estimate_distinct_emails
from rosterflow.sources.parquet import read_table, write_snapshot
from tests.support import to_multiset, table


@pytest.fixture
def stored(spark, awkward_dir):
    return read_table(spark, awkward_dir, "stored_customers")


@pytest.fixture
def loads(spark, awkward_dir):
    return read_table(spark, awkward_dir, "warehouse_customers")


def test_distinct_email_estimates_are_within_five_percent(spark, data_dir):
    high_cardinality_df = spark.range(150_000).selectExpr(
        "'Many' AS country", "concat(id % 100000, '@b.test') AS email"
    )
    customers_df = (
        read_table(spark, data_dir, "warehouse_customers")
        .select("country", "email")
        .union(high_cardinality_df)
    )
    emails_by_group = defaultdict(list)
    for country, email in customers_df.collect():
        for group_key in ((False, country), (True, None)):
            emails_by_group[group_key].append((email or "").strip(" ").lower())

    rows = estimate_distinct_emails(customers_df).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*group_key, len(emails)) for group_key, emails in emails_by_group.items()
    )
    for row in rows:
        exact_count = len(set(emails_by_group[row.is_total, row.country]) - {""})
        assert abs(row.email_estimate - exact_count) <= 0.05 * exact_count
    assert to_multiset(estimate_distinct_emails(customers_df.limit(0))) == to_multiset(
        [(True, None, 0, 0)]
    )
