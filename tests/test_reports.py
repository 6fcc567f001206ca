"""Boundary tests for the reports, using small inputs and hand-computed expected values."""

from datetime import datetime, timedelta

from rosterflow.operators import attempts, outcomes, request_reports, warehouse_reports
from rosterflow.operators.staged_files import audit_files
from tests.support import to_multiset, customer, table


def at(seconds: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(seconds=seconds)


def create_attempt_log(spark, rows):
    """Build an attempt log from ``(run_id, row_id, seconds, http_status)`` tuples, logging each entry twice."""
    log = [
        (n, run_id, row_id, at(seconds), 10, code, None)
        for n, (run_id, row_id, seconds, code) in enumerate(rows)
    ]
    return table(spark, "send_attempts", log + log)


def create_request_log(spark, rows):
    """Build a request log from ``(sender_id, seconds, body)`` tuples, logging each entry twice."""
    log = [
        (n, sender_id, at(seconds), None, None, body)
        for n, (sender_id, seconds, body) in enumerate(rows)
    ]
    return table(spark, "api_requests", log + log)


def test_outage_requires_five_consecutive_failures(spark):
    codes = [*[500] * 4, 200, *[500] * 5, 200, *[None] * 5]
    log = create_attempt_log(
        spark, [(1, n // 2, n, code) for n, code in enumerate(codes)]
    )
    expected = [(1, 5, at(5), at(9), at(10), 5, 3), (1, 11, at(11), at(15), None, 5, 3)]
    assert to_multiset(attempts.find_outages(log)) == to_multiset(expected)


def test_alert_requires_five_failures_and_failure_rate_above_20_percent(spark):
    runs = {1: (20, 5), 2: (19, 5), 3: (0, 4)}
    rows = [
        (run, 0, 299, code)
        for run, (successes, failures) in runs.items()
        for code in [200] * successes + [500] * failures
    ]
    windows = attempts.health_windows(
        create_attempt_log(spark, [*rows, (3, 0, 300, 500)])
    ).drop("max_latency_ms")
    assert to_multiset(windows) == to_multiset(
        [
            (1, at(0), 20, 5, False),
            (2, at(0), 19, 5, True),
            (3, at(0), 0, 4, False),
            (3, at(300), 0, 1, False),
        ]
    )


def test_run_summary_row_states_and_retry_yield(spark):
    rows = [
        (1, 1, 0, 500),
        (1, 1, 60, 200),
        (1, 2, 119, 200),
        (1, 2, 120, 201),
        (1, 3, 179, 400),
        (1, 9, 180, 399),
    ]
    log = create_attempt_log(spark, rows)
    staged = spark.range(1, 5).toDF("row_id")
    # The second and third minutes tie, so the earlier one is reported as the peak.
    assert to_multiset(attempts.summarize_runs(log)) == to_multiset(
        [(1, 4, 2, 4, at(0), at(180), 10.0, at(60), 2)]
    )
    assert to_multiset(attempts.classify_row_states(staged, log)) == to_multiset(
        [
            (1, "delivered", 2, 1, at(60), 200),
            (2, "duplicated", 2, 2, at(119), 201),
            (3, "failed", 1, 0, None, 400),
            (4, "unsent", 0, 0, None, None),
            (9, "unknown_row", 1, 1, at(180), 399),
        ]
    )
    assert to_multiset(attempts.compute_retry_yield(log)) == to_multiset(
        [(1, 4, 2, 0.5), (2, 1, 1, 1.0)]
    )


def test_resend_is_at_most_ten_minutes_after_previous_identical_request(spark):
    log = create_request_log(
        spark,
        [
            (1, 0, "a"),
            (1, 600, "a"),
            (1, 1200, "a"),
            (1, 1800.001, "a"),
            (2, 1, "a"),
            (1, 2, "b"),
        ],
    )
    assert to_multiset(request_reports.find_resends(log)) == to_multiset(
        [(1, 1, 0, 1, 600_000), (2, 1, 0, 2, 600_000)]
    )


def test_key_usage_sender_quality_and_hourly_traffic(spark):
    # Synthetic request bodies, one of them intentionally malformed.
    log = create_request_log(
        spark,
        [
            (1, 0, '{"email":"x"}'),
            (1, 3599, "{"),
            (2, 3600, '{"email":1,"email":"","Zip":[]}'),
        ],
    )
    assert to_multiset(request_reports.summarize_key_usage(log)) == to_multiset(
        [
            ("email", "string", True, 2, 2, at(0), at(3600)),
            ("Zip", "array", False, 1, 1, at(3600), at(3600)),
        ]
    )
    assert to_multiset(request_reports.summarize_sender_quality(log)) == to_multiset(
        [(1, 2, 1, 0, 1), (2, 1, 0, 1, 0)]
    )
    assert to_multiset(request_reports.hourly_traffic(log)) == to_multiset(
        [(1, at(0), 2, 1, 14), (2, at(3600), 1, 0, 31)]
    )


def test_failure_reasons(spark):
    messages = ["500 endpoint error", "500", "Read Timed Out", "5000 bytes lost", None]
    rows = [
        (n, 1, "failure" if n else "failed", None, message)
        for n, message in enumerate(messages)
    ]
    report = outcomes.count_failure_reasons(
        table(spark, "delivery_outcomes", [*rows, (9, 1, "success", None, "200")])
    )
    expected = [
        (1, "http_500", 2, 0.4),
        *((1, reason, 1, 0.2) for reason in ("timeout", "transport", "unknown")),
    ]
    assert to_multiset(report) == to_multiset(expected)


def test_store_reconciliation_reports_each_verdict(spark):
    deliveries = [
        (city, status) for city in range(4) for status in ("success", "failed")
    ]
    outcome_rows = [
        (n, 1, status, f'{{"city":"{city}"}}', None)
        for n, (city, status) in enumerate(deliveries)
    ]
    stored_rows = [
        (f"{city}{n}", "", "", "", "", str(city), "", "", "")
        for city in range(4)
        for n in range(city)
    ]
    report = outcomes.reconcile_with_store(
        table(spark, "delivery_outcomes", outcome_rows),
        table(spark, "stored_customers", stored_rows),
    )
    verdicts = ["lost", "matched", "stored_despite_failure", "surplus"]
    assert to_multiset(report) == to_multiset(
        (2 * count, 2, 1, count, verdict) for count, verdict in enumerate(verdicts)
    )


def test_file_audit_counts_each_line_type(spark):
    files = {
        1: [" ", "a,b", "1,2", "a,b", "1", "1,2,3", '"1,2'],
        2: ['"a",b', '"1\\"",'],
        3: ["b,a"],
    }
    lines = [
        (file_id, line_no, text)
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    assert to_multiset(
        audit_files(table(spark, "staged_lines", lines), ["a", "b"])
    ) == to_multiset(
        [
            (1, True, 4, 1, 1, 1, 1, 1, False),
            (2, True, 1, 0, 0, 0, 0, 0, True),
            (3, False, 0, 0, 0, 0, 0, 0, False),
        ]
    )


def test_warehouse_load_changes_reconciliation_and_geo_rollup(spark):
    cities = [
        ("a", "X", 0),
        ("b", "X", 0),
        ("c", "X", 0),
        ("a", "X", 9),
        ("b", "Y", 9),
        ("d", None, 9),
    ]
    rows = [
        (
            key,
            *customer(city=city, country="C", email=" E" if key == "a" else "e"),
            at(t),
        )
        for key, city, t in cities
    ]
    loads = table(spark, "warehouse_customers", rows)
    stored = table(
        spark,
        "stored_customers",
        [rows[0][:-1], rows[1][:-1], rows[5][:-1], ("e", *customer())],
    )

    assert to_multiset(warehouse_reports.count_load_changes(loads)) == to_multiset(
        [(at(0), 3, 3, 0, 0, 0), (at(9), 3, 1, 1, 1, 1)]
    )
    assert to_multiset(
        warehouse_reports.reconcile_with_warehouse(stored, loads)
    ) == to_multiset(
        [
            ("a", "duplicated", "", 2),
            ("b", "stale", "city", 2),
            ("c", "orphan", "", 1),
            ("e", "missing", "", 0),
        ]
    )
    assert to_multiset(
        warehouse_reports.geo_rollup(loads).drop("state")
    ) == to_multiset(
        [
            *(
                ("city", "C", city, count, 1)
                for city, count in (("X", 2), ("Y", 1), (None, 1))
            ),
            *((level, "C", None, 4, 1) for level in ("state", "country")),
            ("total", None, None, 4, 1),
        ]
    )
