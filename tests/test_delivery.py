"""Tests for HTTP delivery: request counts per row, retries, rate limiting and recorded outcomes."""

import bisect
import json
import logging
import threading
import time
from collections import Counter, defaultdict
from datetime import datetime
from email.utils import formatdate
from types import SimpleNamespace

import pytest
import requests
from pyspark import TaskContext

from rosterflow.operators.attempts import LATENCY_QUANTILES, compute_latency_quantiles
from rosterflow.plans import delivery
from rosterflow.schemas import CUSTOMER_FIELDS, string_schema
from rosterflow.sources.csv_folder import read_csv, write_csv
from rosterflow.sources.endpoint import (
    SINGLE_ATTEMPT,
    Endpoint,
    AdaptiveRateLimiter,
    RetryPolicy,
    EndpointClient,
    parse_retry_after,
)
from rosterflow.sources.parquet import read_snapshot, read_table
from tests.fake_endpoint import URL, FakeEndpoint
from tests.support import to_multiset, list_csv_files, table

ROW_IDS = range(-60, 120)
NO_BACKOFF = RetryPolicy(first_wait_seconds=0)


@pytest.fixture
def staged(spark, awkward_dir):
    return read_table(spark, awkward_dir, "staged_customers")


@pytest.fixture
def staged_folder(staged, tmp_path):
    write_csv(staged, f"{tmp_path}/staged")
    return f"{tmp_path}/staged"


@pytest.mark.parametrize("single_file", [True, False])
def test_each_row_is_posted_once_and_recorded(
    spark, staged, staged_folder, tmp_path, single_file
):
    fake = FakeEndpoint(tmp_path)
    output_dir = f"{tmp_path}/out"
    result = delivery.deliver(
        spark,
        staged_folder,
        fake.endpoint,
        output_dir,
        single_file,
        rows_per_partition=60,
    )

    payloads_by_id = {
        int(row.row_id): row.asDict()
        for row in staged.to(string_schema(staged.columns)).collect()
    }
    failure_outcomes = {
        3: ("failed", 500, "500 endpoint error"),
        7: ("failed", None, "ReadTimeout: read timed out"),
    }
    outcomes = result.outcomes.collect()
    expected = [
        (str(n), *failure_outcomes.get(n % 10, ("success", 200, "200")))
        for n in ROW_IDS
    ]
    assert to_multiset(result.outcomes.drop("run_id", "payload")) == to_multiset(
        expected
    )
    assert all(
        json.loads(row.payload) == payloads_by_id[int(row.row_id)] for row in outcomes
    )
    assert to_multiset(result.summary) == to_multiset([(144, 36, 180)])

    assert fake.posts_per_row() == Counter(ROW_IDS)
    assert all(
        request["row"] == payloads_by_id[int(request["row"]["row_id"])]
        for request in fake.requests()
    )
    assert {tuple(request["call"]) for request in fake.requests()} == {
        ("POST", URL, "application/json", 10)
    }
    assert Counter(request["partition"] for request in fake.requests()) == {
        0: 60,
        1: 60,
        2: 60,
    }
    assert len(list_csv_files(tmp_path / "out/results")) == (1 if single_file else 3)
    assert [file.read_text() for file in list_csv_files(tmp_path / "out/counts")] == [
        "success_count,failure_count,TotalCount\n144,36,180\n"
    ]


def test_task_retry_resends_only_its_partition_without_duplicate_outcomes(
    spark, staged_folder, tmp_path
):
    def fail_task_once(row, _):
        if row["row_id"] == "50" and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return 200

    fake = FakeEndpoint(tmp_path, fail_task_once)
    result = delivery.deliver(
        spark, staged_folder, fake.endpoint, f"{tmp_path}/out", rows_per_partition=60
    )
    post_counts = fake.posts_per_row()
    duplicate_requests = [
        request
        for request in fake.requests()
        if post_counts[int(request["row"]["row_id"])] > 1
    ]
    assert len({request["partition"] for request in duplicate_requests}) == 1
    assert to_multiset(result.summary) == to_multiset([(180, 0, 180)])


def test_empty_input_reports_zero_counts_and_overwrites_output(
    spark, staged, staged_folder, tmp_path
):
    endpoint = FakeEndpoint(tmp_path).endpoint
    delivery.deliver(spark, staged_folder, endpoint, f"{tmp_path}/out")
    write_csv(staged.limit(0), staged_folder)
    assert to_multiset(
        delivery.deliver(spark, staged_folder, endpoint, f"{tmp_path}/out").summary
    ) == to_multiset([(0, 0, 0)])
    assert read_csv(spark, f"{tmp_path}/out/results").count() == 0


def test_rejects_output_path_overlapping_input(spark, staged_folder, tmp_path):
    fake = FakeEndpoint(tmp_path)
    with pytest.raises(ValueError, match="outside"):
        delivery.deliver(spark, staged_folder, fake.endpoint, staged_folder)
    assert not fake.requests()


def test_untracked_delivery_continues_after_failures(spark, staged_folder, tmp_path):
    fake = FakeEndpoint(tmp_path)
    delivery.deliver_untracked(spark, staged_folder, fake.endpoint)
    assert fake.posts_per_row() == Counter(ROW_IDS)


def test_failures_are_logged_without_payloads(caplog):
    session = SimpleNamespace(post=lambda *_, **__: SimpleNamespace(status_code=500))
    with caplog.at_level(logging.DEBUG, "rosterflow"):
        EndpointClient(session, Endpoint(URL), SINGLE_ATTEMPT, None).post_all(
            ['{"email":"made-up@b.test"}']
        )
    assert "500" in caplog.text and "made-up" not in caplog.text


def test_concurrent_requests_return_responses_in_input_order():
    barrier = threading.Barrier(4, timeout=10)

    def post(url, data, **_):
        barrier.wait()
        return SimpleNamespace(status_code=int(data))

    client = EndpointClient(
        SimpleNamespace(post=post),
        Endpoint(URL, in_flight=4),
        SINGLE_ATTEMPT,
        AdaptiveRateLimiter(1000),
    )
    status_codes = list(range(200, 208))
    assert [
        response.http_status
        for response in client.post_all([str(code) for code in status_codes])
    ] == status_codes


def test_only_timeouts_throttling_and_server_errors_are_retried(
    spark, staged, tmp_path
):
    def respond(row, attempt_no):
        responses = [
            [200],
            [503, 200],
            [429, 429, 200],
            [400],
            [requests.Timeout()] * 3,
            [requests.ConnectionError()],
        ]
        response = responses[row["row_id"] % 6][attempt_no - 1]
        if isinstance(response, Exception):
            raise response
        return response

    fake = FakeEndpoint(tmp_path, respond)
    outcomes_df = delivery.deliver_retrying(
        staged, fake.endpoint, f"{tmp_path}/out", NO_BACKOFF
    )

    expected_outcomes = [("success", 200, n) for n in (1, 2, 3)] + [
        ("failed", 400, 1),
        ("failed", None, 3),
        ("failed", None, 1),
    ]
    assert to_multiset(
        outcomes_df.select("row_id", "status", "http_status", "attempt_count")
    ) == to_multiset((n, *expected_outcomes[n % 6]) for n in ROW_IDS)
    assert fake.posts_per_row() == {n: expected_outcomes[n % 6][2] for n in ROW_IDS}
    undelivered = read_snapshot(spark, f"{tmp_path}/out/undelivered").collect()
    assert sorted(json.loads(row.payload)["row_id"] for row in undelivered) == [
        n for n in ROW_IDS if n % 6 >= 3
    ]


def test_exponential_backoff_is_capped():
    assert [
        RetryPolicy(9, 1, 5).wait_before(attempt_no) for attempt_no in range(2, 6)
    ] == [1, 2, 4, 5]


@pytest.mark.parametrize("rows_per_task", [20, 1000])
def test_delivers_all_rows_within_rate_limit(spark, staged, tmp_path, rows_per_task):
    fake = FakeEndpoint(
        tmp_path,
        lambda row, attempt_no: (
            429 if row["row_id"] % 60 == 0 and attempt_no == 1 else 200
        ),
    )
    delivery.deliver_paced(
        staged, fake.endpoint, f"{tmp_path}/out", 100, 4, NO_BACKOFF, rows_per_task
    )

    outcomes_df = read_snapshot(spark, f"{tmp_path}/out/outcomes")
    assert to_multiset(outcomes_df.select("row_id", "status")) == to_multiset(
        (n, "success") for n in ROW_IDS
    )
    timestamps = sorted(request["at"] for request in fake.requests())
    assert len(timestamps) == len(ROW_IDS) + 3
    assert (
        max(
            bisect.bisect_left(timestamps, sent_at + 1) - index
            for index, sent_at in enumerate(timestamps)
        )
        <= 100 + 4
    )


def test_total_request_rate_drops_when_shared_quota_is_exhausted(
    spark, staged, tmp_path
):
    counter_file = tmp_path / "tally"
    quota_marker = tmp_path / "exhausted"

    def respond(*_):
        """Return HTTP 429 for 0.4 seconds once the request count across all tasks reaches 90."""
        with counter_file.open("ab", buffering=0) as file:
            file.write(b".")
            if file.tell() == 90:
                quota_marker.touch()
        return (
            429
            if quota_marker.exists()
            and time.time() < quota_marker.stat().st_mtime + 0.4
            else 200
        )

    fake = FakeEndpoint(tmp_path, respond, {"Retry-After": "0.5"})
    outcomes_df = delivery.deliver_paced(
        staged, fake.endpoint, f"{tmp_path}/out", 60, 2, NO_BACKOFF
    )
    assert to_multiset(outcomes_df.select("status", "attempt_count")) == {
        ("success", 1): 178,
        ("success", 2): 2,
    }
    requests_per_window = Counter(
        (request["at"] - quota_marker.stat().st_mtime) // 0.5
        for request in fake.requests()
    )
    assert (
        requests_per_window[0] <= 4
        and requests_per_window[1] < 0.8 * requests_per_window[-1]
    )


def test_parses_retry_after_as_seconds_or_http_date():
    headers = ["7", formatdate(time.time() + 100, usegmt=True), "-1", "soon", None]
    assert [parse_retry_after(header) for header in headers] == [
        7,
        pytest.approx(100, abs=2),
        0,
        0,
        0,
    ]


def test_rate_limiter_halves_rate_when_throttled_and_recovers():
    delays = []
    rate_limiter = AdaptiveRateLimiter(
        10, clock=lambda: sum(delays), sleep=delays.append
    )
    for http_status in [200, 429, 429, *[200] * 60]:
        rate_limiter.adapt(http_status)
        rate_limiter.wait_for_turn()
    assert delays[:3] == pytest.approx([0.1, 0.2, 0.4])
    assert delays[3] < delays[2] and delays[-1] == pytest.approx(0.1)


def test_resume_skips_successes_in_attempt_log_and_saved_outcomes(
    spark, staged, tmp_path
):
    sent_at = datetime(2025, 3, 1)
    responses = [(0, 200, None), (0, 500, None), (1, 200, ""), (999, 200, None)]
    attempt_rows = [
        (attempt_id, 9, row_id, sent_at, 1, *response)
        for attempt_id, (row_id, *response) in enumerate(responses)
    ]
    attempts_df = table(spark, "send_attempts", attempt_rows + attempt_rows)
    outcomes_dir = tmp_path / "outcomes"

    def fail_job_midway(row, _):
        """On row 50, wait for the other tasks to finish and then fail the job."""
        if row["row_id"] == 50:
            deadline = time.monotonic() + 30
            while (
                len(list(outcomes_dir.glob("*/part-*.parquet"))) < 2
                and time.monotonic() < deadline
            ):
                time.sleep(0.05)
            raise RuntimeError("stopped")
        return 200

    failing_fake = FakeEndpoint(tmp_path, fail_job_midway)
    with pytest.raises(Exception, match="stopped"):
        delivery.resume(
            staged,
            attempts_df,
            failing_fake.endpoint,
            str(outcomes_dir),
            rows_per_partition=60,
        )
    recorded_ids = {
        row.row_id for row in spark.read.parquet(str(outcomes_dir)).collect()
    }
    assert len(recorded_ids) > 100 and 0 not in failing_fake.posts_per_row()

    fake = FakeEndpoint(tmp_path, lambda *_: 200)
    report_df = delivery.resume(staged, attempts_df, fake.endpoint, str(outcomes_dir))
    delivered_ids = recorded_ids | {0}
    assert fake.posts_per_row() == Counter(set(ROW_IDS) - delivered_ids)
    assert to_multiset(report_df) == to_multiset(
        (
            n,
            *(("skipped", None) if n in delivered_ids else ("success", 200)),
            {0: 2, 1: 1}.get(n, 0),
        )
        for n in ROW_IDS
    )


def test_replay_posts_each_undelivered_customer_once(spark, tmp_path):
    previous_outcomes = [
        (1, 1, "failure", "{'city': 'A', 'country_id': '1'}", "500"),
        (2, 2, "failed", '{"city":"A","state":"","country_id":"2"}', "500"),
        (3, 2, None, '{"city":"A"}', None),
        (4, 1, "failed", '{"city":"B"}', "500"),
        (5, 2, "success", "{'city': 'B'}", "200"),
        (6, 2, "failed", "{'city': 'made up and cut sho", "500"),
    ]
    fake = FakeEndpoint(tmp_path, lambda *_: 200)
    outcomes_df = delivery.replay_failed(
        table(spark, "delivery_outcomes", previous_outcomes),
        fake.endpoint,
        f"{tmp_path}/out",
    )

    assert to_multiset(
        outcomes_df.select("outcome_id", "city", "earlier_failures", "status")
    ) == to_multiset([(2, "A", 2, "success")])
    assert [request["row"] for request in fake.requests()] == [
        {**dict.fromkeys(CUSTOMER_FIELDS, ""), "city": "A"}
    ]
    assert to_multiset(
        read_snapshot(spark, f"{tmp_path}/out/quarantine")
    ) == to_multiset(previous_outcomes[-1:])


def test_latency_quantiles_are_within_rank_tolerance(spark, data_dir):
    logged_df = read_table(spark, data_dir, "send_attempts")
    large_run_df = spark.range(200_000).selectExpr(
        "-1 - id", "-1", "abs(hash(id) % 20000)"
    )
    attempts_df = logged_df.select("attempt_id", "run_id", "latency_ms").union(
        large_run_df
    )
    latencies_by_run = defaultdict(list)
    for _, run_id, latency in sorted(
        set(attempts_df.dropna().collect()), key=lambda row: row.latency_ms
    ):
        latencies_by_run[run_id].append(latency)

    rows = compute_latency_quantiles(attempts_df).collect()
    expected = [
        (run_id, len(values), sum(ms >= 10_000 for ms in values), values[-1])
        for run_id, values in latencies_by_run.items()
    ]
    assert to_multiset(
        (row.run_id, row.attempt_count, row.slow_count, row.max_ms) for row in rows
    ) == to_multiset(expected)
    for row in rows:
        values, rank_tolerance = (
            latencies_by_run[row.run_id],
            0.001 * row.attempt_count + 1,
        )
        for name, quantile in LATENCY_QUANTILES.items():
            min_rank = values.index(row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )
