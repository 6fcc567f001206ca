"""Tests that streaming output matches batch output despite late data, duplicates, restarts and micro-batch replay."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rosterflow.operators.attempts import health_windows
from rosterflow.operators.request_reports import hourly_traffic
from rosterflow.queries import ingestion_sql
from rosterflow.queries.shared_sql import ACCEPTED_REQUESTS, FIELDS
from rosterflow.session import temporary_settings
from rosterflow.sources.csv_folder import write_csv
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.parquet import read_table
from rosterflow.streaming.delivery import deliver_continuously
from rosterflow.streaming.ingestion import (
    ingest_continuously,
    ingest_each_customer_once,
)
from rosterflow.streaming.monitoring import monitor_deliveries, monitor_traffic
from rosterflow.streaming.runner import FileStreamConfig
from tests.fake_endpoint import FakeEndpoint
from tests.support import assert_matches_sql, assert_random_ids, to_multiset

REJECTED_REQUESTS = f"SELECT request_id, body FROM api_requests ANTI JOIN ({ACCEPTED_REQUESTS}) USING (request_id)"


class CrashBeforeCommitFeed(FileStreamConfig):
    """Fail the query after processing a micro-batch but before its checkpoint commit, forcing a replay on restart."""

    def start(self, stream_df, process_batch):
        def process_batch_and_fail(batch_df, batch_marker):
            process_batch(batch_df, batch_marker)
            raise InterruptedError("stopped")

        return super().start(stream_df, process_batch_and_fail)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Yield a runner that streams a table as three files, with a crash in the second batch and an idle final run."""

    def run(
        table_name,
        start_query,
        write_source=lambda df, path: df.write.parquet(path),
        after_batch=lambda: None,
    ):
        write_source(
            read_table(spark, awkward_dir, table_name).repartition(3),
            f"{tmp_path}/parts",
        )
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        stream_paths = (str(input_dir), f"{tmp_path}/checkpoint")
        for batch_index, part_file in enumerate(
            sorted((tmp_path / "parts").glob("part-*"))
        ):
            (input_dir / part_file.name).write_bytes(part_file.read_bytes())
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_query(CrashBeforeCommitFeed(*stream_paths)).awaitTermination()
            start_query(FileStreamConfig(*stream_paths)).awaitTermination()
            after_batch()
        start_query(FileStreamConfig(*stream_paths)).awaitTermination()

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/target")


@pytest.fixture
def quarantine(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/quarantine")


def test_ingestion_is_exactly_once(spark, replay, target, quarantine, awkward_dir):
    snapshots = []
    replay(
        "api_requests",
        lambda config: ingest_continuously(spark, config, target.path, quarantine.path),
        after_batch=lambda: snapshots.append(to_multiset(target.read())),
    )
    assert snapshots[0] < snapshots[1] < snapshots[2] == to_multiset(target.read())
    assert_matches_sql(
        target.read().drop("id"), ingestion_sql.REQUESTED_CUSTOMERS, awkward_dir
    )
    assert_random_ids(target.read())
    assert_matches_sql(
        quarantine.read().drop("verdict"), REJECTED_REQUESTS, awkward_dir
    )


def test_ingestion_deduplicates_customers_with_stable_ids(
    spark, replay, target, quarantine, awkward_dir
):
    snapshots = []
    replay(
        "api_requests",
        lambda config: ingest_each_customer_once(
            spark, config, target.path, quarantine.path
        ),
        after_batch=lambda: snapshots.append(
            to_multiset(target.read().drop("first_received_at"))
        ),
    )
    assert snapshots[0] < snapshots[1] < snapshots[2]
    first_received_sql = f"SELECT {FIELDS}, min(received_at) AS first_received_at FROM ({ACCEPTED_REQUESTS}) GROUP BY ALL"
    assert_matches_sql(target.read().drop("id"), first_received_sql, awkward_dir)
    assert_random_ids(target.read())
    assert_matches_sql(
        quarantine.read().drop("verdict"),
        f"SELECT DISTINCT * FROM ({REJECTED_REQUESTS})",
        awkward_dir,
    )


def test_delivery_posts_each_row_once_and_updates_counts(spark, replay, tmp_path):
    fake_api, totals = FakeEndpoint(tmp_path), []
    outcomes, counts = (
        KeyedTable(spark, f"{tmp_path}/out/{name}") for name in ("outcomes", "counts")
    )
    replay(
        "staged_customers",
        lambda config: deliver_continuously(
            spark, config, fake_api.endpoint, f"{tmp_path}/out"
        ),
        write_source=write_csv,
        after_batch=lambda: totals.append(counts.read().first().TotalCount),
    )
    row_ids = range(-60, 120)
    assert fake_api.posts_per_row() == Counter(row_ids)
    assert to_multiset(
        outcomes.read().select(
            "row_id", "status", F.get_json_object("payload", "$.row_id")
        )
    ) == to_multiset(
        (str(row_id), "failed" if row_id % 10 in (3, 7) else "success", str(row_id))
        for row_id in row_ids
    )
    assert totals == [60, 120, 180] and to_multiset(counts.read()) == to_multiset(
        [(144, 36, 180)]
    )


@pytest.mark.parametrize(
    ("table", "monitor", "report"),
    [
        ("send_attempts", monitor_deliveries, health_windows),
        ("api_requests", monitor_traffic, hourly_traffic),
    ],
)
def test_monitors_update_window_aggregates_for_late_data(
    spark, replay, target, awkward_dir, table, monitor, report
):
    replay(table, lambda config: monitor(spark, config, target.path))
    assert to_multiset(target.read()) == to_multiset(
        report(read_table(spark, awkward_dir, table))
    )
