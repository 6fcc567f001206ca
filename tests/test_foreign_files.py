"""Tests for delivering externally written CSV files: each row is either posted unchanged or reported."""

import csv

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import delivery, staging
from rosterflow.session import temporary_settings
from rosterflow.sources.csv_folder import read_csv, write_csv
from rosterflow.sources.parquet import read_snapshot
from rosterflow.streaming.delivery import deliver_continuously
from rosterflow.streaming.runner import FileStreamConfig
from tests.fake_endpoint import FakeEndpoint
from tests.support import to_multiset

ROWS = [('q"r,s', "00501"), ("back\\slash, too", None), ("é", 'a,"')]


@pytest.fixture
def fake(tmp_path):
    return FakeEndpoint(tmp_path, lambda *_: 200)


@pytest.fixture
def staged(tmp_path):
    (tmp_path / "staged").mkdir()
    return tmp_path / "staged"


def get_received_rows(fake, columns=("city", "zipcode")):
    assert all(tuple(request["row"]) == columns for request in fake.requests())
    return to_multiset(request["row"].values() for request in fake.requests())


@pytest.mark.parametrize("rows", [ROWS, [*ROWS, ("two\r\nlines", "and\nmore")]])
def test_delivers_csv_with_crlf_line_endings(spark, staged, fake, tmp_path, rows):
    with (staged / "export [1].csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows([("city", "zipcode"), *rows])
    delivery.deliver(spark, str(staged), fake.endpoint, f"{tmp_path}/out")
    assert get_received_rows(fake) == to_multiset(rows)
    stream_config = FileStreamConfig(str(staged), f"{tmp_path}/checkpoint")
    deliver_continuously(
        spark, stream_config, fake.endpoint, f"{tmp_path}/streamed", ["city", "zipcode"]
    ).awaitTermination()
    assert get_received_rows(fake) == to_multiset(rows * 2)


def test_delivers_spark_default_csv_dialect(spark, staged, fake, tmp_path):
    spark.createDataFrame(ROWS, "city string, zipcode string").write.csv(
        str(staged), "overwrite", header=True
    )
    delivery.deliver(spark, str(staged), fake.endpoint, f"{tmp_path}/out")
    assert get_received_rows(fake) == to_multiset(ROWS)


def test_partition_values_are_read_as_strings(spark, staged, fake, tmp_path):
    staging.stage_by_country(
        spark.createDataFrame([("A",), ("B",)], "country string"), str(staged)
    )
    delivery.deliver(spark, str(staged), fake.endpoint, f"{tmp_path}/out")
    assert get_received_rows(fake, ("country", "country_id")) == to_multiset(
        [("A", "1"), ("B", "2")]
    )


@pytest.mark.parametrize(
    "broken", ['a,"unclosed', 'a,"unclosed\nb,"twice', "one,too,many"]
)
def test_malformed_record_fails_delivery_before_any_request(
    spark, staged, fake, tmp_path, broken
):
    (staged / "rows.csv").write_text(
        "\n".join(["city,zipcode", "x,1", broken, *["y,2"] * 50])
    )
    with pytest.raises(Exception, match="unclosed quote|FAILED_READ_FILE"):
        delivery.deliver(spark, str(staged), fake.endpoint, f"{tmp_path}/out")
    assert not fake.requests()


def test_raw_delivery_uses_per_file_headers_and_quarantines_malformed_lines(
    spark, staged, fake, tmp_path
):
    (staged / "a.csv").write_bytes(
        b' \r\ncity,zipcode,city\r\n"q\\"r",1,x,y\r\n"open,2\r\ncity,zipcode,city\r\n""\r\n'
    )
    (staged / "b.csv").write_bytes(b'ci"ty\nlost\n')
    result = delivery.deliver_raw_files(
        spark, str(staged), fake.endpoint, f"{tmp_path}/out"
    )
    assert get_received_rows(fake) == to_multiset(
        [('q"r', "1"), (None, None)]
    ) and to_multiset(result.summary) == to_multiset([(2, 0, 2)])
    quarantine_df = read_snapshot(spark, f"{tmp_path}/out/quarantine").withColumn(
        "file_id", F.right("file_id", F.lit(5))
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [("a.csv", '"open,2', "broken_line"), ("b.csv", "lost", "broken_header")]
    )


def test_large_file_is_read_and_posted_across_multiple_partitions(
    spark, staged, tmp_path
):
    source_df = spark.range(2400).selectExpr(
        "string(id) AS row_id", "'a, \"b\"' AS city"
    )
    write_csv(source_df, str(staged), single_file=True)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        partitioned_df = read_csv(spark, str(staged))
        assert partitioned_df.select(
            F.spark_partition_id()
        ).distinct().count() > 3 and to_multiset(partitioned_df) == to_multiset(
            source_df
        )

    senders = [
        lambda endpoint: delivery.post_rows(
            read_csv(spark, str(staged)), endpoint
        ).collect(),
        lambda endpoint: delivery.send_and_forget(source_df.coalesce(1), endpoint),
        lambda endpoint: delivery.deliver_untracked(spark, str(staged), endpoint),
    ]
    for send in senders:
        fake = FakeEndpoint(tmp_path, lambda *_: 200)
        send(fake.endpoint)
        assert {request["partition"] for request in fake.requests()} == {0, 1, 2}


def test_resume_by_content_sends_only_undelivered_occurrences(spark, staged, tmp_path):
    rows = [ROWS[0]] * 3 + [("a", None), ("a", "")]
    results_dir = tmp_path / "results"
    write_csv(spark.createDataFrame(rows, "city string, zipcode string"), str(staged))
    previous_outcomes = [
        ("success", repr({"city": ROWS[0][0], "zipcode": "00501"}), "200")
    ]
    previous_outcomes += [("success", '{"city":"a","zipcode":null}', "200")] * 2
    previous_outcomes += [("failed", '{"city":"a","zipcode":""}', "500")]
    previous_outcomes_df = spark.createDataFrame(
        previous_outcomes, "status string, payload string, status_code string"
    )
    previous_outcomes_df.write.csv(str(results_dir), header=True)
    original_files = {file: file.read_bytes() for file in results_dir.glob("*.csv")}

    zipcode_required_fake = FakeEndpoint(
        tmp_path, lambda row, _: 200 if row["zipcode"] else 500
    )
    report_df = delivery.resume_by_content(
        spark, str(staged), str(results_dir), zipcode_required_fake.endpoint
    )
    expected = [
        (*ROWS[0], 3, 1, 2, "success"),
        ("a", None, 1, 2, 0, "skipped"),
        ("a", "", 1, 0, 1, "failed"),
    ]
    assert to_multiset(report_df) == to_multiset(expected)
    for pending_rows in ([("a", "")], []):
        fake = FakeEndpoint(tmp_path, lambda *_: 200)
        delivery.resume_by_content(spark, str(staged), str(results_dir), fake.endpoint)
        assert get_received_rows(fake) == to_multiset(pending_rows)
    assert all(file.read_bytes() == content for file, content in original_files.items())
