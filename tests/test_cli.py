"""CLI tests, including pipelines where each command reads the previous command's output."""

import json
from functools import partial

import pytest

from rosterflow import cli
from rosterflow.queries.targets import create_stored_table
from rosterflow.schemas import CUSTOMER_FIELDS
from rosterflow.sources.csv_folder import write_csv
from rosterflow.sources.endpoint import Endpoint
from rosterflow.sources.parquet import read_snapshot
from tests.fake_endpoint import URL, FakeEndpoint
from tests.support import to_multiset


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda line: cli.main(line.split())


@pytest.fixture
def answer_with(tmp_path, monkeypatch):
    def patch_endpoint(http_status):
        fake = FakeEndpoint(tmp_path, lambda *_: http_status)
        monkeypatch.setitem(
            cli._COMPOSITE_PARAM_TYPES,
            "endpoint",
            partial(Endpoint, open_session=fake.endpoint.open_session),
        )
        return fake

    return patch_endpoint


def test_seed_and_deliver(run, sample_dir, tmp_path, answer_with, capsys):
    fake = answer_with(200)
    run(
        f"seed {sample_dir}/word_lists.parquet {tmp_path}/staged --count 25 --random-seed 1"
    )
    run(f"deliver {tmp_path}/staged {URL} {tmp_path}/out --timeout 2.5")
    assert json.loads(capsys.readouterr().out) == {
        "success_count": 25,
        "failure_count": 0,
        "TotalCount": 25,
    }

    run(
        f"deliver-retrying {tmp_path}/staged {URL} {tmp_path}/paced --requests-per-second 500"
    )
    run(
        f"stream-deliver {tmp_path}/staged {tmp_path}/checkpoint {URL} {tmp_path}/streamed"
    )
    assert len(fake.requests()) == 75


def test_resume_and_migrate_outcomes_on_seeded_rows(
    run, spark, sample_dir, tmp_path, answer_with
):
    run(f"seed {sample_dir}/word_lists.parquet {tmp_path}/staged --count 25")
    answer_with(500)
    run(f"deliver {tmp_path}/staged {URL} {tmp_path}/out")
    fake = answer_with(200)
    for output_dir in ("out", "out", "fresh"):
        run(f"resume {tmp_path}/staged {URL} {tmp_path}/{output_dir}")
    assert len(fake.requests()) == 50
    run(f"migrate-outcomes {tmp_path}/out/results {tmp_path}/typed")
    migrated_df = read_snapshot(spark, f"{tmp_path}/typed").select(
        "status", "http_status", "payload_format"
    )
    assert to_multiset(migrated_df) == {
        ("failed", 500, "json"): 25,
        ("success", 200, "json"): 25,
    }


def test_commands_can_be_chained(run, spark, sample_dir, tmp_path, answer_with):
    run(f"screen-contacts {sample_dir}/staged_customers.parquet {tmp_path}/screened")
    run(f"type-rows {tmp_path}/screened/sendable {tmp_path}/checked")
    typed_df = (
        read_snapshot(spark, f"{tmp_path}/checked/typed").orderBy("row_id").limit(20)
    )
    write_csv(typed_df, f"{tmp_path}/staged")

    answer_with(500)
    run(f"deliver {tmp_path}/staged {URL} {tmp_path}/out")
    fake = answer_with(200)
    run(f"replay {tmp_path}/out/results {URL} {tmp_path}/replayed")
    assert to_multiset(
        request["row"].values() for request in fake.requests()
    ) == to_multiset(typed_df.select(*CUSTOMER_FIELDS).distinct())

    fake = answer_with(200)
    for _ in range(2):
        run(f"resume {tmp_path}/staged {URL} {tmp_path}/resumed")
    assert len(fake.requests()) == 20


@pytest.mark.parametrize(
    "line",
    [
        "stage {data}/new_customers.parquet {out} --by-country",
        "lookalikes {table} {out} --count 5",
        "migrate-outcomes {data}/delivery_outcomes.parquet {out}",
        "history {data}/stored_customers.parquet {data}/store_writes.parquet {out}",
        "remove-copies {table} {out}",
        "load {table} {out}-staging {out} --mode replace",
        "load-items {data}/store_export.parquet {out}-staging {out}",
        "dimensions {data}/warehouse_customers.parquet {out}",
        "master-records {table} {out}",
        "train-matcher {data}/match_labels.parquet {table} {out} --max-chance 1e-9",
    ],
)
def test_command_writes_output_files(run, spark, awkward_dir, tmp_path, line):
    run(
        line.format(
            data=awkward_dir,
            table=create_stored_table(spark, awkward_dir).path,
            out=tmp_path / "out",
        )
    )
    assert list((tmp_path / "out").rglob("part-*"))


def test_list_queries_prints_descriptions(capsys):
    cli.main(["list-queries"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("delivery_outages") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_queries_run_by_name(run, spark, awkward_dir, tmp_path):
    run(f"query row_count {awkward_dir} --output {tmp_path}/count")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/count")) == to_multiset([(180,)])
    with pytest.raises(ValueError, match="delivery_outages"):
        run(f"query nonsense {awkward_dir}")
