"""Tests for CSV I/O, scratch storage and overwrite protection for directories that are not job output."""

import csv
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rosterflow import folders
from rosterflow.functions.ids import random_id
from rosterflow.plans.staging import stage, stage_by_country
from rosterflow.scratch import materialize, scratch_path, workspace
from rosterflow.sources.csv_folder import read_csv, write_csv, write_csv_with_layout
from rosterflow.sources.parquet import (
    read_snapshot,
    write_snapshot,
    write_snapshot_in_batches,
)
from tests.awkward_tables import TEXTS
from tests.support import to_multiset, list_csv_files


@pytest.mark.parametrize("single_file", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, single_file):
    # Synthetic values built from characters that commonly break CSV parsing.
    rng = random.Random(5)
    fragments = [
        *"\",\\\n\r \t#'aN\x00\x1a\x85",
        "\r\n",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
        "🌿",
    ]
    values = [
        None,
        *TEXTS,
        "long," * 50_000,
        *("".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(5000)),
    ]
    rows = [("a", "b"), (None, None), ("", ""), *zip(values, reversed(values))]
    export_dir = tmp_path / "export"

    write_csv(
        spark.createDataFrame([("of an earlier export",)], "old string"),
        str(export_dir),
    )
    write_csv(
        spark.createDataFrame(rows, "a string, b string").repartition(3),
        str(export_dir),
        single_file,
    )

    assert len(list_csv_files(export_dir)) == (1 if single_file else 3)
    assert read_csv(spark, str(export_dir)).dtypes == [("a", "string"), ("b", "string")]
    assert to_multiset(read_csv(spark, str(export_dir))) == to_multiset(rows)
    assert read_csv(spark, str(export_dir)).count() == len(rows)


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.parametrize("line_breaks", [[], ["\n", "\r\n"]])
def test_csv_round_trip_with_recorded_layout_preserves_values(
    spark, tmp_path, single_file, line_breaks
):
    # Synthetic values built from characters that commonly break CSV parsing.
    rng = random.Random(7)
    fragments = [
        *"\",\\\r \t#'a\x00\x85",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
        *line_breaks,
    ]
    values = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(2000)),
    ]
    rows = [
        (None, None, None),
        *[(7, "x", "x")] * 2,
        *zip(range(len(values)), values, reversed(values)),
    ]
    source_df = spark.createDataFrame(rows, "n int, `a.b` string, `c,d` string")

    layout = write_csv_with_layout(source_df, str(tmp_path), single_file)
    assert (layout.row_count, layout.spans_lines) == (len(rows), bool(line_breaks))
    recorded_layout_df = read_csv(spark, str(tmp_path), layout=layout)
    inferred_layout_df = read_csv(spark, str(tmp_path))
    assert recorded_layout_df.dtypes == inferred_layout_df.dtypes
    assert (
        to_multiset(recorded_layout_df)
        == to_multiset(inferred_layout_df)
        == to_multiset(source_df.withColumn("n", F.col("n").cast("string")))
    )


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.parametrize("condition", ["false", "id < 0"])
def test_records_layout_for_empty_dataframe(spark, tmp_path, single_file, condition):
    layout = write_csv_with_layout(
        spark.range(5).where(condition).repartition(2), str(tmp_path), single_file
    )
    assert (layout.header, layout.row_count) == (["id"], 0)
    assert read_csv(spark, str(tmp_path), layout=layout).isEmpty()


def test_output_is_readable_by_python_csv_module(spark, tmp_path):
    rows = [[text, "x"] for text in TEXTS]
    write_csv(
        spark.createDataFrame(rows, "a string, b string"),
        str(tmp_path),
        single_file=True,
    )
    with list_csv_files(tmp_path)[0].open(newline="") as file:
        assert to_multiset(csv.reader(file)) == to_multiset([["a", "b"], *rows])


def test_reads_spark_default_csv_dialect(spark, tmp_path):
    rows = [("00501", 'q"r,s'), ("back\\slash", None), ("a,\\", '\\"')]
    spark.createDataFrame(rows, "a string, b string").write.csv(
        str(tmp_path), "overwrite", header=True
    )
    assert to_multiset(read_csv(spark, str(tmp_path), escape="\\")) == to_multiset(rows)


def test_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()
    (tmp_path / "usual.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    first_snapshot_df = write_snapshot(spark.range(1), str(tmp_path))
    write_snapshot(spark.range(2), str(tmp_path))
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        write_snapshot_in_batches([spark.range(3), failing_df], str(tmp_path))
    assert (first_snapshot_df.count(), read_snapshot(spark, str(tmp_path)).count()) == (
        1,
        2,
    )


def test_only_job_output_is_overwritten(spark, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert notes_file.read_text() == "keep"


def test_staging_does_not_overwrite_input_or_other_formats(spark, tmp_path):
    customers_df = spark.createDataFrame([("A", "x")], "country string, city string")
    parquet_dir = tmp_path / "p"
    staged_dir = tmp_path / "s"
    customers_df.write.partitionBy("city").parquet(str(parquet_dir))
    for job in (stage, stage_by_country, stage):
        job(customers_df, str(staged_dir))
    original_files = sorted(tmp_path.rglob("*"))

    for df, input_dir in (
        (spark.read.parquet(str(parquet_dir)), parquet_dir),
        (read_csv(spark, str(staged_dir)), staged_dir),
    ):
        with pytest.raises(ValueError, match="outside the input"):
            stage(df.drop("country_id"), str(input_dir))
    with pytest.raises(FileExistsError):
        stage(customers_df, str(parquet_dir))
    assert sorted(tmp_path.rglob("*")) == original_files


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with workspace(spark) as save:
        intermediate_df = save(spark.range(10).repartition(2))
        result_df = materialize(intermediate_df.where("id < 3"))
    assert result_df.count() == 3 and not any(
        folders.exists(spark, file) for file in intermediate_df.inputFiles()
    )


def test_atomic_write_does_not_overwrite_existing_marker(spark, tmp_path):
    folders.write_text_atomically(spark, f"{tmp_path}/marker", "é")
    with pytest.raises(FileExistsError):
        folders.write_text_atomically(spark, f"{tmp_path}/marker", "other")
    assert folders.read_text(spark, f"{tmp_path}/marker") == "é"


def test_materialize_evaluates_once_and_writes_to_checkpoint_dir(spark):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda number: evaluation_count.add(1) or number, "bigint")
    df = materialize(
        spark.range(10).select(
            counting_udf("id").alias("number"), random_id().alias("id")
        )
    )
    assert to_multiset(df) == to_multiset(df.select("*"))
    assert evaluation_count.value == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")
