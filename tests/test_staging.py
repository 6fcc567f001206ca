"""Tests for customer data generation, staging and validation."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import sampling
from rosterflow.operators.conformance import enforce_schema
from rosterflow.operators.generation import (
    LEARNED_FIELDS,
    WORD_FIELDS,
    generate_customers,
    generate_synthetic_customers,
    compute_value_frequencies,
)
from rosterflow.operators.partitioning import (
    partition_count,
    profile_partitions,
    repartition_evenly,
)
from rosterflow.plans import staging
from rosterflow.queries.staging import (
    lookalike_customers,
    partition_profile,
    seed_customers,
)
from rosterflow.schemas import GENERATED_CUSTOMER_SCHEMA, STAGED_FIELDS
from rosterflow.sources.csv_folder import read_csv
from rosterflow.sources.parquet import read_snapshot, read_table
from tests.support import to_multiset, list_csv_files, customer, physical_plan, table


@pytest.fixture
def word_lists(spark, sample_dir):
    return read_table(spark, sample_dir, "word_lists")


def test_seed_customers_have_expected_count_and_format(spark, data_dir):
    rows = seed_customers(spark, data_dir).collect()
    words = {
        (row.field_name, row.word)
        for row in read_table(spark, data_dir, "word_lists").collect()
    }
    countries = sorted({row.country for row in rows})

    assert len(rows) == read_table(spark, data_dir, "new_customers").count()
    for row in rows:
        local_part, domain = row.email.split("@")
        assert words.issuperset(
            [("domain", domain), *((field, row[field]) for field in WORD_FIELDS)]
        )
        assert re.fullmatch("[a-z0-9.]+", local_part) and re.fullmatch(
            "[0-9]{5}", row.zipcode
        )
        assert len(re.findall("[0-9]", row.phone)) >= 10
        assert row.country_id == countries.index(row.country) + 1


def test_generation_covers_all_words_and_samples_fields_independently(word_lists):
    customers_df = generate_customers(word_lists, 400_000)
    word_counts = dict(word_lists.groupBy("field_name").count().collect())
    cardinality_df = customers_df.agg(
        *[F.count_distinct(field) for field in WORD_FIELDS],
        F.count_distinct("state", "country"),
    )
    assert list(cardinality_df.first()) == [
        *(word_counts[field] for field in WORD_FIELDS),
        word_counts["state"] * word_counts["country"],
    ]
    assert not re.search("Python|Exchange", physical_plan(customers_df))


def test_generation_is_deterministic_for_a_given_seed(word_lists, monkeypatch):
    expected = to_multiset(generate_customers(word_lists, 500, partitions=1))
    assert (
        to_multiset(generate_customers(word_lists.repartition(5), 500, partitions=7))
        == expected
    )
    assert not to_multiset(generate_customers(word_lists, 500, seed=43)) & expected
    monkeypatch.setattr(sampling, "MAX_INLINE_WORDS", 10)
    assert to_multiset(generate_customers(word_lists, 500)) == expected


def test_empty_word_list_raises_value_error(word_lists):
    with pytest.raises(ValueError, match="state"):
        generate_customers(word_lists.where("field_name <> 'state'"), 1)


def test_seed_overwrites_directory_with_single_file(spark, word_lists, tmp_path):
    staging.seed(word_lists, str(tmp_path), count=30, single_file=False)
    assert len(list_csv_files(tmp_path)) > 1
    staging.seed(word_lists, str(tmp_path), count=20)
    (file,) = list_csv_files(tmp_path)
    assert file.read_text().splitlines()[0] == ",".join(STAGED_FIELDS)
    assert read_csv(spark, str(tmp_path)).count() == 20


def test_synthetic_customers_preserve_distribution_without_leaking_contacts(
    spark, data_dir
):
    source_rows = read_table(spark, data_dir, "stored_customers").collect()
    synthetic_rows = lookalike_customers(spark, data_dir).collect()

    assert sorted(row.row_no for row in synthetic_rows) == list(
        range(1, len(source_rows) + 1)
    )
    for field in LEARNED_FIELDS:
        source_counts, sampled_counts = Counter(
            row[field] for row in source_rows
        ), Counter(row[field] for row in synthetic_rows)
        assert sampled_counts.keys() <= source_counts.keys()
        assert all(
            abs(sampled_counts[value] - count) <= 6 * math.sqrt(count)
            for value, count in source_counts.items()
            if count >= 30
        )
    for field in ("email", "phone"):
        assert not {row[field] for row in synthetic_rows} & {
            row[field] for row in source_rows
        }
    assert all(
        row.email.count("@") == 1 and len(re.findall("[0-9]", row.phone)) >= 10
        for row in synthetic_rows
    )


def test_synthetic_customers_are_independent_of_partitioning(
    spark, awkward_dir, request
):
    frequencies_df = compute_value_frequencies(
        read_table(spark, awkward_dir, "stored_customers")
    )
    expected = to_multiset(
        generate_synthetic_customers(frequencies_df, 300, series=1, partitions=1)
    )
    request.getfixturevalue("as_at_scale")
    assert (
        to_multiset(
            generate_synthetic_customers(
                frequencies_df.repartition(3), 300, series=1, partitions=5
            )
        )
        == expected
    )


def test_sampler_avoids_bucket_skew_for_rare_and_common_values(spark):
    counts = [("common", 10**7), *((f"rare{i}", 1 + i % 9) for i in range(3000))]
    rows = [("city", *value_count) for value_count in counts]
    frequencies_df = spark.createDataFrame(
        rows, "field_name string, value string, frequency bigint"
    )
    buckets = sampling.Sampler.of(frequencies_df, ["city"]).buckets("city").collect()
    assert max(Counter(row.bucket for row in buckets).values()) <= 3
    assert sum(row.value == "common" for row in buckets) >= 1000


def test_sampler_returns_one_value_per_row_at_range_boundaries(spark):
    counts = {None: 1, "": 3, "a": 7, "b": 8, "c": 9, "d": 1023, "e": 5000, "never": 0}
    rows = [("city", *value_count) for value_count in counts.items()]
    frequencies_df = spark.createDataFrame(
        rows, "field_name string, value string, frequency bigint"
    )
    row_numbers_df = spark.range(100 * sum(counts.values())).toDF("row_no")
    sampled_df = sampling.Sampler.of(frequencies_df, ["city"]).draw(
        row_numbers_df, 1, city="city"
    )
    sampled_counts = Counter(dict(sampled_df.groupBy("city").count().collect()))
    assert sampled_counts.total() == row_numbers_df.count()
    assert all(
        abs(sampled_counts[value] - 100 * count) <= 4 * math.sqrt(100 * count)
        for value, count in counts.items()
    )


def test_generating_from_synthetic_profile_produces_new_contacts(
    spark, awkward_dir, tmp_path
):
    first_df = lookalike_customers(spark, awkward_dir)
    staging.learn_profile(first_df, str(tmp_path))
    second_df = staging.generate_from_profile(spark, str(tmp_path), 50)
    assert not any(
        to_multiset(first_df.select(field)) & to_multiset(second_df.select(field))
        for field in ("email", "phone")
    )


def test_stage_by_country_limits_rows_per_file_and_overwrites_output(spark, tmp_path):
    staging.stage_by_country(
        spark.range(9).selectExpr("id AS row_id", "string(id) AS country"),
        str(tmp_path),
    )
    customers_df = spark.range(300).selectExpr(
        "id AS row_id", "if(id < 290, 'Large', 'Small') AS country"
    )
    staging.stage_by_country(customers_df, str(tmp_path), max_rows_per_file=40)

    assert {file.parent.name for file in list_csv_files(tmp_path)} == {
        "country_id=1",
        "country_id=2",
    }
    assert len(list_csv_files(tmp_path / "country_id=2")) == 1
    row_counts = [
        len(file.read_text().splitlines()) - 1 for file in list_csv_files(tmp_path)
    ]
    assert sum(row_counts) == 300 and max(row_counts) <= 40


def test_registered_country_ids_are_stable(spark, tmp_path):
    def register(*countries):
        return to_multiset(
            staging.register_countries(
                spark.createDataFrame(zip(countries), "country string"), str(tmp_path)
            )
        )

    assert register("M", "Z", "M") == to_multiset([("M", 1, True), ("Z", 2, True)])
    assert register("Z", "A", "", None) == to_multiset(
        [("M", 1, False), ("Z", 2, False), ("", 3, True), ("A", 4, True)]
    )
    assert register("A", "") == to_multiset(
        [("M", 1, False), ("Z", 2, False), ("", 3, False), ("A", 4, False)]
    )


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [(0, 1), (400, 1), (401, 1), (1200, 2), (2000, 2), (50_000, 62)],
)
def test_partition_count_rounds_half_to_even(rows, partitions):
    assert partition_count(rows) == partitions


def test_partitions_are_balanced(spark, data_dir):
    total_rows = read_table(spark, data_dir, "new_customers").count()
    rows = partition_profile(spark, data_dir).collect()
    assert sorted(row.partition_no for row in rows) == list(
        range(partition_count(total_rows) if total_rows else 0)
    )
    assert sum(row.row_count for row in rows) == total_rows
    assert all(
        abs(row.row_count * row.partition_count / row.total_rows - 1) <= 0.25
        for row in rows
    )


def test_duplicate_rows_are_balanced_across_partitions(spark):
    profile_df = profile_partitions(
        repartition_evenly(
            spark.range(16_000, numPartitions=50).select(F.lit("same")), 800
        )
    )
    assert [600 <= row.row_count <= 1000 for row in profile_df.collect()] == [True] * 20


def test_type_casting_quarantines_invalid_rows_with_raw_values(spark, tmp_path):
    empty_fields = ("",) * 8
    staged_df = table(
        spark,
        "staged_customers",
        [(1, 1, *empty_fields, " 007 "), (2, 1, None, *empty_fields[1:], "7.0")],
    )
    with pytest.raises(ValueError, match="firstname,country_id"):
        staging.type_rows(staged_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    staging.type_rows(staged_df, str(tmp_path))
    assert to_multiset(read_snapshot(spark, f"{tmp_path}/typed")) == to_multiset(
        [(1, 1, *empty_fields, 7)]
    )
    quarantined_df = read_snapshot(spark, f"{tmp_path}/quarantine")
    assert to_multiset(quarantined_df) == to_multiset(
        [(2, 1, None, *empty_fields[1:], "7.0", "firstname,country_id")]
    )
    with pytest.raises(Exception, match="required column firstname"):
        enforce_schema(staged_df, GENERATED_CUSTOMER_SCHEMA).collect()


def test_screen_contacts_quarantines_invalid_rows(spark, tmp_path):
    valid_row = (1, 1, *customer(email=" A@b.test "), "1")
    invalid_row = (2, 1, *customer(phone="12-34", zipcode="00501"), "1")
    staging.screen_contacts(
        table(spark, "staged_customers", [valid_row, invalid_row]), str(tmp_path)
    )
    assert to_multiset(read_snapshot(spark, f"{tmp_path}/sendable")) == to_multiset(
        [valid_row]
    )
    assert to_multiset(read_snapshot(spark, f"{tmp_path}/quarantine")) == to_multiset(
        [(*invalid_row, "missing", "invalid", "valid")]
    )


def test_malformed_lines_and_files_are_quarantined(spark, tmp_path):
    # Synthetic CSV files with intentionally malformed quoting.
    lines = [
        (1, 1, "zipcode,city"),
        (1, 2, '007,"a\\",b"'),
        (1, 3, 'a"b'),
        (1, 4, " "),
        (2, 1, '"city'),
        (2, 2, "A"),
    ]
    parsed_df = staging.read_raw_files(
        table(spark, "staged_lines", lines), str(tmp_path)
    )
    assert to_multiset(parsed_df) == to_multiset(
        [(1, 2, *customer(zipcode="007", city='a",b'), None)]
    )
    expected = [
        (*lines[2], "broken_line"),
        (*lines[4], "broken_header"),
        (*lines[5], "broken_header"),
    ]
    assert to_multiset(read_snapshot(spark, str(tmp_path))) == to_multiset(expected)


def test_partition_count_has_no_upper_limit():
    assert partition_count(10**9) == 1_250_000
