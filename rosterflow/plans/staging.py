"""Jobs that write customers to CSV staging folders and validate staged rows before delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.conformance import (
    CONTACT_CHECKS,
    validate_contacts,
    conform_to_schema,
    enforce_schema,
    violations,
)
from rosterflow.operators.generation import (
    DEFAULT_CUSTOMER_COUNT,
    DEFAULT_SEED,
    generate_customers,
    generate_synthetic_customers,
    compute_value_frequencies,
    find_unused_series,
)
from rosterflow.operators.keys import null_safe_join
from rosterflow.operators.ranking import rank_distinct_values, with_dense_id
from rosterflow.operators.skew import lookup_join
from rosterflow.operators.staged_files import (
    parse_valid_rows,
    split_lines,
    filter_malformed_lines,
)
from rosterflow.schemas import GENERATED_CUSTOMER_SCHEMA, RANKED_CUSTOMER_SCHEMA
from rosterflow.scratch import materialize
from rosterflow.sources.csv_folder import CsvLayout, write_csv, write_csv_with_layout
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.parquet import read_snapshot, write_snapshot

MAX_ROWS_PER_FILE = 50_000


def seed(
    word_lists: DataFrame,
    folder: str,
    count: int = DEFAULT_CUSTOMER_COUNT,
    random_seed: int = DEFAULT_SEED,
    single_file: bool = True,
) -> None:
    """Overwrite the folder with ``count`` synthetic customers and their country ids."""
    customers = enforce_schema(
        generate_customers(word_lists, count, random_seed), GENERATED_CUSTOMER_SCHEMA
    )
    stage(customers, folder, single_file)


def learn_profile(customers: DataFrame, profile_folder: str) -> None:
    """Save the data profile for ``generate_from_profile``: value frequencies, but no emails, phones or full records."""
    write_snapshot(
        compute_value_frequencies(customers), f"{profile_folder}/frequencies"
    )
    write_snapshot(find_unused_series(customers), f"{profile_folder}/series")


def generate_from_profile(
    spark: SparkSession,
    profile_folder: str,
    count: int,
    random_seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``count`` synthetic customers with the same skew as the profiled data."""
    series = read_snapshot(spark, f"{profile_folder}/series").first().series
    return generate_synthetic_customers(
        read_snapshot(spark, f"{profile_folder}/frequencies"),
        count,
        int(series),
        random_seed,
    )


def stage(customers: DataFrame, folder: str, single_file: bool = False) -> CsvLayout:
    """Overwrite the folder with the customers and a dense-ranked ``country_id``, and return the CSV layout."""
    return write_csv_with_layout(with_dense_id(customers), folder, single_file)


def stage_by_country(
    customers: DataFrame, folder: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Overwrite the folder with CSV files partitioned by ``country_id``.

    A small country is written by one task to one file. A large one is salted into buckets of about one file each.
    """
    bucket_counts = materialize(
        customers.groupBy("country").agg(
            F.ceil(F.count("*") / max_rows_per_file).alias("shares")
        )
    )
    countries = null_safe_join(
        rank_distinct_values(bucket_counts, ["country"], "country_id"),
        bucket_counts,
        ["country"],
    )
    salt = F.pmod(F.hash(*customers.columns), "shares")
    salted = (
        lookup_join(customers, materialize(countries), ["country"])
        .repartition("country_id", salt)
        .drop("shares")
    )
    write_csv(
        salted,
        folder,
        subfolders_by=["country_id"],
        max_rows_per_file=max_rows_per_file,
    )


def register_countries(df: DataFrame, registry_path: str) -> DataFrame:
    """Assign the next available ids to unregistered countries, and return the registry with them flagged ``is_new``.

    Unlike a rank, which shifts when a country is added or removed, a registered id never changes.
    """
    registry = KeyedTable(df.sparkSession, registry_path, key=["country"])
    max_id = (
        registry.read().agg(F.max("country_id")).first()[0]
        if registry.exists()
        else None
    ) or 0
    new_countries = registry.unknown(df.select("country").dropna().distinct())
    registry.append(
        rank_distinct_values(
            new_countries, ["country"], "country_id", first_id=max_id + 1
        )
    )
    return registry.read().withColumn("is_new", F.col("country_id") > max_id)


def read_raw_files(lines: DataFrame, quarantine_folder: str) -> DataFrame:
    """Parse raw CSV lines into customer rows, and quarantine malformed lines."""
    tokenized = split_lines(lines)
    write_snapshot(filter_malformed_lines(tokenized), quarantine_folder)
    return parse_valid_rows(tokenized)


def type_rows(staged: DataFrame, output_folder: str, strict: bool = False) -> DataFrame:
    """Write rows that conform to the ranked-customer schema to ``typed``, and the rest unchanged to ``quarantine``.

    Returns every row, cast where possible, with its ``violations``. In ``strict`` mode any violation raises
    ``ValueError`` and nothing is written.
    """
    invalid_rows = staged.withColumn(
        "violations", violations(RANKED_CUSTOMER_SCHEMA)
    ).where(F.col("violations") != "")
    if strict and (invalid_row := invalid_rows.select("violations").first()):
        raise ValueError(
            f"a staged row has no valid value for {invalid_row.violations}"
        )
    typed = conform_to_schema(staged, RANKED_CUSTOMER_SCHEMA)
    write_snapshot(
        typed.where(F.col("violations") == "").drop("violations"),
        f"{output_folder}/typed",
    )
    write_snapshot(invalid_rows, f"{output_folder}/quarantine")
    return typed


def screen_contacts(staged: DataFrame, output_folder: str) -> DataFrame:
    """Write rows with an invalid email, phone or zip code to ``quarantine``, and the rest to ``sendable``.

    Returns every row with its validation results.
    """
    validated = validate_contacts(staged)
    write_snapshot(
        validated.where("is_sendable").select(*staged.columns),
        f"{output_folder}/sendable",
    )
    invalid_rows = validated.where(~F.col("is_sendable")).select(
        *staged.columns, *CONTACT_CHECKS
    )
    write_snapshot(invalid_rows, f"{output_folder}/quarantine")
    return validated
