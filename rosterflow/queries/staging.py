"""Queries for customer generation, ID assignment, staging and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import generation
from rosterflow.operators.conformance import CONTACT_CHECKS
from rosterflow.operators.partitioning import (
    ROWS_PER_PARTITION,
    count_rows,
    profile_partitions,
    repartition_evenly,
)
from rosterflow.operators.profiling import find_country_id_conflicts, profile_fields
from rosterflow.operators.ranking import with_dense_id
from rosterflow.operators.staged_files import audit_files
from rosterflow.plans import staging
from rosterflow.schemas import STAGED_FIELDS
from rosterflow.scratch import scratch_path
from rosterflow.sources.csv_folder import read_csv, write_csv
from rosterflow.sources.parquet import read_table


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic customers from the word lists, matching the row count of ``new_customers``."""
    num_customers = read_table(spark, data_dir, "new_customers").count()
    return generation.generate_customers(
        read_table(spark, data_dir, "word_lists"), num_customers
    )


def seed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic customers with country IDs, stage them as CSV and read them back."""
    folder = scratch_path(spark, "seeded")
    num_customers = read_table(spark, data_dir, "new_customers").count()
    staging.seed(
        read_table(spark, data_dir, "word_lists"),
        folder,
        num_customers,
        single_file=False,
    )
    return _cast_to_bigint(read_csv(spark, folder, STAGED_FIELDS), "country_id")


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic customers matching the row count and value frequencies of ``stored_customers``.

    No stored contact details are reused.
    """
    stored_df = read_table(spark, data_dir, "stored_customers")
    folder = scratch_path(spark, "profile")
    staging.learn_profile(stored_df, folder)
    return staging.generate_from_profile(spark, folder, stored_df.count())


def stage_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the new customers as CSV partitioned by country and read them back."""
    customers_df = read_table(spark, data_dir, "new_customers")
    folder = scratch_path(spark, "by_country")
    staging.stage_by_country(customers_df, folder)
    return _cast_to_bigint(
        read_csv(spark, folder, [*customers_df.columns, "country_id"]),
        "row_id",
        "country_id",
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the new customers as CSV with country IDs and read them back as string columns."""
    folder = scratch_path(spark, "staged")
    staging.stage(read_table(spark, data_dir, "new_customers"), folder)
    return read_csv(spark, folder)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored customers to CSV and read them back. The round trip must be lossless."""
    folder = scratch_path(spark, "export")
    stored_df = read_table(spark, data_dir, "stored_customers")
    write_csv(stored_df, folder)
    return read_csv(spark, folder, stored_df.columns)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsable lines of the raw staged files as string columns, using each file's own header."""
    return staging.read_raw_files(
        read_table(spark, data_dir, "staged_lines"), scratch_path(spark, "quarantine")
    )


def staged_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw staged file's line-level issues and whether it is ready for delivery."""
    return audit_files(read_table(spark, data_dir, "staged_lines"))


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged rows to the ranked customer schema and list each row's not-null violations."""
    typed_df = staging.type_rows(
        read_table(spark, data_dir, "staged_customers"), scratch_path(spark, "typed")
    )
    return typed_df.drop("run_id")


def validate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged row's email, phone and zip code as valid, missing or invalid."""
    checked_df = staging.screen_contacts(
        read_table(spark, data_dir, "staged_customers"), scratch_path(spark, "screened")
    )
    return checked_df.select("row_id", *CONTACT_CHECKS, "is_sendable")


def dense_rank_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored customer a country ID by dense rank."""
    return with_dense_id(
        read_table(spark, data_dir, "stored_customers").select("id", "country")
    )


def dense_rank_many_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense-rank IDs to the new customers' emails, a high-cardinality column."""
    return with_dense_id(
        read_table(spark, data_dir, "new_customers").select("row_id", "email"),
        ["email"],
        "email_id",
    )


def country_ids_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a country registry from the new customers, then extend it with the stored customers' countries."""
    registry_path = scratch_path(spark, "registry")
    staging.register_countries(
        read_table(spark, data_dir, "new_customers"), registry_path
    )
    return staging.register_countries(
        read_table(spark, data_dir, "stored_customers"), registry_path
    )


def country_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries with multiple IDs across staged runs, and IDs that map to multiple countries."""
    return find_country_id_conflicts(read_table(spark, data_dir, "staged_customers"))


def customer_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, empty count, cardinality and maximum length of each stored customer field."""
    return profile_fields(read_table(spark, data_dir, "stored_customers"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows awaiting delivery."""
    return count_rows(read_table(spark, data_dir, "staged_customers"))


def repartition_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the staged rows evenly, sizing each partition for one delivery task."""
    return repartition_evenly(
        read_table(spark, data_dir, "staged_customers"), ROWS_PER_PARTITION
    ).rows


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new customers in each partition after repartitioning for delivery."""
    return profile_partitions(
        repartition_evenly(
            read_table(spark, data_dir, "new_customers"), ROWS_PER_PARTITION
        )
    )


def _cast_to_bigint(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.col(name).cast("bigint") for name in columns})
