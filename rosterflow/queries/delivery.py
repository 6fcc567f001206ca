"""Delivery reports built from the send attempt log and result files."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import attempts, outcomes
from rosterflow.plans import delivery
from rosterflow.scratch import scratch_path
from rosterflow.sources.parquet import read_table


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload that is sent for each staged row and stored with its outcome."""
    return delivery.to_payloads(read_table(spark, data_dir, "staged_customers"))


def classify_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each attempt as successful or failed."""
    return attempts.classify_attempts(read_table(spark, data_dir, "send_attempts"))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success, failure and total outcome counts."""
    return delivery.write_summary(
        read_table(spark, data_dir, "delivery_outcomes"), scratch_path(spark, "counts")
    )


def outcomes_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy and current result files to a single typed table with parsed payloads."""
    typed = delivery.migrate_outcomes(
        read_table(spark, data_dir, "delivery_outcomes"),
        scratch_path(spark, "outcomes"),
    )
    return typed.drop("run_id", "unreadable_payload")


def delivery_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by run and reason."""
    return outcomes.count_failure_reasons(
        read_table(spark, data_dir, "delivery_outcomes")
    )


def delivery_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outcomes with the store to find customers lost after delivery or stored despite a failure."""
    return outcomes.reconcile_with_store(
        read_table(spark, data_dir, "delivery_outcomes"),
        read_table(spark, data_dir, "stored_customers"),
    )


def delivery_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's volume, failures, duration, latency and peak throughput."""
    return attempts.summarize_runs(read_table(spark, data_dir, "send_attempts"))


def delivery_row_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged row as unsent, failed, delivered once or delivered more than once."""
    return attempts.classify_row_states(
        read_table(spark, data_dir, "staged_customers"),
        read_table(spark, data_dir, "send_attempts"),
    )


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed requests in each run."""
    return attempts.find_outages(read_table(spark, data_dir, "send_attempts"))


def delivery_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows first delivered at each attempt number."""
    return attempts.compute_retry_yield(read_table(spark, data_dir, "send_attempts"))


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's approximate median and tail latency."""
    return attempts.compute_latency_quantiles(
        read_table(spark, data_dir, "send_attempts")
    )
