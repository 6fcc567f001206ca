"""Reports on the sender's request log. Rows with the same ``attempt_id`` are duplicates of one attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.clock import floor_to_minutes
from rosterflow.functions.outcomes import attempt_failed, attempt_status
from rosterflow.operators.keys import deduplicate_by_key
from rosterflow.operators.ordered import Next, OrderedGroups, SumBefore

MIN_OUTAGE_ATTEMPTS = 5
SLOW_LATENCY_MS = 10_000
HEALTH_WINDOW_MINUTES = 5
ALERT_MIN_FAILURES = 5
# A window alerts only if its failure rate exceeds 1 / ALERT_FAILURE_RATE_DENOMINATOR.
ALERT_FAILURE_RATE_DENOMINATOR = 5

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a reported quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Return each attempt's ``status`` and ``status_code`` (the transport error if any, otherwise the HTTP code)."""
    status_code = F.coalesce("error_text", F.col("http_status").cast("string"))
    outcomes = attempts.withColumns(
        {"status": attempt_status(), "status_code": status_code}
    )
    return outcomes.select("attempt_id", "row_id", "status", "status_code").distinct()


def summarize_row_progress(attempts: DataFrame) -> DataFrame:
    """Return the number of ``earlier_attempts`` per ``row_id`` and whether any succeeded (``is_done``)."""
    return (
        _deduplicate_attempts(attempts, "row_id")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("earlier_attempts"),
            F.bool_or(~F.col("failed")).alias("is_done"),
        )
    )


def classify_row_states(staged: DataFrame, attempts: DataFrame) -> DataFrame:
    """Classify rows as ``unsent``, ``failed``, ``delivered``, ``duplicated`` or ``unknown_row`` (only in the log)."""
    succeeded = ~F.col("failed")
    attempt_stats = (
        _deduplicate_attempts(attempts, "row_id", "sent_at", "http_status")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if(succeeded).alias("success_count"),
            F.min(F.when(succeeded, F.col("sent_at"))).alias("first_success_at"),
            F.max_by("http_status", F.struct("sent_at", "attempt_id")).alias(
                "last_http_status"
            ),
        )
    )
    state = (
        F.when(F.col("is_staged").isNull(), "unknown_row")
        .when(F.col("attempt_count") == 0, "unsent")
        .when(F.col("success_count") == 0, "failed")
        .when(F.col("success_count") == 1, "delivered")
        .otherwise("duplicated")
    )
    return (
        staged.select("row_id", F.lit(True).alias("is_staged"))
        .join(attempt_stats, "row_id", "full")
        .fillna(0, ["attempt_count", "success_count"])
        .select("row_id", state.alias("row_state"), *attempt_stats.columns[1:])
    )


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Summarize each run's volume, failures, duration, mean latency and peak minute."""
    per_minute = (
        _deduplicate_attempts(attempts, "run_id", "sent_at", "latency_ms")
        .groupBy("run_id", floor_to_minutes(F.col("sent_at"), 1).alias("minute"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failures"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
            F.sum("latency_ms").alias("latency_sum"),
            F.count("latency_ms").alias("latency_count"),
        )
    )
    per_run = per_minute.groupBy("run_id").agg(
        F.sum(F.col("attempts") - F.col("failures")).alias("success_count"),
        F.sum("failures").alias("failure_count"),
        F.min("first_at").alias("first_sent_at"),
        F.max("last_at").alias("last_sent_at"),
        F.try_divide(F.sum("latency_sum"), F.sum("latency_count")).alias(
            "mean_latency_ms"
        ),
        F.min_by("minute", F.struct(-F.col("attempts"), "minute")).alias("peak_minute"),
        F.max("attempts").alias("peak_attempts"),
    )
    row_counts = attempts.groupBy("run_id").agg(
        F.count_distinct("row_id").alias("row_count")
    )
    return per_run.join(row_counts, "run_id").select(
        *per_run.columns[:3], "row_count", *per_run.columns[3:]
    )


def find_outages(
    attempts: DataFrame, min_attempts: int = MIN_OUTAGE_ATTEMPTS
) -> DataFrame:
    """Find streaks of at least ``min_attempts`` consecutive failures within each run.

    Two failures belong to the same streak if and only if they share the same next successful attempt.
    """
    unique_attempts = _deduplicate_attempts(attempts, "run_id", "row_id", "sent_at")
    timeline = OrderedGroups.of(
        unique_attempts, ["run_id"], ["sent_at", "attempt_id"], probe=attempts
    )
    sort_key = F.struct("sent_at", "attempt_id")
    failures = timeline.scan(
        recovery=Next(F.when(~F.col("failed"), sort_key))
    ).rows.where("failed")
    streaks = failures.groupBy("run_id", "recovery").agg(
        F.min_by("attempt_id", sort_key).alias("first_attempt_id"),
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        F.col("recovery.sent_at").alias("recovered_at"),
        F.count("*").alias("attempt_count"),
        F.count_distinct("row_id").alias("row_count"),
    )
    return streaks.where(F.col("attempt_count") >= min_attempts).drop("recovery")


def compute_retry_yield(attempts: DataFrame) -> DataFrame:
    """Count the rows attempted and delivered at each attempt number.

    Shows where retries reach diminishing returns. Attempts after a row's first success are excluded.
    """
    unique_attempts = _deduplicate_attempts(attempts, "row_id", "sent_at")
    succeeded = ~F.col("failed")
    numbered = OrderedGroups.of(
        unique_attempts, ["row_id"], ["sent_at", "attempt_id"], probe=attempts
    ).scan(
        earlier_attempts=SumBefore(F.lit(1)),
        earlier_successes=SumBefore(succeeded.cast("int")),
    )
    return (
        numbered.rows.where(F.col("earlier_successes") == 0)
        .groupBy((F.col("earlier_attempts") + 1).alias("attempt_no"))
        .agg(
            F.count("*").alias("tried_rows"),
            F.count_if(succeeded).alias("delivered_rows"),
        )
        .withColumn("delivered_share", F.col("delivered_rows") / F.col("tried_rows"))
    )


def compute_latency_quantiles(attempts: DataFrame) -> DataFrame:
    """Compute each run's approximate median and tail latencies from per-partition quantile sketches."""
    latency = F.col("latency_ms")
    quantiles = F.percentile_approx(
        latency, list(LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    timed_attempts = (
        attempts.select("attempt_id", "run_id", latency)
        .where(latency.isNotNull())
        .distinct()
    )
    return timed_attempts.groupBy("run_id").agg(
        F.count("*").alias("attempt_count"),
        F.count_if(latency >= SLOW_LATENCY_MS).alias("slow_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(LATENCY_QUANTILES)],
        F.max(latency).alias("max_ms"),
    )


def health_windows(attempts: DataFrame) -> DataFrame:
    """Aggregate successes, failures and an alert flag per run and five-minute window, for batch or streaming input."""
    window_start = floor_to_minutes(F.col("sent_at"), HEALTH_WINDOW_MINUTES).alias(
        "window_start"
    )
    failures = F.count_if("failed")
    return (
        _deduplicate_attempts(attempts, "run_id", "sent_at", "latency_ms")
        .groupBy("run_id", window_start)
        .agg(
            F.count_if(~F.col("failed")).alias("success_count"),
            failures.alias("failure_count"),
            F.max("latency_ms").alias("max_latency_ms"),
            (
                (failures >= ALERT_MIN_FAILURES)
                & (failures * ALERT_FAILURE_RATE_DENOMINATOR > F.count("*"))
            ).alias("is_alert"),
        )
    )


def _deduplicate_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per attempt with only ``attempt_id``, the ``failed`` flag and the given columns."""
    return deduplicate_by_key(
        attempts.select("attempt_id", attempt_failed().alias("failed"), *columns),
        "attempt_id",
    )
