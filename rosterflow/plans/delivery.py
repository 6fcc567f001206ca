"""Jobs that post staged rows to an HTTP endpoint.

Each job evaluates its requests in exactly one write action. Summaries and reports are computed from the persisted
output, so actions on a job's result never resend requests.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import folders
from rosterflow.functions.csv_text import BACKSLASH
from rosterflow.functions.json_text import to_json_object
from rosterflow.functions.outcomes import (
    FAILED,
    SUCCESS,
    attempt_status,
    format_status_code,
)
from rosterflow.operators.attempts import summarize_row_progress
from rosterflow.operators.outcomes import (
    count_pending_deliveries,
    summarize_outcomes,
    normalize_outcomes,
    find_undelivered_customers,
    filter_unparseable_outcomes,
)
from rosterflow.operators.partitioning import (
    MAX_ROWS_PER_PARTITION,
    ROWS_PER_PARTITION,
    split_into_batches,
    repeat_rows,
    repartition_evenly,
)
from rosterflow.operators.staged_files import (
    build_json_payloads,
    split_lines,
    filter_malformed_lines,
)
from rosterflow.schemas import CUSTOMER_FIELDS
from rosterflow.scratch import materialize
from rosterflow.sources.csv_folder import (
    CsvLayout,
    append_csv,
    read_csv,
    read_lines,
    validate_csv_output,
    write_csv,
    write_csv_with_layout,
)
from rosterflow.sources.endpoint import (
    SINGLE_ATTEMPT,
    Endpoint,
    RetryPolicy,
    post_payloads,
)
from rosterflow.sources.parquet import (
    empty_table,
    write_snapshot,
    write_snapshot_in_batches,
)

DEFAULT_RETRIES = RetryPolicy()
EXTENDED_RETRIES = RetryPolicy(max_attempts=8)
SKIPPED = "skipped"

_RESULT_COLUMNS = ("status", "http_status", "status_code", "payload")


class DeliveryResult(NamedTuple):
    """The persisted output of a delivery: one outcome per row and a single-row summary of counts."""

    outcomes: DataFrame
    summary: DataFrame


def to_payloads(df: DataFrame) -> DataFrame:
    """Return each row's key columns and a JSON ``payload`` of all its columns."""
    return df.select(*_get_row_key_columns(df), to_json_object(["*"]).alias("payload"))


def send_payloads(
    payloads: DataFrame,
    endpoint: Endpoint,
    retries: RetryPolicy = SINGLE_ATTEMPT,
    task_requests_per_second: float | None = None,
) -> DataFrame:
    """Call ``post_payloads`` and add ``status`` and ``status_code``. Every action on the result sends the requests."""
    responses = post_payloads(payloads, endpoint, retries, task_requests_per_second)
    return responses.withColumns(
        {"status": attempt_status(), "status_code": format_status_code()}
    )


def post_rows(
    df: DataFrame, endpoint: Endpoint, retries: RetryPolicy = SINGLE_ATTEMPT
) -> DataFrame:
    """Pass each row to ``send_payloads`` as JSON, repartitioning so the input file count does not limit parallelism."""
    return send_payloads(to_payloads(repartition_evenly(df).rows), endpoint, retries)


def send_and_forget(
    df: DataFrame, endpoint: Endpoint, num_tasks: int | None = None
) -> None:
    """Post each row eagerly and discard the outcomes. By default, ``num_tasks`` is derived from the row count."""
    repartitioned = (
        df.repartition(num_tasks) if num_tasks else repartition_evenly(df).rows
    )
    post_payloads(to_payloads(repartitioned).select("payload"), endpoint).write.format(
        "noop"
    ).mode("append").save()


def deliver(
    spark: SparkSession,
    input_folder: str,
    endpoint: Endpoint,
    output_folder: str,
    single_file: bool = True,
    rows_per_partition: int | None = ROWS_PER_PARTITION,
    escape: str | None = None,
    layout: CsvLayout | None = None,
) -> DeliveryResult:
    """Post each row of a CSV folder once, and overwrite the ``results`` and ``counts`` CSV output folders.

    A malformed record fails the job before any row is posted. ``deliver_raw_files`` quarantines such records instead.
    A caller that has just written the input folder can pass its ``layout`` so the files are read only once.
    """
    _check_output(spark, input_folder, output_folder)
    df = read_csv(spark, input_folder, escape=escape, layout=layout)
    staged = repartition_evenly(
        df, rows_per_partition, layout.row_count if layout else None
    ).rows
    return _post_and_write(to_payloads(staged), endpoint, output_folder, single_file)


def deliver_raw_files(
    spark: SparkSession,
    input_folder: str,
    endpoint: Endpoint,
    output_folder: str,
    single_file: bool = True,
    escape: str = BACKSLASH,
) -> DeliveryResult:
    """Like ``deliver``, for possibly malformed files that each have their own header and one record per line.

    Lines with malformed quoting, or under a malformed header, are written to ``quarantine`` with their file and text.
    """
    _check_output(spark, input_folder, output_folder)
    lines = split_lines(read_lines(spark, input_folder), escape)
    data_lines = materialize(lines.where(F.col("role") == "data"))
    write_snapshot(
        filter_malformed_lines(data_lines).drop("line_no"),
        f"{output_folder}/quarantine",
    )
    payloads = repartition_evenly(
        build_json_payloads(data_lines), ROWS_PER_PARTITION
    ).rows
    return _post_and_write(payloads, endpoint, output_folder, single_file)


def deliver_untracked(
    spark: SparkSession,
    input_folder: str,
    endpoint: Endpoint,
    num_tasks: int | None = None,
    escape: str | None = None,
) -> None:
    """Post each row of a CSV folder once without persisting outcomes. Failure counts appear in the executor logs."""
    send_and_forget(read_csv(spark, input_folder, escape=escape), endpoint, num_tasks)


def deliver_retrying(
    staged: DataFrame,
    endpoint: Endpoint,
    output_folder: str,
    retries: RetryPolicy = DEFAULT_RETRIES,
) -> DataFrame:
    """Post each row, retrying on timeouts and 429 or 5xx responses, and return the final outcomes.

    Writes the outcomes to ``outcomes`` and the payloads that still failed to ``undelivered``.
    """
    return _write_outcomes([post_rows(staged, endpoint, retries)], output_folder)


def deliver_paced(
    staged: DataFrame,
    endpoint: Endpoint,
    output_folder: str,
    requests_per_second: float,
    concurrency: int | None = None,
    retries: RetryPolicy = EXTENDED_RETRIES,
    rows_per_task: int = MAX_ROWS_PER_PARTITION,
) -> DataFrame:
    """Like ``deliver_retrying``, with a cluster-wide rate limit.

    At most ``concurrency`` tasks send at a time, by default one per core. Each gets an equal share of the rate, so the
    limit holds without coordination. When the endpoint's quota is exhausted, each task backs off: it honours
    ``Retry-After``, halves its rate and later recovers. Large inputs are sent in batches, so a failed task resends
    only about ``rows_per_task`` requests.
    """
    if requests_per_second <= 0:
        raise ValueError("requests_per_second must be positive")
    concurrency = concurrency or staged.sparkSession.sparkContext.defaultParallelism
    batches = split_into_batches(staged, concurrency, rows_per_task)
    outcomes = [
        send_payloads(
            to_payloads(batch), endpoint, retries, requests_per_second / concurrency
        )
        for batch in batches
    ]
    return _write_outcomes(outcomes, output_folder)


def resume(
    staged: DataFrame,
    attempts: DataFrame | None,
    endpoint: Endpoint,
    outcome_folder: str,
    rows_per_partition: int | None = None,
) -> DataFrame:
    """Post the staged rows with no success recorded in either the ``attempts`` log or ``outcome_folder``.

    Each task commits its outcomes to that folder on completion, so the same call can resume after another interruption.
    Rows are identified by an integer ``row_id``. Returns each row's ``status``, ``skipped`` if it was already done.
    """
    spark = staged.sparkSession
    payload = F.when(~F.col("is_done"), to_json_object(["row.*"])).alias("payload")
    delivery_state = materialize(
        staged.select(F.col("row_id").cast("bigint"), F.struct("*").alias("row"))
        .join(_load_progress(spark, attempts, outcome_folder), "row_id", "left")
        .fillna({"earlier_attempts": 0, "is_done": False})
        .select("row_id", "earlier_attempts", "is_done", payload)
    )
    pending = repartition_evenly(
        delivery_state.where(~F.col("is_done")).drop("is_done"), rows_per_partition
    )
    outcomes = send_payloads(pending.rows, endpoint)
    session_folder = f"{outcome_folder}/session={uuid.uuid4()}"
    outcomes.write.options(**folders.COMMITTER_V2_OPTIONS).parquet(session_folder)

    skipped = delivery_state.where("is_done").withColumn("status", F.lit(SKIPPED))
    sent = spark.read.schema(outcomes.schema).parquet(session_folder)
    report = sent.unionByName(skipped, allowMissingColumns=True)
    return report.select("row_id", "status", "http_status", "earlier_attempts")


def resume_by_content(
    spark: SparkSession,
    staged_folder: str,
    results_folder: str,
    endpoint: Endpoint,
    escape: str | None = None,
) -> DataFrame:
    """Resume a delivery of CSV rows without ids, posting each distinct row once per undelivered occurrence.

    Each task appends an outcome file to the results on completion, so a rerun sends only what is still pending.
    Returns the output of ``count_pending_deliveries`` with a ``status``: ``skipped`` if nothing was pending, and
    ``success`` if all pending occurrences were delivered. ``escape`` applies to the staged files. The results may come
    from another writer, so their escape character is auto-detected.
    """
    folders.require_disjoint_paths(spark, staged_folder, results_folder)
    staged = read_csv(spark, staged_folder, escape=escape)
    has_results = folders.find_last_glob_match(spark, f"{results_folder}/[^_.]*")
    prior_outcomes = (
        read_csv(spark, results_folder)
        if has_results
        else empty_table(spark, "delivery_outcomes")
    )
    delivery_state = materialize(
        count_pending_deliveries(staged, prior_outcomes)
    ).withColumn("payload", to_json_object(staged.columns))

    pending = repartition_evenly(
        repeat_rows(delivery_state.select("payload", "posted_count"), "posted_count")
    ).rows
    outcomes = append_csv(
        send_payloads(pending, endpoint).select(*_RESULT_COLUMNS), results_folder
    )
    overall_status = F.when(F.every(F.col("status") == SUCCESS), SUCCESS).otherwise(
        FAILED
    )
    statuses = outcomes.groupBy("payload").agg(overall_status.alias("status"))
    return (
        delivery_state.join(statuses, "payload", "left")
        .drop("payload")
        .fillna(SKIPPED, "status")
    )


def replay_failed(
    outcomes: DataFrame, endpoint: Endpoint, output_folder: str
) -> DataFrame:
    """Resend each customer that failed and never succeeded once, using only the payloads in prior ``outcomes``.

    Writes the new outcomes to ``outcomes`` and returns them. Unparseable prior outcomes are copied to ``quarantine``.
    """
    if "outcome_id" not in outcomes.columns:
        outcomes = outcomes.withColumn("outcome_id", F.lit(None).cast("bigint"))
    write_snapshot(filter_unparseable_outcomes(outcomes), f"{output_folder}/quarantine")
    customers = repartition_evenly(
        materialize(find_undelivered_customers(outcomes))
    ).rows
    payloads = customers.withColumn("payload", to_json_object(CUSTOMER_FIELDS))
    return write_snapshot(
        send_payloads(payloads, endpoint), f"{output_folder}/outcomes"
    )


def write_summary(outcomes: DataFrame, counts_folder: str) -> DataFrame:
    """Overwrite the folder with a single CSV file of outcome counts, and return the counts."""
    summary = summarize_outcomes(outcomes)
    write_csv(summary, counts_folder)
    return outcomes.sparkSession.read.csv(counts_folder, summary.schema, header=True)


def migrate_outcomes(outcomes: DataFrame, folder: str) -> DataFrame:
    """Write legacy and current delivery results as one typed table, and return it."""
    return write_snapshot(normalize_outcomes(outcomes), folder)


def _check_output(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Validate the output folders before any request is sent."""
    for name in ("results", "counts"):
        folders.require_disjoint_paths(spark, input_folder, f"{output_folder}/{name}")
        validate_csv_output(spark, f"{output_folder}/{name}")


def _post_and_write(
    payloads: DataFrame, endpoint: Endpoint, output_folder: str, single_file: bool
) -> DeliveryResult:
    outcomes = send_payloads(payloads, endpoint).select(
        *payloads.drop("payload").columns, *_RESULT_COLUMNS
    )
    results_folder = f"{output_folder}/results"
    # Writing a single file needs a shuffle. Materialize first, or recomputing a lost shuffle file would resend requests.
    layout = write_csv_with_layout(
        materialize(outcomes) if single_file else outcomes, results_folder, single_file
    )
    written = read_csv(payloads.sparkSession, results_folder, layout=layout)
    summary = write_summary(written, f"{output_folder}/counts")
    return DeliveryResult(
        written.withColumn("http_status", F.col("http_status").cast("int")), summary
    )


def _load_progress(
    spark: SparkSession, attempts: DataFrame | None, outcome_folder: str
) -> DataFrame:
    """Run ``summarize_row_progress`` on the attempt log, and mark rows delivered by prior ``resume`` calls as done."""
    logged_progress = summarize_row_progress(
        empty_table(spark, "send_attempts") if attempts is None else attempts
    )
    if not folders.exists(spark, outcome_folder):
        return logged_progress
    prior_outcomes = spark.read.schema("row_id bigint, status string").parquet(
        outcome_folder
    )
    successes = prior_outcomes.where(F.col("status") == SUCCESS).select(
        "row_id", F.lit(True).alias("is_done")
    )
    return (
        logged_progress.unionByName(successes, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            F.sum("earlier_attempts").alias("earlier_attempts"),
            F.bool_or("is_done").alias("is_done"),
        )
    )


def _get_row_key_columns(df: DataFrame) -> list[str]:
    """Return the staged row key columns that are present in the input."""
    return [name for name in ("row_id", "run_id") if name in df.columns]


def _write_outcomes(outcomes: list[DataFrame], output_folder: str) -> DataFrame:
    written = write_snapshot_in_batches(outcomes, f"{output_folder}/outcomes")
    write_snapshot(
        written.where(F.col("status") == FAILED), f"{output_folder}/undelivered"
    )
    return written
