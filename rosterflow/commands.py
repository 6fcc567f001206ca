"""CLI commands that wrap the jobs and take only paths, URLs and numbers.

Input data may be Parquet, a CSV folder or a snapshot folder, so one command can read another's output. ``table`` is a
keyed table, and ``warehouse`` is a JDBC URL or a folder. ``escape`` is the character that escapes quotes in CSV
values, either a quote or a backslash; if omitted, it is inferred from the files.
"""

import json
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from rosterflow.folders import exists, find_last_glob_match
from rosterflow.functions.csv_text import BACKSLASH
from rosterflow.operators.generation import DEFAULT_CUSTOMER_COUNT, DEFAULT_SEED
from rosterflow.operators.resolution import LinkThresholds
from rosterflow.plans import (
    delivery,
    erasure,
    ingestion,
    loading,
    mastering,
    staging,
    store,
)
from rosterflow.plans.end_to_end import run_end_to_end
from rosterflow.queries.catalog import get_all_queries, find_query
from rosterflow.schemas import STAGED_FIELDS
from rosterflow.sources.csv_folder import read_csv, write_csv
from rosterflow.sources.endpoint import Endpoint, RetryPolicy
from rosterflow.sources.jdbc import JdbcWarehouse
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.parquet import read_snapshot, read_table, scan_records
from rosterflow.sources.warehouse import CUSTOMERS, LakeWarehouse, Warehouse
from rosterflow.streaming import monitoring
from rosterflow.streaming.delivery import deliver_continuously
from rosterflow.streaming.ingestion import (
    ingest_continuously,
    ingest_each_customer_once,
)
from rosterflow.streaming.runner import FileStreamConfig
from rosterflow.streaming.sync import sync_warehouse


def seed(
    spark: SparkSession,
    word_lists: str,
    output: str,
    count: int = DEFAULT_CUSTOMER_COUNT,
    random_seed: int = DEFAULT_SEED,
    many_files: bool = False,
) -> None:
    """Generate synthetic customers, rank their countries and stage them as CSV."""
    staging.seed(
        _read_records(spark, word_lists),
        output,
        count,
        random_seed,
        single_file=not many_files,
    )


def lookalikes(
    spark: SparkSession,
    table: str,
    output: str,
    count: int = DEFAULT_CUSTOMER_COUNT,
    random_seed: int = DEFAULT_SEED,
) -> None:
    """Profile a keyed table's value frequencies and stage synthetic customers with the same distribution."""
    staging.learn_profile(KeyedTable(spark, table).read(), f"{output}/profile")
    staging.stage(
        staging.generate_from_profile(spark, f"{output}/profile", count, random_seed),
        f"{output}/staged",
    )


def stage(
    spark: SparkSession,
    customers: str,
    output: str,
    by_country: bool = False,
    escape: str | None = None,
) -> None:
    """Add country ranks to the input customers and stage them as CSV."""
    (staging.stage_by_country if by_country else staging.stage)(
        _read_records(spark, customers, escape), output
    )


def type_rows(
    spark: SparkSession,
    staged: str,
    output: str,
    strict: bool = False,
    escape: str | None = None,
) -> None:
    """Enforce the ranked-customer schema on staged rows and quarantine those that do not conform."""
    staging.type_rows(_read_records(spark, staged, escape), output, strict)


def screen_contacts(
    spark: SparkSession, staged: str, output: str, escape: str | None = None
) -> None:
    """Quarantine staged rows with an invalid email, phone or zip code."""
    staging.screen_contacts(_read_records(spark, staged, escape), output)


def deliver(
    spark: SparkSession,
    csv_folder: str,
    endpoint: Endpoint,
    output: str,
    many_files: bool = False,
    escape: str | None = None,
) -> None:
    """POST each staged row once, and write the outcomes and summary counts."""
    result = delivery.deliver(
        spark, csv_folder, endpoint, output, single_file=not many_files, escape=escape
    )
    print(json.dumps(result.summary.first().asDict()))


def deliver_raw(
    spark: SparkSession,
    csv_folder: str,
    endpoint: Endpoint,
    output: str,
    many_files: bool = False,
    escape: str = BACKSLASH,
) -> None:
    """POST each parsable CSV line using its file's header, and quarantine malformed lines."""
    result = delivery.deliver_raw_files(
        spark, csv_folder, endpoint, output, not many_files, escape
    )
    print(json.dumps(result.summary.first().asDict()))


def deliver_untracked(
    spark: SparkSession,
    csv_folder: str,
    endpoint: Endpoint,
    tasks: int | None = None,
    escape: str | None = None,
) -> None:
    """POST each staged row once without recording outcomes."""
    delivery.deliver_untracked(spark, csv_folder, endpoint, tasks, escape)


def deliver_retrying(
    spark: SparkSession,
    staged: str,
    endpoint: Endpoint,
    output: str,
    max_attempts: int = RetryPolicy.max_attempts,
    first_wait_seconds: float = RetryPolicy.first_wait_seconds,
    requests_per_second: float | None = None,
    escape: str | None = None,
) -> None:
    """POST each staged row with retries and an optional cluster-wide rate limit."""
    staged_df = _read_records(spark, staged, escape)
    retry_policy = RetryPolicy(max_attempts, first_wait_seconds)
    if requests_per_second is None:
        delivery.deliver_retrying(staged_df, endpoint, output, retry_policy)
    else:
        delivery.deliver_paced(
            staged_df, endpoint, output, requests_per_second, retries=retry_policy
        )


def resume(
    spark: SparkSession,
    staged: str,
    endpoint: Endpoint,
    output: str,
    attempts: str | None = None,
    escape: str | None = None,
) -> None:
    """POST staged rows with no successful delivery. If there is no row_id, pass the earlier delivery's output path."""
    staged_df = _read_records(spark, staged, escape)
    if "row_id" in staged_df.columns:
        delivery.resume(
            staged_df,
            _read_records(spark, attempts) if attempts else None,
            endpoint,
            output,
        )
    elif attempts:
        raise ValueError("a log of attempts can only be matched to rows with a row_id")
    else:
        results_path = (
            f"{output}/results" if exists(spark, f"{output}/results") else output
        )
        delivery.resume_by_content(spark, staged, results_path, endpoint, escape)


def replay(
    spark: SparkSession,
    outcomes: str,
    endpoint: Endpoint,
    output: str,
    escape: str | None = None,
) -> None:
    """Redeliver customers whose recorded outcomes are all failures."""
    delivery.replay_failed(_read_records(spark, outcomes, escape), endpoint, output)


def migrate_outcomes(
    spark: SparkSession, outcomes: str, output: str, escape: str | None = None
) -> None:
    """Migrate legacy and current delivery results into a single typed table."""
    delivery.migrate_outcomes(_read_records(spark, outcomes, escape), output)


def ingest(
    spark: SparkSession,
    requests: str,
    table: str,
    quarantine: str,
    mode: Literal["create", "replayable", "by-email"] = "create",
    escape: str | None = None,
) -> None:
    """Ingest JSON requests into a keyed table."""
    jobs = {
        "create": ingestion.ingest,
        "replayable": ingestion.ingest_replayable,
        "by-email": ingestion.merge_by_email,
    }
    jobs[mode](_read_records(spark, requests, escape), table, quarantine)


def import_table(
    spark: SparkSession, records: str, table: str, escape: str | None = None
) -> None:
    """Overwrite a keyed table with the input records, which must have unique IDs."""
    KeyedTable(spark, table).replace(_read_records(spark, records, escape))


def export_table(
    spark: SparkSession, table: str, output: str, many_files: bool = False
) -> None:
    """Write a keyed table as CSV."""
    write_csv(KeyedTable(spark, table).read(), output, single_file=not many_files)


def apply_writes(spark: SparkSession, writes: str, table: str) -> None:
    """Apply a change log of puts, updates and deletes to a keyed table."""
    store.apply_writes(_read_records(spark, writes), table)


def history(spark: SparkSession, records: str, writes: str, output: str) -> None:
    """Rebuild each record's full version history from an initial snapshot and a change log."""
    store.write_history(
        _read_records(spark, records), _read_records(spark, writes), output
    )


def remove_copies(spark: SparkSession, table: str, id_map: str) -> None:
    """Deduplicate the records in a keyed table."""
    store.remove_copies(spark, table, id_map)


def erase(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write a folder's tables and logs with deleted customers removed, plus an erasure receipt for each customer."""
    erasure.erase_deleted(
        {name: read_table(spark, data_dir, name) for name in erasure.ERASED_TABLES},
        output,
    )


def compact(spark: SparkSession, table: str) -> None:
    """Compact a keyed table into one folder and print that folder. The other data folders can then be expired."""
    keyed_table = KeyedTable(spark, table)
    keyed_table.compact()
    print(*keyed_table.live_folders(), sep="\n")


def load(
    spark: SparkSession,
    table: str,
    staging_folder: str,
    warehouse: str,
    mode: Literal["append", "merge", "replace"] = "append",
    target: str = CUSTOMERS,
    jdbc_properties: str | None = None,
) -> None:
    """Load a keyed table into a warehouse. Replace mode quarantines oversized records in the staging folder."""
    records_df = KeyedTable(spark, table).read()
    destination = _open_warehouse(spark, warehouse, jdbc_properties)
    staged_path = f"{staging_folder}/rows"
    if mode == "replace":
        loading.load_replacing(
            records_df, staged_path, f"{staging_folder}/quarantine", destination, target
        )
    elif mode == "merge":
        loading.load_merging(records_df, staged_path, destination, target)
    else:
        loading.load_appending(records_df, staged_path, destination, target)


def load_waiting(
    spark: SparkSession,
    staging_folder: str,
    url: str,
    target: str = CUSTOMERS,
    jdbc_properties: str | None = None,
) -> None:
    """Load each staged subfolder into a database exactly once, oldest first, and print the loaded folder names."""
    for name in loading.load_waiting_folders(
        staging_folder, _open_database(spark, url, jdbc_properties), target
    ):
        print(name)


def load_items(
    spark: SparkSession,
    items: str,
    staging_folder: str,
    warehouse: str,
    target: str = CUSTOMERS,
    jdbc_properties: str | None = None,
) -> None:
    """Load schemaless records into a warehouse, adding a column for every attribute."""
    folders = f"{staging_folder}/rows", f"{staging_folder}/quarantine"
    destination = _open_warehouse(spark, warehouse, jdbc_properties)
    loading.load_discovering_columns(
        _read_records(spark, items), *folders, destination, target
    )


def dimensions(spark: SparkSession, loads: str, output: str) -> None:
    """Build country, location and customer dimension tables from the warehouse's current customers."""
    loading.write_dimensions(_read_records(spark, loads), output)


def end_to_end(
    spark: SparkSession,
    customers: str,
    endpoint: Endpoint,
    warehouse: str,
    run_folder: str,
    jdbc_properties: str | None = None,
    escape: str | None = None,
) -> None:
    """Stage, deliver, ingest and load. Rerun with the same run folder to resume an interrupted run."""
    destination = _open_warehouse(spark, warehouse, jdbc_properties)
    run_end_to_end(
        _read_records(spark, customers, escape), endpoint, destination, run_folder
    )


def master_records(spark: SparkSession, table: str, output: str) -> None:
    """Build master records by merging a keyed table's records that share an email or phone."""
    mastering.write_master_records(KeyedTable(spark, table).read(), output)


def train_matcher(
    spark: SparkSession, labels: str, table: str, model: str, evidence: LinkThresholds
) -> None:
    """Train an entity resolution matcher on labelled record pairs from a keyed table."""
    mastering.train_matcher(
        _read_records(spark, labels), KeyedTable(spark, table).read(), model, evidence
    )


def resolve(spark: SparkSession, table: str, model: str, output: str) -> None:
    """Run entity resolution on all records in a keyed table using a trained matcher."""
    mastering.resolve_identities(KeyedTable(spark, table).read(), model, output)


def stream_ingest(
    spark: SparkSession,
    feed: FileStreamConfig,
    table: str,
    quarantine: str,
    once: bool = False,
) -> None:
    """Ingest a request stream into a keyed table. With --once, deduplicate by customer."""
    (ingest_each_customer_once if once else ingest_continuously)(
        spark, feed, table, quarantine
    ).awaitTermination()


def stream_deliver(
    spark: SparkSession,
    feed: FileStreamConfig,
    endpoint: Endpoint,
    output: str,
    header: str = ",".join(STAGED_FIELDS),
    escape: str | None = None,
) -> None:
    """POST each row from a stream of CSV files."""
    deliver_continuously(
        spark, feed, endpoint, output, header.split(","), escape
    ).awaitTermination()


def stream_health(spark: SparkSession, feed: FileStreamConfig, table: str) -> None:
    """Aggregate a stream of delivery attempts into five-minute windows."""
    monitoring.monitor_deliveries(spark, feed, table).awaitTermination()


def stream_traffic(spark: SparkSession, feed: FileStreamConfig, table: str) -> None:
    """Aggregate a request stream into hourly traffic per sender."""
    monitoring.monitor_traffic(spark, feed, table).awaitTermination()


def stream_sync(
    spark: SparkSession,
    feed: FileStreamConfig,
    staging_folder: str,
    warehouse: str,
    jdbc_properties: str | None = None,
) -> None:
    """Sync the warehouse from a change stream."""
    sync_warehouse(
        spark, feed, staging_folder, _open_warehouse(spark, warehouse, jdbc_properties)
    ).awaitTermination()


def list_queries() -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:30}{query_fn.__doc__}")


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query on a folder of tables, and write the result as Parquet or show the first rows."""
    result_df = find_query(name)(spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _read_records(
    spark: SparkSession, path: str, escape: str | None = None
) -> DataFrame:
    if find_last_glob_match(spark, f"{path}/*/_SUCCESS"):
        return read_snapshot(spark, path)
    is_csv = find_last_glob_match(spark, f"{path}/{{*,*/*}}.csv")
    return read_csv(spark, path, escape=escape) if is_csv else scan_records(spark, path)


def _open_warehouse(
    spark: SparkSession, address: str, properties_file: str | None
) -> Warehouse:
    if address.startswith("jdbc:"):
        return _open_database(spark, address, properties_file)
    return LakeWarehouse(spark, address)


def _open_database(
    spark: SparkSession, url: str, properties_file: str | None
) -> JdbcWarehouse:
    """Open a JDBC warehouse, reading credentials from a JSON file to keep them out of the process list."""
    return JdbcWarehouse(
        spark,
        url,
        json.loads(Path(properties_file).read_text()) if properties_file else None,
    )
