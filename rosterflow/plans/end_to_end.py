"""End-to-end pipeline: stage customers, deliver them, ingest the accepted requests and load the warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import folders
from rosterflow.functions.outcomes import SUCCESS
from rosterflow.plans.delivery import DeliveryResult, deliver
from rosterflow.plans.ingestion import ingest
from rosterflow.plans.loading import load_merging
from rosterflow.plans.staging import stage
from rosterflow.sources.csv_folder import read_csv
from rosterflow.sources.endpoint import Endpoint
from rosterflow.sources.keyed_table import BatchId, KeyedTable
from rosterflow.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def run_end_to_end(
    customers: DataFrame, endpoint: Endpoint, warehouse: Warehouse, run_folder: str
) -> list[str]:
    """Run the four stages in order, write their outputs to ``run_folder``, and return the names of the stages run.

    Each stage writes a completion marker, so rerunning an interrupted call resumes at the first incomplete stage. The
    ingest and load stages are idempotent, even if the run was interrupted between the commit and the marker write.
    """
    spark = customers.sparkSession
    staged_path, delivery_path, table_path = (
        f"{run_folder}/{name}" for name in ("staged", "delivery", "customers")
    )
    # Results of the stages run by this call. Output from an earlier call has to be read from its files instead.
    stage_results = {}

    def deliver_staged() -> DeliveryResult:
        layout = stage_results.get("stage")
        return deliver(
            spark,
            staged_path,
            endpoint,
            delivery_path,
            single_file=False,
            rows_per_partition=None,
            layout=layout,
        )

    def ingest_delivered() -> None:
        outcomes = (
            stage_results["deliver"].outcomes
            if "deliver" in stage_results
            else read_csv(spark, f"{delivery_path}/results")
        )
        requests = outcomes.where(F.col("status") == SUCCESS).select(
            F.col("payload").alias("body")
        )
        ingest(
            requests, table_path, f"{run_folder}/quarantine", BatchId("end_to_end", 0)
        )

    stages = {
        "stage": lambda: stage(customers, staged_path),
        "deliver": deliver_staged,
        "ingest": ingest_delivered,
        "load": lambda: load_merging(
            KeyedTable(spark, table_path).read(),
            f"{run_folder}/warehouse_staging",
            warehouse,
        ),
    }
    pending_stages = [
        name
        for name in stages
        if not folders.exists(spark, f"{run_folder}/_finished/{name}")
    ]
    for name in pending_stages:
        _log.info("running stage %s of %s", name, run_folder)
        stage_results[name] = stages[name]()
        folders.write_text_atomically(spark, f"{run_folder}/_finished/{name}", "")
    return pending_stages
