"""Entity resolution queries over stored customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.identity import cluster_by_contacts
from rosterflow.operators.matching import fit_matcher
from rosterflow.plans import mastering
from rosterflow.scratch import scratch_path
from rosterflow.sources.parquet import read_table


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into connected components linked by shared emails and phones."""
    return cluster_by_contacts(read_table(spark, data_dir, "stored_customers"))


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per cluster from the most frequent non-empty value of each field."""
    records = read_table(spark, data_dir, "stored_customers")
    return mastering.write_master_records(records, scratch_path(spark, "masters"))


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair's match probability with a model that was not trained on that pair's label."""
    pairs = read_table(spark, data_dir, "match_labels")
    records = read_table(spark, data_dir, "stored_customers")
    scored = mastering.train_matcher(pairs, records, scratch_path(spark, "matcher"))
    return scored.select(
        "pair_id",
        F.col("same_person").isNotNull().alias("is_reviewed"),
        "score",
        "is_match",
    )


def resolve_customers_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records with the trained matcher, which can also link records that share neither email nor phone."""
    pairs = read_table(spark, data_dir, "match_labels")
    records = read_table(spark, data_dir, "stored_customers")
    model_folder = scratch_path(spark, "matcher")
    mastering.save_matcher(fit_matcher(pairs, records), records, model_folder)
    return mastering.resolve_identities(
        records, model_folder, scratch_path(spark, "id_map")
    )
