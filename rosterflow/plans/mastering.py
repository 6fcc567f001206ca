"""Entity resolution jobs that cluster stored records by person and merge them into master records."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.identity import cluster_by_contacts, golden_records
from rosterflow.operators.matching import (
    Matcher,
    compute_holdout_metrics,
    train_and_score,
)
from rosterflow.operators.resolution import (
    LinkThresholds,
    LinkRules,
    learn_link_rules,
    resolve_customers,
)
from rosterflow.sources.parquet import read_snapshot, write_snapshot


def write_master_records(records: DataFrame, output_folder: str) -> DataFrame:
    """Merge records linked by email or phone, write ``id_map`` and ``masters``, and return the master records."""
    clusters = write_snapshot(cluster_by_contacts(records), f"{output_folder}/id_map")
    return write_snapshot(golden_records(records, clusters), f"{output_folder}/masters")


def train_matcher(
    labelled_pairs: DataFrame,
    records: DataFrame,
    model_folder: str,
    thresholds: LinkThresholds = LinkThresholds(),
) -> DataFrame:
    """Train a matcher, save it with its holdout metrics (``quality``), and return every pair with its score."""
    matcher, scored_pairs = train_and_score(labelled_pairs, records)
    save_matcher(matcher, records, model_folder, thresholds)
    write_snapshot(compute_holdout_metrics(scored_pairs), f"{model_folder}/quality")
    return scored_pairs


def save_matcher(
    matcher: Matcher,
    records: DataFrame,
    model_folder: str,
    thresholds: LinkThresholds = LinkThresholds(),
) -> None:
    """Write the matcher's ``weights`` and the link ``rules`` learned from those weights and its training records."""
    spark = records.sparkSession
    write_snapshot(matcher.to_table(spark), f"{model_folder}/weights")
    write_snapshot(
        learn_link_rules(matcher, records, thresholds).to_table(spark),
        f"{model_folder}/rules",
    )


def load_matcher(spark: SparkSession, model_folder: str) -> Matcher:
    """Load a saved matcher."""
    return Matcher.from_table(read_snapshot(spark, f"{model_folder}/weights"))


def resolve_identities(
    records: DataFrame, model_folder: str, id_map_folder: str
) -> DataFrame:
    """Cluster all records using a saved matcher's link rules, then write and return the id-to-cluster mapping."""
    link_rules = LinkRules.from_table(
        read_snapshot(records.sparkSession, f"{model_folder}/rules")
    )
    return write_snapshot(resolve_customers(records, link_rules), id_map_folder)
