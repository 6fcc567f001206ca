"""Identity resolution: find and merge records that belong to the same customer but have different ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.contacts import email_key, normalize_phone
from rosterflow.operators.components import connected_components
from rosterflow.operators.skew import lookup_join
from rosterflow.schemas import CUSTOMER_FIELDS
from rosterflow.scratch import materialize


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate on the customer fields, keeping each group's minimum id and adding its ``copy_count``."""
    groups = records.groupBy(*CUSTOMER_FIELDS).agg(
        F.min("id").alias("id"), F.count("*").alias("copy_count")
    )
    return groups.select("id", *CUSTOMER_FIELDS, "copy_count")


def get_removed_duplicates(records: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return ``(removed_id, kept_id)`` for each record that ``deduplicate_records`` removed."""
    survivors = deduplicated.where(F.col("copy_count") > 1).select(
        F.col("id").alias("kept_id"), *CUSTOMER_FIELDS
    )
    duplicates = lookup_join(records, survivors, CUSTOMER_FIELDS).where(
        F.col("id") != F.col("kept_id")
    )
    return duplicates.select(F.col("id").alias("removed_id"), "kept_id")


def cluster_by_keys(records: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Cluster records that match on any non-null key, returning ``(id, cluster_id, cluster_size)``.

    The ``cluster_id`` is the minimum id in the cluster. Each record is linked to just one record with the same key, so
    the number of edges for a hot key is linear in its record count rather than quadratic.
    """
    # Use numeric surrogate ids to keep rows narrow in the graph shuffles.
    node = F.monotonically_increasing_id().alias("node")
    nodes = materialize(records.select("id", node, F.array(*keys).alias("keys")))
    node_keys = nodes.select("node", F.posexplode("keys").alias("key_no", "key")).where(
        F.isnotnull("key")
    )
    key_stats = node_keys.groupBy("key_no", "key").agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    components = connected_components(
        lookup_join(node_keys, key_stats.where(F.col("holders") > 1), ["key_no", "key"])
    )

    linked = nodes.select("id", "node").join(components, "node")
    clusters = linked.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = lookup_join(
        linked, materialize(clusters), ["component"], probe=components
    )
    singletons = nodes.join(components, "node", "left_anti").select(
        "id", "id", F.lit(1)
    )
    return clustered.select("id", "cluster_id", "cluster_size").union(singletons)


def cluster_by_contacts(records: DataFrame) -> DataFrame:
    """Cluster records that are transitively connected by shared emails and phone numbers."""
    return cluster_by_keys(
        records, [email_key(F.col("email")), normalize_phone(F.col("phone"))]
    )


def golden_records(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build one record per cluster from each field's most frequent non-empty value (smallest on ties, null if none)."""
    members = records.join(
        clusters.withColumnRenamed("cluster_size", "record_count"), "id"
    )
    members = members.withColumns(
        {field: F.nullif(field, F.lit("")) for field in CUSTOMER_FIELDS}
    )
    group_keys = ["cluster_id", "record_count"]

    # Most records are singletons and can skip the aggregation.
    is_singleton = F.col("record_count") == 1
    field_values = members.where(~is_singleton).unpivot(
        group_keys, list(CUSTOMER_FIELDS), "field", "value"
    )
    value_counts = field_values.groupBy(*group_keys, "field", "value").count()
    candidate = F.when(F.col("value").isNotNull(), F.struct(-F.col("count"), "value"))
    merged = value_counts.groupBy(*group_keys).agg(
        *[
            F.min(F.when(F.col("field") == field, candidate))["value"].alias(field)
            for field in CUSTOMER_FIELDS
        ]
    )
    columns = ["cluster_id", *CUSTOMER_FIELDS, "record_count"]
    return members.where(is_singleton).select(*columns).unionByName(merged)
