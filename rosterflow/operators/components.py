"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): at each step, every node
merges into its first neighbour in a new pseudo-random order. Each step removes a constant fraction of the nodes for any
graph topology, so long chains take O(log n) steps and each step is cheaper than the previous one.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.skew import get_hot_key_threshold, lookup_join
from rosterflow.scratch import materialize

# An edge is only two integers, so a task can hold more edges than regular rows.
_EDGES_PER_ROW = 5


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node. A component's id is one of its nodes.

    ``raw_edges`` must have the integer columns ``node`` and ``other``.
    """
    max_edges_per_task = _EDGES_PER_ROW * get_hot_key_threshold(raw_edges.sparkSession)
    edges = _normalize_edges(raw_edges)
    parent_mappings = []
    while edges.count() > max_edges_per_task:
        parent_mappings.append(_choose_parents(edges, step=len(parent_mappings)))
        edges = _contract_edges(edges, parent_mappings[-1])

    labels = _label_small_graph(edges)
    for parents in reversed(parent_mappings):
        labelled = lookup_join(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        labels = materialize(
            labelled.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("node") != F.col("other"))
    canonical_edges = non_loop_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return materialize(canonical_edges.distinct())


def _choose_parents(edges: DataFrame, step: int) -> DataFrame:
    """Return ``(node, parent)``. The first step orders by node id, which contracts a star onto its smallest node."""
    endpoints = F.array("node", "other")
    candidates = edges.withColumn("parent", F.explode(endpoints)).select(
        F.explode(endpoints).alias("node"), "parent"
    )
    sort_key = F.xxhash64(F.lit(step), "parent") if step else "parent"
    return materialize(
        candidates.groupBy("node").agg(F.min_by("parent", sort_key).alias("parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their parents, dropping self-loops and duplicates."""
    joined = edges
    for endpoint in edges.columns:
        joined = lookup_join(
            joined,
            parents.toDF(endpoint, f"{endpoint}_parent"),
            [endpoint],
            probe=edges,
        )
    return _normalize_edges(
        joined.select("node_parent", "other_parent").toDF(*edges.columns)
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Label the components of a graph whose edge count is known to fit in a single task."""

    def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        endpoints = [batch.to_numpy().ravel() for batch in batches]
        if not endpoints:
            return
        codes, nodes = pd.factorize(np.concatenate(endpoints))
        roots = np.arange(len(nodes))
        left, right = codes[0::2], codes[1::2]
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
        yield pd.DataFrame({"node": nodes, "component": nodes[roots]})

    return materialize(
        edges.coalesce(1).mapInPandas(
            label_components, edges.toDF("node", "component").schema
        )
    )
