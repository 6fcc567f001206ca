"""Test mix targets against hand-computed values, and sampling against a pure-Python sort of each source."""

import pytest
from pyspark.sql import functions as F

from rosterflow.llm import mixing
from rosterflow.llm.mixing import (
    MixBudget,
    mix_sources,
    plan_mix,
    assign_round_robin_weights,
)
from tests.support import to_multiset


def make_corpus(spark, sources_and_sizes):
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sources_and_sizes)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs = make_corpus(spark, [("B", 10), ("a", 400), ("é", 230), (None, 360)])
    plan = plan_mix(
        docs,
        assign_round_robin_weights(docs, (3, 1, 2)),
        F.lit(1),
        MixBudget(share=1.5),
    )
    assert to_multiset(plan.select("source", "target")) == to_multiset(
        [("B", 20.0), ("a", 300.0), ("é", 460.0), (None, 720.0)]
    )


def test_allocates_full_epochs_then_samples_remainder_by_key(spark, as_at_scale):
    docs = make_corpus(
        spark, [("hot" if n % 3 else "cold", 1 + n % 17) for n in range(900)]
    ).repartition(5)
    quality = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    plan = plan_mix(
        docs, weights(spark, hot=1, cold=1), quality, MixBudget(share=1.0, seed=3)
    )
    keyed_df = plan.withColumns(
        {"serial": F.col("doc_id"), "quality": quality}
    ).withColumn("key", mixing._log_sampling_key(3))
    rows = sorted(keyed_df.collect(), key=lambda row: row.key)
    for source, epochs in (("hot", 0), ("cold", 1)):
        source_rows = [row for row in rows if row.source == source]
        remaining_budget = source_rows[0].target - epochs * sum(
            row.size for row in source_rows
        )
        for row in source_rows:
            assert (row.copies, row.taken) == (
                copies := epochs + (row.size / 2 <= remaining_budget),
                copies * row.size,
            )
            remaining_budget -= row.size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=17 / 2
        )
        sampled_qualities = [row.quality for row in source_rows if row.copies > epochs]
        assert sampled_qualities.count(9.0) > 1.5 * sampled_qualities.count(1.0)
    mix = mix_sources(
        docs, weights(spark, hot=1, cold=1), quality, MixBudget(share=1.0, seed=3)
    )
    assert to_multiset(mix.select("doc_id", "epoch")) == to_multiset(
        (row.doc_id, n + 1) for row in rows for n in range(row.copies)
    )


def test_mix_emits_one_row_per_copy_and_excludes_unweighted_sources(spark):
    docs = make_corpus(spark, [("a", 3), ("a", 0), ("b", 4), ("c", 4)])
    mix = mix_sources(
        docs.union(docs),
        weights(spark, a=1, b=0),
        F.lit(float("nan")),
        MixBudget(share=5, max_epochs=3),
    )
    assert to_multiset(mix.select("doc_id", "size", "epoch")) == to_multiset(
        [(0, 3, 1), (0, 3, 2), (0, 3, 3)]
    )
