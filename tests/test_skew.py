"""Tests that skew-aware operators match naive results and spread hot keys across partitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.components import connected_components
from rosterflow.operators.keys import latest_per_key
from rosterflow.operators.ordered import Next, OrderedGroups, Previous, SumBefore
from rosterflow.operators.ranking import rank_distinct_values, with_dense_id
from rosterflow.operators.skew import build_hot_key_predicate, lookup_join
from tests.support import to_multiset, brute_force_components, physical_plan

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0, a third have a null key, and the rest have unique keys."""
    return spark.range(6000).select(
        "id", F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key")
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. Hashing every column stops Spark from pruning the computation."""
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def test_only_high_frequency_keys_are_hot(skewed):
    assert to_multiset(
        skewed.where(build_hot_key_predicate(skewed, ["key"])).select("key").distinct()
    ) == to_multiset([(0,), (None,)])
    assert (
        build_hot_key_predicate(
            skewed.select((F.col("id") % 100).alias("key")), ["key"]
        )
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_keys_and_is_null_safe(spark, skewed, how):
    names = {None: "none", **{key: f"key{key}" for key in range(5000)}}
    joined = lookup_join(
        skewed,
        spark.createDataFrame(list(names.items()), "key bigint, name string"),
        ["key"],
        how,
    )
    expected = [
        (*row, names.get(row.key))
        for row in skewed.collect()
        if how == "left" or row.key in names
    ]
    assert to_multiset(joined) == to_multiset(expected)
    assert get_max_partition_fraction(joined) < 0.25


def test_right_lookup_join_spreads_hot_keys_and_keeps_unmatched_rows_once(
    spark, skewed
):
    joined = lookup_join(
        skewed, spark.range(5000).toDF("key"), ["key"], "right"
    ).select("id", "key")
    matched = [
        row for row in skewed.collect() if row.key is not None and row.key < 5000
    ]
    unmatched_keys = set(range(5000)) - {row.key for row in matched}
    assert to_multiset(joined) == to_multiset(
        [*matched, *((None, key) for key in unmatched_keys)]
    )
    assert get_max_partition_fraction(joined.where("key = 0")) < 0.4


def test_right_lookup_join_does_not_reshuffle_grouped_table(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", None), ("d", 7)], "id string, key bigint"
    )
    latest = latest_per_key(
        spark.range(6).selectExpr("id % 3 AS key", "id AS turn"), ["key"], ["turn"]
    )
    joined = lookup_join(df, latest, ["key"], "right").select("id", "key", "turn")
    assert physical_plan(joined).count("Exchange") == 2
    assert to_multiset(joined) == to_multiset(
        [("a", 1, 4), ("b", 1, 4), (None, 0, 3), (None, 2, 5)]
    )


def test_lookup_join_spreads_duplicate_rows(spark):
    duplicates = spark.range(6000, numPartitions=32).select(
        (F.col("id") < 0).alias("key")
    )
    assert (
        get_max_partition_fraction(
            lookup_join(
                duplicates,
                spark.createDataFrame([(False, 1)], "key boolean, value int"),
                ["key"],
            )
        )
        < 0.3
    )


def test_lookup_join_spreads_rows_with_nested_map_column(spark, skewed):
    df = skewed.select(
        "key", F.struct(F.create_map(F.lit("id"), "id").alias("tags")).alias("details")
    )
    joined = lookup_join(
        df,
        spark.createDataFrame([(0, "zero")], "key bigint, name string"),
        ["key"],
        "left",
    )
    flattened = joined.select("details.tags.id", "key", "name")
    assert to_multiset(flattened) == to_multiset(
        (*row, "zero" if row.key == 0 else None) for row in skewed.collect()
    )
    assert get_max_partition_fraction(flattened) < 0.25


def test_ordered_scans_propagate_values_across_slices(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, None, pos]), pos, rng.choice([pos, *[None] * 40]))
        for pos in range(3000)
    ]
    value_col = F.col("value")
    groups = OrderedGroups.of(
        spark.createDataFrame(rows, "key int, at int, value int"), ["key"], ["at"]
    )
    scanned = groups.scan(
        before=Previous(value_col), after=Next(value_col), total=SumBefore(value_col)
    ).rows

    expected = []
    for key, pos, current_value in rows:
        group_values = [
            (other_pos, value)
            for other_key, other_pos, value in rows
            if value is not None and other_key == key
        ]
        preceding = [value for other_pos, value in group_values if other_pos < pos]
        following = [value for other_pos, value in group_values if other_pos > pos]
        expected.append(
            (
                key,
                pos,
                current_value,
                preceding[-1] if preceding else None,
                following[0] if following else None,
                sum(preceding),
            )
        )
    assert groups.slices is not None
    assert to_multiset(scanned) == to_multiset(expected)
    assert get_max_partition_fraction(scanned) < 0.3


@pytest.mark.parametrize(
    ("countries", "ids"),
    [
        (["B", "A", "B", "C"], [2, 1, 2, 3]),
        (["🌿", "＊", None, "", "a", "B"], [6, 5, 1, 2, 4, 3]),
    ],
)
def test_dense_ids_follow_code_point_order(spark, countries, ids):
    df = spark.createDataFrame([(country,) for country in countries], "country string")
    assert to_multiset(with_dense_id(df)) == to_multiset(zip(countries, ids))


def test_ranking_has_no_gaps_and_avoids_single_partition(spark):
    values = spark.range(5000).select(
        (F.col("id") * 7 % 3001).cast("string").alias("value")
    )
    expected = zip(sorted(str(number) for number in range(3001)), itertools.count(10))
    assert to_multiset(
        rank_distinct_values(values, ["value"], "number", first_id=10)
    ) == to_multiset(expected)
    assert "SinglePartition" not in physical_plan(
        with_dense_id(values, ["value"], "number")
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(node, 999) for node in range(200, 600)]
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    labels = connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "node bigint, other bigint")
    )

    components = {
        frozenset(row[1])
        for row in labels.groupBy("component").agg(F.collect_list("node")).collect()
    }
    assert components == brute_force_components(
        [edge for edge in edges if edge[0] != edge[1]]
    )
    assert labels.count() == sum(map(len, components))
