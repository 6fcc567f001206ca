"""Tests for the trained matcher and model-based entity resolution over a full table."""

import itertools

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.identity import cluster_by_contacts
from rosterflow.operators.matching import (
    FEATURES,
    KEY_FIELDS,
    Matcher,
    build_comparison_keys,
    train_and_score,
)
from rosterflow.operators.resolution import (
    LinkThresholds,
    LinkRules,
    learn_link_rules,
    derive_matching_rules,
    resolve_customers,
)
from rosterflow.plans import mastering
from rosterflow.queries.identity import (
    duplicate_match_model,
    resolve_customers_with_model,
)
from rosterflow.sources.parquet import read_snapshot, read_table
from tests.support import to_multiset, customer, brute_force_components, table

FEATURE_WEIGHTS = {
    "firstname": 0.5,
    "firstname_opening": 2,
    "firstname_ending": 2,
    "email": 2,
    "phone": 1.5,
    "zipcode": 1.5,
}
FIXED_WEIGHT_MATCHER = Matcher(
    {
        "intercept": -5.2,
        **dict.fromkeys(FEATURES, 0.3),
        **{f"same_{key}": weight for key, weight in FEATURE_WEIGHTS.items()},
    }
)
ZERO_CHANCE_AGREEMENT = dict.fromkeys(KEY_FIELDS, 0.0)


@pytest.fixture
def records(spark, sample_dir):
    return read_table(spark, sample_dir, "stored_customers")


@pytest.fixture
def labels(spark, sample_dir):
    return read_table(spark, sample_dir, "match_labels")


def collect_clusters(id_map):
    return {
        frozenset(row[1])
        for row in id_map.groupBy("cluster_id").agg(F.collect_list("id")).collect()
    }


def test_held_out_metrics_meet_thresholds_and_match_report(
    spark, labels, records, tmp_path
):
    scored = (
        mastering.train_matcher(labels, records, str(tmp_path))
        .where("same_person IS NOT NULL")
        .collect()
    )
    pos_scores, neg_scores = (
        [row.score for row in scored if row.same_person is label]
        for label in (True, False)
    )
    roc_auc = sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores) / (
        len(pos_scores) * len(neg_scores)
    )
    accuracy = sum(row.is_match == row.same_person for row in scored) / len(scored)

    assert roc_auc >= 0.92 and accuracy >= 0.88
    metrics = read_snapshot(spark, f"{tmp_path}/quality").first()
    assert (metrics.roc_area, metrics.accuracy) == pytest.approx((roc_auc, accuracy))
    assert all(
        mastering.load_matcher(spark, str(tmp_path)).weights[name] >= 0
        for name in FEATURES
    )


def test_pair_score_is_independent_of_own_label_and_id_order(labels, records):
    pair = (
        labels.join(records, F.col("left_id") == F.col("id"))
        .where("same_person")
        .orderBy("pair_id")
        .first()
    )
    is_target_pair = F.array_sort(F.array("left_id", "right_id")) == F.lit(
        sorted([pair.left_id, pair.right_id])
    )
    flipped = labels.withColumn("same_person", F.col("same_person") != is_target_pair)
    swapped = flipped.toDF("pair_id", "right_id", "left_id", "same_person")

    before, after = (
        train_and_score(pairs, records)
        .scored_pairs.where(F.col("pair_id") == pair.pair_id)
        .first()
        .score
        for pairs in (labels, swapped)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_every_pair_of_stored_records_is_scored(spark, data_dir):
    ids = {row.id for row in read_table(spark, data_dir, "stored_customers").collect()}
    pairs = [
        row
        for row in read_table(spark, data_dir, "match_labels").collect()
        if {row.left_id, row.right_id} <= ids
    ]
    rows = duplicate_match_model(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (pair.pair_id, pair.same_person is not None) for pair in pairs
    )
    assert all(
        0 <= row.score <= 1 and row.is_match == (row.score >= 0.5) for row in rows
    )


@pytest.mark.parametrize("verdict", [True, None])
def test_pairs_are_scored_with_single_class_or_null_labels(spark, verdict):
    records = table(
        spark, "stored_customers", [("a", *customer()), ("b", *customer(city=""))]
    )
    (row,) = train_and_score(
        table(spark, "match_labels", [(1, "a", "b", verdict)]), records
    ).scored_pairs.collect()
    assert 0 <= row.score <= 1


def test_rule_based_clusters_match_brute_force_pairwise_scoring(
    spark, records, awkward_dir
):
    combined = records.where("lastname < 'G'").union(
        read_table(spark, awkward_dir, "stored_customers")
    )
    rows = [row.asDict() for row in build_comparison_keys(combined).collect()]
    edges = [
        (a["id"], b["id"])
        for a, b in itertools.combinations_with_replacement(rows, 2)
        if a is b
        or FIXED_WEIGHT_MATCHER.least_score(
            key for key in KEY_FIELDS if a[key] is not None and a[key] == b[key]
        )
        >= 0.5
    ]
    link_rules = LinkRules(
        derive_matching_rules(FIXED_WEIGHT_MATCHER, ZERO_CHANCE_AGREEMENT), {}
    )
    assert collect_clusters(
        resolve_customers(combined, link_rules)
    ) == brute_force_components(edges)


def test_lower_max_chance_requires_more_matching_fields(records):
    name_and_zipcode = ("zipcode", "firstname_opening", "firstname_ending")
    assert (
        name_and_zipcode
        in learn_link_rules(
            FIXED_WEIGHT_MATCHER, records, LinkThresholds(max_chance=1e-4)
        ).rules
    )
    assert (
        name_and_zipcode
        not in learn_link_rules(
            FIXED_WEIGHT_MATCHER, records, LinkThresholds(max_chance=1e-11)
        ).rules
    )


def test_unrelated_records_do_not_affect_existing_clusters(spark, records, tmp_path):
    mastering.save_matcher(FIXED_WEIGHT_MATCHER, records, f"{tmp_path}/model")
    unrelated_records = spark.range(20_000).selectExpr(
        *[f"md5(concat(id, '{name}'))" for name in records.columns]
    )
    before, after = (
        mastering.resolve_identities(df, f"{tmp_path}/model", f"{tmp_path}/map")
        for df in (records, records.union(unrelated_records))
    )
    assert to_multiset(after.join(records, "id", "left_semi")) == to_multiset(before)


def test_many_duplicates_and_shared_phone_do_not_affect_other_clusters(spark, records):
    def make_record(record_id, email, phone, zipcode):
        return (
            record_id,
            "Zzyzx",
            "Flood",
            email,
            phone,
            "Nowhere",
            "Nostate",
            "Noland",
            zipcode,
        )

    duplicate_rows = [
        make_record(f"copy{n}", "copy@b.test", "5550001", "x") for n in range(2200)
    ]
    shared_phone_rows = [
        make_record(f"desk{n}", f"desk{n}@b.test", "5550002", f"y{n}")
        for n in range(2200)
    ]
    skewed_records = records.union(
        table(spark, "stored_customers", duplicate_rows + shared_phone_rows)
    )

    link_rules = learn_link_rules(FIXED_WEIGHT_MATCHER, skewed_records)
    clusters = collect_clusters(resolve_customers(skewed_records, link_rules))
    assert frozenset(row[0] for row in duplicate_rows) in clusters
    assert all(frozenset(row[:1]) in clusters for row in shared_phone_rows)
    assert collect_clusters(resolve_customers(records, link_rules)) <= clusters


def test_resolution_agrees_with_held_out_labels(spark, labels, records, tmp_path):
    is_held_out = F.pmod(F.xxhash64(F.least("left_id", "right_id")), F.lit(2)) == 0
    mastering.train_matcher(labels.where(~is_held_out), records, f"{tmp_path}/model")
    resolved = dict(
        mastering.resolve_identities(records, f"{tmp_path}/model", f"{tmp_path}/map")
        .drop("cluster_size")
        .collect()
    )
    contact_clusters = dict(cluster_by_contacts(records).drop("cluster_size").collect())

    held_out = labels.where(is_held_out).dropna().collect()
    pairs = [row for row in held_out if {row.left_id, row.right_id} <= set(resolved)]
    correct_count = sum(
        (resolved[row.left_id] == resolved[row.right_id]) == row.same_person
        for row in pairs
    )
    assert correct_count / len(pairs) >= 0.88
    assert any(
        contact_clusters[record_id] != contact_clusters[cluster_id]
        for record_id, cluster_id in resolved.items()
    )


def test_every_record_is_resolved_to_one_cluster(spark, data_dir):
    id_map = resolve_customers_with_model(spark, data_dir)
    expected = [
        (record_id, min(cluster), len(cluster))
        for cluster in collect_clusters(id_map)
        for record_id in cluster
    ]
    assert to_multiset(id_map) == to_multiset(expected)
    assert to_multiset(id_map.select("id")) == to_multiset(
        read_table(spark, data_dir, "stored_customers").select("id")
    )
