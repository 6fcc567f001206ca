"""Entity resolution: apply a trained matcher to a full table.

A matcher's score increases monotonically with the comparison keys that two records share. The pairs it accepts on
agreement alone are therefore exactly those that share every key of some minimal sufficient set, called a rule. Grouping
by each rule finds all such pairs without generating or capping candidate pairs.

Rules are fixed at training time, so whether two records are linked depends only on those two records.
"""

import itertools
import json
import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_text import to_json_object
from rosterflow.operators.identity import cluster_by_keys
from rosterflow.operators.matching import (
    KEY_FIELDS,
    MATCH_THRESHOLD,
    Matcher,
    build_comparison_keys,
)
from rosterflow.operators.sampling import count_value_frequencies
from rosterflow.scratch import materialize

# Nearly every rule requires one of these keys, and their values are unique for most records.
_CONTACT_KEYS = ("email", "phone")

Rule = tuple[str, ...]


class LinkThresholds(NamedTuple):
    """Thresholds for linking two records.

    A pair must reach ``min_score`` on keys that unrelated records share with probability at most ``max_chance``.
    Coincidental matches are rare in labelled pairs but frequent in a large table, so set that probability well below
    1 / the expected record count. A value is too common to identify a record (e.g. a switchboard number) if its
    frequency in the training data exceeds both the fraction ``common_share`` and the count ``common_records``.
    Setting ``max_chance`` and ``common_share`` to 1 accepts every match.
    """

    min_score: float = MATCH_THRESHOLD
    max_chance: float = 1e-6
    common_share: float = 0.05
    common_records: int = 100


class LinkRules(NamedTuple):
    """A matcher's rules and, for each comparison key, the hashes of values too common to match on."""

    rules: Sequence[Rule]
    common_values: Mapping[str, list[int]]

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Deserialize the rules from the output of ``to_table``."""
        saved = json.loads(df.first().link_rules)
        return cls([tuple(rule) for rule in saved["rules"]], saved["common_values"])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the rules to a single JSON row that can be written and read like any table."""
        return spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(self._asdict())).alias("link_rules")
        )


def learn_link_rules(
    matcher: Matcher, records: DataFrame, thresholds: LinkThresholds = LinkThresholds()
) -> LinkRules:
    """Derive link rules from a matcher and the key value frequencies in the training records.

    At most 1 / ``common_share`` common values per key are collected to the driver.
    """
    record_count = records.count()
    frequency = F.col("frequency").cast("double")
    is_common = frequency > max(
        thresholds.common_share * record_count, thresholds.common_records
    )
    key_stats = (
        count_value_frequencies(build_comparison_keys(records), list(KEY_FIELDS))
        .where(F.isnotnull("value"))
        .groupBy("field_name")
        .agg(
            F.collect_list(F.when(is_common, F.xxhash64("value"))),
            F.sum(F.when(is_common, 0).otherwise(frequency * (frequency - 1))),
        )
        .collect()
    )
    key_probs = dict.fromkeys(KEY_FIELDS, 0.0) | {
        key: pair_count / record_count**2 for key, _, pair_count in key_stats
    }
    return LinkRules(
        derive_matching_rules(matcher, key_probs, thresholds),
        {key: hashes for key, hashes, _ in key_stats if hashes},
    )


def derive_matching_rules(
    matcher: Matcher,
    key_probs: Mapping[str, float],
    thresholds: LinkThresholds = LinkThresholds(),
) -> list[Rule]:
    """Return the minimal key sets that meet the thresholds, given each key's probability of a coincidental match."""

    def get_implied_keys(rule: Rule) -> set[str]:
        return {
            key for key, field in KEY_FIELDS.items() if key in rule or field in rule
        }

    def get_collision_prob(rule: Rule) -> float:
        """Multiply the key probabilities, using only the rarest key per field because its keys are correlated."""
        min_prob_by_field = {
            KEY_FIELDS[key]: key_probs[key]
            for key in sorted(rule, key=key_probs.get, reverse=True)
        }
        return math.prod(min_prob_by_field.values())

    subsets = (
        rule
        for size in range(1, len(KEY_FIELDS) + 1)
        for rule in itertools.combinations(KEY_FIELDS, size)
    )
    rules: list[Rule] = []
    for rule in sorted(subsets, key=lambda rule: len(get_implied_keys(rule))):
        is_sufficient = (
            matcher.least_score(get_implied_keys(rule)) >= thresholds.min_score
            and get_collision_prob(rule) <= thresholds.max_chance
        )
        if is_sufficient and not any(
            get_implied_keys(rule).issuperset(weaker_rule) for weaker_rule in rules
        ):
            rules.append(rule)
    return rules


def resolve_customers(records: DataFrame, link_rules: LinkRules) -> DataFrame:
    """Cluster records that the rules link transitively, and return ``(id, cluster_id, cluster_size)``.

    Blank fields do not count towards a match, so a sparse record cannot link different people with the same name. A
    common value counts towards a rule only between records that agree on every key.
    """
    rules, common_values = link_rules

    def has_all_keys(rule: Rule) -> Column:
        return F.isnotnull(F.concat(*rule))

    def is_linkable(rule: Rule) -> Column:
        uncommon_checks = [
            ~F.xxhash64(key).isin(common_values[key])
            for key in rule
            if key in common_values
        ]
        shared_contact_checks = [
            F.isnull(f"own_{key}") for key in rule if key in _CONTACT_KEYS
        ]
        return reduce(
            operator.and_,
            [*uncommon_checks, *shared_contact_checks],
            has_all_keys(rule),
        )

    has_complete_rule = reduce(operator.or_, map(has_all_keys, rules), F.lit(False))
    record_hash = F.when(has_complete_rule, _hash128(to_json_object(KEY_FIELDS)))
    keys = _flag_unique_contacts(materialize(build_comparison_keys(records)))
    return cluster_by_keys(
        keys,
        [record_hash, *[F.when(is_linkable(rule), _hash128(*rule)) for rule in rules]],
    )


def _flag_unique_contacts(keys: DataFrame) -> DataFrame:
    """Flag unique contacts in ``own_email`` and ``own_phone``, so rules using them need not shuffle those records."""
    contacts = keys.unpivot("id", list(_CONTACT_KEYS), "key", "value").groupBy(
        "key", "value"
    )
    unique_contacts = contacts.agg(
        F.min("id").alias("id"), F.count("*").alias("holders")
    ).where(F.col("holders") == 1)
    flags = [
        F.max(F.when(F.col("key") == key, True)).alias(f"own_{key}")
        for key in _CONTACT_KEYS
    ]
    return keys.join(unique_contacts.groupBy("id").agg(*flags), "id", "left")


def _hash128(*values: str | Column) -> Column:
    """Hash the values to 128 bits, enough to make collisions negligible."""
    return F.struct(*[F.xxhash64(F.lit(seed), *values) for seed in range(2)])
