"""Test the quality classifier on held-out data, and the quality rules against pure-Python references."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import queries
from rosterflow.llm.quality_classifier import score_quality, train_quality_model
from rosterflow.llm.quality_rules import (
    LanguageReference,
    QualityThresholds,
    apply_quality_rules,
    fit_language_references,
)
from rosterflow.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from rosterflow.llm.tables import TABLE_SCHEMAS, read_table
from rosterflow.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_overlapping_texts,
    sliding_windows,
    words,
)
from tests.support import physical_plan


def test_rule_ensemble_learns_feature_interaction_with_few_rules(spark):
    features = np.random.default_rng(0).random((2500, 3))
    labels = ((features[:, 0] > 0.4) & (features[:, 1] < 0.7)).astype(float)
    model = fit_rule_ensemble(dict(zip("xyz", features[:2000].T)), labels[:2000])
    held_out_df = spark.createDataFrame(
        features[2000:].tolist(), "x double, y double, z double"
    )
    scores = np.array(
        held_out_df.select(model.probability(F.struct("x", "y", "z"))).collect()
    ).ravel()
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.98
    assert 0 < len(model.rules) < 25
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_computes_text_statistics(spark):
    row = (
        documents(spark, ["Aa Aa 1#!\nAa Aa 1#!"])
        .select(text_statistics("text"))
        .first()[0]
    )
    assert tuple(row) == pytest.approx(
        (6, 14 / 6, 3, 4 / 19, 2 / 19, 0, 2 / 19, 2 / 19, 4 / 6, 2 / 6, 1 / 4, 1 / 2)
    )


def test_held_out_recall_per_class(spark, sample_dir):
    labeled_df = queries.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    recall_df = (
        labeled_df.where("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
    )
    recalls = dict(recall_df.collect())
    assert recalls[1] >= 0.98 and recalls[0] >= 0.9


@pytest.mark.parametrize(
    ("labels", "max_rows", "score"),
    [
        ([], 9, 1 / 2),
        ([(1, None), (2, 7), (None, 0), (99, 0)], 9, 1 / 2),
        ([(1, 1), (2, 1), (3, 1)], 2, 3 / 4),
    ],
)
def test_score_falls_back_to_smoothed_mean_with_fewer_than_two_classes(
    spark, labels, max_rows, score
):
    docs = documents(spark, ["a", None, "b c"], [1, 2, 3])
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), max_rows
    )
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 3
    )


def base_counts(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    repeated = {
        start + n
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if counts[ngram] > 1
        for n in range(8)
    }
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(80),
        "a#\n \n \na#\na#\r\n<b>|",
        "w " * 8,
        "w " * 9,
    ]
    docs = documents(spark, texts)
    result = apply_quality_rules(docs, fit_language_references(docs))
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_by_doc_id(result, *columns) == list(map(base_counts, texts))


def jensen_shannon_distance(left_probs, right_probs):
    pairs = [*zip(left_probs, right_probs), *zip(right_probs, left_probs)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def test_references_use_median_character_shares_and_word_frequencies(spark):
    rows = [
        (1, "la la lengthy ", "x"),
        (2, "la | de", "x"),
        (3, "AAAA", "x"),
        (4, "und", None),
        (5, None, "y"),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None) for row in rows], TABLE_SCHEMAS["documents"]
    )
    fallback_ref, language_ref = fit_language_references(docs, common_words=2)
    assert fallback_ref == LanguageReference("", [1, 0, 0, 0, 0, 0], ["und"], [1])
    assert (language_ref.common_words, language_ref.word_shares) == (
        ["la", "AAAA"],
        [3 / 7, 1 / 7],
    )
    # The medians are 4/7 for lowercase letters and 3/14 for spaces, normalized to sum to 1.
    assert language_ref.character_shares == pytest.approx(
        [8 / 11, 3 / 11, 0, 0, 0, 0], abs=1e-3
    )


def test_rare_and_null_languages_share_fallback_reference(spark):
    rows = [
        (1, "la", "x"),
        (2, "la", "x"),
        (3, "de", "a"),
        (4, "de und", "b"),
        (5, "de", None),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None) for row in rows], TABLE_SCHEMAS["documents"]
    )
    fallback_ref, language_ref = fit_language_references(docs, max_languages=1)
    assert (
        fallback_ref.language,
        fallback_ref.common_words,
        fallback_ref.word_shares,
    ) == ("", ["de", "und"], [3 / 4, 1 / 4])
    assert (language_ref.language, language_ref.common_words) == ("x", ["la"])


def test_distances_use_nearest_reference_and_are_not_enforced_for_short_texts(spark):
    reference_shares = [0.8, 0.15, 0.02, 0.01, 0.02, 0.0]
    references = [
        LanguageReference("de", reference_shares, ["der"], [0.2]),
        LanguageReference("en", reference_shares, ["the"], [0.2]),
    ]
    docs = documents(spark, ["the É 12, #!", " ".join(["the É 12, #!"] * 10)])
    result = apply_quality_rules(
        docs, references, QualityThresholds(min_words=1, max_repeat_percent=100)
    )
    short_row, long_row = collect_by_doc_id(
        result, "nearest_language", "word_distance", "character_distance", "kept"
    )
    doc_shares = [count / 12 for count in (3, 3, 1, 2, 1, 2)]
    word_distance = jensen_shannon_distance([0.25, 0.75], [0.2, 0.8])
    char_distance = jensen_shannon_distance(doc_shares, reference_shares)
    assert short_row == (
        "en",
        pytest.approx(word_distance),
        pytest.approx(char_distance),
        True,
    )
    assert not long_row[-1]


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, sample_dir):
    labeled_df = queries.quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1
