"""Contract tests for every operator: null and duplicate IDs, column name collisions and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from rosterflow.llm.decontamination import find_contamination
from rosterflow.llm.license_notices import create_builtin_templates
from rosterflow.llm.license_scan import scan_licenses
from rosterflow.llm.mixing import plan_mix, prose_weight, assign_round_robin_weights
from rosterflow.llm.near_dedup import group_near_duplicates
from rosterflow.llm.quality_classifier import score_quality
from rosterflow.llm.quality_rules import apply_quality_rules, fit_language_references
from rosterflow.llm.queries import TOKENIZER_FILE
from rosterflow.llm.rule_ensemble import Condition, RuleEnsemble
from rosterflow.llm.substring_dedup import remove_repeated_passages
from rosterflow.llm.suffix_dedup import remove_repeated_bytes
from rosterflow.llm.tables import TABLE_SCHEMAS
from rosterflow.llm.token_counts import count_tokens
from tests.support import to_multiset

NOTICE = "all rights reserved"
ROWS = [
    (1, NOTICE, "en", "a", 19),
    (1, NOTICE, "en", "a", 19),
    (1, "the end", None, None, None),
    (None, NOTICE, "en", None, 19),
    (2, None, None, "a", None),
    (None, None, None, None, None),
]
INTERNAL_COLUMN_NAMES = [
    "serial",
    "_serial",
    "_RESULTS",
    "_identity",
    "_turn",
    "_salt",
    "values",
    "key",
    "words",
    "a.b",
]
WORD_COUNT_MODEL = RuleEnsemble(-50.0, [((Condition("words", True, 2.5),), 100.0)])


def contamination(docs):
    return find_contamination(
        docs,
        docs.sparkSession.createDataFrame([(1, "Rights")], TABLE_SCHEMAS["benchmark"]),
    )


def tokens(docs):
    return count_tokens(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), 3, 3
    )


def mix(docs):
    return plan_mix(
        docs, assign_round_robin_weights(docs, [1]), prose_weight(F.col("text"))
    )


def licenses(docs):
    return scan_licenses(docs, create_builtin_templates(docs.sparkSession)).withColumn(
        "licenses", F.size("licenses")
    )


# Maps one output column per operator to (operator, expected values for ROWS).
OPERATORS = {
    "n_hit": (contamination, [1, 1, 0, 1, 0, 0]),
    "score": (lambda docs: score_quality(docs, WORD_COUNT_MODEL), [1, 1, 0, 1, 0, 0]),
    "word_chars": (
        lambda docs: apply_quality_rules(docs, fit_language_references(docs)),
        [17, 17, 6, 17, 0, 0],
    ),
    "source_size": (mix, [3, 3, 5, 5, 3, 5]),
    "kept": (group_near_duplicates, [True, True, True, False, True, True]),
    "n_removed": (lambda docs: remove_repeated_bytes(docs, 5), [0, 0, 0, 19, 0, 0]),
    "n_tokens": (tokens, [3, 3, 2, 3, 0, 0]),
    "licenses": (licenses, [1, 1, 0, 1, 0, 0]),
    "kept_text": (
        lambda docs: remove_repeated_passages(docs, 2),
        [NOTICE, NOTICE, "the end", "", "", ""],
    ),
}


@pytest.mark.parametrize("column", OPERATORS)
def test_preserves_input_rows_and_columns_and_adds_result(spark, column):
    operator, expected_values = OPERATORS[column]
    docs = spark.createDataFrame(ROWS, TABLE_SCHEMAS["documents"])
    input_df = docs.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, column], F.lit("mine"))
    )
    result = operator(input_df.withColumn("tags", F.create_map(F.lit("k"), F.lit(1))))
    actual = result.select(
        *docs.columns, column, *(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)
    )
    assert to_multiset(actual) == to_multiset(
        (*row, value, *["mine"] * len(INTERNAL_COLUMN_NAMES))
        for row, value in zip(ROWS, expected_values)
    )


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_no_rows(spark, tmp_path, column):
    spark.createDataFrame([], TABLE_SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents"
    )
    operator, _ = OPERATORS[column]
    assert (
        operator(spark.read.parquet(f"{tmp_path}/documents")).select(column).collect()
        == []
    )
