"""Predefined queries that run the text operators on a directory of ``<table>.parquet`` files, with compact results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.decontamination import find_contamination
from rosterflow.llm.html_extraction import extract_main_text
from rosterflow.llm.license_notices import (
    COPYLEFT,
    RESTRICTED,
    create_builtin_templates,
)
from rosterflow.llm.license_scan import scan_licenses
from rosterflow.llm.mixing import (
    MixBudget,
    plan_mix,
    prose_weight,
    assign_round_robin_weights,
)
from rosterflow.llm.near_dedup import SimilarityConfig, group_near_duplicates
from rosterflow.llm.quality_classifier import score_quality, train_quality_model
from rosterflow.llm.quality_rules import apply_quality_rules, fit_language_references
from rosterflow.llm.substring_dedup import remove_repeated_passages
from rosterflow.llm.suffix_dedup import remove_repeated_bytes
from rosterflow.llm.tables import is_held_out, read_table, read_training_labels
from rosterflow.llm.token_counts import count_tokens

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = MixBudget(share=1.5, max_epochs=2)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. A third of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language references fitted on the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, fit_language_references(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("nearest_language", "character_distance", "word_distance"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        prose_weight(F.col("text")),
        MIX_BUDGET,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarise the result per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model_path).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and flag whether any is copyleft or restricted."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), create_builtin_templates(spark)
    ).select(
        "doc_id",
        _array_size("license_matches").alias("n_matches"),
        F.array_join("licenses", ",").alias("licenses"),
        F.zeroifnull(F.array_max("license_matches.containment")).alias("containment"),
        F.array_contains("license_matches.kind", COPYLEFT).alias("copyleft"),
        F.array_contains("license_matches.kind", RESTRICTED).alias("restricted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occur earlier in the corpus and summarise the result per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    single_spaced = F.trim(F.regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("bigint")
