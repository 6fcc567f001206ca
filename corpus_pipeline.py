"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` contains the
``documents``, quality ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
regardless of name, and empty input produces empty output. Texts are never truncated on read, and a null ``lang``,
``source`` or ``n_chars`` never causes a row to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.decontamination import drop_contaminated
from rosterflow.llm.mixing import mix_sources, prose_weight, assign_round_robin_weights
from rosterflow.llm.near_dedup import drop_near_duplicates
from rosterflow.llm.quality_classifier import (
    filter_by_quality_score,
    train_quality_model,
)
from rosterflow.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS
from rosterflow.llm.substring_dedup import deduplicate_document_text
from rosterflow.llm.tables import read_table, read_training_labels
from rosterflow.scratch import materialize, workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the rows it rejects. Null text is scored as empty text."""
    return filter_by_quality_score(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document per near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words, and drop documents that have no words left as a result.

    ``n_chars`` is updated when the text changes. Rows with no such passage, including null and empty texts, are
    unchanged.
    """
    return deduplicate_document_text(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the mix, with ``size`` and ``epoch``. Texts with no words are excluded."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        prose_weight(F.col("text")),
        MIX_BUDGET,
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
