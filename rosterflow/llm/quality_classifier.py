"""Train and apply a document quality classifier: a small, interpretable rule ensemble over text statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.columns import with_struct_fields, get_unused_column_name
from rosterflow.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from rosterflow.llm.text_statistics import STATISTICS, text_statistics
from rosterflow.operators.partitioning import repartition_small_input

MAX_TRAINING_ROWS = 20_000


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents in ``labels`` (``doc_id``, ``quality``), where 1 is good and 0 is bad.

    Training uses at most ``max_rows`` labeled rows, sampled by lowest ID hash, which bounds both the broadcast size and
    the data collected to the driver. Features come from the text only. Labels that are null, are not 0 or 1, or have no
    matching document are ignored; duplicate rows and conflicting labels count as separate examples. With fewer than two
    classes, the model predicts a constant score, which is 0.5 if there are no labels.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).where(
        F.col("quality").isin(0, 1)
    )
    sample = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash, "quality")
        .limit(max_rows)
    )
    labeled_docs = repartition_small_input(docs.select("doc_id", "text")).join(
        F.broadcast(sample), "doc_id"
    )
    features = with_struct_fields(labeled_docs, text_statistics("text")).drop("text")
    train_data = (
        features.orderBy(id_hash, "quality", *STATISTICS).limit(max_rows).toArrow()
    )
    return fit_rule_ensemble(
        {name: np.array(train_data[name]) for name in STATISTICS},
        np.array(train_data["quality"]),
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add or overwrite ``output_col`` with the predicted probability (0 to 1) that each document is high quality.

    All other columns pass through. Rows are scored independently, so null, tied and duplicate IDs do not affect the
    result. Null text is scored as empty text, and long text is never truncated. Empty input returns no rows.
    """
    features = with_struct_fields(
        repartition_small_input(docs),
        F.struct(text_statistics("text").alias(output_col)),
    )
    return features.withColumn(output_col, model.probability(F.col(output_col)))


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, with all columns unchanged."""
    score_col = get_unused_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .where(F.col(score_col) >= min_score)
        .drop(score_col)
    )
