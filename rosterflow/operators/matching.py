"""A record linkage model that predicts whether two records refer to the same person.

The model is a logistic regression on which comparison keys two records share and which fields are blank in either. Its
weights are constrained to be non-negative, so more agreement never lowers a score. This monotonicity lets
``operators.resolution`` apply it to a whole table without generating pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.contacts import email_key, normalize_phone
from rosterflow.functions.evaluation import evaluate_once
from rosterflow.operators.partitioning import repartition_small_input
from rosterflow.operators.skew import lookup_join
from rosterflow.schemas import CUSTOMER_FIELDS
from rosterflow.scratch import materialize

MATCH_THRESHOLD = 0.5
NUM_FOLDS = 3

# Source field of each comparison key. A typo in a first name usually leaves its prefix or its suffix intact.
KEY_FIELDS = {
    **{field: field for field in CUSTOMER_FIELDS},
    "firstname_opening": "firstname",
    "firstname_ending": "firstname",
}
FEATURES = (
    *[f"same_{key}" for key in KEY_FIELDS],
    *[f"blank_{field}" for field in CUSTOMER_FIELDS],
)

# Missing-value placeholders, such as "n/a" or "\N", after normalization to lowercase letters and digits.
_PLACEHOLDER_VALUES = ("", "n", "na", "none", "null", "unknown")
_NAME_AFFIX_LENGTH = 3
_INTERCEPT = "intercept"
_REGULARIZATION = 0.002


@dataclass(frozen=True)
class Matcher:
    """A fitted model holding the log-odds weights of the ``FEATURES`` and the intercept."""

    weights: Mapping[str, float]

    @classmethod
    def from_table(cls, table: DataFrame) -> Matcher:
        """Load a matcher from the output of ``to_table``."""
        return cls(dict(table.select("feature", "weight").take(len(FEATURES) + 1)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to ``(feature, weight)`` rows, which can be saved and read like any table."""
        weights = F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )
        return spark.range(1, numPartitions=1).select(
            F.explode(weights).alias("feature", "weight")
        )

    def score(self, features: Column) -> Column:
        """Return the match probability for the ``features`` produced by ``compare_pairs``."""
        terms = [
            features[index] * self.weights[name]
            for index, name in enumerate(FEATURES)
            if self.weights[name]
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.weights[_INTERCEPT]))))

    def least_score(self, shared_keys: Iterable[str]) -> float:
        """Return a lower bound on the score of any two records that share these comparison keys."""
        log_odds = self.weights[_INTERCEPT] + sum(
            self.weights[f"same_{key}"] for key in shared_keys
        )
        return 1 / (1 + math.exp(-log_odds))


class TrainingResult(NamedTuple):
    """The matcher fitted to all labels, and every pair with its ``score`` (out-of-fold for labelled pairs)."""

    matcher: Matcher
    scored_pairs: DataFrame


def build_comparison_keys(records: DataFrame) -> DataFrame:
    """Return each record's ``id`` and ``KEY_FIELDS`` keys, normalized for case and punctuation. Blanks become null."""
    contact_keys = {
        "email": email_key(F.col("email")),
        "phone": normalize_phone(F.col("phone")),
    }
    text_fields = [field for field in CUSTOMER_FIELDS if field not in contact_keys]
    text_keys = {
        field: F.lower(F.regexp_replace(field, r"[^\p{L}\p{N}]+", ""))
        for field in text_fields
    }
    key_struct = evaluate_once(
        F.struct(
            *[key.alias(field) for field, key in {**contact_keys, **text_keys}.items()]
        )
    ).alias("keys")
    keys = (
        repartition_small_input(records)
        .select("id", key_struct)
        .select("id", "keys.*")
        .replace(list(_PLACEHOLDER_VALUES), None, text_fields)
    )
    affix_length = F.lit(_NAME_AFFIX_LENGTH)
    return keys.withColumns(
        {
            "firstname_opening": F.left("firstname", affix_length),
            "firstname_ending": F.right("firstname", affix_length),
        }
    )


def compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``features`` of each pair whose ``left_id`` and ``right_id`` both exist in ``records``."""
    paired_ids = pairs.select(
        F.explode(F.array("left_id", "right_id")).alias("id")
    ).distinct()
    paired_records = records.join(paired_ids, "id", "left_semi")
    keys = materialize(
        build_comparison_keys(paired_records).select(
            "id", F.struct(*KEY_FIELDS).alias("keys")
        )
    )
    joined = pairs
    for side in ("left", "right"):
        joined = lookup_join(
            joined, keys.toDF(f"{side}_id", f"{side}_keys"), [f"{side}_id"], probe=pairs
        )
    left = F.col("left_keys")
    right = F.col("right_keys")
    match_flags = [
        F.coalesce(left[key] == right[key], F.lit(False)) for key in KEY_FIELDS
    ]
    blank_flags = [
        left[field].isNull() | right[field].isNull() for field in CUSTOMER_FIELDS
    ]
    return joined.select(
        *pairs.columns,
        F.array(*match_flags, *blank_flags).cast("array<int>").alias("features"),
    )


def fit_matcher(labelled_pairs: DataFrame, records: DataFrame) -> Matcher:
    """Fit the matcher to the pairs whose ``same_person`` is not null."""
    return _fit(
        _build_training_examples(_with_folds(compare_pairs(labelled_pairs, records)))
    )


def train_and_score(labelled_pairs: DataFrame, records: DataFrame) -> TrainingResult:
    """Fit the matcher and score all pairs, using out-of-fold predictions for the labelled ones."""
    pairs = materialize(_with_folds(compare_pairs(labelled_pairs, records)))
    examples = _build_training_examples(pairs)
    training_sets = [
        examples,
        *[examples.where(~F.col("fold").eqNullSafe(fold)) for fold in range(NUM_FOLDS)],
    ]
    with ThreadPoolExecutor(len(training_sets)) as pool:
        matcher, *fold_matchers = pool.map(_fit, training_sets)

    features = F.col("features")
    fold_scores = [
        F.when(F.col("fold") == fold, model.score(features))
        for fold, model in enumerate(fold_matchers)
    ]
    scored = pairs.withColumn(
        "score", F.coalesce(*fold_scores, matcher.score(features))
    )
    return TrainingResult(
        matcher,
        scored.withColumn("is_match", F.col("score") >= MATCH_THRESHOLD).drop(
            "features", "fold"
        ),
    )


def compute_holdout_metrics(scored_pairs: DataFrame) -> DataFrame:
    """Return one row with the count, accuracy, precision, recall and ROC AUC for the labelled pairs."""
    label = F.col("same_person")
    is_match = F.col("is_match")
    labelled = scored_pairs.where(label.isNotNull()).withColumn(
        "label", label.cast("double")
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    true_positives = F.count_if(label & is_match)
    return labelled.agg(
        F.count("*").alias("labelled_pairs"),
        F.avg((label == is_match).cast("int")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(is_match)).alias("precision"),
        F.try_divide(true_positives, F.count_if(label)).alias("recall"),
        F.when(F.bool_or(label) & F.bool_or(~label), roc_auc).alias("roc_area"),
    )


def _with_folds(pairs: DataFrame) -> DataFrame:
    """Assign labelled pairs to folds. Duplicate pairs, in either order, share a fold to prevent label leakage."""
    fold = F.pmod(
        F.hash(F.least("left_id", "right_id"), F.greatest("left_id", "right_id")),
        F.lit(NUM_FOLDS),
    )
    return pairs.withColumn("fold", F.when(F.col("same_person").isNotNull(), fold))


def _build_training_examples(pairs: DataFrame) -> DataFrame:
    """Count labelled pairs per fold, feature vector and label, so training cost is independent of the label count.

    Two synthetic examples keep the fit defined when a class is absent: a match with full agreement and a non-match
    with no agreement.
    """
    synthetic_features = F.array(
        *[F.col("label") if name.startswith("same_") else F.lit(0) for name in FEATURES]
    )
    class_labels = pairs.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("int").alias("label")
    )
    labelled = pairs.dropna(subset="same_person").withColumn(
        "label", F.col("same_person").cast("int")
    )
    examples = labelled.unionByName(
        class_labels.withColumn("features", synthetic_features),
        allowMissingColumns=True,
    )
    return materialize(examples.groupBy("fold", "features", "label").count())


def _fit(examples: DataFrame) -> Matcher:
    regression = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION,
        standardization=False,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
    )
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))
    return Matcher(
        {
            _INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
        }
    )
