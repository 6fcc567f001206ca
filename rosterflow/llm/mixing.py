"""Mix data sources according to target weights using only built-in Spark expressions.

Each source is allocated a word budget and repeated for as many full epochs as fit. The remaining budget is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an exponential
variate divided by its quality weight, and documents are selected in key order until the budget is exhausted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.columns import with_struct_fields, extract_words
from rosterflow.llm.corpus import Corpus
from rosterflow.operators.ranking import rank_distinct_values
from rosterflow.operators.skew import lookup_join
from rosterflow.scratch import SaveFn, materialize, workspace

_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9


@dataclass(frozen=True)
class MixBudget:
    """Budget for a mix: ``share`` times the corpus word count, with at most ``max_epochs`` copies of any document."""

    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the share must not be negative, and at least one epoch must be allowed"
            )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, cycling through ``weights`` with sources in code point order, nulls last."""
    sort_keys = docs.select(F.isnull("source").alias("is_null"), "source")
    sources = rank_distinct_values(sort_keys, sort_keys.columns, "turn", 0)
    weight = F.get(
        F.lit([float(value) for value in weights]),
        (F.col("turn") % len(weights)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def prose_weight(text: Column) -> Column:
    """Return a heuristic quality weight: the fraction of lowercase letters and whitespace, to the fourth power."""
    non_prose_chars = F.length(F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", ""))
    return (1 - F.try_divide(non_prose_chars, F.length(text))) ** 4


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column,
    budget: MixBudget = MixBudget(),
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is allocated in proportion to ``weights`` (``source``, ``weight``). Each source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed by weight. Null is treated as a regular source, and
    sources without a positive weight get no budget. Documents with higher ``quality`` are more likely to be sampled for
    the final partial epoch; null, NaN and non-positive values get the minimum weight. Documents are never split, so a
    source can miss its target by up to half a document. Sampling keys are derived from the seed and ID, so results are
    deterministic regardless of partitioning. Ties are broken by ID.

    Adds ``size`` (word count, split on ASCII whitespace), ``source_size``, ``target`` (per source), ``copies`` and
    ``taken`` (``copies`` times ``size``). Input columns with these names are overwritten; all others pass through. Null
    or empty text has size 0 and is never selected, and long text is never truncated. Duplicate rows count as one
    document and get the same result. See ``Corpus`` for how null and tied IDs are handled. Empty input returns no rows.
    """
    corpus = Corpus.of(docs)
    with workspace(docs.sparkSession) as save:
        sample = _sample_documents(
            save(_add_size_and_sampling_key(corpus, quality, budget.seed).drop("row")),
            weights,
            budget,
            save,
        )
        plan = sample.select(
            "serial",
            "size",
            "source_size",
            "target",
            _count_copies(F.col("is_drawn")).alias("copies"),
        )
        return corpus.attach(
            materialize(plan.withColumn("taken", F.col("copies") * F.col("size")))
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column,
    budget: MixBudget = MixBudget(),
) -> DataFrame:
    """Build the mix described by ``plan_mix``: one row per document copy, with its ``size`` and 1-based ``epoch``.

    Each source's sample reduces to a cutoff key, so documents are compared against the cutoff without shuffling their
    text. ``quality`` is evaluated twice and must be deterministic.
    """
    keyed = _add_size_and_sampling_key(Corpus.of(docs), quality, budget.seed)
    sort_key = F.struct("key", "serial")
    with workspace(docs.sparkSession) as save:
        by_source = _sample_documents(
            save(keyed.drop("row")), weights, budget, save
        ).groupBy("source", "epochs")
        cutoffs = materialize(
            by_source.agg(
                F.max(F.when(F.col("is_drawn"), sort_key)).alias("last_drawn")
            )
        )
    df = lookup_join(
        keyed,
        cutoffs,
        ["source"],
        "left",
        probe=docs.select(F.struct("source").alias("source")),
    )
    copies = _count_copies(F.coalesce(sort_key <= F.col("last_drawn"), F.lit(False)))
    df = df.withColumn(
        "epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )
    output_row = (
        F.col("row").withField("size", F.col("size")).withField("epoch", F.col("epoch"))
    )
    return df.select(output_row.alias("row")).select("row.*")


def _add_size_and_sampling_key(corpus: Corpus, quality: Column, seed: int) -> DataFrame:
    """Return each document's ``size``, ``key`` and full ``row``. Wrap ``source`` in a struct for null-safe joins."""
    size = F.size(extract_words(F.col("text"))).cast("bigint")
    metrics = F.struct(
        size.alias("size"), quality.cast("double").alias("quality")
    ).alias("measures")
    row = F.struct("*").dropFields(corpus.serial).alias("row")
    df = with_struct_fields(
        corpus.select(F.struct("source").alias("source"), row, metrics),
        F.col("measures"),
    )
    return df.select(
        "serial", "source", "size", _log_sampling_key(seed).alias("key"), "row"
    )


def _sample_documents(
    docs: DataFrame, weights: DataFrame, budget: MixBudget, save: SaveFn
) -> DataFrame:
    """Add the source's size, target and full ``epochs``, and flag the partial epoch's sample with ``is_drawn``."""
    source_sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight_sums = weights.groupBy(F.struct("source").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = save(
        source_sizes.join(weight_sums.where("weight > 0"), "source", "left").fillna(
            0.0, "weight"
        )
    )
    epochs = F.floor(F.try_divide("target", "source_size"))
    is_sampled = F.col("before") + F.col("size") / 2 <= F.col(
        "target"
    ) - epochs * F.col("source_size")
    df = _with_cumulative_words(docs, _allocate_source_targets(sources, budget), save)
    return df.withColumns({"epochs": epochs, "is_drawn": is_sampled})


def _count_copies(is_sampled: Column) -> Column:
    return F.when(
        F.col("size") > 0, F.col("epochs") + is_sampled.cast("bigint")
    ).otherwise(0)


def _log_sampling_key(seed: int) -> Column:
    """Return the sampling key in log space: log(exponential variate / quality weight)."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "serial"), 12) + 0.5
    ) / 2.0**52
    weight = F.least(
        F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(_LEAST_QUALITY)),
        F.lit(_MOST_QUALITY),
    )
    return F.log(-F.log(uniform) / weight)


def _allocate_source_targets(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources absorb the remainder."""
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = budget.max_epochs * size
    rate = 0.0
    prev_count = None
    while True:
        is_uncapped = (weight > 0) & (capacity > rate * weight)
        remaining = budget.share * F.sum(size) - F.sum(
            F.when(~is_uncapped & (weight > 0), capacity).otherwise(0)
        )
        count, next_rate = sources.agg(
            F.count_if(is_uncapped), remaining / F.sum(F.when(is_uncapped, weight))
        ).first()
        if count in (0, prev_count):
            return sources.select(
                "source", size, F.least(capacity, rate * weight).alias("target")
            )
        rate, prev_count = next_rate, count


def _with_cumulative_words(
    docs: DataFrame, sources: DataFrame, save: SaveFn
) -> DataFrame:
    """Join ``sources`` and add ``before``, the total word count of same-source documents with smaller keys.

    Keys are range-bucketed to avoid sorting a whole source in one task. The density of a log key is below 1 for any
    weights, so a bucket width of 1 / sqrt(n) splits n documents into about sqrt(n) buckets of about sqrt(n) each.
    """
    bucketed = docs.withColumn(
        "slice", F.floor(F.col("key") * math.isqrt(docs.count()))
    )
    bucket_totals = bucketed.groupBy("source", "slice").agg(
        F.sum("size").alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("words")
    offsets = save(
        bucket_totals.select("source", "slice", bucket_offset.alias("before"))
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("source", "slice").orderBy("key", "serial")
    ) - F.col("size")
    joined = bucketed.join(
        lookup_join(offsets, sources, ["source"]), ["source", "slice"]
    )
    return joined.withColumn("before", F.col("before") + local_offset)
