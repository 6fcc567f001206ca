"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.keys import null_safe_join
from rosterflow.operators.partitioning import (
    estimate_size_bytes,
    get_shuffle_partitions,
)

HOT_KEY_SETTING = "spark.rosterflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected sample count for a key at the threshold, enough to distinguish it from a key with half as many rows.
_HOT_KEY_SAMPLE_HITS = 100
_MIN_ROW_BYTES = 8
# Salt buckets are hash-partitioned, so balancing the load takes several per task.
_SALT_BUCKETS_PER_TASK = 4


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never worth splitting."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets to split a hot key's rows into."""
    return _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    A key is hot if its row count exceeds both ``get_hot_key_threshold`` and half an average shuffle partition. There
    are therefore at most two per partition, and only their hashes are collected. Counts are estimated from a random
    sample. The predicate only affects partitioning, never results.
    """
    spark = df.sparkSession
    threshold = get_hot_key_threshold(spark)
    max_keys = 2 * get_shuffle_partitions(spark)
    if estimate_size_bytes(df) < threshold * _MIN_ROW_BYTES:
        return None
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    key_hash = F.xxhash64(*keys)
    counts = (
        df.sample(fraction, seed=0)
        .select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(
        counts.where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    total = top_counts.pop(None, 0)
    hot_hashes = [
        hash_value
        for hash_value, count in top_counts.items()
        if count * max_keys > total
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe, many-to-one join of ``df`` to ``lookup``. ``how`` is ``inner`` or ``left``.

    If ``lookup`` has no null keys, ``how`` may also be ``right``, which keeps each unmatched lookup row once.

    Spark broadcasts a lookup table within its size threshold. Otherwise hot keys are salted across all tasks, and only
    the lookup rows for those keys are replicated. ``probe`` is an optional DataFrame with the same keys as ``df`` that
    is cheaper to sample for hot keys.
    """
    will_broadcast = fits_broadcast(lookup)
    is_hot = (
        None
        if will_broadcast
        else build_hot_key_predicate(df if probe is None else probe, keys)
    )
    if how != "right":
        return _salted_join(df, lookup, keys, how, is_hot)
    if is_hot is None and not will_broadcast:
        # Unlike a null-safe join, this avoids reshuffling a table that was just grouped by the join keys.
        return df.join(lookup, list(keys), "right")
    # Find unmatched rows separately: no single task can tell whether a replicated lookup row matched in another task.
    unmatched = lookup.join(df.select(*keys).distinct(), list(keys), "left_anti")
    return _salted_join(df, lookup, keys, "inner", is_hot).unionByName(
        unmatched, allowMissingColumns=True
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    if is_hot is None:
        return null_safe_join(df, lookup, keys, how)
    salt_count = F.when(is_hot, get_salt_bucket_count(df.sparkSession)).otherwise(1)
    # Spark cannot hash maps, so rows with a map column are cast to string first.
    hash_input = (
        F.struct("*").cast("string") if "map<" in df.schema.simpleString() else "*"
    )
    # The partition id spreads duplicate rows. The salt is deterministic, so a retried task routes rows the same way.
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(hash_input, F.spark_partition_id()), salt_count)
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return null_safe_join(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")
