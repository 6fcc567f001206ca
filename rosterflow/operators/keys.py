"""Key-based deduplication and null-safe joins."""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row before the shuffle.
    """
    value_columns = [F.col(f"`{name}`") for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Rows that share the integer ``key`` must be identical.

    Streaming state holds only the keys. Unlike ``distinct``, streaming deduplication has no map-side step, so each
    Arrow batch is deduplicated before the shuffle to keep a heavily duplicated row from overloading one task.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch.column(key), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [F.col(key).eqNullSafe(F.col(name)) for key, name in right_key_aliases.items()],
    )
    return left.join(right.withColumnsRenamed(right_key_aliases), condition, how).drop(
        *right_key_aliases.values()
    )


def null_safe_anti_join(
    df: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``excluded``, using null-safe equality."""
    return null_safe_join(df, excluded.select(*keys), keys, "left_anti")
