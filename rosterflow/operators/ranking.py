"""Dense ranking without a global window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.skew import lookup_join
from rosterflow.scratch import materialize


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], id_column: str, first_id: int = 1
) -> DataFrame:
    """Assign consecutive ids to the distinct values of ``keys``, in code point order with nulls first.

    The values are sorted across partitions and numbered within each. Only one summary row per partition is collected,
    to offset each partition's ids past those of the preceding partitions.
    """
    sorted_values = df.select(*keys).distinct().orderBy(*keys)
    indexed = materialize(
        sorted_values.withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_partition").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_partition"] + 1 if partition_stats else 1)
    next_id = first_id
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = next_id - first_serial
        next_id += row_count
    return indexed.select(
        *keys, (F.col("_serial") + F.get(F.lit(offsets), "_partition")).alias(id_column)
    )


def with_dense_id(
    df: DataFrame, keys: Sequence[str] = ("country",), id_column: str = "country_id"
) -> DataFrame:
    """Add each row's 1-based dense rank by ``keys`` as ``id_column``. Equal values share an id."""
    return lookup_join(df, rank_distinct_values(df, keys, id_column), keys)
