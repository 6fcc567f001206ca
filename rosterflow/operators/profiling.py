"""Data-quality reports on customer rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.sampling import count_value_frequencies
from rosterflow.operators.skew import lookup_join
from rosterflow.schemas import CUSTOMER_FIELDS
from rosterflow.scratch import materialize


def profile_fields(df: DataFrame, fields: Sequence[str] = CUSTOMER_FIELDS) -> DataFrame:
    """Return one row per field with its null, empty, padded and distinct counts, maximum byte length and mode."""
    value = F.col("value")
    frequency = F.col("frequency")
    is_non_empty = value != ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    # Ensure every field gets a row, even when the input is empty.
    all_fields = df.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("field_name")
    )
    most_frequent = F.min(
        F.when(is_non_empty, F.struct((-frequency).alias("rarity"), value))
    )
    return (
        count_value_frequencies(df, fields)
        .unionByName(
            all_fields.withColumn("frequency", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("field_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count_if(is_non_empty).alias("distinct_count"),
            F.max(F.octet_length(value)).cast("bigint").alias("max_bytes"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def find_country_id_conflicts(staged: DataFrame) -> DataFrame:
    """Return the ``(country, country_id)`` pairs that violate a one-to-one mapping."""
    pairs = materialize(
        staged.dropna(subset=["country", "country_id"])
        .groupBy("country", "country_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("run_id").alias("first_run_id"),
        )
    )
    per_country = pairs.groupBy("country").agg(F.count("*").alias("ids_for_country"))
    per_id = pairs.groupBy("country_id").agg(F.count("*").alias("countries_for_id"))
    pairs_with_counts = lookup_join(
        lookup_join(pairs, per_country, ["country"]), per_id, ["country_id"]
    )
    return pairs_with_counts.where(
        F.greatest("ids_for_country", "countries_for_id") > 1
    )
