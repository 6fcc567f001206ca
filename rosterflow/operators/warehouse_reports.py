"""Deduplicate, audit and report on a warehouse table where each load appends a full snapshot of the keyed table.

Rows with the same ``id`` and ``loaded_at`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.contacts import normalize_text
from rosterflow.functions.records import fingerprint, join_matching_names
from rosterflow.operators.ranking import rank_distinct_values
from rosterflow.operators.skew import lookup_join
from rosterflow.schemas import CUSTOMER_FIELDS

LOCATION_COLUMNS = ("country", "state", "city")
TOP_CITY_COUNT = 5

# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_PRECISION = 14


def get_current_customers(
    loads: DataFrame, fields: Sequence[str] = CUSTOMER_FIELDS
) -> DataFrame:
    """Deduplicate to the latest ``fields`` per id, adding first and last load times and the number of rows removed."""
    latest = F.max_by(F.struct(*fields), "loaded_at")
    return loads.groupBy("id").agg(
        *[latest[field].alias(field) for field in fields],
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.count("*") - 1).alias("removed_rows"),
    )


def reconcile_with_warehouse(source: DataFrame, loads: DataFrame) -> DataFrame:
    """Report the ids that are ``missing``, ``orphan``, ``stale`` or ``duplicated`` in the warehouse."""
    record = F.struct(*CUSTOMER_FIELDS)
    warehouse = get_current_customers(loads).select(
        "id", record.alias("loaded"), (F.col("removed_rows") + 1).alias("copies")
    )
    joined = source.select("id", record.alias("stored")).join(warehouse, "id", "full")

    in_both = F.col("stored").isNotNull() & F.col("loaded").isNotNull()
    differing_fields = join_matching_names(
        {
            field: in_both & ~F.col("stored")[field].eqNullSafe(F.col("loaded")[field])
            for field in CUSTOMER_FIELDS
        }
    )
    finding = (
        F.when(F.col("loaded").isNull(), "missing")
        .when(F.col("stored").isNull(), "orphan")
        .when(differing_fields != "", "stale")
        .when(F.col("copies") > 1, "duplicated")
    )
    report_columns = {
        "finding": finding,
        "differing_fields": differing_fields,
        "warehouse_rows": F.zeroifnull("copies"),
    }
    return (
        joined.withColumns(report_columns)
        .select("id", *report_columns)
        .dropna(subset="finding")
    )


def count_load_changes(loads: DataFrame) -> DataFrame:
    """Count the added, dropped, changed and unchanged ids in each load relative to the previous load.

    Each row is exploded into its own load and the next, so a single aggregation pairs consecutive versions without
    collecting all rows of an id.
    """
    load_numbers = rank_distinct_values(loads, ["loaded_at"], "load_no")
    fingerprints = loads.select(
        "id", "loaded_at", fingerprint(CUSTOMER_FIELDS).alias("content")
    )
    rows = lookup_join(fingerprints, load_numbers, ["loaded_at"])
    is_current_load = F.col("age") == 0
    pairs = (
        rows.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy("id", (F.col("load_no") + F.col("age")).alias("load_no"))
        .agg(
            F.count_if(is_current_load).alias("copies"),
            F.max(F.when(is_current_load, F.col("content"))).alias("now"),
            F.max(F.when(~is_current_load, F.col("content"))).alias("before"),
        )
    )
    current, previous = F.col("now"), F.col("before")
    changes = pairs.groupBy("load_no").agg(
        F.sum("copies").alias("row_count"),
        F.count_if(previous.isNull()).alias("added_ids"),
        F.count_if(current.isNull()).alias("dropped_ids"),
        F.count_if(current != previous).alias("changed_ids"),
        F.count_if(current == previous).alias("unchanged_ids"),
    )
    return load_numbers.join(changes, "load_no").drop("load_no")


def geo_rollup(loads: DataFrame) -> DataFrame:
    """Count current customers and distinct emails at each ``geo_level``: city, state, country and total."""
    customers = get_current_customers(loads, [*LOCATION_COLUMNS, "email"]).withColumn(
        "email", normalize_text(F.col("email"))
    )
    level = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in reversed(LOCATION_COLUMNS)],
        F.lit("total"),
    )
    groups = customers.rollup(*LOCATION_COLUMNS).agg(
        level.alias("geo_level"),
        F.count("*").alias("customer_count"),
        F.count_distinct("email").alias("email_count"),
    )
    # A rollup of empty input has no grand total row, so add a placeholder.
    empty_total = loads.sparkSession.range(1).select(F.lit("total").alias("geo_level"))
    return (
        groups.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("geo_level", *LOCATION_COLUMNS)
        .agg(_sum_or_zero("customer_count"), _sum_or_zero("email_count"))
    )


def get_top_cities(loads: DataFrame, top_n: int = TOP_CITY_COUNT) -> DataFrame:
    """Return each country's top cities by current customer count, with their share of the country's customers."""
    customers = get_current_customers(loads, ["country", "city"]).where(
        (F.col("country") != "") & (F.col("city") != "")
    )
    cities = customers.groupBy("country", "city").agg(
        F.count("*").alias("customer_count")
    )
    # With only the rank in this window, Spark limits each task to its top rows before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("customer_count"), "city")
    )
    top_cities = cities.withColumn("city_rank", rank).where(F.col("city_rank") <= top_n)
    countries = cities.groupBy("country").agg(
        F.sum("customer_count").alias("country_count")
    )
    share = (F.col("customer_count") / F.col("country_count")).alias("share")
    return top_cities.join(countries, "country").select(
        "country", "city", "city_rank", "customer_count", share
    )


def estimate_distinct_emails(loads: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct email counts per country, plus a grand total flagged ``is_total``.

    Only one HyperLogLog sketch per task and country is shuffled, and the total is the union of the country sketches.
    """
    countries = loads.groupBy("country").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(normalize_text(F.col("email")), _SKETCH_PRECISION).alias(
            "sketch"
        ),
    )
    total = countries.agg(
        _sum_or_zero("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        countries.withColumn("is_total", F.lit(False))
        .unionByName(
            total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            "country",
            "row_count",
            F.hll_sketch_estimate("sketch").alias("email_estimate"),
        )
    )


def _sum_or_zero(name: str) -> Column:
    return F.zeroifnull(F.sum(name)).alias(name)
