"""Synthetic customer generation from word lists or from the value frequencies of real customers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.sampling import (
    Sampler,
    draw_words,
    random_below,
    count_value_frequencies,
)
from rosterflow.schemas import CUSTOMER_FIELDS

DEFAULT_CUSTOMER_COUNT = 50_000
DEFAULT_SEED = 42

WORD_FIELDS = ("firstname", "lastname", "city", "state", "country")
LEARNED_FIELDS = (*WORD_FIELDS, "zipcode")

_ROWS_PER_PARTITION = 1_000_000
# Regex replacement patterns that format a phone number's three digit groups and optional extension.
_PHONE_LAYOUTS = [
    "$1-$2-$3",
    "$1.$2.$3",
    "($1)$2-$3",
    "+1-$1-$2-$3",
    "$1$2$3",
    "$1-$2-$3x$4",
    "+1-$1-$2-$3x$4",
]


def generate_row_numbers(
    spark: SparkSession, num_rows: int, partitions: int | None = None
) -> DataFrame:
    """Generate ``row_no`` from 1 to ``num_rows``. The default partition count scales with core count and row count."""
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_PARTITION
    )
    return spark.range(1, num_rows + 1, numPartitions=partitions).toDF("row_no")


def generate_customers(
    word_lists: DataFrame,
    num_rows: int = DEFAULT_CUSTOMER_COUNT,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate customers by sampling each field independently from ``(field_name, word)`` rows.

    The output is deterministic for a given seed, row count and word lists, regardless of partitioning.
    """
    df = generate_row_numbers(word_lists.sparkSession, num_rows, partitions)
    word_list_by_field = {field: field for field in WORD_FIELDS}
    sampled = draw_words(
        df, word_lists, seed, **word_list_by_field, mailbox="lastname", domain="domain"
    )
    mailbox = F.lower(F.regexp_replace("mailbox", "[^A-Za-z]+", ""))
    synthetic_columns = {
        "email": F.concat(
            mailbox, _random_digits(6, seed, "email"), F.lit("@"), "domain"
        ),
        "phone": _random_phone(seed),
        "zipcode": _random_digits(5, seed, "zipcode"),
    }
    return sampled.withColumns(synthetic_columns).select(*CUSTOMER_FIELDS)


def compute_value_frequencies(customers: DataFrame) -> DataFrame:
    """Count the occurrences of each value in ``LEARNED_FIELDS``. Emails and phones are intentionally excluded."""
    return count_value_frequencies(customers, LEARNED_FIELDS)


def find_unused_series(customers: DataFrame) -> DataFrame:
    """Return one row with a ``series`` number for synthetic contacts that no email or phone in ``customers`` uses.

    The input may already contain synthetic customers from an earlier run.
    """
    email_series = F.regexp_extract("email", r"@series([0-9]+)\.invalid\z", 1)
    phone_series = F.regexp_extract("phone", r"\A\+0-([0-9]+)-", 1)
    series = F.greatest(
        email_series.try_cast("decimal(30,0)"), phone_series.try_cast("decimal(30,0)")
    )
    return customers.agg((F.zeroifnull(F.max(series)) + 1).alias("series"))


def generate_synthetic_customers(
    frequencies: DataFrame,
    num_rows: int,
    series: int,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate customers that follow the distributions from ``compute_value_frequencies``.

    Fields are sampled independently to avoid copying real records. Emails and phones are synthetic and use a reserved
    domain and an unassigned country code.
    """
    df = generate_row_numbers(frequencies.sparkSession, num_rows, partitions)
    if num_rows:
        df = Sampler.of(frequencies, LEARNED_FIELDS).draw(
            df, seed, **{field: field for field in LEARNED_FIELDS}
        )
    else:
        df = df.withColumns(dict.fromkeys(LEARNED_FIELDS, F.lit(None).cast("string")))
    synthetic_columns = {
        "email": F.concat(
            F.lit("customer"),
            F.col("row_no").cast("string"),
            F.lit(f"@series{series}.invalid"),
        ),
        "phone": F.concat(F.lit(f"+0-{series}-"), _random_digits(10, seed, "phone")),
    }
    return df.withColumns(synthetic_columns).select("row_no", *CUSTOMER_FIELDS)


def _random_digits(length: int, seed: int, label: str) -> Column:
    return F.lpad(random_below(10**length, seed, label).cast("string"), length, "0")


def _random_phone(seed: int) -> Column:
    layout = F.get(
        F.lit(_PHONE_LAYOUTS),
        random_below(len(_PHONE_LAYOUTS), seed, "layout").cast("int"),
    )
    return F.regexp_replace(
        _random_digits(13, seed, "phone"), F.lit("(...)(...)(....)(...)"), layout
    )
