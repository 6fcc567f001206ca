"""Deterministic weighted sampling from frequency tables of any size."""

from __future__ import annotations

import itertools
import json
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.ordered import OrderedGroups, SumBefore
from rosterflow.operators.skew import get_salt_bucket_count
from rosterflow.scratch import materialize

# Low-cardinality fields still get this many buckets, to avoid skew when joining on the bucket.
_MIN_BUCKETS = 1024
_FRACTION_BITS = 53
# Word lists within these limits are inlined in the query plan, which avoids one join per field.
MAX_INLINE_WORDS = 20_000
MAX_INLINE_WORD_BYTES = 200


def random_below(bound: int, seed: int, label: str) -> Column:
    """Return a uniform integer below ``bound``, derived from seed, label and ``row_no`` regardless of partitioning."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{label}"), "row_no"), F.lit(bound))


def draw_words(
    rows: DataFrame, word_lists: DataFrame, seed: int, **fields: str
) -> DataFrame:
    """Add a column for each ``column=field_name`` argument, sampled uniformly from that field's distinct words."""
    words = (
        word_lists.where(F.col("field_name").isin(*fields.values()))
        .select("field_name", "word")
        .distinct()
    )
    short_word = F.when(F.octet_length("word") <= MAX_INLINE_WORD_BYTES, F.col("word"))
    inline_words = words.select("field_name", short_word).take(MAX_INLINE_WORDS + 1)
    if len(inline_words) > MAX_INLINE_WORDS or any(
        word is None for _, word in inline_words
    ):
        frequencies = words.select("field_name", "word", F.lit(1)).toDF(
            "field_name", "value", "frequency"
        )
        return Sampler.of(frequencies, list(fields.values())).draw(rows, seed, **fields)

    _require_values(fields.values(), {field for field, _ in inline_words})
    sampled_columns = {}
    for column, source_field in fields.items():
        choices = sorted(word for field, word in inline_words if field == source_field)
        index = F.floor(_random_fraction(seed, column) * len(choices)).cast("int")
        sampled_columns[column] = F.get(
            F.from_json(F.lit(json.dumps(choices)), "array<string>"), index
        )
    return rows.withColumns(sampled_columns)


def count_value_frequencies(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``(field_name, value, frequency)`` for the given columns, counting null as a value."""
    unpivoted = rows.unpivot([], list(fields), "field_name", "value")
    return unpivoted.groupBy("field_name", "value").agg(F.count("*").alias("frequency"))


class _FrequencyBand(NamedTuple):
    """An offset range, up to ``end``, for values of one frequency magnitude, split into buckets of size ``width``."""

    end: int
    width: int


@dataclass(frozen=True)
class Sampler:
    """Samples each field's values in proportion to their frequencies.

    Each value maps to an interval (``stretches``) as long as its frequency, and a sample is a uniform offset across
    all intervals. Values whose frequencies round down to the same power of two form a contiguous band (``zones``),
    which is split into buckets no wider than its smallest interval. This turns the range lookup into an equi-join with
    about two candidates per row, regardless of skew. Only the bands, at most 63 per field, are collected to the driver.
    """

    stretches: DataFrame
    zones: Mapping[str, Sequence[_FrequencyBand]]

    @classmethod
    def of(cls, frequencies: DataFrame, fields: Sequence[str]) -> Sampler:
        """Build a sampler from ``(field_name, value, frequency)`` rows. Raise ValueError if a field has no values."""
        weights = frequencies.where(
            F.col("field_name").isin(list(fields)) & (F.col("frequency") > 0)
        )
        weights = weights.withColumn(
            "magnitude", F.pow(2, F.floor(F.log2("frequency"))).cast("bigint")
        )
        bands = _build_frequency_bands(weights)
        _require_values(fields, bands)

        groups = OrderedGroups.of(weights, ["field_name"], ["magnitude", "value"])
        offsets = groups.scan(start=SumBefore(F.col("frequency"))).rows
        return cls(
            materialize(
                offsets.selectExpr(
                    "field_name", "value", "start", "start + frequency AS end"
                )
            ),
            bands,
        )

    def buckets(self, field: str) -> DataFrame:
        """Explode a field's intervals into one row per overlapping ``bucket``, identified by its start offset."""
        start = F.col("start")
        width = self._width_at(field, F.col("start"))
        bucket_starts = F.sequence(start - start % width, F.col("end") - 1, width)
        return self.stretches.where(F.col("field_name") == field).withColumn(
            "bucket", F.explode(bucket_starts)
        )

    def draw(self, rows: DataFrame, seed: int, **fields: str) -> DataFrame:
        """Add a sampled column for each ``column=field_name`` argument. ``rows`` must have a unique ``row_no``."""
        offset = F.col("place")
        in_interval = (F.col("start") <= offset) & (offset < F.col("end"))
        for column, field in fields.items():
            candidates = self.buckets(field).withColumnRenamed("value", column)
            in_bucket = offset - offset % self._width_at(field, offset) == F.col(
                "bucket"
            )
            with_offset = rows.withColumn(
                "place",
                F.floor(_random_fraction(seed, column) * self.zones[field][-1].end),
            )
            rows = with_offset.join(candidates, in_bucket & in_interval, "left").select(
                *rows.columns, column
            )
        return rows

    def _width_at(self, field: str, offset: Column) -> Column:
        return F.coalesce(
            *(F.when(offset < band.end, band.width) for band in self.zones[field])
        ).cast("bigint")


def _build_frequency_bands(frequencies: DataFrame) -> dict[str, list[_FrequencyBand]]:
    """Build each field's bands, rarest values first. A frequent value spans enough buckets to use every task."""
    band_sizes = sorted(
        frequencies.groupBy("field_name", "magnitude").sum("frequency").collect()
    )
    min_buckets = max(_MIN_BUCKETS, get_salt_bucket_count(frequencies.sparkSession))
    bands = {}
    for field, field_band_sizes in itertools.groupby(
        band_sizes, lambda row: row.field_name
    ):
        _, magnitudes, sizes = zip(*field_band_sizes)
        widths = (
            min(magnitude, max(1, sum(sizes) // min_buckets))
            for magnitude in magnitudes
        )
        bands[field] = list(map(_FrequencyBand, itertools.accumulate(sizes), widths))
    return bands


def _random_fraction(seed: int, label: str) -> Column:
    return random_below(2**_FRACTION_BITS, seed, label) / 2**_FRACTION_BITS


def _require_values(fields: Iterable[str], available_fields: Container[str]) -> None:
    if empty_fields := sorted(
        {field for field in fields if field not in available_fields}
    ):
        raise ValueError(f"no values to draw from for {', '.join(empty_fields)}")
