"""Detect license notices anywhere in a document using only built-in Spark expressions.

Documents and templates are split into three-word shingles. Templates of similar length share a stride, and documents
are scanned with sliding windows two strides wide, so every notice fits entirely within at least one window. Each window
keeps only the shingles that occur in a template with the same stride. This does not affect containment, and it prunes
most windows before the shuffle.

Candidate templates for each window are retrieved with MinHash LSH. The Jaccard similarity between a window and a
template it contains has a known lower bound, and each stride uses enough bands to make a false negative unlikely at
that bound. Candidates are then verified by exact containment: the fraction of the template's shingles in the window.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.columns import extract_words
from rosterflow.llm.corpus import Corpus
from rosterflow.operators.partitioning import get_shuffle_partitions
from rosterflow.scratch import materialize, workspace

SHINGLE_WORDS = 3
# Broadcast threshold for template tables, in 8-byte values. Larger tables use a shuffle join.
MAX_BROADCAST_VALUES = 2_000_000

_ROWS_PER_BAND = 2
# A notice can be longer than its template by this factor (e.g. due to inserted names) and still fit in one window.
_WINDOW_SCALE_FACTOR = 1.25

_MATCHES_TYPE = "array<struct<start: int, end: int, license: string, kind: string, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Scan documents for license notices that match ``templates`` (``license``, ``kind``, ``text``).

    A template matches when a window contains at least ``min_containment`` of its shingles. Words are lowercased runs of
    letters and digits. LSH misses a match with probability at most ``miss_probability``. When matches mostly overlap,
    as with two versions of a license, only the highest-scoring one (matched minus missing shingles) is kept. Templates
    with fewer than three words never match.

    Adds ``license_matches`` (zero-based word offsets ``start`` and ``end``, ``license``, ``kind`` and ``containment``,
    sorted by position) and ``licenses`` (distinct and sorted). Input columns with these names are overwritten; all
    others pass through. Null or empty text yields empty arrays, and long text is never truncated. Each row is matched
    on its own text, so null, tied and duplicate IDs do not affect the result. Empty input returns no rows.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the containment and the miss probability must lie between 0 and 1"
        )
    corpus = Corpus.of(docs)
    with workspace(docs.sparkSession) as save:
        index = save(
            _build_template_index(templates, min_containment, miss_probability)
        )
        num_values = (
            index.agg(F.sum(F.size("shingles") + F.col("bands"))).first()[0] or 0
        )
        join_hint = F.broadcast if num_values <= MAX_BROADCAST_VALUES else lambda df: df

        vocabulary = index.select(
            "stride", "bands", "least_found", F.explode("shingles").alias("shingle")
        ).distinct()
        hits = _explode_shingles(corpus.select("text")).join(
            join_hint(vocabulary), "shingle"
        )
        # Repartition explicitly: windows are small but expensive to hash, so Spark must not size their tasks by bytes.
        windows = save(_find_candidate_windows(hits)).repartition(
            get_shuffle_partitions(docs.sparkSession), "window"
        )
        template_bands = index.select("template", _explode_lsh_bands().alias("band"))
        collisions = windows.select("window", _explode_lsh_bands().alias("band")).join(
            join_hint(template_bands), "band"
        )
        template_shingles = index.select(
            "template", "license", "kind", F.col("shingles").alias("wanted")
        )
        candidates = (
            collisions.select("window", "template").distinct().join(windows, "window")
        )
        matches = _verify_candidates(
            candidates.join(join_hint(template_shingles), "template"), min_containment
        )
        doc_matches = materialize(
            matches.groupBy("serial").agg(F.collect_set("match").alias("matches"))
        )

    best_matches = doc_matches.select(
        "serial", _select_best_matches(F.col("matches")).alias("license_matches")
    )
    no_matches = F.array().cast(_MATCHES_TYPE)
    result = corpus.attach(best_matches).withColumn(
        "license_matches", F.coalesce("license_matches", no_matches)
    )
    return result.withColumn(
        "licenses", F.sort_array(F.array_distinct("license_matches.license"))
    )


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per hashed ``shingle`` and its ``position``, keeping the other columns."""
    tokenized = df.withColumn(
        "words", extract_words(F.lower("text"), r"[a-z0-9\p{L}\p{N}]+")
    ).drop("text")
    num_shingles = F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(0))
    shingles = F.arrays_zip(
        *(F.slice("words", i + 1, num_shingles) for i in range(SHINGLE_WORDS))
    )
    exploded = tokenized.select(
        *tokenized.drop("words").columns,
        F.posexplode(shingles).alias("position", "shingle"),
    )
    return exploded.withColumn("shingle", F.xxhash64("shingle"))


def _build_template_index(
    templates: DataFrame, min_containment: float, miss_probability: float
) -> DataFrame:
    """Return each template's shingles and stride, with the stride's LSH band count and minimum shingle overlap."""
    keyed = templates.select(
        F.xxhash64("license", "kind", "text").alias("template"),
        "license",
        "kind",
        "text",
    )
    stride = F.pow(
        2, F.ceil(F.log2(_WINDOW_SCALE_FACTOR * (F.max("position") + 1)))
    ).cast("int")
    shingle_sets = _explode_shingles(keyed).groupBy("template", "license", "kind")
    shingle_sets = shingle_sets.agg(
        F.collect_set("shingle").alias("shingles"), stride.alias("stride")
    )

    min_size = F.min(F.size("shingles"))
    min_overlap = min_containment * min_size
    min_similarity = min_overlap / (2 * F.col("stride") + min_size - min_overlap)
    num_bands = F.ceil(
        math.log(miss_probability) / F.log1p(-(min_similarity**_ROWS_PER_BAND))
    ).cast("int")
    strides = shingle_sets.groupBy("stride").agg(
        num_bands.alias("bands"), F.floor(min_overlap).alias("least_found")
    )
    return shingle_sets.join(strides, "stride")


def _find_candidate_windows(hits: DataFrame) -> DataFrame:
    """Return the windows with enough shingles from their stride's vocabulary to possibly match a template."""
    last_window = F.floor(F.col("position") / F.col("stride"))
    windowed = hits.withColumn(
        "number", F.explode(F.array(last_window - 1, last_window))
    ).where("number >= 0")
    windows = windowed.groupBy(
        "serial", "stride", "number", "bands", "least_found"
    ).agg(F.collect_list(F.struct("position", "shingle")).alias("places"))
    windows = windows.withColumn("shingles", F.array_distinct("places.shingle"))
    window_key = F.struct("serial", "stride", "number").alias("window")
    has_min_overlap = F.size("shingles") >= F.col("least_found")
    return windows.where(has_min_overlap).select(
        window_key, "stride", "bands", "places", "shingles"
    )


def _explode_lsh_bands() -> Column:
    """Generate one row per LSH band of ``shingles``, hashing the stride, band index and band's MinHash values."""

    def minhash(seed: Column) -> Column:
        return F.array_min(
            F.transform("shingles", lambda shingle: F.xxhash64(seed, shingle))
        )

    def hash_band(band_index: Column) -> Column:
        minhashes = (
            minhash(band_index * _ROWS_PER_BAND + row) for row in range(_ROWS_PER_BAND)
        )
        return F.xxhash64("stride", band_index, *minhashes)

    return F.explode(F.transform(F.sequence(F.lit(1), "bands"), hash_band))


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    overlap = F.col("found")
    template_size = F.size("wanted")
    with_overlap = candidates.withColumn(
        "found", F.size(F.array_intersect("shingles", "wanted"))
    )
    positions = F.filter(
        "places", lambda hit: F.array_contains("wanted", hit["shingle"])
    )["position"]
    match = F.struct(
        F.array_min(positions).alias("start"),
        (F.array_max(positions) + SHINGLE_WORDS).alias("end"),
        "license",
        "kind",
        (overlap / template_size).alias("containment"),
        (2 * overlap - template_size).alias("evidence"),
    )
    return with_overlap.where(overlap / template_size >= min_containment).select(
        "window.serial", match.alias("match")
    )


def _select_best_matches(matches: Column) -> Column:
    """Drop matches that are more than half covered by a higher-ranked match, and sort the rest by position."""

    def rank_key(match: Column) -> Column:
        sort_keys = (
            match["evidence"],
            match["start"] - match["end"],
            -match["start"],
            match["license"],
        )
        return F.struct(*(key.alias(f"by{i}") for i, key in enumerate(sort_keys)))

    def suppresses(other: Column, match: Column) -> Column:
        overlap = F.least(other["end"], match["end"]) - F.greatest(
            other["start"], match["start"]
        )
        return (2 * overlap > match["end"] - match["start"]) & (
            rank_key(other) > rank_key(match)
        )

    best_matches = F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )
    return F.sort_array(
        F.transform(best_matches, lambda match: match.dropFields("evidence"))
    )
