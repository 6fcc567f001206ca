"""Document quality filtering based on divergence from a language's character and common-word distributions.

Each text is summarised by two histograms: its shares of six character classes, and its shares of a language's most
common words versus all other words. Each is compared with a language reference using Jensen-Shannon distance, which
ranges from 0 to 1. Only built-in Spark expressions are used, and scoring a document requires no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.evaluation import let
from rosterflow.llm.columns import with_struct_fields, extract_words
from rosterflow.operators.partitioning import repartition_small_input

CHARACTER_CLASSES = (
    "small_letters",
    "spaces",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
)
REPEAT_WINDOW = 8

# Non-uppercase letters, combining marks and spaces, which make up nearly all prose.
_PLAIN_TEXT_PATTERN = r"[a-z \p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CAPITALS, _DIGITS = r"[\p{Lu}\p{Lt}]", r"\p{N}"
_PUNCTUATION = r"[.,;:?'\"()¿…、。，\p{Pd}\p{Pi}\p{Pf}]"
_MARKUP_SYMBOLS = r"[#*$%&|<>]"
# The common words of a language are its short function words.
_MAX_COMMON_WORD_LENGTH = 6


@dataclass(frozen=True)
class LanguageReference:
    """Expected shares of the ``CHARACTER_CLASSES``, and of the ``common_words`` among all words, in typical text."""

    language: str
    character_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` percent in repeated windows. Each
    distance is checked only if the text meets its minimum length, and its limit is widened to allow for sampling noise.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.17
    max_word_distance: float = 0.25
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50


def fit_language_references(
    docs: DataFrame, common_words: int = 20, max_languages: int = 200
) -> list[LanguageReference]:
    """Fit a reference per ``lang`` from all non-blank documents. Those without a language share a fallback reference.

    Character shares are medians across documents, so they are robust to a minority of junk. Word shares are computed
    over all words. Documents outside the ``max_languages`` most frequent languages count towards the fallback
    reference, which bounds the data collected to the driver.
    """
    top_languages = (
        docs.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    language_col = F.when(
        F.col("lang").isin([row.lang for row in top_languages]), F.col("lang")
    ).otherwise("")
    texts = repartition_small_input(
        docs.select(language_col.alias("language"), "text")
    ).where(F.col("text").rlike(r"\S"))
    shares_col = let(
        F.regexp_replace("text", _PLAIN_TEXT_PATTERN, ""),
        lambda non_plain_chars: _compute_character_shares(
            F.col("text"), non_plain_chars
        ),
    )
    shares = with_struct_fields(texts, let(shares_col, _to_shares_struct))
    medians = (
        shares.groupBy("language").agg(*map(F.median, CHARACTER_CLASSES)).collect()
    )

    words = texts.select(
        "language", F.explode(extract_words(F.col("text"))).alias("word")
    )
    short_word = F.when(F.length("word") <= _MAX_COMMON_WORD_LENGTH, F.col("word"))
    word_counts = words.groupBy("language", short_word.alias("word")).count()
    # Add a total row per language, marked by a null word. It counts all words, so it ranks first.
    rollup_keys = F.when(
        F.col("word").rlike(r"^[\p{L}\p{M}]+$"), F.array("word", F.lit(None))
    )
    rollup_counts = word_counts.withColumn("word", F.explode_outer(rollup_keys))
    rollup_counts = rollup_counts.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    ranked_rows = sorted(
        rollup_counts.select(rank.alias("place"), "*")
        .where(F.col("place") <= common_words + 1)
        .collect()
    )

    references = []
    for language, *character_shares in sorted(medians):
        total_row, *top_word_rows = (
            row for row in ranked_rows if row.language == language
        )
        scale = sum(character_shares) or 1
        references.append(
            LanguageReference(
                language,
                [share / scale for share in character_shares],
                [row.word for row in top_word_rows],
                [row["count"] / total_row["count"] for row in top_word_rows],
            )
        )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each ``text`` and compare it with the nearest reference by common-word distance.

    Words are split on ASCII whitespace. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``);
    - ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in eight-word
      windows that occur more than once, including the first occurrence);
    - ``nearest_language``, ``character_distance`` and ``word_distance`` (null if there are no words or references);
    - ``base_failed`` (too few words or too much repetition) and ``kept`` (passes both the base and distance checks).

    Input columns with these names are replaced, and all others pass through. Each row is evaluated independently on its
    text alone, so null, tied or duplicate ids and a null or incorrect ``lang`` have no effect. Null or empty text has
    no words and fails the filter. Text is never truncated. Empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))

    def evaluate_text(text_parts: Column) -> Column:
        words = text_parts["words"]
        non_plain_chars = text_parts["rest"]
        nearest = _find_nearest_reference(
            _compute_character_shares(text, non_plain_chars), words, references
        )
        return let(
            nearest,
            lambda best_match: _compute_metrics(
                text, words, non_plain_chars, best_match
            ),
        )

    text_parts = F.struct(
        extract_words(text).alias("words"),
        F.regexp_replace(text, _PLAIN_TEXT_PATTERN, "").alias("rest"),
    )
    metrics_df = with_struct_fields(
        repartition_small_input(docs), let(text_parts, evaluate_text)
    )
    n_words = F.col("n_words")
    n_bins = (
        max((len(reference.common_words) for reference in references), default=0) + 1
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_character_outlier = (
        F.length(text) >= thresholds.min_characters_to_compare
    ) & _exceeds_distance_limit(
        F.col("character_distance"),
        thresholds.max_character_distance,
        len(CHARACTER_CLASSES),
        F.length(text),
    )
    is_word_outlier = (
        n_words >= thresholds.min_words_to_compare
    ) & _exceeds_distance_limit(
        F.col("word_distance"), thresholds.max_word_distance, n_bins, n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_character_outlier | is_word_outlier),
        }
    )


def jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits, between two probability arrays."""

    def kl_term(share: Column, other_share: Column) -> Column:
        return F.when(
            share > 0, share * F.log2(2 * share / (share + other_share))
        ).otherwise(0.0)

    terms = F.zip_with(
        shares,
        other_shares,
        lambda left, right: kl_term(left, right) + kl_term(right, left),
    )
    return F.sqrt(F.greatest(_sum_array(terms, 0.0) / 2, F.lit(0.0)))


def _exceeds_distance_limit(
    distance: Column, limit: float, n_bins: int, sample_size: Column
) -> Column:
    """Check whether ``distance**2`` exceeds ``limit**2`` plus twice the divergence expected from sampling noise."""
    expected_divergence = F.try_divide(
        F.lit((n_bins - 1) / (8 * math.log(2))), sample_size
    )
    return F.coalesce(distance**2 > limit**2 + 2 * expected_divergence, F.lit(False))


def _sum_array(values: Column, zero: float) -> Column:
    return F.aggregate(values, F.lit(zero), lambda total, value: total + value)


def _count_characters(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def _compute_character_shares(text: Column, non_plain_chars: Column) -> Column:
    """Compute the share of each of the ``CHARACTER_CLASSES`` in a non-empty text.

    ``non_plain_chars`` is the text with all ``_PLAIN_TEXT_PATTERN`` matches removed.
    """
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    non_plain_counts = [
        _count_characters(non_plain_chars, pattern)
        for pattern in (r"\s", _CAPITALS, _DIGITS, _PUNCTUATION)
    ]
    counts = [F.length(text), F.length(non_plain_chars), n_spaces, *non_plain_counts]

    def counts_to_shares(count_array: Column) -> Column:
        length, n_non_plain, n_spaces, n_other_whitespace, *class_counts = (
            count_array[i] for i in range(len(counts))
        )
        histogram = [
            length - n_non_plain - n_spaces,
            n_spaces + n_other_whitespace,
            *class_counts,
            n_non_plain - n_other_whitespace - sum(class_counts),
        ]
        return F.array(*(count / length for count in histogram))

    return let(F.array(*counts), counts_to_shares)


def _to_shares_struct(shares: Column) -> Column:
    """Convert shares to a struct, rounding to about a thousand distinct values so exact medians use little memory."""
    return F.struct(
        *(F.round(shares[i], 3).alias(name) for i, name in enumerate(CHARACTER_CLASSES))
    )


def _find_nearest_reference(
    character_shares: Column, words: Column, references: Sequence[LanguageReference]
) -> Column:
    if not references:
        return F.lit(None).cast(
            "struct<word_distance: double, character_distance: double, language: string>"
        )
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )

    def build_word_share_map(matched_words: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return F.struct(
                word,
                (F.size(matched_words) - F.size(F.array_remove(matched_words, word)))
                / F.size(words),
            )

        return F.map_from_entries(
            F.transform(F.array_distinct(matched_words), build_entry)
        )

    def append_remainder(shares: Column) -> Column:
        return F.array_append(
            shares, F.greatest(1 - _sum_array(shares, 0.0), F.lit(0.0))
        )

    def compute_distances(doc_histograms: Column, reference: Column) -> Column:
        word_shares = let(
            F.transform(
                reference["words"],
                lambda word: F.zeroifnull(doc_histograms["words"][word]),
            ),
            append_remainder,
        )
        return F.struct(
            jensen_shannon_distance(
                word_shares, append_remainder(reference["word_shares"])
            ).alias("word_distance"),
            jensen_shannon_distance(
                doc_histograms["characters"], reference["characters"]
            ).alias("character_distance"),
            reference["language"].alias("language"),
        )

    reference_array = F.array(*map(_reference_to_literal, references))
    word_share_map = let(
        F.filter(words, lambda word: word.isin(vocabulary)), build_word_share_map
    )
    histograms = F.struct(
        word_share_map.alias("words"), character_shares.alias("characters")
    )
    nearest = let(
        histograms,
        lambda doc_histograms: F.array_min(
            F.transform(
                reference_array,
                lambda reference: compute_distances(doc_histograms, reference),
            )
        ),
    )
    return F.when(F.size(words) > 0, nearest)


def _reference_to_literal(reference: LanguageReference) -> Column:
    return F.struct(
        F.lit(reference.language).alias("language"),
        F.lit(list(reference.character_shares))
        .cast("array<double>")
        .alias("characters"),
        F.lit(list(reference.common_words)).cast("array<string>").alias("words"),
        F.lit(list(reference.word_shares)).cast("array<double>").alias("word_shares"),
    )


def _compute_metrics(
    text: Column, words: Column, non_plain_chars: Column, nearest: Column
) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    n_repeated_words = let(_hash_windows(words), _count_repeated_words)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_characters(non_plain_chars, _MARKUP_SYMBOLS),
        "n_dup_lines": let(
            lines,
            lambda line_array: F.size(line_array)
            - F.size(F.array_distinct(line_array)),
        ),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW, n_repeated_words
        ).otherwise(0),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        nearest["language"].alias("nearest_language"),
        nearest["character_distance"].alias("character_distance"),
        nearest["word_distance"].alias("word_distance"),
    )


def _hash_windows(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window of words by combining the hashes of its two halves."""

    def combine_halves(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda half_hashes: F.zip_with(
                half_hashes,
                F.slice(half_hashes, width + 1, F.size(half_hashes)),
                _hash_pair,
            ),
        )

    hashes = words
    for width in (1, 2, 4):
        hashes = combine_halves(hashes, width)
    return F.slice(hashes, 1, F.size(words) - REPEAT_WINDOW + 1)


def _hash_pair(left: Column, right: Column) -> Column:
    return F.xxhash64(left, right)


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            )

        return F.sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return _sum_array(increments, 0)

    sorted_windows = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_repeats,
        let(let(sorted_windows, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
