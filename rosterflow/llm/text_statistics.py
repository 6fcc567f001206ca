"""Language-agnostic, document-level statistics for text quality filtering."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rosterflow.llm.arrays import (
    RollingHash,
    lengths_to_parent_indices,
    mark_run_starts,
    build_struct_array,
    sum_by_group,
)
from rosterflow.llm.texts import Texts, Words, make_text_udf

_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_CLASSES = {
    name: bytes(chr(byte) in chars for byte in range(256))
    for name, chars in {
        "capital_share": string.ascii_uppercase,
        "digit_share": string.digits,
        "punctuation_share": _SENTENCE_MARKS,
        "exclamation_share": "!?",
        "symbol_share": set(string.punctuation) - set(_SENTENCE_MARKS + "!?"),
    }.items()
}
_NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    *_BYTE_CLASSES,
    "repeated_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def text_statistics(text_column: str) -> Column:
    """Return a struct column with the ``STATISTICS`` fields. All are 0 for null or empty text."""
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text_column)


def _compute_statistics(texts: Texts) -> pa.StructArray:
    num_texts = len(texts)
    words = Words(texts)
    lines = Words(texts, _NON_NEWLINE)
    text_indices = lengths_to_parent_indices(words.counts)
    hashes = words.hashes()
    trigram_text_indices, trigram_starts = words.windows(3)
    byte_counts = {
        name: np.diff(
            np.searchsorted(np.flatnonzero(texts.flags(byte_class)), texts.offsets)
        )
        for name, byte_class in _BYTE_CLASSES.items()
    }
    return build_struct_array(
        words=words.counts.astype(float),
        word_length=_safe_ratio(
            sum_by_group(text_indices, words.lengths, num_texts), words.counts
        ),
        words_per_line=_safe_ratio(words.counts, lines.counts),
        **{
            name: _safe_ratio(counts, texts.lengths)
            for name, counts in byte_counts.items()
        },
        repeated_word_share=_compute_duplicate_share(text_indices, hashes, num_texts),
        stutter_share=_safe_ratio(
            sum_by_group(
                text_indices[~mark_run_starts(text_indices, hashes)], None, num_texts
            ),
            words.counts,
        ),
        repeated_trigram_share=_compute_duplicate_share(
            trigram_text_indices, RollingHash(hashes).of(trigram_starts, 3), num_texts
        ),
        repeated_line_share=_compute_duplicate_share(
            lengths_to_parent_indices(lines.counts), lines.hashes(), num_texts
        ),
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_duplicate_share(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier one, comparing only the upper 32 bits."""
    sorted_keys = np.sort(text_indices << 32 | (hashes >> 32).view(np.int64))
    return _safe_ratio(
        sum_by_group(text_indices[~mark_run_starts(sorted_keys)], None, num_texts),
        sum_by_group(text_indices, None, num_texts),
    )
