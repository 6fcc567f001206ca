"""Word shingle sets, represented per text as sorted values of a single 64-bit hash function."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rosterflow.llm.arrays import (
    RollingHash,
    build_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    build_struct_array,
    sum_by_group,
)
from rosterflow.llm.texts import Texts, Words, make_text_udf

PARITY_WORDS = 16


def bottom_k_sketch(text_col: str, width: int, sketch_size: int) -> Column:
    """Return a struct of ``n_shingles``, the ``sketch_size`` smallest ``values`` and the full set's 128-bit ``digest``."""
    result_type = "n_shingles bigint, values array<bigint>, digest struct<low: bigint, high: bigint>"
    return make_text_udf(
        partial(_build_sketches, width=width, sketch_size=sketch_size), result_type
    )(text_col)


def shingle_set(text_col: str, width: int) -> Column:
    """Return a struct of ``n_shingles``, all hash ``values`` and a ``parity`` bitmap in which each hash flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    result_type = "n_shingles bigint, values array<bigint>, parity array<bigint>"
    return make_text_udf(partial(_build_shingle_sets, width=width), result_type)(
        text_col
    )


def _hash_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each distinct shingle.

    A text with at least one but fewer than ``width`` words forms a single shingle.
    """
    words = Words(texts.lowered())
    widths = np.clip(words.counts, 1, width)
    doc_indices, starts = words.windows(widths)
    hashes = RollingHash(words.hashes()).of(starts, widths[doc_indices]).view(np.int64)
    for doc_hashes in np.split(
        hashes, lengths_to_offsets(sum_by_group(doc_indices, None, len(texts)))[1:-1]
    ):
        doc_hashes.sort()
    is_first_occurrence = mark_run_starts(doc_indices, hashes)
    return doc_indices[is_first_occurrence], hashes[is_first_occurrence]


def _build_sketches(texts: Texts, width: int, sketch_size: int) -> pa.StructArray:
    doc_indices, hashes = _hash_shingles(texts, width)
    shingle_counts = sum_by_group(doc_indices, None, len(texts))
    digest_low, digest_high = np.zeros((2, len(texts)), np.int64)
    np.add.at(digest_low, doc_indices, hashes)
    np.add.at(digest_high, doc_indices, mix64(hashes).view(np.int64))
    is_in_sketch = concat_ranges(0, shingle_counts) < sketch_size
    sketches = build_list_array(
        doc_indices[is_in_sketch], hashes[is_in_sketch], len(texts)
    )
    return build_struct_array(
        n_shingles=shingle_counts,
        values=sketches,
        digest=build_struct_array(low=digest_low, high=digest_high),
    )


def _build_shingle_sets(texts: Texts, width: int) -> pa.StructArray:
    doc_indices, hashes = _hash_shingles(texts, width)
    parity = np.zeros(len(texts) * PARITY_WORDS, np.int64)
    np.bitwise_xor.at(
        parity,
        doc_indices * PARITY_WORDS + (hashes >> 6) % PARITY_WORDS,
        1 << (hashes & 63),
    )
    return build_struct_array(
        n_shingles=sum_by_group(doc_indices, None, len(texts)),
        values=build_list_array(doc_indices, hashes, len(texts)),
        parity=build_list_array(
            lengths_to_parent_indices(np.full(len(texts), PARITY_WORDS)),
            parity,
            len(texts),
        ),
    )
