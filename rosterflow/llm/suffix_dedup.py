"""Exact substring deduplication using suffix arrays over shards of the corpus.

Each suffix has an anchor (minimizer): the minimum n-gram hash in its first ``min_bytes`` bytes. Suffixes that share
that prefix have the same anchor, and adjacent suffixes usually do too, so each text splits into segments with one
anchor each. The steps are:

1. Count the anchors. A segment whose anchor occurs once in the corpus contains no duplicates and is never shuffled.
2. Sort the remaining segments by anchor and position, and range-partition them into equal-sized shards, so that a hot
   anchor cannot overload a task.
3. Build each shard's suffix array by bucket-pointer refinement. An entry equal to its predecessor is a duplicate.
4. An anchor at a shard boundary may continue in the next shard, so compare its first occurrences across shards by
   fingerprint.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.llm.arrays import (
    BASE,
    OTHER_BASE,
    SPANS_TYPE,
    flatten,
    build_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    build_struct_array,
    sum_by_group,
)
from rosterflow.llm.columns import with_struct_fields
from rosterflow.llm.corpus import Corpus
from rosterflow.llm.packing import Batches
from rosterflow.llm.repeats import (
    occurrences,
    find_repeated_spans,
    find_shared_occurrences,
)
from rosterflow.llm.suffix_array import FASTEST_BYTES, MOST_BYTES, build_suffix_array
from rosterflow.llm.texts import (
    LOW_BYTE_MASKS,
    Texts,
    to_uint64_windows,
    iter_text_slices,
    make_text_udf,
)
from rosterflow.scratch import materialize, workspace

_ANCHOR_BYTES = 32
# Number of suffixes per block when computing anchors. This also caps the segment length.
_BLOCK_SUFFIXES = FASTEST_BYTES // 2

_SEGMENT_SORT_KEYS = ("anchor", "serial", "start")
_RESULT_TYPE = (
    f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input rather than the deduplicated text.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, zero-based, end-exclusive byte ranges) and
    ``kept_bytes``, which is binary because a removal can split a character. Input columns with these names are
    replaced, and all others pass through. Null text is treated as empty, and long text is never truncated. Duplicate
    rows count as one document and get the same result. See ``Corpus`` for the ordering of null and tied ids. Empty
    input returns no rows.
    """
    if not 1 <= min_bytes <= MOST_BYTES - _BLOCK_SUFFIXES:
        raise ValueError(
            f"min_bytes must lie between 1 and {MOST_BYTES - _BLOCK_SUFFIXES}"
        )
    corpus = Corpus.of(docs)
    texts = corpus.select("text")
    gram = min(_ANCHOR_BYTES, (min_bytes + 1) // 2)
    with workspace(docs.sparkSession) as save:
        estimated_segments = 2 * corpus.text_bytes() // (min_bytes - gram + 2)
        find_anchors = partial(_find_anchors, depth=min_bytes, gram=gram)
        shared = save(
            find_shared_occurrences(
                texts.sortWithinPartitions("serial"), find_anchors, estimated_segments
            )
        )
        segments = texts.join(shared, "serial").mapInArrow(
            _extract_segments,
            "anchor bigint, serial bigint, start bigint, content binary",
        )
        shards = segments.repartitionByRange(*_SEGMENT_SORT_KEYS).sortWithinPartitions(
            *_SEGMENT_SORT_KEYS
        )
        spans = materialize(
            find_repeated_spans(
                shards,
                partial(_find_repeats_in_shards, depth=min_bytes),
                estimated_segments,
            )
        )
    return with_struct_fields(
        corpus.attach(spans), make_text_udf(_cut, _RESULT_TYPE)("text", "removed_spans")
    )


def _find_anchors(batch: pa.RecordBatch, depth: int, gram: int) -> Iterator[np.ndarray]:
    """Yield one occurrence per segment, or two if the anchor repeats within the segment."""
    for row_slice in iter_text_slices(batch["text"]):
        texts = Texts.of(batch["text"][row_slice])
        serials = batch["serial"][row_slice].to_numpy()
        boundaries = np.concatenate([texts.offsets, texts.offsets - depth + 1])
        for block_start in range(0, len(texts.data) - depth + 1, _BLOCK_SUFFIXES):
            hashes = _hash_ngrams(
                texts.data[block_start : block_start + _BLOCK_SUFFIXES + depth - 1],
                gram,
            )
            anchors = _sliding_minimum(hashes, depth - gram + 1)
            is_start = mark_run_starts(anchors)
            is_start[
                boundaries[
                    (boundaries >= block_start)
                    & (boundaries < block_start + len(is_start))
                ]
                - block_start
            ] = True
            segment_starts = np.flatnonzero(is_start)
            has_repeat = np.logical_or.reduceat(
                (hashes[depth - gram :] == anchors) & ~is_start, segment_starts
            )

            text_indices = (
                np.searchsorted(texts.offsets, block_start + segment_starts, "right")
                - 1
            )
            starts = block_start + segment_starts - texts.offsets[text_indices]
            lengths = np.diff(segment_starts, append=len(is_start)) + depth - 1
            candidates = occurrences(
                mix64(anchors[segment_starts]),
                anchors[segment_starts],
                serials[text_indices],
                starts,
                lengths,
            )
            yield candidates.repeat(
                (starts + lengths <= texts.lengths[text_indices]) * (1 + has_repeat),
                axis=1,
            )


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    window_size = min(gram, 8)
    hashes = mix64(
        to_uint64_windows(data)[: len(data) - window_size + 1]
        & LOW_BYTE_MASKS[window_size]
    )
    while step := min(window_size, gram - window_size):
        hashes = hashes[:-step] * np.uint64(pow(BASE, step, 2**64)) + hashes[step:]
        window_size += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while step := min(window_size, width - window_size):
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def _extract_segments(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            texts, (text_indices, anchors, starts, lengths) = Texts.of(
                batch["text"][row_slice]
            ), flatten(batch["shared"][row_slice])
            contents = Texts(
                texts.data[
                    concat_ranges(texts.offsets[text_indices] + starts, lengths)
                ],
                lengths_to_offsets(lengths),
            )
            serials = batch["serial"][row_slice].take(text_indices)
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "serial": serials,
                    "start": starts,
                    "content": contents.to_arrow(pa.binary()),
                }
            )


def _find_repeats_in_shards(batch: pa.RecordBatch, depth: int) -> Iterator[np.ndarray]:
    """Yield the duplicates within each shard, plus first occurrences that may also appear in another shard."""
    for row_slice in iter_text_slices(batch["content"], FASTEST_BYTES):
        shard = Texts.of(batch["content"][row_slice])
        anchors, serials, starts = (
            batch[name][row_slice].to_numpy() for name in _SEGMENT_SORT_KEYS
        )
        byte_to_segment = lengths_to_parent_indices(shard.lengths)
        shifts = starts - shard.offsets[:-1]
        suffixes, is_repeat = build_suffix_array(shard, depth)

        repeats = np.sort(suffixes[is_repeat].astype(np.int32))
        run_starts = np.flatnonzero(
            mark_run_starts(repeats - np.arange(len(repeats)), byte_to_segment[repeats])
        )
        segment_indices = byte_to_segment[repeats[run_starts]]
        lengths = np.diff(run_starts, append=len(repeats)) + depth - 1
        yield occurrences(
            0,
            0,
            serials[segment_indices],
            repeats[run_starts] + shifts[segment_indices],
            lengths,
            is_repeat=True,
        )

        is_boundary = (anchors == anchors[0]) | (anchors == anchors[-1])
        first_offsets = suffixes[~is_repeat & is_boundary[byte_to_segment[suffixes]]]
        partition_hash, key = (
            shard.hashes(first_offsets, np.full(len(first_offsets), depth), seed)
            for seed in (OTHER_BASE, BASE)
        )
        yield occurrences(
            partition_hash,
            key,
            serials[byte_to_segment[first_offsets]],
            first_offsets + shifts[byte_to_segment[first_offsets]],
            depth,
        )


def _cut(texts: Texts, spans: pa.ListArray) -> pa.StructArray:
    text_indices, starts, ends = flatten(spans)
    return build_struct_array(
        n_bytes=texts.lengths,
        n_removed=sum_by_group(text_indices, ends - starts, len(texts)),
        removed_spans=build_list_array(
            text_indices, build_struct_array(start=starts, end=ends), len(texts)
        ),
        kept_bytes=texts.without(text_indices, starts, ends).to_arrow(pa.binary()),
    )
