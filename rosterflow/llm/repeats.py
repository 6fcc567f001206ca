"""Detection of duplicate fingerprints in a corpus, with their occurrences grouped by document.

This takes two shuffles: one by fingerprint, where each bucket finds its duplicates, and one by document. Before the
first, each task runs a map-side combine that leaves only the earliest occurrence of each fingerprint per block. Even
for a hot key, the bucket therefore receives one record per block and reduces those records incrementally.

A fingerprint consists of a 64-bit key and a bucket chosen by a second hash. Bucket size stays constant as the corpus
grows, so the false positive probability per occurrence stays near 2**-45 at any scale.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.llm.arrays import (
    SPANS_TYPE,
    get_run_start_indices,
    build_list_array,
    merge_spans,
    mix64,
    mark_run_starts,
    build_struct_array,
)
from rosterflow.llm.packing import (
    BLOCK_RECORDS,
    PACKED_SCHEMA,
    Batches,
    BucketPartitioner,
    rebatch_records,
)

_BUCKET, _KEY, _SERIAL, _START, _LENGTH, _SETTLED = _FIELDS = range(6)

OccurrenceFinder = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def occurrences(
    bucket_hash, key, serial, start, length, is_repeat: bool = False
) -> np.ndarray:
    """Build records with the document and position of each fingerprint occurrence. ``bucket_hash`` selects the bucket.

    ``is_repeat`` marks occurrences already known to be duplicates, which skip duplicate detection.
    """
    records = np.empty((len(_FIELDS), len(serial)), np.int64)
    for field, values in zip(
        _FIELDS, (bucket_hash, key, serial, start, length, is_repeat)
    ):
        records[field] = values
    return records


def find_repeated_spans(
    df: DataFrame, find_occurrences: OccurrenceFinder, estimated_count: int
) -> DataFrame:
    """Return ``(serial, removed_spans)``: the maximal spans covered by occurrences of a previously seen fingerprint.

    ``find_occurrences`` yields the ``occurrences`` in a batch of ``df``, about ``estimated_count`` across all batches.
    ``df`` must be sorted within partitions so that a retried task produces the same blocks.
    """

    def collect_merged_spans(
        doc_indices: np.ndarray, records: np.ndarray, n_docs: int
    ) -> pa.Array:
        doc_indices, starts, ends = merge_spans(
            doc_indices, records[_START], records[_START] + records[_LENGTH]
        )
        return build_list_array(
            doc_indices, build_struct_array(start=starts, end=ends), n_docs
        )

    return _aggregate_repeats_by_document(
        df,
        find_occurrences,
        estimated_count,
        _select_later_occurrences,
        collect_merged_spans,
        SPANS_TYPE,
    ).toDF("serial", "removed_spans")


def find_shared_occurrences(
    df: DataFrame, find_occurrences: OccurrenceFinder, estimated_count: int
) -> DataFrame:
    """Return ``(serial, shared)``: all occurrences of duplicated fingerprints. See ``find_repeated_spans``."""

    def collect_distinct_occurrences(
        doc_indices: np.ndarray, records: np.ndarray, n_docs: int
    ) -> pa.Array:
        order = np.lexsort((records[_KEY], records[_START], doc_indices))
        order = order[
            mark_run_starts(
                doc_indices[order], records[_START, order], records[_KEY, order]
            )
        ]
        distinct_occurrences = build_struct_array(
            key=records[_KEY, order],
            start=records[_START, order],
            length=records[_LENGTH, order],
        )
        return build_list_array(doc_indices[order], distinct_occurrences, n_docs)

    result_type = "array<struct<key: bigint, start: bigint, length: bigint>>"
    return _aggregate_repeats_by_document(
        df,
        find_occurrences,
        estimated_count,
        _select_shared_occurrences,
        collect_distinct_occurrences,
        result_type,
    ).toDF("serial", "shared")


def _select_later_occurrences(
    records: np.ndarray, is_earliest: np.ndarray
) -> np.ndarray:
    """Select all but the earliest occurrences. Their keys are no longer needed and are zeroed to shrink the shuffle."""
    duplicates = records[:, ~is_earliest]
    duplicates[_KEY] = 0
    return duplicates


def _select_shared_occurrences(
    records: np.ndarray, is_earliest: np.ndarray
) -> np.ndarray:
    """Select all occurrences of duplicated fingerprints, including the earliest."""
    is_shared = ~is_earliest
    is_shared[get_run_start_indices(is_earliest)[~is_earliest]] = True
    return records[:, is_shared]


def _reduce_by_fingerprint(
    records: np.ndarray, select_occurrences: Callable, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest occurrence of each fingerprint, and the resolved records rebucketed by document.

    The resolved records are those already marked as such, plus those returned by ``select_occurrences``.
    """
    is_pending = records[_SETTLED] == 0
    already_resolved = records[:, ~is_pending]
    indices = np.flatnonzero(is_pending)
    indices = indices[np.argsort(records[_KEY, indices])]
    is_run_start = mark_run_starts(records[_KEY, indices])
    indices = indices[~(is_run_start & np.roll(is_run_start, -1))]
    indices = indices[
        np.lexsort([records[field, indices] for field in (_START, _SERIAL, _KEY)])
    ]
    is_earliest = mark_run_starts(records[_KEY, indices], records[_BUCKET, indices])
    is_pending[indices[~is_earliest]] = False

    resolved = np.hstack(
        [
            already_resolved,
            select_occurrences(records.take(indices, axis=1), is_earliest),
        ]
    )
    resolved[_BUCKET], resolved[_SETTLED] = mix64(resolved[_SERIAL]) % bucket_count, 1
    return records.compress(is_pending, axis=1), resolved


def _aggregate_repeats_by_document(
    df: DataFrame,
    find_occurrences: OccurrenceFinder,
    estimated_count: int,
    select_occurrences: Callable,
    summarize: Callable,
    summary_type: str,
) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitioner = BucketPartitioner(
        max(math.ceil(estimated_count / BLOCK_RECORDS), 4 * parallelism), len(_FIELDS)
    )

    def combine_block(block: np.ndarray) -> np.ndarray:
        block[_BUCKET] %= partitioner.count
        return np.hstack(
            _reduce_by_fingerprint(block, select_occurrences, partitioner.count)
        )

    def combine_partition(batches: Batches) -> Batches:
        return partitioner.pack(
            map(
                combine_block,
                rebatch_records(
                    records for batch in batches for records in find_occurrences(batch)
                ),
            )
        )

    def reduce_blocks(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        earliest = np.empty((len(_FIELDS), 0), np.int64)
        for block in blocks:
            earliest, resolved = _reduce_by_fingerprint(
                np.hstack([earliest, block]), select_occurrences, partitioner.count
            )
            yield resolved

    def reduce_bucket(batches: Batches) -> Batches:
        return partitioner.pack(reduce_blocks(partitioner.unpack(batches)))

    def summarize_documents(batches: Batches) -> Batches:
        records = np.hstack(list(partitioner.unpack(batches)))
        serials, doc_indices = np.unique(records[_SERIAL], return_inverse=True)
        yield pa.record_batch(
            {
                "serial": serials,
                "summary": summarize(doc_indices, records, len(serials)),
            }
        )

    repeats_df = partitioner.group(
        df.mapInArrow(combine_partition, PACKED_SCHEMA)
    ).applyInArrow(reduce_bucket, PACKED_SCHEMA)
    return partitioner.group(repeats_df).applyInArrow(
        summarize_documents, f"serial bigint, summary {summary_type}"
    )
