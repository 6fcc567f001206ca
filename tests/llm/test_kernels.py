"""Test executor-side array kernels against pure-Python references on generated input."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm.arrays import RollingHash, merge_spans
from rosterflow.llm.packing import PACKED_SCHEMA, Batches, BucketPartitioner
from rosterflow.llm.suffix_array import FASTEST_BYTES, build_suffix_array
from rosterflow.llm.texts import Texts, Words, iter_text_slices
from tests.llm.support import sliding_windows, spans_of, words
from tests.support import to_multiset

property_settings = settings(deadline=None, database=None, derandomize=True)
small_alphabet_texts = st.lists(
    st.none() | st.text("ab \né\x00", max_size=40), max_size=6
)


def as_texts(texts) -> Texts:
    return Texts.of(pa.array(["sliced away", *texts], pa.string())[1:])


@property_settings
@given(small_alphabet_texts, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    tokens = Words(as_texts(texts))
    _, starts = tokens.windows(width)
    phrases = tokens.phrases(starts, width).to_arrow(pa.string()).to_pylist()
    hashes = RollingHash(tokens.hashes()).of(starts, width).tolist()
    assert phrases == [
        " ".join(ngram) + " "
        for text in texts
        for ngram in sliding_windows(words(text), width)
    ]
    assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


@property_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_spans(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    positions = [
        {
            start + n
            for span_doc_id, start, length in spans
            if span_doc_id == doc_id
            for n in range(length)
        }
        for doc_id in range(3)
    ]
    expected = [
        (doc_id, *span) for doc_id in range(3) for span in spans_of(positions[doc_id])
    ]
    assert list(zip(*merge_spans(doc_ids, starts, starts + lengths))) == expected


def assert_sorts_suffixes(texts, depth):
    shard = as_texts(texts)
    expected = sorted(
        (prefix, offset + start)
        for offset, text in zip(shard.offsets.tolist(), texts)
        for start, prefix in enumerate(sliding_windows((text or "").encode(), depth))
    )
    suffixes, equals_previous = build_suffix_array(shard, depth)
    assert suffixes.tolist() == [position for _, position in expected]
    assert equals_previous.tolist() == [
        i > 0 and prefix == expected[i - 1][0] for i, (prefix, _) in enumerate(expected)
    ]


@property_settings
@given(
    st.lists(st.text("a\x00", max_size=12).map(lambda text: text * 9), max_size=5),
    st.integers(1, 70),
)
def test_refinement_sorts_suffixes(texts, depth):
    assert_sorts_suffixes(texts, depth)


def test_refinement_sorts_shard_too_large_for_three_pointers_per_key():
    shorter, longer = "a", "ab"
    while len(longer) <= FASTEST_BYTES:
        shorter, longer = longer, longer + shorter
    assert_sorts_suffixes([longer], 100)


def test_text_slices_cover_all_rows_and_isolate_oversized_text():
    column = pa.array(["aa", None, "bb", "c" * 9, "d"])
    assert list(iter_text_slices(column, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_multi_stage_shuffle_routes_records_to_correct_bucket(spark):
    partitioner = BucketPartitioner(count=50, fields=2, fan_out=4)

    def pack_records(batches: Batches) -> Batches:
        return partitioner.pack(
            np.stack([np.array(batch["id"]) % 50, np.array(batch["id"]) - 500])
            for batch in batches
        )

    def aggregate_bucket(batches: Batches) -> Batches:
        bucket_ids, values = np.hstack(list(partitioner.unpack(batches)))
        yield pa.record_batch(
            {
                "low": [bucket_ids.min()],
                "high": [bucket_ids.max()],
                "total": [values.sum()],
            }
        )

    packed_df = spark.range(1000, numPartitions=5).mapInArrow(
        pack_records, PACKED_SCHEMA
    )
    result = partitioner.group(packed_df).applyInArrow(
        aggregate_bucket, "low bigint, high bigint, total bigint"
    )
    assert to_multiset(result) == to_multiset(
        (bucket, bucket, sum(range(bucket - 500, 500, 50))) for bucket in range(50)
    )
