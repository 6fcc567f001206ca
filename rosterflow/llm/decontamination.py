"""Detect benchmark contamination in training documents using a broadcast hash index of the benchmark's n-grams.

The corpus is never shuffled. Each task hashes every sliding window of its documents, looks the hashes up in the index,
and verifies each hit against the n-gram text to rule out hash collisions.
"""

import math
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.evaluation import let, evaluate_once
from rosterflow.llm.arrays import (
    SPANS_TYPE,
    RollingHash,
    flatten,
    build_list_array,
    merge_spans,
    concat_ranges,
    build_struct_array,
    sum_by_group,
)
from rosterflow.llm.columns import (
    with_struct_fields,
    get_unused_column_name,
    extract_words,
)
from rosterflow.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    iter_text_slices,
    make_text_udf,
)
from rosterflow.operators.partitioning import repartition_small_input
from rosterflow.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Index overhead per n-gram, excluding its text and item id.
_ENTRY_BYTES = 48
_FILTER_SLOTS_PER_GRAM = 16
_HIT_BATCH_SIZE = 20_000

_RESULT_FIELD_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "hit_spans": SPANS_TYPE,
    "item_ids": "array<string>",
    "clean_text": "string",
}


class _NgramIndex(NamedTuple):
    """N-grams sorted by hash. ``occupied`` is a prefilter on the low hash bits that rejects most non-matches."""

    hashes: np.ndarray
    grams: pa.Array
    item_ids: pa.Array
    widths: list[int]
    occupied: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words of each ``text`` that are covered by an n-gram of ``window`` words from a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than
    ``window`` forms a single n-gram, and an item without words matches nothing. If the n-grams exceed
    ``max_broadcast_bytes``, they are broadcast in shards of that size, with one pass over the documents per shard.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged, zero-based word offsets, end-exclusive), ``item_ids`` (distinct,
    sorted strings) and ``clean_text`` (the text with those spans removed). Input columns with these names are replaced,
    and all others pass through. Rows are processed independently, so null and duplicate ids have no effect. Null or
    empty text has no words and an empty ``clean_text``; long text is never truncated. An item with a null ``item_id``
    still matches but is omitted from ``item_ids``. An empty benchmark matches nothing, and empty input yields no rows.
    """
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELD_TYPES.items()
    )
    accumulated_cols = ["hit_spans", "item_ids"]
    scanned_df = repartition_small_input(docs).withColumns(
        {name: F.array().cast(_RESULT_FIELD_TYPES[name]) for name in accumulated_cols}
    )
    for shard_id, gram_set in enumerate(
        _broadcast_ngram_shards(benchmark, window, max_broadcast_bytes)
    ):
        scan_result = make_text_udf(partial(_scan, gram_set), result_schema)(
            "text", *accumulated_cols
        )
        scanned_df = with_struct_fields(
            materialize(scanned_df) if shard_id else scanned_df, scan_result
        )
    return scanned_df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving all columns unchanged."""
    clean_df = repartition_small_input(docs)
    is_hit_col = get_unused_column_name(docs, "is_hit")
    for shard_id, gram_set in enumerate(
        _broadcast_ngram_shards(benchmark, window, max_broadcast_bytes)
    ):
        is_hit = evaluate_once(
            make_text_udf(partial(_has_hit, gram_set), "boolean")("text")
        )
        clean_df = (
            (materialize(clean_df) if shard_id else clean_df)
            .withColumn(is_hit_col, is_hit)
            .where(~F.col(is_hit_col))
            .drop(is_hit_col)
        )
    return clean_df


def _broadcast_ngram_shards(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the benchmark's n-grams as one or more index shards of up to roughly ``max_bytes`` each."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    ngrams_df = _extract_benchmark_ngrams(benchmark, window)
    total_bytes = (
        ngrams_df.agg(
            F.sum(F.octet_length(F.concat_ws("", "gram", "item_id")) + _ENTRY_BYTES)
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / max_bytes)
    for shard_id in range(num_shards):
        ngram_index = _collect_set(
            ngrams_df.where(
                F.pmod(F.xxhash64("gram", "item_id"), num_shards) == shard_id
            )
        )
        yield benchmark.sparkSession.sparkContext.broadcast(tuple(ngram_index))


def _extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Explode the benchmark into ``(gram, item_id)`` rows. Every word in an n-gram has one trailing space."""

    def build_ngrams(words: Column) -> Column:
        def build_ngram_at(start: Column) -> Column:
            return F.concat_ws(
                " ",
                *(F.get(words, start + offset) for offset in range(window)),
                F.lit(""),
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - window, F.lit(0)))
        return F.when(F.size(words) > 0, F.transform(starts, build_ngram_at))

    words = extract_words(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        _WORD_PATTERN,
    )
    return benchmark.select(
        F.explode(let(words, build_ngrams)).alias("gram"),
        F.col("item_id").cast("string"),
    )


def _collect_set(grams: DataFrame) -> _NgramIndex:
    table = grams.groupBy("gram").agg(F.collect_set("item_id")).toArrow()
    texts, item_ids = (column.combine_chunks() for column in table.columns)
    hashes = np.empty(len(texts), np.uint64)
    widths = set()
    for batch_slice in iter_text_slices(texts):
        words = Words(Texts.of(texts[batch_slice]))
        hashes[batch_slice] = RollingHash(words.hashes()).of(
            words.offsets[:-1], words.counts
        )
        widths.update(words.counts.tolist())
    occupied = np.zeros(2 ** (_FILTER_SLOTS_PER_GRAM * len(hashes)).bit_length(), bool)
    occupied[hashes & (len(occupied) - 1)] = True
    order = np.argsort(hashes)
    return _NgramIndex(
        hashes[order],
        texts.take(order).cast(pa.binary()),
        item_ids.take(order),
        sorted(widths),
        occupied,
    )


def _find_verified_hits(
    words: Words, ngram_index: _NgramIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of document indices, starts, ends and n-gram ids for windows that exactly match an n-gram."""
    rolling_hash = RollingHash(words.hashes())
    for width in ngram_index.widths:
        doc_indices, window_starts = words.windows(width)
        hashes = rolling_hash.of(window_starts, width)
        candidates = np.flatnonzero(
            ngram_index.occupied[hashes & (len(ngram_index.occupied) - 1)]
        )
        low, high = (
            np.searchsorted(ngram_index.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        hits = np.stack(
            [np.repeat(candidates, high - low), concat_ranges(low, high - low)]
        )
        for batch_start in range(0, hits.shape[1], _HIT_BATCH_SIZE):
            window_ids, ngram_ids = hits[:, batch_start : batch_start + _HIT_BATCH_SIZE]
            phrases = words.phrases(window_starts[window_ids], width).to_arrow(
                pa.binary()
            )
            is_match = pc.equal(phrases, ngram_index.grams.take(ngram_ids)).to_numpy(
                zero_copy_only=False
            )
            window_ids = window_ids[is_match]
            starts = window_starts[window_ids] - words.offsets[doc_indices[window_ids]]
            yield doc_indices[window_ids], starts, starts + width, ngram_ids[is_match]


def _has_hit(gram_set: Broadcast, texts: Texts) -> pa.BooleanArray:
    is_hit = np.zeros(len(texts), bool)
    for doc_indices, *_ in _find_verified_hits(
        Words(texts.lowered(), ALPHANUMERIC), _NgramIndex(*gram_set.value)
    ):
        is_hit[doc_indices] = True
    return pa.array(is_hit)


def _scan(
    gram_set: Broadcast,
    texts: Texts,
    earlier_spans: pa.ListArray,
    earlier_ids: pa.ListArray,
) -> pa.StructArray:
    ngram_index = _NgramIndex(*gram_set.value)
    words = Words(texts.lowered(), ALPHANUMERIC)
    spans = [flatten(earlier_spans)]
    item_ids = [set(ids) for ids in earlier_ids.to_pylist()]
    for doc_indices, starts, ends, ngram_ids in _find_verified_hits(words, ngram_index):
        spans.append(merge_spans(doc_indices, starts, ends))
        for doc_index in np.unique(doc_indices):
            matched_item_ids = ngram_index.item_ids.take(
                np.unique(ngram_ids[doc_indices == doc_index])
            ).flatten()
            item_ids[doc_index].update(matched_item_ids.unique().to_pylist())

    doc_indices, starts, ends = merge_spans(*map(np.concatenate, zip(*spans)))
    return build_struct_array(
        n_words=words.counts,
        n_hit=sum_by_group(doc_indices, ends - starts, len(texts)),
        hit_spans=build_list_array(
            doc_indices, build_struct_array(start=starts, end=ends), len(texts)
        ),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        clean_text=texts.without(*words.byte_spans(doc_indices, starts, ends)).to_arrow(
            pa.string()
        ),
    )
