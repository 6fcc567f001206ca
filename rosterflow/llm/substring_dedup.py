"""Passage-level deduplication using Rabin-Karp hashes of every sliding window of words."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.evaluation import evaluate_once
from rosterflow.llm.arrays import (
    BASE,
    OTHER_BASE,
    SPANS_TYPE,
    RollingHash,
    flatten,
    build_list_array,
    build_struct_array,
    sum_by_group,
)
from rosterflow.llm.columns import with_struct_fields, get_unused_column_name
from rosterflow.llm.corpus import Corpus
from rosterflow.llm.repeats import occurrences, find_repeated_spans
from rosterflow.llm.texts import Texts, Words, iter_text_slices, make_text_udf
from rosterflow.scratch import materialize, workspace

# Used only to estimate the number of buckets for duplicate detection.
_AVG_WORD_BYTES = 6

_RESULT_TYPE = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Earlier means in a document with a smaller
    ``doc_id``, or at a smaller offset in the same document. Duplicates are detected on the input, before any removal.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal spans as 0-based word offsets, end exclusive) and
    ``kept_text``, which preserves the remaining whitespace. Input columns with these names are replaced, and all others
    pass through. Null or empty text has no words and an empty ``kept_text``. Text is never truncated.
    Duplicate rows count as one document and get the same result. See ``Corpus`` for the ordering of null and tied ids.
    Empty input returns no rows.
    """
    corpus = Corpus.of(docs)
    docs_with_spans = corpus.attach(_find_repeated_passages(corpus, window))
    return with_struct_fields(
        docs_with_spans, make_text_udf(_cut, _RESULT_TYPE)("text", "removed_spans")
    )


def deduplicate_document_text(docs: DataFrame, window: int = 50) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` of ``remove_repeated_passages``, dropping rows that lose every word.

    ``n_chars``, if present, is recomputed when the text changes. Other columns are unchanged. Rows without a repeated
    passage, including those with null or empty text, pass through and are not split into words again.
    """
    corpus = Corpus.of(docs)
    spans_col = get_unused_column_name(docs, "spans")
    result_col = get_unused_column_name(docs, "cut")
    docs_with_spans = corpus.attach(
        _find_repeated_passages(corpus, window).toDF("serial", spans_col)
    )
    has_repeats = F.isnotnull(spans_col)
    df = docs_with_spans.withColumn(
        result_col,
        evaluate_once(
            make_text_udf(_cut, _RESULT_TYPE)(
                F.when(has_repeats, F.col("text")), spans_col
            )
        ),
    )
    df = df.where(
        ~has_repeats | (F.col(result_col)["n_removed"] < F.col(result_col)["n_words"])
    )
    updates = {
        "text": F.col(result_col)["kept_text"],
        "n_chars": F.length(F.col(result_col)["kept_text"]),
    }
    for name in updates.keys() & docs.columns:
        df = df.withColumn(
            name, F.when(has_repeats, updates[name]).otherwise(F.col(name))
        )
    return df.drop(spans_col, result_col)


def _find_repeated_passages(corpus: Corpus, window: int) -> DataFrame:
    """Return ``(serial, removed_spans)`` for documents with at least one passage to remove."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = corpus.select("text").sortWithinPartitions("serial")
    with workspace(texts.sparkSession):
        estimated_count = corpus.text_bytes() // _AVG_WORD_BYTES
        return materialize(
            find_repeated_spans(
                texts, partial(_iter_window_occurrences, width=window), estimated_count
            )
        )


def _iter_window_occurrences(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for row_slice in iter_text_slices(batch["text"]):
        words = Words(Texts.of(batch["text"][row_slice]))
        hashes, (doc_indices, starts) = words.hashes(), words.windows(width)
        bucket_hash, key = (
            RollingHash(hashes, base).of(starts, width) for base in (OTHER_BASE, BASE)
        )
        yield occurrences(
            bucket_hash,
            key,
            batch["serial"][row_slice].to_numpy()[doc_indices],
            starts - words.offsets[doc_indices],
            width,
        )


def _cut(texts: Texts, spans: pa.ListArray) -> pa.StructArray:
    words, (doc_indices, starts, ends) = Words(texts), flatten(spans)
    return build_struct_array(
        n_words=words.counts,
        n_removed=sum_by_group(doc_indices, ends - starts, len(texts)),
        removed_spans=build_list_array(
            doc_indices, build_struct_array(start=starts, end=ends), len(texts)
        ),
        kept_text=texts.without(*words.byte_spans(doc_indices, starts, ends)).to_arrow(
            pa.string()
        ),
    )
