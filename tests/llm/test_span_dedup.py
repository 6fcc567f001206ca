"""Test passage- and byte-level deduplication against a brute-force set of previously seen n-grams."""

import pytest

from rosterflow.llm import packing
from rosterflow.llm.substring_dedup import (
    remove_repeated_passages,
    deduplicate_document_text,
)
from rosterflow.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_overlapping_texts,
    generate_text,
    find_repeated_positions,
    spans_of,
    words,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_overlapping_texts(150),
    generate_text(99, 12_000),
    generate_text(99, 9_000),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so that tasks aggregate in many blocks and each bucket merges several."""
    monkeypatch.setattr(packing, "BLOCK_RECORDS", 700)


def without(items, positions) -> list:
    return [item for position, item in enumerate(items) if position not in positions]


@pytest.mark.parametrize("window", [1, 20])
def test_passage_dedup_matches_brute_force(spark, small_blocks, window):
    tokenized = [tuple(words(text)) for text in TEXTS]
    result = remove_repeated_passages(documents(spark, TEXTS), window)
    actual = collect_by_doc_id(
        result, "n_words", "n_removed", "removed_spans", "kept_text"
    )
    assert [(*counts, words(text)) for *counts, text in actual] == [
        (len(tokens), len(positions), spans_of(positions), without(tokens, positions))
        for tokens, positions in zip(
            tokenized, find_repeated_positions(tokenized, window)
        )
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" a b\tc\n", "x\n\ny a\nb c  z\t!", "q a b c "]
    result = remove_repeated_passages(documents(spark, texts), window=3)
    assert collect_by_doc_id(result, "kept_text") == [
        (" a b\tc\n",),
        ("x\n\ny z\t!",),
        ("q ",),
    ]


def test_modifies_only_documents_with_duplicate_passages(spark, as_at_scale):
    texts = ["a b c", "é a b c d", " a\nb c ", None, "", " "]
    docs = documents(spark, texts).selectExpr("*", "1 AS _spans", "2 AS _cut")
    result = deduplicate_document_text(docs, window=3)
    assert result.dtypes == docs.dtypes
    assert collect_by_doc_id(result, "text", "n_chars") == [
        ("a b c", None),
        ("é d", 3),
        (None, None),
        ("", None),
        (" ", None),
    ]
    assert set(collect_by_doc_id(result, "_spans", "_cut")) == {(1, 2)}
    assert deduplicate_document_text(
        docs.select("text", "doc_id"), window=3
    ).columns == ["text", "doc_id"]


def assert_bytes_match_brute_force(spark, texts, min_bytes):
    encoded = [(text or "").encode() for text in texts]
    result = remove_repeated_bytes(documents(spark, texts), min_bytes)
    assert collect_by_doc_id(
        result, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    ) == [
        (
            len(doc_bytes),
            len(positions),
            spans_of(positions),
            bytes(without(doc_bytes, positions)),
        )
        for doc_bytes, positions in zip(
            encoded, find_repeated_positions(encoded, min_bytes)
        )
    ]


@pytest.mark.parametrize("min_bytes", [11, 100])
def test_byte_dedup_matches_brute_force(spark, small_blocks, min_bytes):
    assert_bytes_match_brute_force(
        spark, [*TEXTS, "lonely " + "abcde" * 23, "y" * 100, "z" * 101], min_bytes
    )


def test_finds_all_duplicates_when_skewed_anchor_spans_many_shards(spark, as_at_scale):
    line = generate_text(1, 13)
    assert_bytes_match_brute_force(
        spark,
        [
            f"{generate_text(n % 701, 3)} {line} {generate_text(n % 53, 3)}"
            for n in range(2500)
        ],
        100,
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = documents(spark, ["a b c", "a b c", "a b c d", "x a b"], ids=[5, 5, None, 7])
    rows = remove_repeated_passages(docs, window=2).collect()
    assert sorted((row.kept_text, row.doc_id) for row in rows) == [
        ("a b c", 5),
        ("a b c", 5),
        ("d", None),
        ("x ", 7),
    ]
