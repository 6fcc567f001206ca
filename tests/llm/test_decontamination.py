"""Test benchmark decontamination against brute-force n-gram matching."""

import pyarrow as pa
import pytest

from rosterflow.llm import decontamination
from rosterflow.llm.decontamination import drop_contaminated, find_contamination
from rosterflow.llm.tables import TABLE_SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    lowered,
    generate_overlapping_texts,
    generate_text,
    sliding_windows,
    spans_of,
    words,
)
from tests.support import physical_plan

BENCHMARK_ITEMS = [
    (9, generate_text(7, 60)),
    (10, generate_text(7, 12).replace(" ", ", ")),
    (10, generate_text(1, 5).replace("a", "A")),
    (11, "word " * 11),
    (None, "ONE!"),
    (12, "?!"),
    (13, None),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, TABLE_SCHEMAS["benchmark"])


def normalize_and_tokenize(text):
    return words(lowered(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected_findings(text):
    tokens = normalize_and_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        width = min(10, len(normalize_and_tokenize(item_text)))
        for start, ngram in enumerate(sliding_windows(tokens, width) if width else []):
            if ngram in sliding_windows(normalize_and_tokenize(item_text), width):
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    clean_tokens = [
        token for position, token in enumerate(tokens) if position not in hit_positions
    ]
    return (
        len(tokens),
        len(hit_positions),
        spans_of(hit_positions),
        sorted(map(str, item_ids - {None})),
        clean_tokens,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 3000])
def test_contamination_matches_brute_force_regardless_of_broadcast_limit(
    spark, max_broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(80),
        generate_text(7, 9),
        generate_text(7, 10).replace(" ", "_\n"),
    ]
    result = find_contamination(
        documents(spark, texts),
        benchmark(spark, BENCHMARK_ITEMS),
        10,
        max_broadcast_bytes,
    )
    actual = collect_by_doc_id(
        result, "n_words", "n_hit", "hit_spans", "item_ids", "clean_text"
    )
    assert [
        (*findings, normalize_and_tokenize(text)) for *findings, text in actual
    ] == list(map(expected_findings, texts))


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 3000])
def test_drops_only_contaminated_documents(spark, max_broadcast_bytes):
    texts = [*EDGE_CASE_TEXTS, *generate_overlapping_texts(80)]
    docs = documents(spark, texts).selectExpr("*", "'mine' AS _is_hit")
    clean_df = drop_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS), 10, max_broadcast_bytes
    )
    assert collect_by_doc_id(clean_df, "text", "_is_hit") == [
        (text, "mine") for text in texts if not expected_findings(text)[1]
    ]


def test_hash_collision_is_not_a_match(spark, monkeypatch):
    original_collect_set = decontamination._collect_set
    monkeypatch.setattr(
        decontamination,
        "_collect_set",
        lambda grams: original_collect_set(grams)._replace(grams=pa.array([b"x y "])),
    )
    assert (
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [(1, "a b")]))
        .first()
        .n_hit
        == 0
    )


def test_removes_matched_spans_from_original_text(spark):
    result = find_contamination(
        documents(spark, ["Keep, THIS: Two-Words! And\nThis."]),
        benchmark(spark, [(1, "two words")]),
    )
    assert result.first().clean_text == "Keep, THIS: And\nThis."


def test_drop_contaminated_uses_single_scan_without_shuffle(spark):
    docs = documents(spark, ["x one y", "none", None])
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(clean_df)
    assert clean_df.columns == docs.columns and collect_by_doc_id(clean_df, "text") == [
        ("none",),
        (None,),
    ]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 3
