"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import pytest

from rosterflow.llm import near_dedup
from rosterflow.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    brute_force_near_duplicates,
    collect_by_doc_id,
    generate_text,
    shingles,
)


def make_borderline_corpus() -> list[str | None]:
    """Build variants on both sides of the similarity threshold, a transitive chain, and short texts sharing boilerplate."""
    variants = [
        replace_random_words(generate_text(length, length), seed, seed % edit_limit)
        for length, edit_limit in [(60, 5), (150, 10), (700, 36)]
        for seed in range(70)
    ]
    variant_near_duplicates = [
        replace_random_words(text, 1, 1) for text in variants[::9]
    ]
    chain = [
        " ".join(generate_text(5, 900).split()[start : start + 200])
        for start in range(0, 700, 20)
    ]
    boilerplate = [
        f"{generate_text(7, 50)} {generate_text(1000 + n, n % 25)}" for n in range(80)
    ]
    short_texts = ["A b", "a\nB", "a b c", "É", "é"]
    return [
        *EDGE_CASE_TEXTS,
        *variants,
        *variant_near_duplicates,
        *chain,
        *boilerplate,
        *short_texts,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(shingle_words=4), SimilarityConfig(percent=90, sketch_size=32)],
)
def test_groups_match_brute_force(spark, as_at_scale, monkeypatch, similarity):
    monkeypatch.setattr(near_dedup, "_LIST_SHARE", 10)
    texts = make_borderline_corpus()
    width = similarity.shingle_words
    result = group_near_duplicates(
        documents(spark, texts, range(len(texts))), similarity
    )
    assert collect_by_doc_id(result, "n_shingles", "component_id", "kept") == [
        (len(shingles(text, width)), component_id, component_id == doc_id)
        for doc_id, (text, component_id) in enumerate(
            zip(texts, brute_force_near_duplicates(texts, width, similarity.percent))
        )
    ]


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    texts = ["a b c d", "a b c d", "a b c d e", "p q r", "p q r s", None, None]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, [1, 1, 2, 3, 4, 5, 6]),
        SimilarityConfig(shingle_words=1),
    )
    assert collect_by_doc_id(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_rejects_undersized_sketch():
    assert SimilarityConfig(percent=100).most_unshared == 0
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)
