"""Test that operators return the same results after losing shuffle output, as happens on executor failure."""

import pytest

from rosterflow.llm.near_dedup import group_near_duplicates
from rosterflow.llm.substring_dedup import remove_repeated_passages
from rosterflow.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    documents,
    replace_random_words,
    brute_force_near_duplicates,
    collect_by_doc_id,
    losing_shuffle_output,
    generate_overlapping_texts,
    generate_text,
    find_repeated_positions,
    spans_of,
    words,
)

TEXTS = [
    *generate_overlapping_texts(100),
    *(
        replace_random_words(generate_text(3, 200), seed, seed % 4)
        for seed in range(20)
    ),
]


@pytest.fixture
def docs(spark):
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        yield documents(spark, TEXTS, range(len(TEXTS))).repartition(3)
    assert len(lost_shuffle_ids) >= 3


def test_near_dedup_recovers_from_shuffle_loss(docs):
    assert collect_by_doc_id(group_near_duplicates(docs), "component_id") == list(
        zip(brute_force_near_duplicates(TEXTS, 5))
    )


def test_passage_dedup_recovers_from_shuffle_loss(docs):
    expected = find_repeated_positions([tuple(words(text)) for text in TEXTS], 20)
    assert collect_by_doc_id(
        remove_repeated_passages(docs, 20), "removed_spans"
    ) == list(zip(map(spans_of, expected)))


def test_byte_dedup_recovers_from_shuffle_loss(docs):
    expected = find_repeated_positions([text.encode() for text in TEXTS], 100)
    assert collect_by_doc_id(remove_repeated_bytes(docs, 100), "removed_spans") == list(
        zip(map(spans_of, expected))
    )
