"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import itertools
import random
import re
import string
import threading
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError

from rosterflow.llm.tables import TABLE_SCHEMAS
from tests.support import brute_force_components

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "ta",
    "ro",
    "mi",
    "ken",
    "sul",
    "é",
    "ñu",
    "bar",
    "do",
    "schw",
    "li",
    "on",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É é 😀\x00 a b",
    "\x0bx\x0cy\r\nz ",
    "word " * 300,
    "x" * 70_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random words with no long repeated n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["the", "of", f"new{rng.random()}"])
    return " ".join(words)


def generate_overlapping_texts(count: int) -> list[str]:
    """Generate texts with passages of varying length duplicated within and across them."""
    rng = random.Random(count)
    passages = [
        generate_text(seed, length)
        for seed, length in enumerate([3, 5, 8, 13, 19, 20, 21, 60])
    ]

    def sample_passage() -> str:
        return (
            rng.choice(passages)
            if rng.random() < 0.6
            else generate_text(rng.randrange(10**9), rng.randint(1, 25))
        )

    return [
        rng.choice([" ", "\n", "  "]).join(
            sample_passage() for _ in range(rng.randint(1, 6))
        )
        for _ in range(count)
    ]


def documents(spark, texts, ids=None):
    """Build a documents DataFrame. IDs default to consecutive integers starting at -3."""
    rows = [
        (doc_id, text, "en", "web", None)
        for doc_id, text in zip(ids or itertools.count(-3), texts)
    ]
    return spark.createDataFrame(rows[::-1], TABLE_SCHEMAS["documents"])


@contextmanager
def losing_shuffle_output(spark):
    """Unregister each new shuffle's completed map output once. Yield the set of affected shuffle IDs."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    lost_ids = set()
    stop_event = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def unregister_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                # Spark may have cleaned up the shuffle since it was listed.
                with suppress(Py4JJavaError):
                    if tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                        lost_ids.add(shuffle_id)

    thread = threading.Thread(target=unregister_outputs, args=[get_shuffle_ids()])
    thread.start()
    try:
        yield lost_ids
    finally:
        stop_event.set()
        thread.join()


def collect_by_doc_id(df, *columns) -> list[tuple]:
    """Collect the given columns as tuples, sorted by ``doc_id``."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [tuple(row[column] for column in columns) for row in rows]


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def spans_of(places: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into sorted, half-open ``(start, end)`` spans."""
    starts = sorted(position for position in places if position - 1 not in places)
    return list(
        zip(
            starts,
            sorted(position + 1 for position in places if position + 1 not in places),
        )
    )


def find_repeated_positions(sequences, width: int) -> list[set[int]]:
    """For each sequence, return the positions covered by an n-gram already seen in it or an earlier sequence."""
    seen, repeated_positions = set(), []
    for sequence in sequences:
        repeated_positions.append(set())
        for start, ngram in enumerate(sliding_windows(sequence, width)):
            if ngram in seen:
                repeated_positions[-1].update(range(start, start + width))
            seen.add(ngram)
    return repeated_positions


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = tuple(words(lowered(text)))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def brute_force_near_duplicates(
    texts, width: int, threshold_percent: int = 80
) -> list[int]:
    """Return the lowest index in each text's connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and 100 * len(left_set & right_set)
        >= threshold_percent * len(left_set | right_set)
    ]
    component_ids = {
        node: min(component)
        for component in brute_force_components(edges)
        for node in component
    }
    return [component_ids.get(index, index) for index in range(len(texts))]
