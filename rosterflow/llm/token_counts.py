"""Exact token counts, including for documents too long to encode in one call.

Long documents are split into overlapping chunks, which are distributed across the cluster and encoded with offsets.
Tokens near a chunk boundary may differ from those of the full text, but they match again from the first stable split
point: a position that no vocabulary token can span. Adjacent chunks are therefore merged at a stable split point in
their overlap where both have a token boundary. If there is none, the document is rechunked with a larger overlap.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.corpus import Corpus
from rosterflow.llm.encoders import CONTEXT_CHARS, Encoder, get_encoder_class
from rosterflow.llm.packing import Batches
from rosterflow.llm.texts import iter_text_slices
from rosterflow.operators.partitioning import (
    get_shuffle_partitions,
    repartition_small_input,
)
from rosterflow.scratch import materialize, workspace

MAX_MODEL_BYTES = 256 * 1024 * 1024

_OVERLAP_GROWTH_FACTOR = 8
# Any stable split point works, so each side of an overlap emits only its first few candidates.
_MAX_SPLIT_CANDIDATES = 4

_CHUNK_SCHEMA = "serial bigint, chunks bigint, chunk bigint, text string"
_SPLIT_FIELDS = ("serial", "chunks", "seam", "position", "tokens")


def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` without special tokens or truncation.

    ``model_path`` is a sentencepiece ``.model`` or tokenizers ``.json`` file on the driver, which is broadcast to the
    executors. Chunk size and overlap do not affect the counts.

    An existing ``n_tokens`` column is replaced, and all others pass through. Null or empty text has 0 tokens. Each
    count depends only on the row's text, so null, tied and duplicate ids have no effect. Empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder_class = get_encoder_class(model_path)
    path = Path(model_path)
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to be a tokenizer")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def load_encoder() -> Encoder:
        return encoder_class(broadcast_model.value)

    @F.arrow_udf("bigint")
    def count_single_chunk(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_encoder().count
        for column in columns:
            yield pa.array([count(text.as_py() or "") for text in column], pa.int64())

    is_long = F.zeroifnull(F.octet_length("text")) > chunk_chars + overlap_chars
    short_docs = (
        repartition_small_input(docs)
        .where(~is_long)
        .withColumn("n_tokens", count_single_chunk("text"))
    )
    long_docs = Corpus.of(docs).where(is_long)
    return short_docs.unionByName(
        long_docs.attach(
            _count_in_chunks(
                long_docs.select("text"), load_encoder, chunk_chars, overlap_chars
            )
        )
    )


def _count_in_chunks(
    texts: DataFrame, load: Callable[[], Encoder], stride: int, overlap: int
) -> DataFrame:
    """Return ``(serial, n_tokens)``, growing the overlap until the chunks align or one chunk holds the full text."""
    results = []
    with workspace(texts.sparkSession):
        while True:
            chunks = texts.mapInArrow(
                partial(_split_into_chunks, stride=stride, overlap=overlap),
                _CHUNK_SCHEMA,
            )
            splits = chunks.repartition(
                get_shuffle_partitions(texts.sparkSession), "serial", "chunk"
            ).mapInArrow(
                partial(
                    _find_split_candidates, load=load, stride=stride, overlap=overlap
                ),
                ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS),
            )
            counts = materialize(_merge_chunk_counts(splits))
            results.append(counts.where("n_tokens IS NOT NULL"))
            unaligned = counts.where("n_tokens IS NULL")
            if unaligned.isEmpty():
                return reduce(DataFrame.union, results)
            texts = texts.join(unaligned, "serial", "left_semi")
            overlap *= _OVERLAP_GROWTH_FACTOR
            stride = max(stride, overlap)


def _split_into_chunks(batches: Batches, stride: int, overlap: int) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            rows = []
            for serial, text in zip(
                batch["serial"][row_slice].to_pylist(),
                batch["text"][row_slice].to_pylist(),
            ):
                num_chunks = max(1, math.ceil((len(text) - overlap) / stride))
                for chunk_index in range(num_chunks):
                    chunk_text = text[
                        chunk_index * stride : (chunk_index + 1) * stride + overlap
                    ]
                    rows.append(
                        {
                            "serial": serial,
                            "chunks": num_chunks,
                            "chunk": chunk_index,
                            "text": chunk_text,
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows)


def _find_split_candidates(
    batches: Batches, load: Callable[[], Encoder], stride: int, overlap: int
) -> Batches:
    """Yield the candidate split points in each chunk's overlaps, with the number of chunk tokens before each.

    The count is positive for the chunk to the left of a boundary (``seam``) and negative for the chunk to its right,
    which drops those tokens. The end of the text is an extra boundary, for which the last chunk emits both sides.
    """
    encoder = None
    for batch in batches:
        encoder, rows = encoder or load(), []
        for values in zip(*batch.columns):
            serial, num_chunks, chunk_index, text = (value.as_py() for value in values)
            offsets = np.array(encoder.offsets(text), np.int64).reshape(-1, 2)
            if chunk_index > 0:
                splits = _find_stable_splits(encoder, text[:overlap], offsets)
                rows += [
                    (serial, num_chunks, chunk_index - 1, position, -num_tokens)
                    for position, num_tokens in splits
                ]
            is_last = chunk_index == num_chunks - 1
            splits = (
                [(0, len(offsets)), (0, 0)]
                if is_last
                else _find_stable_splits(encoder, text[stride:], offsets - stride)
            )
            rows += [(serial, num_chunks, chunk_index, *split) for split in splits]
        yield pa.record_batch(
            dict(
                zip(
                    _SPLIT_FIELDS,
                    np.array(rows, np.int64).reshape(-1, len(_SPLIT_FIELDS)).T,
                )
            )
        )


def _find_stable_splits(
    encoder: Encoder, overlap: str, offsets: np.ndarray
) -> list[tuple[int, int]]:
    """Return an overlap's first few stable split points on token boundaries, each with its preceding token count."""
    positions = range(CONTEXT_CHARS, len(overlap) - CONTEXT_CHARS + 1)
    stable_positions = (
        pos
        for pos in positions
        if encoder.is_stable(
            overlap[pos - CONTEXT_CHARS : pos], overlap[pos : pos + CONTEXT_CHARS]
        )
    )
    splits = (
        (pos, int(np.searchsorted(offsets[:, 0], pos))) for pos in stable_positions
    )
    aligned = (
        (pos, num_tokens)
        for pos, num_tokens in splits
        if num_tokens and offsets[num_tokens - 1, 1] <= pos
    )
    return list(itertools.islice(aligned, _MAX_SPLIT_CANDIDATES))


def _merge_chunk_counts(splits: DataFrame) -> DataFrame:
    """Sum each document's tokens using the first shared split point per boundary; null if any boundary has none."""
    per_position = splits.groupBy("serial", "chunks", "seam", "position").agg(
        F.when(F.count("*") == 2, F.sum("tokens")).alias("tokens")
    )
    first_common = F.min_by("tokens", F.when(F.isnotnull("tokens"), F.col("position")))
    per_boundary = per_position.groupBy("serial", "chunks", "seam").agg(
        first_common.alias("tokens")
    )
    total = F.when(F.count("tokens") == F.max("chunks"), F.sum("tokens"))
    return per_boundary.groupBy("serial").agg(total.alias("n_tokens"))
