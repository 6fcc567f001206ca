"""Text batches as flat byte arrays, for vectorized splitting, hashing and slicing without per-word Python objects."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.arrays import (
    BASE,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sum_by_group,
)
from rosterflow.scratch import SaveFn, workspace
from rosterflow.session import temporary_settings

# Intermediate arrays are about ten times the size of their input text, so tasks process this many bytes at a time.
SLICE_BYTES = 512 * 1024
# Arrow batches are off-heap in both the JVM and the Python workers, so only the batch size limits that memory.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * SLICE_BYTES)
}

# Lookup tables of word bytes. NON_SPACE excludes ASCII whitespace; ALPHANUMERIC excludes all non-alphanumeric ASCII.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def to_uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window starting at each offset as a uint64, zero-padded past the end of ``data``."""
    return np.ndarray(
        len(data), f"{byte_order}u8", data.tobytes() + bytes(8), strides=(1,)
    )


class Texts:
    """A batch of UTF-8 texts in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a batch from an Arrow string or binary array, treating nulls as empty."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        """Convert the texts to an Arrow string or binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self), buffers)

    def lowered(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def flags(self, alphabet: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes selected by the ``alphabet`` lookup table."""
        return np.frombuffer(self.data.tobytes().translate(alphabet), bool)

    def hashes(
        self, starts: np.ndarray, lengths: np.ndarray, seed: int = BASE
    ) -> np.ndarray:
        """Compute a 64-bit hash of each byte range in ``data``. Ranges must be non-empty."""
        windows = to_uint64_windows(self.data)
        seed = np.uint64(seed)
        hashes = (
            mix64((windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ seed)
            + lengths.astype(np.uint64) * seed
        )
        long_ranges = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_ranges] - 1) // 8
        range_indices = np.repeat(long_ranges, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            windows[starts[range_indices] + block_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - block_offsets, 8)]
        )
        np.add.at(
            hashes,
            range_indices,
            mix64(mix64(blocks ^ seed) + block_offsets.astype(np.uint64)),
        )
        return mix64(hashes)

    def without(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Self:
        """Return a copy with the given byte spans removed. Span offsets are relative to the start of each text."""
        text_indices, starts, ends = merge_spans(text_indices, starts, ends)
        boundaries = np.column_stack([starts, ends]) + self.offsets[text_indices, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return Texts(
            self.data[keep_mask],
            lengths_to_offsets(
                self.lengths - sum_by_group(text_indices, ends - starts, len(self))
            ),
        )


class Words:
    """Words as maximal runs of ``alphabet`` bytes. Text ``i`` has the word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Texts, alphabet: bytes = NON_SPACE):
        is_word_byte = texts.flags(alphabet)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[texts.offsets] = False
        self.texts = texts
        self.starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.lengths)

    def windows(self, width: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_parent_indices(counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def phrases(self, start_indices: np.ndarray, width: int) -> Texts:
        """Return the n-grams of ``width`` words at ``start_indices``, with one space after every word."""
        word_indices = (start_indices[:, None] + np.arange(width)).ravel()
        padded_lengths = self.lengths[word_indices] + 1
        data = self.texts.data.take(
            concat_ranges(self.starts[word_indices], padded_lengths), mode="clip"
        )
        offsets = lengths_to_offsets(padded_lengths)
        data[offsets[1:] - 1] = ord(" ")
        return Texts(data, offsets[::width])

    def byte_spans(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert word spans to byte spans. Each extends to the start of the next word or the end of its text."""
        positions = np.append(self.starts, len(self.texts.data))
        word_offsets = self.offsets[text_indices]
        byte_starts, byte_ends = (
            positions[word_offsets + boundary] - self.texts.offsets[text_indices]
            for boundary in (starts, ends)
        )
        return (
            text_indices,
            byte_starts,
            np.minimum(byte_ends, self.texts.lengths[text_indices]),
        )


def iter_text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` that cover a text column. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per slice, with the first column as ``Texts`` and the rest as arrays."""

    def apply(*columns: pa.Array) -> pa.Array:
        text, *extra_columns = columns
        results = [
            func(
                Texts.of(text[row_slice]),
                *(column[row_slice] for column in extra_columns),
            )
            for row_slice in iter_text_slices(text)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, result_type)


@contextmanager
def text_workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Open a ``workspace`` that limits each Arrow batch sent to Python to a few text slices."""
    with workspace(spark) as save, temporary_settings(spark, _SMALL_ARROW_BATCH_CONF):
        yield save
