"""Shuffle large numbers of small integer records into buckets without creating a Spark row per record.

Each shuffled row costs about 40 bytes, and a corpus has roughly one record per word. To avoid this overhead, each task
sorts a block of records by bucket and emits one binary value per bucket. Values are encoded as byte planes: all-zero
planes are omitted, and slowly varying planes compress well under Spark's shuffle compression.

Records are stored as the columns of an int64 matrix, with the bucket ID in row 0.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rosterflow.llm.arrays import mark_run_starts

BLOCK_RECORDS = 500_000
# Maximum number of binary values per block. Higher bucket counts use multiple shuffle stages to avoid tiny values.
FAN_OUT = 8192

PACKED_SCHEMA = "address bigint, planes bigint, records binary"

Batches = Iterator[pa.RecordBatch]


def rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch the input into blocks of approximately ``BLOCK_RECORDS`` records."""
    buffer, count = [], 0
    for chunk in chunks:
        for start in range(0, chunk.shape[1], BLOCK_RECORDS):
            buffer.append(chunk[:, start : start + BLOCK_RECORDS])
            count += buffer[-1].shape[1]
            if count >= BLOCK_RECORDS:
                block, buffer, count = np.hstack(buffer), [], 0
                yield block
    if buffer:
        yield np.hstack(buffer)


class BucketPartitioner:
    """Pack records of up to seven ``fields`` and partition them into ``count`` buckets."""

    def __init__(self, count: int, fields: int, fan_out: int = FAN_OUT):
        self.count, self.fields = count, fields
        # Number of adjacent buckets that share an address (the shuffle key) at each stage.
        self._spans = [math.ceil(count / fan_out)]
        while self._spans[-1] > 1:
            self._spans.append(math.ceil(self._spans[-1] / fan_out))

    def pack(self, blocks: Iterable[np.ndarray], stage: int = 0) -> Batches:
        """Serialize blocks of records into ``PACKED_SCHEMA`` rows."""
        for block in blocks:
            if block.size:
                yield self._pack_block(block, self._spans[stage])

    def group(self, packed: DataFrame) -> GroupedData:
        """Group packed rows by bucket."""
        for stage, span in enumerate(self._spans[:-1]):
            salted_groups = packed.withColumn(
                "lane", F.spark_partition_id() % span
            ).groupBy("address", "lane")
            packed = salted_groups.applyInArrow(self._forwarder(stage), PACKED_SCHEMA)
        return packed.groupBy("address")

    def unpack(self, batches: Batches, stage: int = -1) -> Iterator[np.ndarray]:
        """Deserialize packed rows into blocks of records."""
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns[:3]))
        )
        return rebatch_records(
            self._unpack_row(*row, self._spans[stage]) for row in rows
        )

    def _forwarder(self, stage: int) -> Callable[[Batches], Batches]:
        def repack(batches: Batches) -> Batches:
            return self.pack(self.unpack(batches, stage), stage + 1)

        return repack

    def _pack_block(self, block: np.ndarray, span: int) -> pa.RecordBatch:
        block = block.take(
            np.argsort(block[0].astype(np.min_scalar_type(self.count)), kind="stable"),
            axis=1,
        )
        addresses, block[0] = np.divmod(block[0], span)
        plane_indices = np.flatnonzero(
            np.bitwise_or.reduce(block, axis=1).view(np.uint8)
        ).tolist() or [0]
        planes = np.stack(
            [
                block[plane // 8].view(np.uint8)[plane % 8 :: 8]
                for plane in plane_indices
            ]
        )
        starts = np.flatnonzero(mark_run_starts(addresses))
        values = pa.array(
            [chunk.tobytes() for chunk in np.split(planes, starts[1:], axis=1)],
            pa.binary(),
        )
        mask = np.full(len(starts), sum(1 << plane for plane in plane_indices))
        return pa.record_batch(
            {"address": addresses[starts], "planes": mask, "records": values}
        )

    def _unpack_row(
        self, address: int, mask: int, value: bytes, span: int
    ) -> np.ndarray:
        plane_indices = [plane for plane in range(8 * self.fields) if mask >> plane & 1]
        planes = np.frombuffer(value, np.uint8).reshape(len(plane_indices), -1)
        buffer = np.zeros((self.fields, 8 * planes.shape[1]), np.uint8)
        for plane, plane_bytes in zip(plane_indices, planes):
            buffer[plane // 8, plane % 8 :: 8] = plane_bytes
        records = buffer.view(np.int64)
        records[0] += address * span
        return records
