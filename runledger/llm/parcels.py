"""A batched shuffle for small integer records, which packs many records into each row (a parcel).

One row per record would cost several times the record's size, plus a microsecond in the JVM. That overhead
returns when there are so many partitions that a task has only one or two records for each. In that case,
partitions are grouped and the shuffle runs in two stages. Records first go to an intermediate partition
for their group, which accumulates enough of them to batch for each target partition.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from runledger.llm.arrays import find_equal_runs
from runledger.llm.workers import map_batches

PARCEL_SCHEMA = "part INT, records INT, fields INT, content BINARY"

# Callback that processes a partition, given one array of shape (fields, records) per parcel.
Receiver = Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]]

_MAX_DIRECT_PARTS = 2**14
_RECORDS_PER_PARCEL = 256
_MAX_BUFFERED_RECORDS = 2**20


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to `parts` target partitions.

    Each group of `district` consecutive target partitions shares a set of intermediate partitions.
    """

    parts: int
    district: int = 1

    @classmethod
    def to(cls, num_partitions: int) -> Self:
        """Create a direct router or, for many partitions, a two-stage one with a square-root fan-out per stage."""
        return cls(
            num_partitions,
            1 if num_partitions <= _MAX_DIRECT_PARTS else math.isqrt(num_partitions),
        )

    def send(self, records: Iterable[Sequence[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """Serialize arrays of (partition id, field, field, ...) into `PARCEL_SCHEMA` rows. Call inside a task.

        Each group's intermediate partition depends only on the task, not on row order, so retries are deterministic.
        """
        flush_threshold = min(
            _RECORDS_PER_PARCEL * self._districts, _MAX_BUFFERED_RECORDS
        )
        for batch in _buffer_records(records, flush_threshold):
            partition_ids = batch[0]
            if self.district == 1:
                yield _serialize_parcels(partition_ids, batch[1:])
            else:
                offset_in_group = TaskContext.get().partitionId() % self.district
                yield _serialize_parcels(
                    partition_ids - partition_ids % self.district + offset_in_group,
                    batch,
                )

    def deliver(self, parcels: DataFrame, receiver: Receiver, schema: str) -> DataFrame:
        """Shuffle `parcels` to their target partitions and apply `receiver` to each partition in its own task."""
        if self.district > 1:
            parcels = _shuffle_parcels(
                parcels,
                self._districts * self.district,
                ShuffleRouter(self.parts).send,
                PARCEL_SCHEMA,
            )
        return _shuffle_parcels(parcels, self.parts, receiver, schema)

    @property
    def _districts(self) -> int:
        return -(-self.parts // self.district)


def concat_records(parcels: Iterable[np.ndarray], num_fields: int) -> np.ndarray:
    """Concatenate one partition's `parcels`, returning an empty array if there are none."""
    return np.concatenate([np.empty((num_fields, 0), np.int64), *parcels], axis=1)


def _buffer_records(
    records: Iterable[Sequence[np.ndarray]], flush_threshold: int
) -> Iterator[np.ndarray]:
    """Buffer records, flushing when their count reaches `flush_threshold` or the input ends."""
    buffer, num_buffered = [], 0
    for fields in records:
        buffer.append(np.stack(fields, dtype=np.int64, casting="unsafe"))
        num_buffered += len(fields[0])
        if num_buffered >= flush_threshold:
            batch = np.hstack(buffer)
            buffer = []
            num_buffered = 0
            yield batch
    if num_buffered:
        yield np.hstack(buffer)


def _serialize_parcels(
    partition_ids: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Serialize `records` into one row per partition id. Fields are delta-encoded and compressed with zstd."""
    partition_ids = partition_ids.astype(np.min_scalar_type(partition_ids.max()))
    order = np.argsort(partition_ids, kind="stable")
    records = records.take(order, axis=1)
    starts, sizes = find_equal_runs(partition_ids[order])
    deltas = np.diff(records, prepend=0)
    deltas[:, starts] = records[:, starts]
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(deltas[:, start : start + n].tobytes(), asbytes=True)
        for start, n in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "part": partition_ids[order[starts]].astype(np.int32),
            "records": sizes.astype(np.int32),
            "fields": np.full(len(sizes), len(records), np.int32),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for parcel in batch.to_pylist():
            deltas = codec.decompress(
                parcel["content"], 8 * parcel["fields"] * parcel["records"]
            )
            yield np.frombuffer(deltas, np.int64).reshape(parcel["fields"], -1).cumsum(
                axis=1
            )


def _shuffle_parcels(
    parcels: DataFrame, num_partitions: int, receiver: Receiver, schema: str
) -> DataFrame:
    return map_batches(
        parcels.repartitionById(num_partitions, "part"),
        lambda batches: receiver(_deserialize_parcels(batches)),
        schema,
    )
