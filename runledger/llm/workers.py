"""Helpers for running NumPy and Arrow code in Spark tasks with low, stable memory usage."""

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from runledger.session import set_defaults

# Keep batches small, as each is buffered several times, off-heap and in Python. Spark's default is 64 MB.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, using small batches unless the session already configures a size.

    Python workers are reused across tasks, so each task ends by releasing freed memory to the OS.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_free_memory()

    set_defaults(df.sparkSession, _BATCH_SETTINGS)
    return df.mapInArrow(process_partition, schema)


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)
