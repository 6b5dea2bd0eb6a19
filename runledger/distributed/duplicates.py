"""Skew-resistant deduplication of batch and streaming DataFrames."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows without shuffling every duplicate of a row to one task.

    Spark partially deduplicates batch DataFrames before the shuffle, but not streaming ones. For a
    stream, each task therefore first deduplicates within each of its Arrow record batches.
    """
    if df.isStreaming:
        df = df.mapInArrow(_deduplicate_within_batches, df.schema)
    return df.distinct()


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
