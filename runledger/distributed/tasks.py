"""Repartitioning helpers for rows that are small but expensive to process."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition `df` by `columns` into one partition per cluster core.

    Adaptive query execution sizes partitions by bytes, and would coalesce a million file names, or a
    million counts about to be exploded, into one task. It respects an explicit partition count.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def repartition_by_row_count(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Repartition `df` by `columns` into partitions of up to about `ROWS_PER_TASK` rows, at least one per core.

    `max_rows` is an upper bound on the row count of `df`. Adaptive query execution never splits the
    partitions of an aggregation, and a streaming query has a fixed partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(max_rows / ROWS_PER_TASK), num_cores), *columns)
