"""Split a backlog into incremental loads, so that an interruption loses at most one load's work."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import epoch_micros


def split_into_loads(
    df: DataFrame, time_col: str, num_loads: int
) -> Iterator[DataFrame]:
    """Split `df` into `num_loads` equal-width intervals of `time_col`, in chronological order."""
    if num_loads < 1:
        raise ValueError(f"There must be at least one load, not {num_loads}")
    micros = epoch_micros(F.col(time_col))
    min_micros, max_micros = df.select(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return
    interval_micros = (max_micros - min_micros) // num_loads + 1
    for start in range(
        min_micros, min_micros + num_loads * interval_micros, interval_micros
    ):
        yield df.where(micros.between(start, start + interval_micros - 1))
