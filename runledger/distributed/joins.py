"""Join helpers for a left side that may be skewed on the join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.session import checkpoint_and_aggregate

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left_df` to `right_df` so that hot keys are split across tasks.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A side that was just aggregated by the join key,
    the usual case here, prevents this. Adding the key's hash to the join keys meets both conditions, and
    lets the join sort numbers instead of long paths with a common prefix.
    """
    key_hash = F.xxhash64(*on)
    left = left_df.withColumn("_key_hash", key_hash)
    right = right_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its estimated size is at most `max_bytes`.

    A larger DataFrame is returned without the hint, so joining it shuffles. The extra job pays off
    before a join with a very large table, which adaptive query execution would already have shuffled
    by the time it detects that the other side is small.
    """
    checkpointed_df, size_bytes = checkpoint_and_aggregate(
        df, F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    )
    return (
        F.broadcast(checkpointed_df)
        if (size_bytes or 0) <= max_bytes
        else checkpointed_df
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the values of `keys` that have more than `max_rows` rows, for use in a semi or anti join."""
    key_counts = df.groupBy(*keys).count()
    return broadcast_if_small(key_counts.where(F.col("count") > max_rows).drop("count"))


def in_key_range(keys_df: DataFrame, column: str) -> Column:
    """Return a predicate that a numeric `column` lies between its minimum and maximum in `keys_df`.

    Unlike a join with `keys_df`, this predicate is pushed down to the file scan. Concurrent launches have
    nearby ids, so the files and row groups of all other launches are skipped.
    """
    min_value, max_value = keys_df.select(F.min(column), F.max(column)).first()
    return F.col(column).between(min_value, max_value)
