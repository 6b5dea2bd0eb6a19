"""Data quality checks for the table constraints that the jobs rely on."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.numbers import sum_or_zero

# Maximum number of 64-bit words in the duplicate key bitmap, regardless of table size.
_BITMAP_WORDS = 2**20


def check_table(
    df: DataFrame,
    key_cols: Sequence[str],
    required_cols: Sequence[str],
    copies_allowed: bool,
) -> DataFrame:
    """Count a table's rows, exact duplicates, incomplete rows and keys with conflicting rows.

    The table is `sound` if `key_cols` and `required_cols` contain no nulls, rows with the same key
    are identical, and there are no duplicates unless `copies_allowed` is set. Only duplicate
    candidates are shuffled as full rows, and those are compared exactly.
    """
    has_missing_value = reduce(operator.or_, map(F.isnull, [*key_cols, *required_cols]))
    row_counts = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(has_missing_value).alias("incomplete_rows"),
    )
    duplicate_counts = (
        _filter_duplicate_candidates(df, key_cols)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("equal_rows"))
        .groupBy(*key_cols)
        .agg(F.sum("equal_rows").alias("rows"), F.count("*").alias("variants"))
        .agg(
            (sum_or_zero("rows") - sum_or_zero("variants")).alias("copies"),
            F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
        )
    )
    metrics = row_counts.unionByName(duplicate_counts, allowMissingColumns=True).agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("row_count", "copies", "incomplete_rows", "conflicting_keys")
        )
    )
    violation_count = (
        F.col("incomplete_rows")
        + F.col("conflicting_keys")
        + (0 if copies_allowed else F.col("copies"))
    )
    return metrics.withColumn("sound", violation_count == 0)


def _filter_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus possible false positives, shuffling only key hashes.

    Each duplicate hash sets a bit in a bounded-size bitmap, and the rows whose bit is set are kept.
    """
    key_hash = F.col("_key_hash")
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    hashed_rows = df.withColumn("_key_hash", F.xxhash64(*key_cols))
    duplicate_hashes = hashed_rows.groupBy(key_hash).count().where(F.col("count") > 1)
    bitmap = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    rows_with_bits = hashed_rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word"
    )
    return rows_with_bits.where(F.col("_bits").bitwiseAND(bit_mask) != 0).select(
        *df.columns
    )
