"""Snapshot comparison to find the entries that a launch added to its output folder.

An entry is an immediate child of an output folder. It is identified by `root` and `name`, and its
`path` is the two joined by '/'.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.conventions import LOG_SUFFIX, OUTPUT_FOLDER
from runledger.distributed.ordered import row_number, scan_groups
from runledger.functions.numbers import sum_or_zero
from runledger.functions.paths import first_segment, join_path

LAUNCH_KEYS = ("scenario", "launch_id")


def output_root() -> Column:
    """Return the `root` that a launch writes to: the output folder under its `model_path`."""
    return join_path("model_path", F.lit(OUTPUT_FOLDER)).alias("root")


def entry_path() -> Column:
    """Return the `path` of an entry."""
    return join_path("root", "name").alias("path")


def is_in_snapshot() -> Column:
    """Check whether a listed file belongs to a launch's 'before' or 'after' snapshot."""
    return F.col("phase").isin("before", "after")


def is_only_in_after_snapshot() -> Column:
    """Check whether a group is new, meaning all its rows come from the 'after' snapshot."""
    return F.bool_and(F.col("phase") == "after")


def file_totals() -> list[Column]:
    """Return the `files` count and `total_bytes` aggregates for a group of deduplicated snapshot rows."""
    is_file = ~F.col("is_dir")
    file_size = F.when(is_file, F.col("size_bytes"))
    return [
        F.count_if(is_file).alias("files"),
        sum_or_zero(file_size).alias("total_bytes"),
    ]


def with_entry_name(files: DataFrame) -> DataFrame:
    """Add the `name` of the entry that each file belongs to."""
    return files.withColumn("name", first_segment("rel_path"))


def get_top_level_entries(
    files: DataFrame, keys: Sequence[str] = LAUNCH_KEYS
) -> DataFrame:
    """Return the distinct top-level entries of a file listing per `keys`."""
    entries = with_entry_name(files).select(*keys, "root", "name").distinct()
    return entries.select(*keys, "name", entry_path())


def find_new_entries(
    after: DataFrame, before: DataFrame, keys: Sequence[str] = LAUNCH_KEYS
) -> DataFrame:
    """Return the entries in `after` whose path is not in `before`. Modified entries are not new."""
    return after.join(before, [*keys, "path"], "left_anti").select(*after.columns)


def exclude_suffix(entries: DataFrame, suffix: str = LOG_SUFFIX) -> DataFrame:
    """Drop the entries whose name ends in `suffix`.

    The match is literal and case-sensitive: by default, 'catalogs' is dropped and 'LOGS' is kept.
    """
    return entries.where(~F.col("name").endswith(suffix))


def order_entries(entries: DataFrame, keys: Sequence[str] = LAUNCH_KEYS) -> DataFrame:
    """Add `line_no`, a 1-based row number per `keys` in code point order of `path`."""
    return scan_groups(entries, keys, ["path"], line_no=row_number())


def find_new_outputs(inventory: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the `path` of each non-log entry that a launch added, with `aggregates` over its rows.

    Equivalent to `get_top_level_entries`, `find_new_entries` and `exclude_suffix` for a table with
    both snapshots, but needs only one scan and one shuffle of rows pre-aggregated by entry.
    """
    return (
        exclude_suffix(with_entry_name(inventory.where(is_in_snapshot())))
        .groupBy(*LAUNCH_KEYS, "root", "name")
        .agg(entry_path(), is_only_in_after_snapshot().alias("is_new"), *aggregates)
        .where("is_new")
        .drop("root", "name", "is_new")
    )


def find_excluded_outputs(inventory: DataFrame, suffix: str = LOG_SUFFIX) -> DataFrame:
    """Return the new entries that `find_new_outputs` excludes, flagged `suspect` unless named exactly `suffix`."""
    is_suspect = (F.col("name") != suffix).alias("suspect")
    return (
        with_entry_name(inventory)
        .where(is_in_snapshot() & F.col("name").endswith(suffix))
        .select(
            *LAUNCH_KEYS, "root", "name", "phase", "rel_path", "is_dir", "size_bytes"
        )
        .distinct()
        .groupBy(*LAUNCH_KEYS, "root", "name")
        .agg(is_only_in_after_snapshot().alias("is_new"), *file_totals())
        .where("is_new")
        .select(*LAUNCH_KEYS, entry_path(), "name", is_suspect, "files", "total_bytes")
    )
