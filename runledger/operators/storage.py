"""Analyze storage usage in the output folders and find orphaned, duplicate or incomplete data.

`listing` always refers to the output of `get_latest_listings`. This module never deletes data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.distributed.ordered import lag_value, scan_groups
from runledger.functions.numbers import sum_or_zero
from runledger.functions.paths import (
    path_depth,
    first_segments,
    join_path,
    last_segments,
)
from runledger.operators.entries import (
    LAUNCH_KEYS,
    entry_path,
    exclude_suffix,
    is_in_snapshot,
    is_only_in_after_snapshot,
    with_entry_name,
)
from runledger.session import checkpoint

# 2^14 HyperLogLog registers give a 0.8% standard error; the relative quantile rank error is at most 1/2000.
_SKETCH_LOG_REGISTERS = 14
_QUANTILE_ACCURACY = 2000


def get_latest_listings(inventory: DataFrame) -> DataFrame:
    """Return the rows with the latest `listed_at` for each output folder."""
    latest = inventory.groupBy("root").agg(F.max("listed_at").alias("listed_at"))
    return skew_join(
        inventory, broadcast_if_small(latest), ["root", "listed_at"], "left_semi"
    )


def deduplicate_listed_paths(listing: DataFrame) -> DataFrame:
    """Deduplicate by `root` and `rel_path`, since multiple launches may list a path at the same time.

    `is_file` and `is_dir` are true if any launch saw that type, and `size_bytes` is the maximum file size.
    """
    is_dir = F.col("is_dir")
    return listing.groupBy("root", "rel_path").agg(
        F.bool_or(~is_dir).alias("is_file"),
        F.bool_or(is_dir).alias("is_dir"),
        F.max(_file_size()).alias("size_bytes"),
    )


def compute_directory_sizes(listing: DataFrame) -> DataFrame:
    """Compute the recursive file count and total bytes per directory; a `dir_path` of '' is the root."""
    rel_path = F.col("rel_path")
    depth = F.col("depth")
    max_depth = path_depth(rel_path) + F.col("is_dir").cast("int")
    is_descendant_file = F.col("is_file") & (depth <= path_depth(rel_path))
    return (
        deduplicate_listed_paths(listing)
        .withColumn("depth", F.explode(F.sequence(F.lit(0), max_depth)))
        .withColumn("dir_path", first_segments(rel_path, depth))
        # A path with a leading '/' would otherwise be counted twice under the root.
        .where((depth == 0) | (F.col("dir_path") != ""))
        .groupBy("root", "dir_path")
        .agg(
            F.count_if(is_descendant_file).alias("files"),
            sum_or_zero(F.when(is_descendant_file, F.col("size_bytes"))).alias(
                "total_bytes"
            ),
        )
    )


def compute_daily_usage(inventory: DataFrame) -> DataFrame:
    """Compute end-of-day total bytes across all output folders for each day with a listing.

    A folder's size carries forward until its next listing. The total is a running sum of size
    deltas, so no rows are needed for the days in between.
    """
    dated = inventory.withColumn("listed_on", F.col("listed_at").cast("date"))
    daily_latest = dated.groupBy("root", "listed_on").agg(
        F.max("listed_at").alias("listed_at")
    )
    folder_sizes = (
        skew_join(
            dated,
            broadcast_if_small(daily_latest.drop("listed_on")),
            ["root", "listed_at"],
            "left_semi",
        )
        .groupBy("root", "listed_on", "rel_path")
        .agg(F.max(_file_size()).alias("size_bytes"))
        .groupBy("root", "listed_on")
        .agg(sum_or_zero("size_bytes").alias("size"))
    )
    daily_growth = (
        scan_groups(
            folder_sizes, ["root"], ["listed_on"], size_before=lag_value("size")
        )
        .groupBy("listed_on")
        .agg(
            F.count("*").alias("folders_listed"),
            (F.sum("size") - sum_or_zero("size_before")).alias("growth_bytes"),
        )
    )
    # The unpartitioned window is safe: it has one row per day, regardless of inventory size.
    return daily_growth.withColumn(
        "total_bytes", F.sum("growth_bytes").over(Window.orderBy("listed_on"))
    )


def find_orphaned_entries(
    listing: DataFrame, outputs: DataFrame, current_launches: DataFrame
) -> DataFrame:
    """Find the entries, excluding logs, that are not an output of any of the `current_launches`.

    The reason is 'superseded' if another launch listed the entry as an output, otherwise 'never_listed'.
    """
    entries = (
        exclude_suffix(with_entry_name(deduplicate_listed_paths(listing)))
        .groupBy(entry_path())
        .agg(
            F.count_if("is_file").alias("files"),
            sum_or_zero("size_bytes").alias("total_bytes"),
        )
    )
    reference_counts = (
        skew_join(
            outputs,
            current_launches.select(*LAUNCH_KEYS, F.lit(True).alias("is_current")),
            LAUNCH_KEYS,
            "left",
        )
        .groupBy("path")
        .agg(F.count("is_current").alias("current_claims"))
    )
    current_claims = F.col("current_claims")
    reason = F.when(current_claims.isNull(), "never_listed").when(
        current_claims == 0, "superseded"
    )
    return (
        entries.join(reference_counts, "path", "left")
        .select("path", reason.alias("reason"), "files", "total_bytes")
        .where(F.isnotnull("reason"))
    )


def rank_largest_added_files(inventory: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the `top_n` largest files added by each scenario's launches.

    Spark pushes the `row_number` limit down to each task before the shuffle, so the window receives
    at most `top_n` rows per task even for the largest scenario.
    """
    size_window = Window.partitionBy("scenario").orderBy(F.desc("size_bytes"), "path")
    return (
        inventory.where(is_in_snapshot())
        .groupBy(*LAUNCH_KEYS, "root", "rel_path")
        .agg(
            F.when(is_only_in_after_snapshot(), F.max(_file_size())).alias(
                "added_bytes"
            )
        )
        .where(F.isnotnull("added_bytes"))
        .groupBy("scenario", _file_path().alias("path"))
        .agg(F.max("added_bytes").alias("size_bytes"))
        .withColumn("size_rank", F.row_number().over(size_window))
        .where(F.col("size_rank") <= top_n)
        .select("scenario", F.col("size_rank").cast("bigint"), "path", "size_bytes")
    )


def find_duplicate_files(listing: DataFrame) -> DataFrame:
    """Find duplicate files by checksum and size, with one path to keep and the reclaimable bytes."""
    copy_count = F.col("copies")
    is_path = F.col("level") == "path"
    return (
        listing.where(
            ~F.col("is_dir") & F.isnotnull("checksum") & (F.col("size_bytes") > 0)
        )
        .withColumn("path", _file_path())
        .unpivot(["checksum", "size_bytes"], ["path", "root"], "level", "place")
        .distinct()
        .groupBy("checksum", "size_bytes")
        .agg(
            F.count_if(is_path).alias("copies"),
            F.count_if(~is_path).alias("roots"),
            F.min(F.when(is_path, F.col("place"))).alias("keep_path"),
        )
        .where(copy_count > 1)
        .withColumn("spare_bytes", F.try_multiply(copy_count - 1, "size_bytes"))
    )


def find_incomplete_folders(listing: DataFrame) -> DataFrame:
    """Find the expected files that are missing or empty in each run folder.

    A file is expected if at least two, and more than half, of the folders in a root contain it. This
    keeps the number of (folder, expected file) pairs to check below twice the number of existing files.
    """
    rel_path = F.col("rel_path")
    folders_with_file = F.col("holders")
    is_empty = F.col("is_empty")
    files = checkpoint(
        exclude_suffix(
            with_entry_name(listing.where(~F.col("is_dir") & rel_path.contains("/")))
        )
        .groupBy(
            "root", "name", F.substr(rel_path, F.length("name") + 2).alias("inner_path")
        )
        .agg(F.max("size_bytes").eqNullSafe(0).alias("is_empty"))
    )
    folder_counts = files.groupBy("root").agg(F.count_distinct("name").alias("folders"))
    file_frequencies = files.groupBy("root", "inner_path").agg(
        F.count("*").alias("holders")
    )
    expected_files = broadcast_if_small(
        skew_join(file_frequencies, folder_counts, ["root"])
        .where((folders_with_file >= 2) & (folders_with_file * 2 > F.col("folders")))
        .select("root", "inner_path")
    )
    present_files = skew_join(files, expected_files, ["root", "inner_path"])
    run_folders = present_files.select("root", "name").distinct()
    problem = F.when(is_empty.isNull(), "missing").when(is_empty, "empty")
    return (
        skew_join(run_folders, expected_files, ["root"])
        .join(present_files, ["root", "name", "inner_path"], "left")
        .select("root", "name", "inner_path", problem.alias("problem"))
        .where(F.isnotnull("problem"))
    )


def estimate_distinct_files(inventory: DataFrame) -> DataFrame:
    """Estimate distinct path and checksum counts per scenario, shuffling only HyperLogLog sketches."""

    def hash_or_null(text: Column) -> Column:
        # Hashing first keeps rows narrow and counts empty strings, which the sketch would skip.
        return F.when(text.isNotNull(), F.xxhash64(text))

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_LOG_REGISTERS))

    return (
        inventory.where(~F.col("is_dir"))
        .select(
            "scenario",
            hash_or_null(_file_path()).alias("file"),
            hash_or_null(F.col("checksum")).alias("content"),
        )
        .groupBy("scenario")
        .agg(
            estimate_distinct("file").alias("distinct_files"),
            estimate_distinct("content").alias("distinct_contents"),
        )
    )


def estimate_file_sizes(inventory: DataFrame) -> DataFrame:
    """Estimate size quantiles per file name. Each file counts once per distinct observed size."""
    quantiles = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        inventory.where(~F.col("is_dir") & F.isnotnull("size_bytes"))
        .select("root", "rel_path", "size_bytes")
        .distinct()
        .groupBy(last_segments("rel_path").alias("leaf_name"))
        .agg(
            F.count("*").alias("observations"),
            quantiles[0].alias("p50_bytes"),
            quantiles[1].alias("p90_bytes"),
            quantiles[2].alias("p99_bytes"),
        )
    )


def _file_path() -> Column:
    return join_path("root", "rel_path")


def _file_size() -> Column:
    return F.when(~F.col("is_dir"), F.col("size_bytes"))
