"""Summarize output folder snapshots and track the changes between them."""

import operator
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import skew_join
from runledger.distributed.ordered import lead_value, row_number, scan_groups
from runledger.operators.entries import (
    exclude_suffix,
    file_totals,
    is_in_snapshot,
    with_entry_name,
)
from runledger.operators.reports import is_kind

_FILE_METADATA_COLUMNS = ("is_dir", "size_bytes", "modified_at", "checksum")


def compute_entry_sizes(inventory: DataFrame) -> DataFrame:
    """Return the directory flag, file count, total bytes and last modified time of each snapshot entry."""
    files = inventory.select(
        "launch_id", "phase", "root", "rel_path", "is_dir", "size_bytes", "modified_at"
    )
    return (
        with_entry_name(files.distinct())
        .groupBy("launch_id", "phase", "root", "name")
        .agg(
            F.bool_or(F.col("is_dir") | F.col("rel_path").contains("/")).alias(
                "is_dir"
            ),
            *file_totals(),
            F.max("modified_at").alias("last_modified"),
        )
    )


def diff_snapshots(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """List the files added, removed or changed between a launch's 'before' and 'after' snapshots.

    Only launches with an 'after' snapshot are compared. An empty snapshot has no rows, so a finish
    event also counts as evidence of one. Null metadata values are not treated as changes. Most files
    are identical in both snapshots and are filtered out after the first aggregation.
    """
    is_after = F.col("phase") == "after"
    size = F.col("size_bytes")
    in_before = F.col("in_before")
    in_after = F.col("in_after")
    unmatched = (
        inventory.where(is_in_snapshot())
        .groupBy("launch_id", "rel_path", *_FILE_METADATA_COLUMNS)
        .agg(
            F.bool_or(~is_after).alias("in_before"),
            F.bool_or(is_after).alias("in_after"),
        )
        .where(in_before != in_after)
    )
    change_type = (
        F.when(F.bool_and(in_after), "added")
        .when(F.bool_and(in_before), "removed")
        .when(
            reduce(
                operator.or_,
                (F.min(column) != F.max(column) for column in _FILE_METADATA_COLUMNS),
            ),
            "changed",
        )
    )
    changes = (
        unmatched.groupBy("launch_id", "rel_path")
        .agg(
            change_type.alias("change"),
            F.max(F.when(in_before, size)).alias("bytes_before"),
            F.max(F.when(in_after, size)).alias("bytes_after"),
        )
        .where(F.isnotnull("change"))
    )
    after_snapshot_launches = inventory.where(is_after).select("launch_id")
    finished_launches = events.where(is_kind("finish")).select("launch_id")
    return skew_join(
        changes,
        after_snapshot_launches.union(finished_launches).distinct(),
        ["launch_id"],
    )


def compute_entry_lifetimes(inventory: DataFrame) -> DataFrame:
    """Find the intervals of consecutive folder listings that contain each entry (gaps and islands).

    Each observation emits a marker for its own listing and the next. Markers inside an interval
    occur twice and are dropped, so only the two boundaries of each interval need to be sorted.
    """
    listings = scan_groups(
        inventory.select("root", "listed_at").distinct(),
        keys=["root"],
        order=["listed_at"],
        listing_no=row_number(),
        next_listed_at=lead_value("listed_at"),
    )
    observations = (
        with_entry_name(inventory).select("root", "name", "listed_at").distinct()
    )
    listing_no = F.col("listing_no")
    boundaries = (
        skew_join(observations, listings, ["root", "listed_at"])
        .withColumn("mark", F.explode(F.array(listing_no, listing_no + 1)))
        .groupBy("root", "name", "mark")
        .agg(
            F.count("*").alias("marks"),
            F.bool_or(F.col("mark") == listing_no).alias("appears"),
            F.max("listed_at").alias("seen_at"),
            F.max("next_listed_at").alias("gone_at"),
        )
        .where(F.col("marks") == 1)
    )
    next_boundary = lead_value(F.struct("mark", "seen_at", "gone_at"))
    return (
        scan_groups(boundaries, ["root", "name"], ["mark"], closing=next_boundary)
        .where("appears")
        .select(
            "root",
            "name",
            F.col("seen_at").alias("first_seen_at"),
            F.col("closing.seen_at").alias("last_seen_at"),
            (F.col("closing.mark") - F.col("mark")).alias("listings"),
            "closing.gone_at",
        )
    )


def to_entry_observations(inventory: DataFrame) -> DataFrame:
    """Convert each snapshot row, excluding logs, to an unaggregated entry registry row."""
    return exclude_suffix(with_entry_name(inventory)).select(
        "root",
        "name",
        F.col("listed_at").alias("first_seen_at"),
        F.col("listed_at").alias("last_seen_at"),
        F.col("launch_id").alias("first_launch_id"),
    )


def merge_observations(observations: DataFrame) -> DataFrame:
    """Return each entry's first and last seen times, and the lowest launch ID among its earliest observations.

    The merge is commutative, associative and idempotent, so input can be reordered, split or replayed.
    """
    return observations.groupBy("root", "name").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.min(F.struct("first_seen_at", "first_launch_id"))["first_launch_id"].alias(
            "first_launch_id"
        ),
    )


def preaggregate_observations(observations: DataFrame) -> DataFrame:
    """Apply the `merge_observations` aggregation per Arrow batch, bounding memory use by the batch size.

    Spark's partial aggregation would sort all the rows that a task reads, which can be many millions
    because snapshots compress so well.
    """

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sort_keys = [("first_seen_at", "ascending"), ("first_launch_id", "ascending")]
        first_launch_agg = (
            "first_launch_id",
            "first",
            pc.ScalarAggregateOptions(skip_nulls=False),
        )
        for batch in batches:
            sorted_table = pa.table(batch).sort_by(sort_keys, null_placement="at_start")
            grouped = sorted_table.group_by(["root", "name"], use_threads=False)
            aggregated = grouped.aggregate(
                [("first_seen_at", "min"), ("last_seen_at", "max"), first_launch_agg]
            )
            yield from aggregated.rename_columns(batch.schema.names).to_batches()

    return observations.mapInArrow(aggregate_batches, observations.schema)
