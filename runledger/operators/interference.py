"""Detection of conflicts between launches that share a model folder.

Anything that appears in the output folder while a launch runs is attributed to it, regardless of the writer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.distributed.graphs import connected_components
from runledger.distributed.intervals import join_points_to_intervals
from runledger.distributed.joins import skew_join
from runledger.distributed.ordered import OrderedGroups, lead_value, running_sum
from runledger.functions.times import epoch_micros
from runledger.operators.model_folders import with_real_folder
from runledger.session import checkpoint


def find_contested_paths(outputs: DataFrame) -> DataFrame:
    """Return the output paths attributed to two or more launches."""
    return (
        outputs.groupBy("path")
        .agg(
            F.count_distinct("launch_id").alias("launch_count"),
            F.count_distinct("scenario").alias("scenario_count"),
            F.min("launch_id").alias("first_launch_id"),
            F.max("launch_id").alias("last_launch_id"),
        )
        .where(F.col("launch_count") > 1)
    )


def group_launches_by_shared_paths(outputs: DataFrame) -> DataFrame:
    """Group launches that share output paths, directly or transitively, into connected components.

    Each launch gets an edge only to the path's lowest `launch_id`, which avoids generating all pairs.
    """
    launch_id = F.col("launch_id")
    first_launch_id = F.col("first_claimant")
    outputs = checkpoint(outputs)
    shared_paths = checkpoint(
        outputs.groupBy("path")
        .agg(
            F.min(launch_id).alias("first_claimant"),
            F.max(launch_id).alias("last_claimant"),
        )
        .where(first_launch_id < F.col("last_claimant"))
    )
    edges = (
        skew_join(outputs, shared_paths, ["path"])
        .where(launch_id > first_launch_id)
        .select(launch_id.alias("high"), first_launch_id.alias("low"))
    )
    components = connected_components(edges).toDF("launch_id", "group_id")

    # Assign each shared path to its lowest `launch_id` so it is counted only once in its group.
    path_counts = shared_paths.groupBy(first_launch_id.alias("launch_id")).agg(
        F.count("*").alias("paths")
    )
    scenarios = outputs.select("launch_id", "scenario").distinct()
    group_stats = (
        skew_join(
            scenarios.unionByName(path_counts, allowMissingColumns=True),
            components,
            ["launch_id"],
        )
        .groupBy("group_id")
        .agg(
            F.count_distinct("launch_id").alias("group_launches"),
            F.count_distinct("scenario").alias("group_scenarios"),
            F.sum("paths").alias("shared_paths"),
        )
    )
    return skew_join(components, group_stats, ["group_id"]).select(
        "launch_id", *group_stats.columns
    )


def find_overlapping_launches(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the pairs of launches that were active concurrently in the same model folder.

    Two intervals overlap if and only if the later one starts inside the other, so this uses a
    point-in-interval join on start times. Cost scales with the number of overlaps rather than the
    number of launches per folder.
    """
    start_time = F.col("began")
    end_time = F.col("ended")
    intervals = checkpoint(
        _with_active_intervals(launches, events).select(
            "model_path",
            F.struct(start_time, "launch_id", end_time, "scenario").alias("earlier"),
            epoch_micros(start_time).alias("low"),
            (epoch_micros(end_time) - 1).alias("high"),
        )
    )
    earlier, later = F.col("earlier"), F.col("later")
    start_points = intervals.select(
        "model_path", earlier.alias("later"), F.col("low").alias("at")
    )
    return (
        join_points_to_intervals(start_points, intervals, "model_path")
        .where(earlier < later)
        .select(
            F.least(earlier["launch_id"], later["launch_id"]).alias("launch_a"),
            F.greatest(earlier["launch_id"], later["launch_id"]).alias("launch_b"),
            "model_path",
            later["began"].alias("overlap_start"),
            F.least(earlier["ended"], later["ended"]).alias("overlap_end"),
            (earlier["scenario"] == later["scenario"])
            .eqNullSafe(True)
            .alias("same_scenario"),
        )
    )


def find_concurrent_periods(
    launches: DataFrame, events: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the contiguous periods in which two or more launches were active in the same resolved folder.

    Uses a sweep line over launch start and end times, so cost scales with the number of launches
    regardless of concurrency. `links` is the output of `model_folders.resolve_links`.
    """
    is_start = F.col("side") == "began"
    active_count = F.col("active")
    deltas = (
        with_real_folder(_with_active_intervals(launches, events), links)
        .unpivot("real_folder", ["began", "ended"], "side", "instant")
        .groupBy("real_folder", "instant")
        .agg(
            F.count_if(is_start).alias("arrivals"),
            (F.count_if(is_start) - F.count_if(~is_start)).alias("change"),
        )
    )
    is_period_start = active_count - F.col("change") < 2
    concurrent_segments = (
        OrderedGroups.of(deltas, ["real_folder"], ["instant"])
        .scan(active=running_sum("change"), next_instant=lead_value("instant"))
        .where(active_count >= 2)
        .scan(period_no=running_sum(is_period_start.cast("int")))
    )
    return (
        concurrent_segments.rows.groupBy("real_folder", "period_no")
        .agg(
            F.min("instant").alias("shared_from"),
            F.max("next_instant").alias("shared_until"),
            F.sum(
                F.when(is_period_start, active_count).otherwise(F.col("arrivals"))
            ).alias("launch_count"),
            F.max(active_count).alias("peak_launches"),
        )
        .drop("period_no")
    )


def _with_active_intervals(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Add each launch's first and last event times as `began` and `ended`.

    Launches with no model folder or a zero-length interval are dropped.
    """
    intervals = (
        events.groupBy("launch_id")
        .agg(F.min("event_time").alias("began"), F.max("event_time").alias("ended"))
        .where(F.col("began") < F.col("ended"))
    )
    return launches.where(F.col("model_path") != "").join(intervals, "launch_id")
