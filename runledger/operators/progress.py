"""Derive launch and node status from progress events, which may be out of order or duplicated.

`summarize_launch_progress` and `compute_node_failure_rates` accept both static and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.conventions import TIME_LIMIT_HOURS
from runledger.distributed.duplicates import deduplicate_rows
from runledger.distributed.joins import skew_join
from runledger.functions.times import hours_interval
from runledger.operators.reports import (
    is_batch_event,
    is_batch_success,
    is_terminal_event,
    is_failure,
    is_kind,
    event_time_if,
)


def summarize_launch_progress(events: DataFrame) -> DataFrame:
    """Return one row per launch with its state ('finished', 'failed' or 'open') and batch counts.

    Streaming does not support distinct counts, and a set of batches per launch could grow without
    bound. Batch start and success events are therefore deduplicated first and then counted.
    """
    batch_events = events.where(
        is_batch_event() & (is_kind("batch_start") | is_batch_success())
    )
    distinct_steps = deduplicate_rows(
        batch_events.select("launch_id", "batch", F.col("kind").alias("step"))
    )
    state = F.when(F.bool_or(is_kind("finish")), "finished").when(
        F.bool_or(is_failure()), "failed"
    )
    return (
        events.unionByName(distinct_steps, allowMissingColumns=True)
        .groupBy("launch_id")
        .agg(
            state.otherwise("open").alias("state"),
            F.count_if(F.col("step") == "batch_start").alias("batches_started"),
            F.count_if(F.col("step") == "batch_exit").alias("batches_succeeded"),
            F.min("event_time").alias("first_event_at"),
            F.max("event_time").alias("last_event_at"),
        )
    )


def compute_node_failure_rates(
    events: DataFrame, duration: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Compute the batch exit count, failure count and failure rate per node and sliding window.

    Exit events are deduplicated within each window: a batch counts once as an exit and, if any of
    its exit events has a non-zero code, once as a failure.
    """
    distinct_exits = deduplicate_rows(
        events.where(
            is_kind("batch_exit") & F.isnotnull("batch") & F.isnotnull("exit_code")
        )
        .fillna({"node": "unknown"})
        .withColumn("window_start", F.window("event_time", duration, slide)["start"])
        .withColumn(
            "as_failure",
            F.explode(F.array_distinct(F.array(F.lit(False), is_failure()))),
        )
        .select("node", "window_start", "launch_id", "batch", "as_failure")
    )
    exit_count = F.count_if(~F.col("as_failure"))
    failure_count = F.count_if("as_failure")
    return distinct_exits.groupBy("node", "window_start").agg(
        exit_count.alias("exits"),
        failure_count.alias("failures"),
        (failure_count / exit_count).alias("failure_rate"),
    )


def extract_milestones(events: DataFrame) -> DataFrame:
    """Extract the milestone timestamps needed to check each launch against its time limit.

    `batch` is set on batch start rows and is null on launch-level rows.
    """
    return events.where(is_kind("start", "batch_start") | is_terminal_event()).select(
        "launch_id",
        F.when(is_kind("batch_start"), F.col("batch")).alias("batch"),
        event_time_if(is_kind("start")).alias("started_at"),
        event_time_if(is_kind("batch_start")).alias("batch_started_at"),
        event_time_if(is_terminal_event()).alias("ended_at"),
    )


def fold_milestones(facts: DataFrame) -> DataFrame:
    """Keep the earliest timestamp of each milestone per launch and batch. This is idempotent."""
    min_timestamps = (
        F.min(name).alias(name)
        for name in ("started_at", "batch_started_at", "ended_at")
    )
    return facts.groupBy("launch_id", "batch").agg(*min_timestamps)


def compute_deadlines(
    milestones: DataFrame, limit_hours: int = TIME_LIMIT_HOURS
) -> DataFrame:
    """Compute each started launch's `deadline`, `ended_in_time` flag and `last_batch` started by the deadline."""
    deadline = F.col("deadline")
    started_launches = (
        milestones.groupBy("launch_id")
        .agg(
            F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at")
        )
        .where(F.isnotnull("started_at"))
        .withColumn("deadline", F.col("started_at") + hours_interval(limit_hours))
        .withColumn("ended_in_time", (F.col("ended_at") <= deadline).eqNullSafe(True))
    )
    batch_within_deadline = F.when(
        F.col("batch_started_at") <= deadline, F.col("batch")
    )
    return (
        skew_join(
            milestones.select("launch_id", "batch", "batch_started_at"),
            started_launches,
            ["launch_id"],
        )
        .groupBy("launch_id", "started_at", "deadline", "ended_in_time")
        .agg(F.max(batch_within_deadline).alias("last_batch"))
    )
