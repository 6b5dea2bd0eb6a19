"""Classify the progress events in `run_events` and derive launch states from them.

A launch emits 'start', 'setup_exit', then 'batch_start' and 'batch_exit' for each batch, and
'finish' once all batches have succeeded. Any event can be lost, late or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.conventions import CLUSTER_SITE, TIME_LIMIT_HOURS
from runledger.functions.times import hours_interval


def is_kind(*kinds: str) -> Column:
    """Check whether an event's kind is one of `kinds`."""
    return F.col("kind").isin(*kinds)


def is_batch_event() -> Column:
    """Check whether an event is a batch start or exit with a non-null batch number."""
    return is_kind("batch_start", "batch_exit") & F.isnotnull("batch")


def is_batch_success() -> Column:
    """Check whether an event is a batch exit with code 0. A null exit code does not count as success."""
    return is_kind("batch_exit") & (F.col("exit_code") == 0)


def is_failure() -> Column:
    """Check whether an event is a setup or batch exit with a non-zero code, which ends the launch."""
    return is_kind("setup_exit", "batch_exit") & (F.col("exit_code") != 0)


def is_terminal_event() -> Column:
    """Check whether an event ends its launch, with either a finish or a failure."""
    return is_kind("finish") | is_failure()


def event_time_if(condition: Column) -> Column:
    """Return `event_time` where `condition` is true, otherwise null."""
    return F.when(condition, F.col("event_time"))


def get_launch_outcomes(events: DataFrame) -> DataFrame:
    """Return one row per launch in `events`, with a `finished` flag."""
    return events.groupBy("launch_id").agg(
        F.bool_or(is_kind("finish")).alias("finished")
    )


def get_latest_finishes(events: DataFrame) -> DataFrame:
    """Return the latest finish time for each launch that has a 'finish' event."""
    return (
        events.where(is_kind("finish"))
        .groupBy("launch_id")
        .agg(F.max("event_time").alias("finished_at"))
    )


def get_launch_states(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the `state` and end time (`until`) of each launch in `events`.

    - 'finished' at its latest finish event, or else 'failed' at its first non-zero exit code.
    - 'killed' at its deadline (first event time plus the time limit) if it ran on the cluster, the
      deadline has passed and it has no later events. Other sites have no time limit.
    - Otherwise 'running' as of the current time, defined as the maximum event time across all launches.
    """
    deadline = F.col("deadline")
    as_of_time = events.select(F.max("event_time")).scalar()
    launch_times = events.groupBy("launch_id").agg(
        F.max(event_time_if(is_kind("finish"))).alias("finished"),
        F.min(event_time_if(is_failure())).alias("failed"),
        (F.min("event_time") + hours_interval(TIME_LIMIT_HOURS)).alias("deadline"),
        F.max("event_time").alias("last_event_at"),
    )
    is_killed = (
        (F.col("site") == CLUSTER_SITE)
        & (F.col("last_event_at") <= deadline)
        & (deadline < as_of_time)
    )
    end_times = {
        "finished": F.col("finished"),
        "failed": F.col("failed"),
        "killed": F.when(is_killed, deadline),
    }
    state = F.coalesce(
        *(F.when(end.isNotNull(), name) for name, end in end_times.items()),
        F.lit("running")
    )
    return launch_times.join(
        launches.select("launch_id", "site"), "launch_id", "left"
    ).select(
        "launch_id",
        state.alias("state"),
        F.coalesce(*end_times.values(), as_of_time).alias("until"),
    )


def is_stopped() -> Column:
    """Check whether a row from `get_launch_states` is a failed or killed launch."""
    return F.col("state").isin("failed", "killed")
