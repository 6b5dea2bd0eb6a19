"""Streaming jobs that monitor running launches from their run events."""

from collections.abc import Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.distributed.joins import in_key_range, skew_join
from runledger.operators import attempts, progress
from runledger.session import run_concurrently
from runledger.sinks.live_table import LiveTable, latest_rows
from runledger.streaming.base import TableStream

_MILESTONE_SCHEMA = """
    launch_id BIGINT, batch BIGINT, started_at TIMESTAMP_NTZ, batch_started_at TIMESTAMP_NTZ,
    ended_at TIMESTAMP_NTZ"""
_ALERT_SCHEMA = "launch_id BIGINT, started_at TIMESTAMP_NTZ, deadline TIMESTAMP_NTZ, last_batch BIGINT"


class _EventAggregationStream(TableStream):
    """Base class for streams that aggregate events by `keys` and upsert the changed rows into a table."""

    source = "run_events"
    keys: ClassVar[Sequence[str]]
    schema: ClassVar[str]

    def store(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        self._table.upsert(micro_batch, micro_batch_id)

    def result(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> LiveTable:
        return LiveTable(self.spark, self.out.path(self.name), self.schema, self.keys)


class LaunchProgress(_EventAggregationStream):
    """Maintain one status row per launch."""

    name = "launch_progress"
    keys = ("launch_id",)
    schema = """
        launch_id BIGINT, state STRING, batches_started BIGINT, batches_succeeded BIGINT,
        first_event_at TIMESTAMP_NTZ, last_event_at TIMESTAMP_NTZ"""

    def transform(self, events: DataFrame) -> DataFrame:
        return progress.summarize_launch_progress(events)


class CompletedBatches(_EventAggregationStream):
    """Match batch exit events to their start events, regardless of arrival order.

    A batch that is missing either event, or whose earliest exit precedes its start, is stored
    with null `seconds`. This lets a late-arriving event retract a batch from the result.
    """

    name = "completed_batches"
    keys = ("launch_id", "batch")
    schema = """
        launch_id BIGINT, batch BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,
        exit_code INT, seconds DOUBLE"""

    def transform(self, events: DataFrame) -> DataFrame:
        return attempts.build_batch_attempts(events)

    def result(self) -> DataFrame:
        return super().result().where(F.isnotnull("seconds"))


class NodeFailureRates(_EventAggregationStream):
    """Track the batch failure rate per node over 24-hour windows that slide every six hours."""

    name = "node_failure_rates"
    keys = ("window_start", "node")
    schema = "node STRING, window_start TIMESTAMP_NTZ, exits BIGINT, failures BIGINT, failure_rate DOUBLE"

    def transform(self, events: DataFrame) -> DataFrame:
        return progress.compute_node_failure_rates(events)


class OverdueLaunches(TableStream):
    """Maintain an open alert for each launch that has neither finished nor failed by its deadline.

    The current time is the maximum event time across all launches, so an inactive launch becomes
    overdue through other launches' events, which per-launch state would never see. State is stored
    in three tables instead: launch milestones, a watch list of launches that have not ended on time,
    and the event-time clock. Each micro-batch re-evaluates only its own launches and the watch list.
    """

    name = "overdue_launches"
    source = "run_events"

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        super().__init__(spark, data_dir, out_dir)
        path = self.out.path(self.name)
        self._clock = LiveTable(
            spark, f"{path}_clock", "event_time TIMESTAMP_NTZ", [], _get_max_event_time
        )
        self._milestones = LiveTable(
            spark,
            f"{path}_milestones",
            _MILESTONE_SCHEMA,
            ["launch_id", "batch"],
            progress.fold_milestones,
        )
        self._watch_list = LiveTable(
            spark,
            f"{path}_watch_list",
            f"{_ALERT_SCHEMA}, ended_in_time BOOLEAN",
            ["launch_id"],
            _get_pending_launches,
        )

    def store(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        new_milestones = progress.extract_milestones(micro_batch)
        key_range_filter, *_ = run_concurrently(
            self.spark,
            lambda: in_key_range(new_milestones, "launch_id"),
            lambda: self._clock.upsert(
                _get_max_event_time(micro_batch), micro_batch_id
            ),
            lambda: self._milestones.upsert(
                progress.fold_milestones(new_milestones), micro_batch_id
            ),
        )

        candidates = self._milestones.read().where(key_range_filter)
        affected = skew_join(
            candidates,
            new_milestones.select("launch_id").distinct(),
            ["launch_id"],
            "left_semi",
        )
        self._watch_list.upsert(progress.compute_deadlines(affected), micro_batch_id)

        overdue = self._watch_list.read().where(
            F.col("deadline") < self._clock.read().scalar()
        )
        self.out.store(self.name, overdue.drop("ended_in_time"))

    def result(self) -> DataFrame:
        return self._read(self.name, _ALERT_SCHEMA)


def stream_launch_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the status of every launch by replaying all recorded run events.

    Returns one row per launch with events: its state, its counts of started and succeeded
    batches, and its first and last event times. `LaunchProgress` keeps the table up to date.
    """
    return LaunchProgress(spark, data_dir, out_dir).replay()


def stream_completed_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill completed batches and their durations by replaying all recorded run events.

    Returns one row per batch whose earliest start and earliest exit are both present and in order.
    `CompletedBatches` keeps the table up to date.
    """
    return CompletedBatches(spark, data_dir, out_dir).replay()


def stream_node_failure_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill per-node failure rates by replaying all recorded run events.

    Returns one row per node and 24-hour window with at least one batch exit, so that a faulty node
    can be detected while launches still use it. `NodeFailureRates` keeps the table up to date.
    """
    return NodeFailureRates(spark, data_dir, out_dir).replay()


def stream_overdue_launches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill overdue launch alerts by replaying all recorded run events.

    Returns one row per launch that neither finished nor failed within 48 hours, with the last batch
    it started. This is how killed launches are detected. `OverdueLaunches` keeps the table up to date.
    """
    return OverdueLaunches(spark, data_dir, out_dir).replay()


def _get_max_event_time(rows: DataFrame) -> DataFrame:
    return rows.select(F.max("event_time").alias("event_time"))


def _get_pending_launches(watched: DataFrame) -> DataFrame:
    return latest_rows(watched, ["launch_id"]).where(~F.col("ended_in_time"))
