"""Batch attempts reconstructed from progress events.

Throughout this module, `attempts` is the output of `build_batch_attempts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.distributed.intervals import add_max_interval_value
from runledger.distributed.joins import skew_join
from runledger.distributed.ordered import running_sum, scan_groups
from runledger.functions.numbers import to_exact_decimal
from runledger.functions.times import (
    SECONDS_PER_HOUR,
    epoch_micros,
    to_decimal_seconds,
    to_seconds,
)
from runledger.operators.batches import batch_seed
from runledger.operators.entries import LAUNCH_KEYS, find_new_outputs
from runledger.operators.reports import is_batch_event, is_kind

# Limits the relative rank error of approximate quantiles to 1/1000.
_QUANTILE_ACCURACY = 1000


def build_batch_attempts(events: DataFrame) -> DataFrame:
    """Pair the start and exit events of each batch in a static or streaming DataFrame.

    Either event may be missing, and duplicates resolve to the earliest event. `outcome` is
    'succeeded', 'failed', 'unknown' (no exit code) or 'no_exit'. `seconds` is null unless both
    timestamps are present and in order.
    """

    def earliest_event(kind: str) -> Column:
        return F.min(
            F.when(
                is_kind(kind), F.struct("event_time", "event_id", "node", "exit_code")
            )
        )

    started_at = F.col("start.event_time")
    ended_at = F.col("exit.event_time")
    exit_code = F.col("exit.exit_code")
    outcome = (
        F.when(ended_at.isNull(), "no_exit")
        .when(exit_code.isNull(), "unknown")
        .when(exit_code == 0, "succeeded")
        .otherwise("failed")
    )
    return (
        events.where(is_batch_event())
        .groupBy("launch_id", "batch")
        .agg(
            earliest_event("batch_start").alias("start"),
            earliest_event("batch_exit").alias("exit"),
        )
        .select(
            "launch_id",
            "batch",
            F.coalesce("start.node", "exit.node").alias("node"),
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            exit_code,
            outcome.alias("outcome"),
            F.when(started_at <= ended_at, to_seconds(ended_at - started_at)).alias(
                "seconds"
            ),
        )
    )


def get_timed_successful_batches(
    attempts: DataFrame, accepted_launches: DataFrame
) -> DataFrame:
    """Return successful batches with a known duration, joined to their launch settings."""
    successes = attempts.where(
        (F.col("outcome") == "succeeded") & F.isnotnull("seconds")
    )
    return skew_join(
        successes.select("launch_id", "batch", "node", "seconds"),
        accepted_launches,
        ["launch_id"],
    )


def estimate_batch_times(
    attempts: DataFrame, accepted_launches: DataFrame
) -> DataFrame:
    """Estimate the median and 95th percentile duration for each batch size."""
    quantiles = F.percentile_approx("seconds", [0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        get_timed_successful_batches(attempts, accepted_launches)
        .groupBy("population", "runs_per_batch")
        .agg(
            F.count("*").alias("batch_count"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
        )
    )


def compute_node_slowdowns(
    attempts: DataFrame, accepted_launches: DataFrame
) -> DataFrame:
    """Compute each node's `slowdown`: the ratio of its batch durations to the baseline.

    The baseline is the geometric mean across all nodes for batches with the same population, run
    count and year span. Batch sizes run on only one node allow no comparison and are excluded.
    """
    size_keys = ["population", "runs_per_batch", "years"]
    node_stats = (
        get_timed_successful_batches(attempts, accepted_launches)
        .where((F.col("seconds") > 0) & F.isnotnull("node"))
        .withColumn("years", to_exact_decimal(F.col("last_year")) - F.col("first_year"))
        .groupBy(*size_keys, "node")
        .agg(F.count("*").alias("batches"), F.sum(F.ln("seconds")).alias("log_seconds"))
    )
    baselines = (
        node_stats.groupBy(*size_keys)
        .agg(
            (F.sum("log_seconds") / F.sum("batches")).alias("usual"),
            F.count("*").alias("nodes"),
        )
        .where(F.col("nodes") > 1)
    )
    excess_log_seconds = F.col("log_seconds") - F.col("batches") * F.col("usual")
    return (
        skew_join(node_stats, baselines, size_keys)
        .groupBy("node")
        .agg(
            F.sum("batches").alias("batches"),
            F.exp(F.sum(excess_log_seconds) / F.sum("batches")).alias("slowdown"),
        )
    )


def sum_hours_by_outcome(
    attempts: DataFrame, launches: DataFrame, states: DataFrame, current: DataFrame
) -> DataFrame:
    """Aggregate batch counts and hours by scenario and the final status of their results.

    If the last batch of a killed or running launch has no exit event, it is timed up to the launch's
    `until`. Any other batch with a missing event counts toward `untimed_batches` and adds no hours.
    """
    state, outcome = F.col("state"), F.col("outcome")
    launch_details = (
        attempts.groupBy("launch_id")
        .agg(F.max("batch").alias("last_batch"))
        .join(launches.where(F.col("scenario") != "").select(*LAUNCH_KEYS), "launch_id")
        .join(states, "launch_id")
        .join(
            current.select("launch_id", F.lit(True).alias("is_current")),
            "launch_id",
            "left",
        )
    )
    is_open = (
        state.isin("killed", "running")
        & (outcome == "no_exit")
        & (F.col("batch") == F.col("last_batch"))
    )
    seconds = F.when(
        is_open, to_seconds(F.col("until") - F.col("started_at"))
    ).otherwise(F.col("seconds"))
    result_status = (
        F.when(F.col("is_current"), "published")
        .when(state == "finished", "superseded")
        .when(state == "running", "running")
        .when(outcome == "succeeded", "stranded")
        .when(outcome == "failed", "failed")
        .when(is_open, "killed")
        .otherwise("unknown")
    )
    return (
        skew_join(attempts, launch_details, ["launch_id"])
        .groupBy("scenario", result_status.alias("fate"))
        .agg(
            F.count("*").alias("batch_count"),
            F.count_if(seconds.isNull()).alias("untimed_batches"),
            (F.sum(F.coalesce(seconds, F.lit(0))) / SECONDS_PER_HOUR).alias(
                "batch_hours"
            ),
        )
    )


def compute_daily_load(attempts: DataFrame) -> DataFrame:
    """Compute the active batch count, batch hours and peak concurrency for each day.

    Batches are split at midnight, so each day's running count starts at zero and is computed independently.
    """
    is_start = F.col("side") == "began"
    deltas = (
        _split_by_day(attempts)
        .withColumn("seconds", to_decimal_seconds(F.col("ended") - F.col("began")))
        .unpivot(["run_date", "seconds"], ["began", "ended"], "side", "instant")
        .groupBy("run_date", "instant")
        .agg(
            F.count_if(is_start).alias("begun"),
            F.sum(F.when(is_start, F.col("seconds"))).alias("begun_seconds"),
            (F.count_if(is_start) - F.count_if(~is_start)).alias("change"),
        )
    )
    return (
        scan_groups(deltas, ["run_date"], ["instant"], running=running_sum("change"))
        .groupBy("run_date")
        .agg(
            F.sum("begun").alias("active_batches"),
            (F.sum("begun_seconds").cast("double") / SECONDS_PER_HOUR).alias(
                "batch_hours"
            ),
            F.max("running").alias("peak_batches"),
        )
    )


def attribute_outputs(
    inventory: DataFrame, attempts: DataFrame, accepted_launches: DataFrame
) -> DataFrame:
    """Attribute each output to the batch of its launch that was running when it was first written.

    If several batches match, the highest batch number is used. `batch_seed` is null unless an
    accepted launch planned that batch.
    """
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    batch = F.col("batch")
    outputs = find_new_outputs(inventory, F.min("modified_at").alias("written_at"))
    batch_intervals = attempts.where(started_at <= ended_at).select(
        "launch_id",
        batch,
        epoch_micros(started_at).alias("low"),
        epoch_micros(ended_at).alias("high"),
    )
    attributed_outputs = add_max_interval_value(
        outputs.withColumn("at", epoch_micros(F.col("written_at"))),
        batch_intervals,
        key="launch_id",
        value="batch",
    )
    plans = accepted_launches.select(
        "launch_id", "starting_seed", "runs_per_batch", "batches"
    )
    planned_seed = F.when(batch.between(1, F.col("batches")), batch_seed(batch))
    return skew_join(attributed_outputs, plans, ["launch_id"], "left").select(
        *LAUNCH_KEYS, "path", "written_at", batch, planned_seed.alias("batch_seed")
    )


def _split_by_day(attempts: DataFrame) -> DataFrame:
    """Split each batch into one row per `run_date`, with `began` and `ended` clipped to that day."""
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    run_date = F.col("run_date")
    epoch_days = F.sequence(
        F.unix_date(started_at.cast("date")), F.unix_date(ended_at.cast("date"))
    )
    return (
        attempts.where(started_at < ended_at)
        .withColumn("day_no", F.explode(epoch_days))
        .withColumn("run_date", F.date_from_unix_date("day_no"))
        .select(
            run_date,
            F.greatest(started_at, run_date.cast("timestamp_ntz")).alias("began"),
            F.least(ended_at, F.date_add(run_date, 1).cast("timestamp_ntz")).alias(
                "ended"
            ),
        )
        .where(F.col("began") < F.col("ended"))
    )
