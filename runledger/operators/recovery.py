"""Find the salvageable outputs and successful retries of failed launches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.distributed.intervals import match_unique_interval
from runledger.distributed.joins import skew_join
from runledger.distributed.ordered import running_min, scan_groups
from runledger.functions.times import epoch_micros, to_hours
from runledger.operators.batches import batch_seed
from runledger.operators.entries import (
    LAUNCH_KEYS,
    entry_path,
    exclude_suffix,
    output_root,
    with_entry_name,
)
from runledger.operators.reports import is_stopped
from runledger.operators.scenarios import changed_settings, settings_struct
from runledger.operators.storage import find_incomplete_folders
from runledger.session import checkpoint_all


def match_recovery_launches(accepted: DataFrame, states: DataFrame) -> DataFrame:
    """Match each failed or killed launch to its scenario's first finished launch submitted at or after the failure.

    Returns the recovery launch, the hours from the failure to its finish, and the changed settings.
    All three are null if the scenario has not recovered yet. A finished launch's submission time is
    capped at its finish time, even if the recorded value is later.
    """
    is_finished = F.col("state") == "finished"
    end_time = F.col("until")
    timeline = accepted.join(
        states.where(is_finished | is_stopped()), "launch_id"
    ).select(
        "scenario",
        F.when(is_finished, F.least("submitted_at", end_time))
        .otherwise(end_time)
        .alias("at"),
        is_finished.alias("finished"),
        "launch_id",
        "state",
        end_time,
        settings_struct().alias("settings"),
    )
    matched = scan_groups(
        timeline,
        keys=["scenario"],
        order=["at", "finished", "launch_id"],
        retry=running_min(
            F.when(is_finished, F.struct("at", "launch_id", "until", "settings")),
            backward=True,
        ),
    )
    retry = F.col("retry")
    return matched.where(~is_finished).select(
        "launch_id",
        "scenario",
        "state",
        end_time.alias("failed_at"),
        retry["launch_id"].alias("recovered_by"),
        to_hours(retry["until"] - end_time).alias("hours_lost"),
        F.when(
            retry.isNotNull(), changed_settings(F.col("settings"), retry["settings"])
        ).alias("changed"),
    )


def find_salvageable_entries(
    listing: DataFrame,
    outputs: DataFrame,
    accepted: DataFrame,
    attempts: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Find complete, unclaimed folders written by a successful batch of a failed or killed launch.

    A folder in the latest `listing` is complete if it contains files and is not flagged by
    `find_incomplete_folders`. It is attributed to a batch only if that was the sole batch running in its
    root when it was first written. A batch with no exit event is assumed to end when its launch does.
    """
    listing, started_launches, attempts = checkpoint_all(
        listing.select("root", "rel_path", "is_dir", "size_bytes", "modified_at"),
        accepted.join(states, "launch_id"),
        attempts,
    )
    has_files = F.bool_or(~F.col("is_dir") & F.col("rel_path").contains("/"))
    excluded_paths = (
        outputs.select("path")
        .union(find_incomplete_folders(listing).select(entry_path()))
        .distinct()
    )
    unclaimed = (
        exclude_suffix(with_entry_name(listing))
        .groupBy("root", entry_path())
        .agg(F.when(has_files, F.min("modified_at")).alias("written_at"))
        .where(F.isnotnull("written_at"))
        .join(excluded_paths, "path", "left_anti")
        .withColumn("at", epoch_micros(F.col("written_at")))
    )
    start_time = F.col("started_at")
    end_time = F.coalesce("ended_at", "until")
    batch_intervals = (
        skew_join(
            attempts,
            started_launches.select("launch_id", "until", output_root()),
            ["launch_id"],
        )
        .where(start_time <= end_time)
        .withColumns({"low": epoch_micros(start_time), "high": epoch_micros(end_time)})
    )
    batch_keys = ["launch_id", "batch"]
    matched = match_unique_interval(
        unclaimed, batch_intervals, key="root", ids=batch_keys
    )
    successful_outputs = skew_join(
        matched,
        attempts.where(F.col("outcome") == "succeeded"),
        batch_keys,
        "left_semi",
    )
    return skew_join(
        successful_outputs, started_launches.where(is_stopped()), ["launch_id"]
    ).select(
        *LAUNCH_KEYS,
        "batch",
        batch_seed(F.col("batch")).alias("batch_seed"),
        "path",
        "written_at"
    )
