"""Manifests: lists of output paths that map results to scenarios."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import skew_join
from runledger.distributed.ordered import lead_value, lag_value, row_number, scan_groups
from runledger.functions.numbers import clamp_non_negative, integer_divide
from runledger.functions.text import concat_lines
from runledger.operators import reports
from runledger.operators.entries import (
    LAUNCH_KEYS,
    entry_path,
    order_entries,
    with_entry_name,
)


def get_finished_launches(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the launches that have a scenario and a finish event, with their latest finish time."""
    launches_with_scenario = launches.where(F.col("scenario") != "")
    return launches_with_scenario.join(
        reports.get_latest_finishes(events), "launch_id"
    ).select(*LAUNCH_KEYS, "finished_at")


def get_current_launches(finished_launches: DataFrame) -> DataFrame:
    """Return the latest finished launch for each scenario, breaking ties by highest `launch_id`."""
    return (
        finished_launches.groupBy("scenario")
        .agg(F.max(F.struct("finished_at", "launch_id")).alias("latest"))
        .select("scenario", "latest.launch_id", "latest.finished_at")
    )


def filter_outputs_by_launch(outputs: DataFrame, launches: DataFrame) -> DataFrame:
    """Return the outputs added by `launches`."""
    return skew_join(outputs, launches.select(*LAUNCH_KEYS), LAUNCH_KEYS)


def build_manifest_lines(outputs: DataFrame, current: DataFrame) -> DataFrame:
    """Build numbered manifest lines from the outputs of each scenario's `current` launch."""
    lines = order_entries(filter_outputs_by_launch(outputs, current), ["scenario"])
    return lines.select("scenario", "line_no", "launch_id", "path")


def count_outputs(outputs: DataFrame, launches: DataFrame, count_col: str) -> DataFrame:
    """Add each launch's output count to `launches` as `count_col`, defaulting to 0."""
    counts = outputs.groupBy(*LAUNCH_KEYS).agg(F.count("*").alias(count_col))
    return launches.join(counts, list(LAUNCH_KEYS), "left").fillna({count_col: 0})


def render_manifests(
    lines: DataFrame, scenarios: DataFrame, lines_per_part: int = 4096
) -> DataFrame:
    """Render each scenario's manifest as text, in numbered parts of at most `lines_per_part` lines.

    Every path is newline-terminated, and concatenating the parts in order yields the full manifest.
    A scenario with no lines gets one empty part.
    """
    part = integer_divide(clamp_non_negative(F.col("line_no") - 1), lines_per_part) + 1
    return (
        lines.select("scenario", "line_no", "path")
        .unionByName(scenarios.select("scenario"), allowMissingColumns=True)
        .groupBy("scenario", part.alias("part"))
        .agg(concat_lines("line_no", "path").alias("manifest"))
    )


def build_cumulative_lines(outputs: DataFrame) -> DataFrame:
    """Number each scenario's distinct paths across all launches, with their first launch ID and launch count."""
    paths = outputs.groupBy("scenario", "path").agg(
        F.min("launch_id").alias("first_launch_id"), F.count("*").alias("launch_count")
    )
    lines = order_entries(paths, ["scenario"])
    return lines.select(
        "scenario", "line_no", "path", "first_launch_id", "launch_count"
    )


def build_manifest_versions(
    finished_launches: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Build each scenario's manifest version history, where each finished launch supersedes the previous one."""
    return scan_groups(
        count_outputs(outputs, finished_launches, "entries"),
        keys=["scenario"],
        order=["finished_at", "launch_id"],
        version=row_number(),
        replaced_at=lead_value("finished_at"),
        earlier_entries=lag_value("entries"),
    ).select(
        "scenario",
        "version",
        "launch_id",
        "finished_at",
        "replaced_at",
        "entries",
        "earlier_entries",
    )


def launch_status_expr() -> Column:
    """Derive a validated launch's `status` from its `error` and its `get_launch_outcomes` row, if any."""
    is_finished = F.col("finished")
    status = (
        F.when(F.isnotnull("error"), "rejected")
        .when(is_finished, "finished")
        .when(~is_finished, "unfinished")
    )
    return status.otherwise("not_started").alias("status")


def summarize_launch_status(
    validated_launches: DataFrame,
    events: DataFrame,
    outputs: DataFrame,
    published_launches: DataFrame,
) -> DataFrame:
    """Summarize each launch's status, planned batches, new entry count and whether it is published."""
    launch_details = (
        count_outputs(outputs, validated_launches, "added")
        .join(reports.get_launch_outcomes(events), "launch_id", "left")
        .join(
            published_launches.select("launch_id", F.lit(True).alias("is_current")),
            "launch_id",
            "left",
        )
    )
    is_accepted = F.isnull("error")
    is_finished = F.col("finished")
    return launch_details.select(
        "launch_id",
        "scenario",
        launch_status_expr(),
        F.when(is_accepted, clamp_non_negative("batches")).alias("planned_batches"),
        F.when(is_accepted & is_finished, F.col("added")).alias("new_entries"),
        F.isnotnull("is_current").alias("published"),
    )


def find_dangling_lines(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the manifest lines whose entry no longer appears in its folder's latest listing."""
    entries = (
        with_entry_name(inventory)
        .groupBy("root", "name")
        .agg(F.max("listed_at").alias("last_seen_at"))
    )
    folders = entries.groupBy("root").agg(F.max("last_seen_at").alias("last_listed_at"))
    removed_entries = (
        skew_join(entries, folders, ["root"])
        .where(F.col("last_seen_at") < F.col("last_listed_at"))
        .select(entry_path(), "last_seen_at")
    )
    return skew_join(lines, removed_entries, ["path"]).select(
        *lines.columns, "last_seen_at"
    )
