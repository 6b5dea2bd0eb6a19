"""Track each scenario's latest settings and their version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.conventions import NUMERIC_SETTINGS
from runledger.distributed.ordered import (
    OrderedGroups,
    lead_value,
    group_count,
    lag_value,
    row_number,
)

REGISTRY_SCHEMA = """
    scenario STRING, launch_id BIGINT, submitted_at TIMESTAMP_NTZ, first_submitted_at TIMESTAMP_NTZ,
    first_year BIGINT, last_year BIGINT, population BIGINT, starting_seed BIGINT,
    runs_per_batch BIGINT, batches BIGINT, model_path STRING"""

_SETTING_COLUMNS = (*NUMERIC_SETTINGS, "model_path")


def settings_struct() -> Column:
    """Return an accepted launch's settings as a struct, excluding the scenario name."""
    return F.struct(*_SETTING_COLUMNS)


def changed_settings(old: Column, new: Column) -> Column:
    """Return the comma-separated names of the fields that differ between two `settings_struct` values."""
    return F.concat_ws(
        ",", *(F.when(old[name] != new[name], name) for name in _SETTING_COLUMNS)
    )


def to_registry_rows(accepted: DataFrame) -> DataFrame:
    """Convert each launch to an unaggregated registry row."""
    first_submitted_at = F.col("submitted_at").alias("first_submitted_at")
    return accepted.select(
        "scenario", "launch_id", "submitted_at", first_submitted_at, *_SETTING_COLUMNS
    )


def newest_settings(registry_rows: DataFrame) -> DataFrame:
    """Return one registry row per scenario, with the latest settings and earliest submission time.

    The merge is commutative, associative and idempotent, so loads can be reordered, split or replayed.
    """
    return (
        registry_rows.groupBy("scenario")
        .agg(
            F.max(F.struct("submitted_at", "launch_id", *_SETTING_COLUMNS)).alias(
                "newest"
            ),
            F.min("first_submitted_at").alias("first_submitted_at"),
        )
        .select("scenario", "first_submitted_at", "newest.*")
    )


def build_settings_history(accepted: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per scenario, where consecutive launches with equal settings form a version."""
    settings = F.col("settings")
    previous_settings = F.col("before")
    timeline = accepted.select(
        "scenario", "submitted_at", "launch_id", settings_struct().alias("settings")
    )
    versions = (
        OrderedGroups.of(timeline, ["scenario"], ["submitted_at", "launch_id"])
        .scan(
            before=lag_value(settings), launch_no=row_number(), launches=group_count()
        )
        .where(~settings.eqNullSafe(previous_settings))
        .scan(
            version=row_number(),
            successor=lead_value(F.struct("submitted_at", "launch_no")),
        )
    )
    next_launch_no = F.coalesce("successor.launch_no", F.col("launches") + 1)
    return versions.rows.select(
        "scenario",
        "version",
        "launch_id",
        F.col("submitted_at").alias("valid_from"),
        F.col("successor.submitted_at").alias("valid_to"),
        (next_launch_no - F.col("launch_no")).alias("launch_count"),
        changed_settings(previous_settings, settings).alias("changed"),
    )
