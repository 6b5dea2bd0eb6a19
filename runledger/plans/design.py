"""Jobs that validate launch settings and plan batches and seeds."""

from pyspark.sql import DataFrame, SparkSession

from runledger.conventions import SETTINGS
from runledger.ledger import Ledger
from runledger.operators import batches, scenarios, seeds, validation
from runledger.session import checkpoint
from runledger.sinks.live_table import LiveTable
from runledger.sinks.outputs import Outputs
from runledger.sources.loads import split_into_loads


def validate_scenarios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every launch's settings and reject each invalid launch with its first validation failure.

    Returns one row per launch. `error` is 'missing' or 'invalid' for the first bad setting, otherwise
    'not_a_directory' or 'missing_file' for a bad model folder, and null for an accepted launch. An
    invalid launch never blocks the others.

    Writes `accepted_launches` with parsed settings and `rejected_launches` with raw settings.
    """
    sink = Outputs(spark, out_dir)
    validated = checkpoint(Ledger(spark, data_dir).validated)
    accepted = validation.accepted(validated)
    rejected = validation.get_rejected_launches(validated)
    sink.store_all(accepted_launches=accepted, rejected_launches=rejected)
    return validated.select("launch_id", *SETTINGS, "error", "error_field")


def audit_scenario_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all invalid settings of each launch, and any numbers that parsing silently alters.

    Validation reports only a launch's first failure; this returns one row per setting with a
    `problem`, so that all can be fixed at once. Besides 'missing' and 'invalid', a number is
    'imprecise' if its magnitude is at least 2^53 and 'truncated' if it has a fractional part.
    """
    return validation.audit_fields(Ledger(spark, data_dir)["launches"])


def plan_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand each accepted launch into numbered, seeded batches and write them to `batches`.

    Batch seeds increase by the number of runs per batch, so run seeds are unique within a launch:
    a starting seed of 42 with three batches of four runs gives 42, 46 and 50.
    """
    planned_batches = batches.expand_batches(Ledger(spark, data_dir).accepted)
    return Outputs(spark, out_dir).store("batches", planned_batches)


def plan_simulator_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the simulator arguments for each accepted launch's setup and batches.

    Returns one row per call, for a scheduler to run in `step` order from `model_path`.
    """
    return batches.simulator_calls(Ledger(spark, data_dir).accepted)


def resume_stopped_launches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the remaining batches of failed or killed launches, with their planned seeds.

    Returns one row per planned batch that has not succeeded, for launches with events but no finish
    event, so that successful batches need not be rerun. Writes these batches with all their
    parameters to `remaining_batches`. Manifests are not modified.
    """
    ledger = Ledger(spark, data_dir)
    remaining = batches.remaining_batches(ledger.accepted, ledger["run_events"])
    stored = Outputs(spark, out_dir).store("remaining_batches", remaining)
    return stored.select("launch_id", "batch", "scenario", "batch_seed", "state")


def merge_scenario_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert launches into `scenario_registry`, which holds each scenario's latest valid settings.

    Launches are split by submission time into `loads` incremental loads, which are validated and
    written sequentially. Late-arriving or duplicate launches never overwrite newer settings, so
    `data_dir` may contain all launches or only new ones. Returns the stored registry.
    """
    ledger = Ledger(spark, data_dir)
    path = Outputs(spark, out_dir).path("scenario_registry")
    registry = LiveTable(
        spark, path, scenarios.REGISTRY_SCHEMA, ["scenario"], scenarios.newest_settings
    )
    for launches in split_into_loads(ledger["launches"], "submitted_at", loads):
        accepted = validation.accepted(
            validation.validate_launches(launches, ledger["path_catalog"])
        )
        registry.load(scenarios.newest_settings(scenarios.to_registry_rows(accepted)))
    return registry.read()


def scenario_setting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history (SCD Type 2) of each scenario's settings.

    Scenario names are free text, so results under one name can only be pooled if its settings are unchanged.
    Returns one row per scenario and version, with its validity period, its launches and what `changed`.
    """
    return scenarios.build_settings_history(Ledger(spark, data_dir).accepted)


def expand_run_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every planned run with its seed and a running count of that seed's uses in the scenario.

    Runs in a batch use consecutive seeds. A `use_no` above 1 means that the run is not an
    independent replication, because an earlier launch of the scenario used the same seed.
    """
    return seeds.number_seed_uses(
        seeds.explode_planned_runs(Ledger(spark, data_dir).accepted)
    )


def seed_coverage_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each scenario's planned seeds into contiguous ranges, to find unused and reused seeds.

    Returns one row per scenario and range, with its launches and the number of seeds covered by
    more than one launch. Gaps between a scenario's ranges are unused seeds.
    """
    return seeds.merge_seed_spans(Ledger(spark, data_dir).accepted)


def duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned batches that are exact duplicates of earlier ones and can be skipped.

    Returns one row per duplicate, referencing the earliest submitted batch with the same scenario,
    model folder, seed and parameters.
    """
    return batches.repeated_batches(Ledger(spark, data_dir).accepted)


def pair_batches_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each policy batch to a comparable baseline batch, if one exists.

    The match is the latest baseline batch with the same model folder, seed and parameters submitted at
    or before the policy batch. A null `baseline_launch_id` means that the baseline has yet to be launched.
    """
    return batches.pair_with_baseline(Ledger(spark, data_dir).accepted)


def planned_workload_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the requested batches, runs and person-years by scenario and site, by site and overall.

    Compute time scales with person-years (runs times population size times simulated years).
    `level` identifies the aggregation level, and columns rolled up at that level contain ''.
    """
    return batches.workload_totals(Ledger(spark, data_dir).accepted)
