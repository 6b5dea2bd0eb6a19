"""Individual validation and cataloguing steps, exposed as standalone jobs for debugging."""

from pyspark.sql import DataFrame, SparkSession

from runledger.conventions import NUMERIC_SETTINGS, SETTINGS
from runledger.ledger import Ledger
from runledger.operators import batches, entries, manifests, validation
from runledger.session import checkpoint
from runledger.sinks.outputs import Outputs
from runledger.sinks.scenario_table import LINE_SCHEMA, ScenarioTable


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first null or empty setting of each launch."""
    checked = validation.require_fields(Ledger(spark, data_dir)["launches"], SETTINGS)
    return checked.select("launch_id", "missing_field")


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each launch's six numeric settings to integers and report the first invalid one."""
    typed = validation.coerce_integers(
        Ledger(spark, data_dir)["launches"], NUMERIC_SETTINGS
    )
    return typed.select("launch_id", *NUMERIC_SETTINGS, "invalid_field")


def check_required_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each launch's model folder exists and contains the program."""
    ledger = Ledger(spark, data_dir)
    launches = ledger["launches"].select("launch_id", "model_path")
    return validation.check_required_paths(launches, ledger["path_catalog"])


def expand_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the seeded batches of the accepted launches without writing them."""
    return batches.expand_batches(Ledger(spark, data_dir).accepted)


def top_level_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the immediate children of the output folder in every snapshot."""
    inventory = Ledger(spark, data_dir)["file_inventory"]
    return entries.get_top_level_entries(inventory, [*entries.LAUNCH_KEYS, "phase"])


def new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries added between each launch's 'before' and 'after' snapshots, including logs."""
    inventory = Ledger(spark, data_dir)["file_inventory"]
    return entries.find_new_entries(
        after=entries.get_top_level_entries(
            inventory.where(inventory.phase == "after")
        ),
        before=entries.get_top_level_entries(
            inventory.where(inventory.phase == "before")
        ),
    )


def exclude_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new entries, excluding names that end in 'logs'."""
    return entries.exclude_suffix(new_entries(spark, data_dir))


def order_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the lines of each scenario's current manifest without writing them."""
    ledger = Ledger(spark, data_dir)
    return manifests.build_manifest_lines(ledger.outputs, ledger.current)


def render_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the text of each scenario's current manifest, in chunks of bounded length."""
    return manifests.render_manifests(
        order_entries(spark, data_dir), Ledger(spark, data_dir).current
    )


def write_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current manifests to `exported_manifests`, replacing only the scenarios they cover."""
    ledger = Ledger(spark, data_dir)
    current_launches = checkpoint(ledger.current.drop("finished_at"))
    table = ScenarioTable(
        spark, Outputs(spark, out_dir).path("exported_manifests"), LINE_SCHEMA
    )
    table.replace(
        manifests.build_manifest_lines(ledger.outputs, current_launches),
        current_launches,
    )
    return table.read()
