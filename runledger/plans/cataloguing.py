"""Jobs that discover launch outputs, publish them as manifests and validate those manifests."""

from pyspark.sql import DataFrame, SparkSession

from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.ledger import Ledger
from runledger.operators import entries, interference, manifests, recovery
from runledger.session import checkpoint, checkpoint_all
from runledger.sinks.manifest_files import read_manifest_files, write_manifest_files
from runledger.sinks.outputs import Outputs
from runledger.sinks.scenario_table import ManifestTable, ScenarioTable
from runledger.sources.loads import split_into_loads


def catalog_new_outputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the entries added by each launch in manifest order and write them to `new_outputs`.

    The simulator does not report its output paths, so they are inferred as the immediate children of
    the output folder that are in the post-launch snapshot but not the pre-launch one. Names ending in
    'logs' are excluded. `line_no` follows the code point order of `path`.
    """
    lines = entries.order_entries(Ledger(spark, data_dir).outputs)
    return Outputs(spark, out_dir).store(
        "new_outputs", lines.select(*entries.LAUNCH_KEYS, "line_no", "path")
    )


def excluded_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new entries excluded from manifests by the 'logs' suffix filter, to detect lost results.

    The filter also drops names like 'catalogs'. Returns one row per launch and excluded entry with its
    size. An entry is flagged as `suspect` unless its name is exactly 'logs'.
    """
    return entries.find_excluded_outputs(Ledger(spark, data_dir)["file_inventory"])


def publish_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each scenario's manifest file from its latest finished launch, and read it back.

    Files are written under `results`, one folder per scenario, with one output path per line. Each is
    fully overwritten, even if the new manifest is empty. Scenarios without a finished launch keep
    their existing file. Returns one row per published scenario with the file contents.
    """
    ledger = Ledger(spark, data_dir)
    results_dir = Outputs(spark, out_dir).path("results")
    current_launches = checkpoint(ledger.current.select(*entries.LAUNCH_KEYS))
    outputs = checkpoint(
        manifests.filter_outputs_by_launch(ledger.outputs, current_launches)
    )
    write_manifest_files(outputs, current_launches, results_dir)
    return read_manifest_files(
        manifests.count_outputs(outputs, current_launches, "entries"), results_dir
    )


def replace_manifest_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Overwrite each scenario's rows in `manifest_lines` with the outputs of its latest finished launch.

    Returns the stored table, with one row per scenario and line for downstream jobs to join. A launch
    with no new outputs clears its scenario. Launches are split by finish time into `loads` sequential
    incremental loads, each of which overwrites only the scenarios that it covers.
    """
    ledger = Ledger(spark, data_dir)
    table = ManifestTable(spark, Outputs(spark, out_dir).path("manifest_lines"))
    outputs, finished = checkpoint_all(ledger.outputs, ledger.finished)
    for load in split_into_loads(finished, "finished_at", loads):
        current_launches = broadcast_if_small(manifests.get_current_launches(load))
        table.replace(
            entries.order_entries(
                skew_join(outputs, current_launches, entries.LAUNCH_KEYS)
            ),
            current_launches,
        )
    return table.read()


def cumulative_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one manifest per scenario across all its launches and write it to `cumulative_lines`.

    The current manifest omits earlier launches, but runs often accumulate over several launches.
    Returns one row per scenario and path ever listed for it, with the first launch that listed it.
    """
    ledger = Ledger(spark, data_dir)
    lines = manifests.build_cumulative_lines(ledger.outputs)
    table = ScenarioTable(
        spark, Outputs(spark, out_dir).path("cumulative_lines"), lines.schema.toDDL()
    )
    table.replace(lines, ledger["file_inventory"].select("scenario").distinct())
    return table.read()


def manifest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the version history of each scenario's manifest, to trace the lineage of an analysis.

    Manifest files keep no history when overwritten. Returns one row per finished launch with the
    `version` it wrote, valid from `finished_at` until `replaced_at`. Fewer `entries` than
    `earlier_entries` indicate that a small trial overwrote a full set of runs.
    """
    ledger = Ledger(spark, data_dir)
    return manifests.build_manifest_versions(ledger.finished, ledger.outputs)


def salvage_stopped_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete run folders from failed or killed launches that are not in any manifest.

    A stopped launch has no post-launch snapshot, and its retry treats its folders as pre-existing.
    Returns one row per folder attributable to one of its successful batches, with the batch and seed.
    Folders flagged by `incomplete_run_folders` are excluded.
    """
    ledger = Ledger(spark, data_dir)
    return recovery.find_salvageable_entries(
        ledger.listing, ledger.outputs, ledger.accepted, ledger.attempts, ledger.states
    )


def dangling_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current manifest lines that reference outputs which no longer exist.

    Such lines cause downstream analyses to fail or silently lose runs. Returns one row per line whose
    entry is missing from its folder's latest listing, with the time it was last seen.
    """
    ledger = Ledger(spark, data_dir)
    lines = manifests.build_manifest_lines(ledger.outputs, ledger.current)
    return manifests.find_dangling_lines(lines, ledger["file_inventory"])


def contested_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries attributed to multiple launches, which mixes results across scenarios.

    This happens when launches share a model folder, or an entry is deleted and recreated. Returns
    one row per affected path, with the number of launches and scenarios that list it.
    """
    return interference.find_contested_paths(Ledger(spark, data_dir).outputs)


def entangled_launch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group launches into connected components by shared manifest entries, so they can be reviewed together.

    Grouping is transitive, with no depth limit. Returns one row per launch that shares an entry, with
    its group (identified by the lowest launch ID) and that group's launches, scenarios and paths.
    """
    return interference.group_launches_by_shared_paths(Ledger(spark, data_dir).outputs)
