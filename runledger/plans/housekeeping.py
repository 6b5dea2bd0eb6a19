"""Read-only jobs that report changes, storage usage, reclaimable space and incomplete runs in output folders."""

from pyspark.sql import DataFrame, SparkSession

from runledger.ledger import Ledger
from runledger.operators import snapshots, storage


def snapshot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each snapshot to the immediate children of its output folder, with their sizes.

    Returns one row per launch, phase and entry, including logs and hidden entries. This is the
    granularity at which manifests are built and space is reclaimed.
    """
    return snapshots.compute_entry_sizes(Ledger(spark, data_dir)["file_inventory"])


def snapshot_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file added, removed or overwritten during a launch, which manifests do not track.

    Returns one row per launch and file that differs between its snapshots, with both sizes. Any
    change other than 'added' means that earlier results were modified.
    """
    ledger = Ledger(spark, data_dir)
    return snapshots.diff_snapshots(ledger["file_inventory"], ledger["run_events"])


def entry_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the intervals during which each entry existed from its output folder's snapshots.

    Returns one row per entry and sequence of consecutive listings containing it, so a deleted and recreated
    entry has several. `gone_at` is the time of the first listing without it, or null if it still exists.
    """
    return snapshots.compute_entry_lifetimes(Ledger(spark, data_dir)["file_inventory"])


def directory_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file counts and sizes per directory from each output folder's latest listing.

    Returns one row per directory at any depth, including empty ones; '' is the output folder itself.
    """
    return storage.compute_directory_sizes(Ledger(spark, data_dir).listing)


def daily_storage_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily storage usage across all output folders, to anticipate reaching a quota.

    Returns one row per day on which a folder was listed, with the day's net growth and total usage.
    """
    return storage.compute_daily_usage(Ledger(spark, data_dir)["file_inventory"])


def orphaned_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outputs that use storage but are not referenced by any current manifest.

    Returns one row per orphaned entry with its size, excluding logs. An entry is 'superseded' if a
    launch previously listed it and 'never_listed' otherwise, e.g. output from a failed launch.
    """
    ledger = Ledger(spark, data_dir)
    return storage.find_orphaned_entries(ledger.listing, ledger.outputs, ledger.current)


def largest_files_per_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest files added by each scenario, as the top cleanup candidates.

    Logs are included. Paths added by multiple launches are deduplicated, keeping the maximum size.
    """
    return storage.rank_largest_added_files(Ledger(spark, data_dir)["file_inventory"])


def duplicate_output_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output files with identical content, and the space that deduplication would reclaim.

    Returns one row per checksum and size that appears under multiple paths in the latest listings.
    """
    return storage.find_duplicate_files(Ledger(spark, data_dir).listing)


def incomplete_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partially written run folders by comparing their files with those of sibling folders.

    The expected files depend on the model, so they are inferred per output folder from the majority of runs.
    Returns one row per run folder and expected file that is 'missing' or 'empty'.
    """
    return storage.find_incomplete_folders(Ledger(spark, data_dir).listing)


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct files and distinct file contents in each scenario's snapshots.

    A file appears in every snapshot taken while it exists, so row counts overstate both. Returns one
    row per scenario, with a standard error below 1%.
    """
    return storage.estimate_distinct_files(Ledger(spark, data_dir)["file_inventory"])


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate size quantiles for each kind of output file, for capacity planning.

    Returns one row per file name, with the median, 90th and 99th percentile sizes.
    """
    return storage.estimate_file_sizes(Ledger(spark, data_dir)["file_inventory"])
