"""Operational jobs for launches: batch attempts, cluster load, folder conflicts and failures."""

from pyspark.sql import DataFrame, SparkSession

from runledger.conventions import PROGRAM_NAME
from runledger.ledger import Ledger
from runledger.operators import attempts, console, interference, model_folders, recovery


def batch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each batch's start and exit events into one record with its outcome and duration.

    Returns one row per launch and batch with either event. Duplicate events resolve to the
    earliest one. These rows are the input to all load and duration jobs.
    """
    return Ledger(spark, data_dir).attempts


def attribute_entries_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each new output entry to the batch and seed that were running when it was written.

    Snapshots are taken before and after a whole launch, so batches are matched by file timestamp.
    Returns one row per launch and output. `batch` is null if none was running, e.g. during setup.
    """
    ledger = Ledger(spark, data_dir)
    return attempts.attribute_outputs(
        ledger["file_inventory"], ledger.attempts, ledger.accepted
    )


def overlapping_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find launches that ran concurrently in the same model folder, deleting each other's database.

    A launch is active from its first event to its last. Returns one row per pair of launches with
    an overlap of nonzero duration, along with the overlap interval.
    """
    ledger = Ledger(spark, data_dir)
    return interference.find_overlapping_launches(
        ledger["launches"], ledger["run_events"]
    )


def shared_folder_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when concurrent launches shared a model folder, making their output unreliable.

    Returns one row per folder and contiguous period, with the launches involved and peak concurrency.
    Unlike `overlapping_launches`, this resolves symlinks to detect conflicts between aliases of a
    folder, and a thousand concurrent launches produce one row instead of half a million.
    """
    ledger = Ledger(spark, data_dir)
    links = model_folders.resolve_links(ledger["path_catalog"])
    return interference.find_concurrent_periods(
        ledger["launches"], ledger["run_events"], links
    )


def compute_hours_by_fate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each scenario's compute hours by outcome to identify wasted compute.

    Returns one row per scenario and `fate`. Batches are 'published' for the current launch,
    'superseded' for earlier finished launches and 'running' for active ones. In a stopped launch,
    successful batches are 'stranded' because no manifest lists them. The rest are 'failed',
    'killed' if they hit the time limit, or 'unknown' if the exit event or exit code is missing.
    """
    ledger = Ledger(spark, data_dir)
    return attempts.sum_hours_by_outcome(
        ledger.attempts, ledger["launches"], ledger.states, ledger.current
    )


def daily_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily batch concurrency and runtime for cluster sizing.

    Returns one row per day on which a batch ran. A batch that crosses midnight counts toward each
    day it spans, with its hours split accordingly.
    """
    return attempts.compute_daily_load(Ledger(spark, data_dir).attempts)


def approx_batch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles for each batch size to help set time limits.

    Returns one row per population and runs per batch, with the median and 95th percentile
    duration of successful batches, in seconds.
    """
    ledger = Ledger(spark, data_dir)
    return attempts.estimate_batch_times(ledger.attempts, ledger.accepted)


def compare_node_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare node runtimes on equivalent workloads so that long launches can avoid slow nodes.

    Returns one row per node. A `slowdown` of 1.3 means that its successful batches took 30% longer
    than is typical for batches of the same size.
    """
    ledger = Ledger(spark, data_dir)
    return attempts.compute_node_slowdowns(ledger.attempts, ledger.accepted)


def parse_console_logs(
    spark: SparkSession, data_dir: str, program: str = PROGRAM_NAME
) -> DataFrame:
    """Parse each launch's scenario, start, finish and progress from its console log.

    The log is the only record that the launcher itself keeps. Returns one row per launch with a log;
    fields missing from the log are null. Timestamps are local to the launch's node. `program` is the
    simulator's name in progress lines.
    """
    return console.parse_logs(Ledger(spark, data_dir)["console_lines"], program)


def check_logs_against_events(
    spark: SparkSession, data_dir: str, program: str = PROGRAM_NAME
) -> DataFrame:
    """Reconcile console logs with run events, e.g. to find finished launches that were never published.

    Returns one row per mismatched launch with the first `finding` that applies: 'finish_not_reported',
    'no_reports', 'no_log', 'finish_not_printed' or 'progress_differs'.
    """
    ledger = Ledger(spark, data_dir)
    logs = console.parse_logs(ledger["console_lines"], program)
    return console.compare_logs_with_events(logs, ledger["run_events"])


def failure_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unfinished launches by their last error line to show the most common failure causes.

    Returns one row per message template (numbers replaced by '#'), with the launch count, its
    share of all unfinished launches with a message, and an example launch.
    """
    ledger = Ledger(spark, data_dir)
    messages = console.extract_failure_messages(
        ledger["console_lines"], ledger["run_events"]
    )
    return console.count_templates(messages)


def failed_launch_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed launch to its recovery launch, with the time to recovery and what changed.

    Returns one row per accepted launch that failed or was killed. Only launches submitted at or after
    the failure qualify as recoveries. `recovered_by` is null if the scenario has not recovered yet.
    """
    ledger = Ledger(spark, data_dir)
    return recovery.match_recovery_launches(ledger.accepted, ledger.states)
