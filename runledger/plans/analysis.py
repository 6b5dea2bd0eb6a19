"""Jobs that check simulation results for completeness and consistency, and analyse them.

NaN and infinite measures are treated as missing throughout.
"""

from pyspark.sql import DataFrame, SparkSession

from runledger.conventions import MAIN_MEASURE
from runledger.ledger import Ledger
from runledger.models import unusual_runs
from runledger.operators import estimates, manifests, reports, results, seeds
from runledger.session import checkpoint
from runledger.sinks.outputs import Outputs
from runledger.sinks.scenario_table import ScenarioTable

COLLECTED_SCHEMA = """
    scenario STRING, path STRING, run_seed BIGINT, sim_year BIGINT, launch_id BIGINT,
    employed_share DOUBLE, mean_pay DOUBLE, hardship_share DOUBLE"""


def collect_manifest_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the results listed in each scenario's current manifest into the `collected_results` table.

    Result rows identify only their folder, so the manifest is needed to map them to a scenario. Returns
    one row per scenario, folder, run and year. Use `ScenarioTable.read_scenario` to read a single scenario.
    """
    ledger = Ledger(spark, data_dir)
    current_launches = checkpoint(ledger.current.drop("finished_at"))
    table = ScenarioTable(
        spark, Outputs(spark, out_dir).path("collected_results"), COLLECTED_SCHEMA
    )
    table.replace(_get_launch_results(ledger, current_launches), current_launches)
    return table.read()


def summarize_scenario_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each scenario's current results by year and measure.

    Returns the mean, standard deviation and exact median over the runs in the current manifest,
    plus the exact 2.5% and 97.5% quantiles as `low_value` and `high_value`.
    """
    ledger = Ledger(spark, data_dir)
    return estimates.summarize_measures(_get_launch_results(ledger, ledger.current))


def reconcile_planned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each finished launch produced exactly its planned runs, with results for every year.

    Returns one row per launch and seed with a `finding`: 'missing', 'unplanned', 'repeated' (found in
    multiple folders) or 'short' (missing a year). Launches without discrepancies produce no rows.
    """
    ledger = Ledger(spark, data_dir)
    finished = ledger.accepted.join(
        reports.get_latest_finishes(ledger["run_events"]), "launch_id", "left_semi"
    )
    return results.reconcile_runs(
        checkpoint(finished), ledger.outputs, ledger["run_results"]
    )


def rerun_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that reruns with the same scenario, model, population and seed produce the same results.

    A mismatch means that the model or its inputs changed between runs. Returns one row per run
    found in multiple folders, reporting the compared and mismatched values.
    """
    ledger = Ledger(spark, data_dir)
    folders = results.get_uncontested_folders(ledger.accepted, ledger.outputs)
    return results.compare_reruns(folders, ledger["run_results"])


def contrast_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each policy's yearly effect relative to baseline runs with the same design and seed.

    Returns one row per policy scenario, model folder, year and measure, with the mean paired
    difference (policy minus baseline) and its standard error. Unpaired runs are excluded.
    """
    ledger = Ledger(spark, data_dir)
    folders = results.get_uncontested_folders(ledger.accepted, ledger.outputs)
    return estimates.estimate_policy_effects(folders, ledger["run_results"])


def result_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each scenario's employed share converges as seeds are added, across all its launches.

    Returns one row per scenario, year and seed, with the running mean and standard error up to that
    seed. A large standard error means that the scenario needs more batches.
    """
    return estimates.compute_convergence(
        _get_cumulative_results(Ledger(spark, data_dir))
    )


def plan_top_up_runs(
    spark: SparkSession, data_dir: str, target_error: float = 0.003
) -> DataFrame:
    """Estimate the additional runs each scenario needs for its employed share to reach the target precision.

    Returns one row per scenario whose standard error exceeds `target_error` in any year, with the
    number of runs to add and `next_seed`, a starting seed that avoids reusing the scenario's seeds.
    """
    ledger = Ledger(spark, data_dir)
    additional_runs = estimates.estimate_additional_runs(
        _get_cumulative_results(ledger), target_error
    )
    return additional_runs.join(
        seeds.get_next_free_seeds(ledger.accepted), "scenario", "left"
    )


def flag_unusual_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every run against per-year reference statistics and flag outliers.

    Returns one row per folder and seed, with the year and measure that deviate most, so that
    `unusual` runs can be inspected before results are pooled. Writes the reference statistics to
    `result_norms` for scoring later runs.
    """
    cleaned_results = checkpoint(
        results.clean_results(Ledger(spark, data_dir)["run_results"])
    )
    norms = Outputs(spark, out_dir).store(
        "result_norms", unusual_runs.fit_yearly_norms(cleaned_results)
    )
    return unusual_runs.score_runs(cleaned_results, norms)


def _get_launch_results(ledger: Ledger, launches: DataFrame) -> DataFrame:
    return results.join_folder_results(
        manifests.filter_outputs_by_launch(ledger.outputs, launches),
        ledger["run_results"],
    )


def _get_cumulative_results(ledger: Ledger) -> DataFrame:
    folders = ledger.outputs.select("scenario", "path").distinct()
    return results.join_folder_results(folders, ledger["run_results"], [MAIN_MEASURE])
