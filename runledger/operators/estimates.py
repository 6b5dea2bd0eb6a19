"""Per-scenario estimates and their uncertainty, computed from simulation runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.conventions import BASELINE, MAIN_MEASURE, MEASURES
from runledger.distributed.joins import skew_join
from runledger.distributed.ordered import running_moments, scan_groups
from runledger.distributed.quantiles import describe_groups
from runledger.operators.results import RUN_DESIGN, join_folder_results
from runledger.session import checkpoint

# The median and the bounds of the central 95% interval of the runs.
_QUANTILES = {"low_value": 0.025, "median_value": 0.5, "high_value": 0.975}


def summarize_measures(results: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact quantiles of each measure per scenario and year."""
    stats = describe_groups(results, ["scenario", "sim_year"], MEASURES, _QUANTILES)
    return stats.withColumnsRenamed(
        {"count": "runs", "mean": "mean_value", "stddev": "std_dev"}
    )


def estimate_policy_effects(
    folders: DataFrame, results: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Estimate each policy's effect as its mean difference from baseline runs with the same design and seed.

    `folders` is the output of `results.get_uncontested_folders`. Paired runs use common random
    numbers, so most simulation noise cancels out. Designs missing either the baseline or a policy
    are filtered out before the join to `results`.
    """
    is_baseline = F.col("scenario") == baseline
    folders = checkpoint(folders)
    comparable_designs = (
        folders.groupBy(*RUN_DESIGN)
        .agg((F.bool_or(is_baseline) & F.bool_or(~is_baseline)).alias("has_both"))
        .where("has_both")
    )
    join_keys = [*RUN_DESIGN, "run_seed", "sim_year"]
    means = checkpoint(
        join_folder_results(
            skew_join(folders, comparable_designs, RUN_DESIGN, "left_semi"), results
        )
        .groupBy("scenario", *join_keys)
        .agg(*(F.avg(measure).alias(measure) for measure in MEASURES))
    )
    baselines = means.where(is_baseline).select(
        *join_keys, F.struct(*MEASURES).alias("baseline")
    )
    group_keys = ["scenario", "model_path", "sim_year"]
    return (
        skew_join(means.where(~is_baseline), baselines, join_keys)
        .withColumns(
            {
                measure: F.col(measure) - F.col("baseline")[measure]
                for measure in MEASURES
            }
        )
        .unpivot(group_keys, MEASURES, "measure", "effect")
        .where(F.isnotnull("effect"))
        .groupBy(*group_keys, "measure")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("effect").alias("mean_effect"),
            (F.stddev_samp("effect") / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def compute_convergence(results: DataFrame, measure: str = MAIN_MEASURE) -> DataFrame:
    """Compute the running mean and standard error per scenario and year, ordered by seed.

    `results` must be deduplicated and include a `scenario` column.
    """
    seed_means = _average_per_seed(results, measure)
    running_stats = scan_groups(
        seed_means,
        ["scenario", "sim_year"],
        ["run_seed"],
        so_far=running_moments("value"),
    )
    seed_count = F.col("so_far.n")
    return running_stats.select(
        "scenario",
        "sim_year",
        "run_seed",
        seed_count.alias("seeds_so_far"),
        F.col("so_far.mean").alias("running_mean"),
        F.sqrt(F.try_divide("so_far.m2", seed_count - 1) / seed_count).alias(
            "std_error"
        ),
    )


def estimate_additional_runs(
    results: DataFrame, target_error: float, measure: str = MAIN_MEASURE
) -> DataFrame:
    """Estimate the `more_runs` each scenario needs to reach the target standard error in every year.

    Standard error scales as 1/sqrt(seed count). The year that needs the most runs is reported.
    Scenarios that already meet the target are omitted, as are single-seed years, whose sample
    variance is undefined.
    """
    seed_count = F.count("*")
    variance = F.var_samp("value")
    yearly_stats = (
        _average_per_seed(results, measure)
        .groupBy("scenario", "sim_year")
        .agg(
            seed_count.alias("seeds"),
            F.sqrt(variance / seed_count).alias("std_error"),
            (F.ceil(variance / target_error**2) - seed_count).alias("more_runs"),
        )
    )
    return (
        yearly_stats.where(F.col("more_runs") > 0)
        .groupBy("scenario")
        .agg(
            F.max(F.struct("more_runs", "sim_year", "seeds", "std_error")).alias(
                "worst"
            )
        )
        .select(
            "scenario",
            "worst.sim_year",
            "worst.seeds",
            "worst.std_error",
            "worst.more_runs",
        )
    )


def _average_per_seed(results: DataFrame, measure: str) -> DataFrame:
    """Average `measure` per scenario, year and seed, so a seed run in several folders counts once."""
    return (
        results.where(F.isnotnull(measure))
        .groupBy("scenario", "sim_year", "run_seed")
        .agg(F.avg(measure).alias("value"))
    )
