"""Test the simulation result operators against brute-force results and hand-computed examples."""

import random
from collections import Counter

import pytest

from runledger.operators import estimates, results
from runledger.sources.tables import SCHEMAS
from tests.helpers import collect_multiset, make_df
from tests.rows import make_launch, make_typed_launches_df

FOLDER_SCHEMA = "path STRING, scenario STRING, model_path STRING, population BIGINT, first_year BIGINT"


def make_employed_shares_df(spark, rows):
    """Build run results from (path, run_seed, sim_year, employed_share) tuples, leaving other measures null."""
    return make_df(spark, SCHEMAS["run_results"], [(*row, None, None) for row in rows])


def make_folders_df(spark, **scenario_by_path):
    return make_df(
        spark,
        FOLDER_SCHEMA,
        [
            (path, scenario, "m", 100, 2020)
            for path, scenario in scenario_by_path.items()
        ],
    )


def test_year_counts_are_exact_at_boundary_values(spark):
    rng = random.Random(4)
    boundary_years = [
        -(2**63) + 300,
        -129,
        -65,
        -64,
        -1,
        0,
        1,
        62,
        63,
        64,
        127,
        128,
        2047,
        2048,
        2**63 - 500,
    ]
    launches, rows, expected = [], [], Counter()
    for launch_id in range(120):
        first_year = rng.choice(boundary_years)
        last_year = first_year + rng.choice([-3, 0, 1, 62, 63, 64, 130])
        years = [
            year
            for year in range(first_year - 70, first_year + 200)
            if rng.random() < 0.99
        ]
        launches.append(
            make_launch(
                launch_id,
                first_year=str(first_year),
                last_year=str(last_year),
                batches="1",
            )
        )
        rows += [(f"p{launch_id}", 42, year, 0.5) for year in years + years[:90]]
        if (
            year_count := sum(first_year <= year <= last_year for year in years)
        ) <= last_year - first_year:
            expected[launch_id, 42, "short", 1, year_count] = 1
    output_rows = [
        ("baseline", launch_id, f"p{launch_id}") for launch_id in range(len(launches))
    ]
    outputs_df = make_df(
        spark, "scenario STRING, launch_id BIGINT, path STRING", output_rows
    )

    discrepancies_df = results.reconcile_runs(
        make_typed_launches_df(spark, *launches),
        outputs_df,
        make_employed_shares_df(spark, rows),
    )
    assert 20 < len(expected) < 100
    assert collect_multiset(discrepancies_df) == expected


def test_duplicate_rows_are_not_counted_as_reruns(spark):
    duplicate_rows = [("a", 1, 2020, 0.5)] * 3
    rerun_rows = [
        ("a", 2, 2020, 0.5),
        ("b", 2, 2020, 0.6),
        ("a", 2, 2021, 0.5),
        ("a", 2, 2021, 0.5),
    ]
    comparison_df = results.compare_reruns(
        make_folders_df(spark, a="s", b="s"),
        make_employed_shares_df(spark, duplicate_rows + rerun_rows),
    )
    assert collect_multiset(
        comparison_df, "run_seed", "folders", "compared_cells", "differing_cells"
    ) == {(2, 2, 1, 1): 1}


def test_policy_effect_pairs_runs_with_baseline_by_seed(spark):
    baseline_rows = [
        ("base", 1, 2020, 0.2),
        ("base", 2, 2020, 0.8),
        ("base", 3, 2020, 0.0),
    ]
    policy_rows = [("new", 1, 2020, 0.3), ("new", 2, 2020, 1.1), ("new", 4, 2020, 9.0)]
    folders_df = make_folders_df(spark, base="baseline", new="policy")
    [effect] = estimates.estimate_policy_effects(
        folders_df, make_employed_shares_df(spark, baseline_rows + policy_rows)
    ).collect()
    assert (effect.pairs, effect.mean_effect, effect.std_error) == pytest.approx(
        (2, 0.2, 0.1)
    )


def test_halving_standard_error_requires_four_times_as_many_seeds(spark):
    rows = [
        ("wide", 1, 2020, 0.0),
        ("wide", 2, 2020, 1.0),
        ("wide", 1, 2021, 0.5),
        ("wide", 2, 2021, 0.6),
    ]
    rows += [
        ("settled", 1, 2020, 0.5),
        ("settled", 2, 2020, 0.5),
        ("single", 1, 2020, 0.5),
    ]
    results_df = make_employed_shares_df(spark, rows).withColumnRenamed(
        "path", "scenario"
    )
    assert collect_multiset(
        estimates.estimate_additional_runs(results_df, target_error=0.25)
    ) == {("wide", 2020, 2, 0.5, 6): 1}
