import math
import random
from itertools import product
from statistics import fmean

import pytest

from runledger.ledger import Ledger
from runledger.models.launch_models import BatchDuration, FailureRisk
from runledger.operators.reports import is_stopped, get_launch_outcomes
from runledger.plans.analysis import flag_unusual_runs
from runledger.plans.design import resume_stopped_launches
from runledger.plans.forecasts import (
    predict_batch_seconds,
    predict_launch_failure,
    score_waiting_launches,
    split_launches_to_limit,
)
from tests import awkward_tables
from tests.helpers import collect_multiset
from tests.rows import (
    make_event,
    make_launch,
    make_model_folder_rows,
    make_typed_launches_df,
)


def write_launch_history(folder, hours_by_launch: dict[int, float], finished=()) -> str:
    """Write launches with one completed batch each and a population proportional to the launch ID."""
    launches = [
        make_launch(launch_id, population=str(1000 * launch_id))
        for launch_id in hours_by_launch
    ]
    events = [make_event(launch_id, "finish", 99) for launch_id in finished]
    for launch_id, hours in hours_by_launch.items():
        events += [
            make_event(launch_id, "batch_start", 0, 1),
            make_event(launch_id, "batch_exit", hours, 1, exit_code=0),
        ]
    tables = {
        "launches": launches,
        "run_events": events,
        "path_catalog": make_model_folder_rows(),
    }
    return awkward_tables.write(tables, folder)


def test_duration_error_is_below_half_of_constant_baseline(spark, sample_dir):
    holdout_rows = predict_batch_seconds(spark, sample_dir).collect()
    assert len(holdout_rows) > 200 and all(
        row.launch_id % 5 == 0 for row in holdout_rows
    )
    mean_log_seconds = fmean(math.log(row.actual_seconds) for row in holdout_rows)
    baseline_error = fmean(
        abs(math.log(row.actual_seconds) - mean_log_seconds) for row in holdout_rows
    )
    model_error = fmean(
        abs(math.log(row.predicted_seconds / row.actual_seconds))
        for row in holdout_rows
    )
    assert model_error < baseline_error / 2


def test_failure_risk_auc_exceeds_threshold(spark, samples):
    holdout_rows = predict_launch_failure(spark, str(samples / "sf0.1")).collect()
    unfinished_risks = [row.risk for row in holdout_rows if row.unfinished]
    finished_risks = [row.risk for row in holdout_rows if not row.unfinished]
    assert min(len(unfinished_risks), len(finished_risks)) > 100
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos, neg in product(unfinished_risks, finished_risks)
        )
        > 0.7
    )


def test_solver_converges_when_no_launch_reaches_upper_knots(spark, sample_dir):
    ledger = Ledger(spark, sample_dir)
    started_df = ledger.accepted.join(
        get_launch_outcomes(ledger["run_events"]), "launch_id"
    )
    regression = FailureRisk.fit(
        started_df.selectExpr("*", "NOT finished AS unfinished")
    ).fitted.stages[-1]
    assert regression.summary.numIterations < regression.getMaxIter()


@pytest.mark.parametrize("job", [predict_batch_seconds, predict_launch_failure])
def test_holdout_launches_do_not_leak_into_training(spark, tmp_path, job):
    training_hours = {1: 1.0, 2: 2.1, 3: 2.9, 4: 4.2}
    original_df = job(
        spark,
        write_launch_history(
            tmp_path / "one", training_hours | {5: 5.0}, finished=[1, 2, 5]
        ),
    )
    perturbed_df = job(
        spark,
        write_launch_history(
            tmp_path / "other", training_hours | {5: 80.0, 10: 0.1}, finished=[1, 2]
        ),
    )
    assert perturbed_df.where("launch_id = 5").first()[-1] == pytest.approx(
        original_df.first()[-1], rel=1e-9
    )


@pytest.mark.parametrize("job", [predict_batch_seconds, predict_launch_failure])
def test_predictions_are_null_without_training_data(spark, tmp_path, job):
    assert [
        row[-1]
        for row in job(spark, write_launch_history(tmp_path, {5: 1.0})).collect()
    ] == [None]


def test_duration_model_trains_on_single_example(spark, tmp_path):
    scored_df = predict_batch_seconds(
        spark, write_launch_history(tmp_path, {1: 2.0, 5: 1.0})
    )
    assert scored_df.first().predicted_seconds == pytest.approx(7200)


def test_waiting_launches_are_scored_with_saved_models(spark, tmp_path):
    training_dir = write_launch_history(
        tmp_path / "past",
        {launch_id: float(launch_id) for launch_id in range(1, 5)},
        finished=[1, 2],
    )
    for train in (predict_batch_seconds, predict_launch_failure):
        train(spark, training_dir, str(tmp_path))
    waiting_launches = [
        make_launch(batches, population="3000", batches=str(batches))
        for batches in (-1, 10, 20)
    ]
    tables = {
        "launches": [
            *waiting_launches,
            make_launch(30),
            make_launch(31, batches="many"),
        ],
        "run_events": [make_event(30, "start", 0)],
        "path_catalog": make_model_folder_rows(),
    }
    scoring_dir = awkward_tables.write(tables, tmp_path / "today")
    scored_rows = (
        score_waiting_launches(spark, scoring_dir, str(tmp_path))
        .orderBy("launch_id")
        .collect()
    )
    assert [(row.launch_id, row.fits) for row in scored_rows] == [
        (-1, True),
        (10, True),
        (20, False),
    ]
    assert [row.predicted_hours for row in scored_rows] == pytest.approx(
        [0, 30, 60], rel=0.01
    )
    assert all(0 <= row.risk <= 1 for row in scored_rows)


def test_waiting_launches_are_scored_without_saved_models(spark, sample_dir):
    scored_rows = score_waiting_launches(spark, sample_dir).collect()
    assert scored_rows and all(
        row.predicted_hours >= 0 and 0 <= row.risk <= 1 for row in scored_rows
    )


@pytest.mark.parametrize("finished, risk", [([], 1), ([1, 2, 3], 0)])
def test_model_trained_on_single_class_predicts_that_class(
    spark, tmp_path, finished, risk
):
    scored_df = predict_launch_failure(
        spark,
        write_launch_history(tmp_path, dict.fromkeys([1, 2, 3, 5], 1.0), finished),
    )
    assert 0 <= scored_df.first().risk <= 1 and scored_df.first().risk == pytest.approx(
        risk, abs=0.01
    )


@pytest.mark.parametrize(
    "job, model, folder, upper",
    [
        (predict_batch_seconds, BatchDuration, "batch_seconds_model", 1e300),
        (predict_launch_failure, FailureRisk, "failure_risk_model", 1),
    ],
)
def test_saved_model_predictions_are_bounded_for_extreme_inputs(
    spark, awkward_dir, tmp_path, job, model, folder, upper
):
    job(spark, awkward_dir, str(tmp_path))
    extreme_values = product(["0", str(2**63 - 1), str(1 - 2**63)], repeat=4)
    setting_names = ("population", "first_year", "runs_per_batch", "batches")
    launches_df = make_typed_launches_df(
        spark,
        *(
            make_launch(site="moon", **dict(zip(setting_names, row)))
            for row in extreme_values
        ),
    )
    scored_df = model.load(f"{tmp_path}/{folder}").predict(launches_df)
    assert all(0 < row[-1] <= upper for row in scored_df.collect())


def test_only_outlier_runs_are_flagged(spark, tmp_path):
    rng = random.Random(2)

    def make_run_rows(path, years, factor=lambda year: 1):
        level = rng.uniform(0.95, 1.05)
        return [
            (
                path,
                1,
                year,
                0.6 * level * factor(year),
                15 * 1.1 ** (year - 2020) * rng.gauss(1, 0.01),
                0.2,
            )
            for year in years
        ]

    decade = range(2020, 2030)
    results = [
        row for index in range(300) for row in make_run_rows(f"usual_{index}", decade)
    ]
    results += make_run_rows("low", decade, lambda year: 0.6) * 500
    results += make_run_rows("spike", decade, lambda year: 1.5 if year == 2024 else 1)
    results += [
        ("blank", 1, 2020, None, math.nan, math.inf),
        ("lonely", 1, 2099, 0.61, 24.0, 0.2),
    ]
    scored_df = flag_unusual_runs(
        spark, awkward_tables.write({"run_results": results}, tmp_path)
    )

    assert scored_df.count() == 304
    assert collect_multiset(
        scored_df.where("unusual"), "path", "stray_years", "worst_measure"
    ).keys() == {
        ("low", 10, "employed_share"),
        ("spike", 1, "employed_share"),
    }
    assert scored_df.where("path = 'spike'").first().worst_year == 2024
    assert scored_df.where("path = 'blank'").first().score is None


@pytest.mark.parametrize("noise", [0, 0.005])
@pytest.mark.parametrize("reaching_the_end", [5, 99, 100])
def test_sparse_final_year_is_scored_against_trend(
    spark, tmp_path, reaching_the_end, noise
):
    rng = random.Random(3)
    results = [
        (
            f"sound_{index}",
            1,
            year,
            0.6,
            15 * 1.03 ** (year - 2023) * rng.gauss(1, noise),
            0.2,
        )
        for index in range(300)
        for year in range(2023, 2037 if index < reaching_the_end - 1 else 2036)
    ]
    results.append(("stray", 1, 2036, 0.6, 15 * 1.03**6.5, 0.2))
    scored_df = flag_unusual_runs(
        spark, awkward_tables.write({"run_results": results}, tmp_path)
    )
    assert collect_multiset(scored_df.where("unusual"), "path") == {("stray",): 1}


@pytest.mark.parametrize("job", [flag_unusual_runs, split_launches_to_limit])
def test_ml_jobs_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, job):
    assert job(spark, awkward_dir).collect()
    assert not job(spark, empty_dir).collect()
