"""Test history, collision, cost and risk reports on small campaigns against hand-computed results."""

from collections import Counter

import pytest

from runledger.plans.cataloguing import manifest_history
from runledger.plans.forecasts import launch_survival
from runledger.plans.inputs import compare_population_files
from runledger.plans.operations import compute_hours_by_fate, shared_folder_periods
from tests.helpers import assert_same_rows, at_hour, collect_multiset
from tests.rows import make_event, make_launch, make_snapshot


def test_manifest_history_includes_launch_that_emptied_manifest(run):
    history = run(
        manifest_history,
        launches=[make_launch(1), make_launch(2), make_launch(3)],
        run_events=[
            make_event(2, "finish", 5),
            make_event(1, "finish", 9),
            make_event(3, "start", 10),
        ],
        file_inventory=make_snapshot(2, "after", "r1/a", "r1/b", "r2", "logs"),
    )
    versions = [
        ("baseline", 1, 2, at_hour(5), at_hour(9), 2, None),
        ("baseline", 2, 1, at_hour(9), None, 0, 2),
    ]
    assert collect_multiset(history) == Counter(versions)


def test_shared_folder_periods_resolve_symlinks_and_ignore_adjacent_launches(run):
    intervals = [("m", 0, 10), ("alias", 2, 4), ("m", 4, 6), ("m", 5, 7)]
    intervals += [("m", 10, 12), ("m", 11, 11), ("n", 0, 9)]
    periods = run(
        shared_folder_periods,
        launches=[
            make_launch(launch_id, model_path=path)
            for launch_id, (path, _, _) in enumerate(intervals)
        ],
        run_events=[
            make_event(launch_id, "start", hour)
            for launch_id, (_, *bounds) in enumerate(intervals)
            for hour in bounds
        ],
        path_catalog=[{"path": "alias", "link_target": "m"}, {"path": "m"}],
    )
    assert collect_multiset(periods) == {("m", at_hour(2), at_hour(7), 4, 3): 1}


def test_merges_thousands_of_concurrent_launches_into_one_period(run):
    launch_ids = range(3000)
    periods = run(
        shared_folder_periods,
        launches=[make_launch(launch_id) for launch_id in launch_ids],
        run_events=[
            make_event(launch_id, "start", launch_id + offset)
            for launch_id in launch_ids
            for offset in (0, 5000)
        ],
    )
    assert collect_multiset(periods) == {
        ("m", at_hour(1), at_hour(7998), 3000, 3000): 1
    }


def test_each_batch_has_exactly_one_outcome(run):
    batches = [
        (1, 1, 1, 0),
        (2, 1, 2, 0),
        (3, 1, 3, 0),
        (3, 2, 4, 137),
        (4, 1, 5, None),
    ]
    events = [
        make_event(1, "finish", 8),
        make_event(2, "finish", 60),
        make_event(3, "batch_start", 5, batch=3),
    ]
    events += [
        make_event(4, "batch_start", 5, batch=2),
        make_event(5, "batch_start", 1, batch=1),
    ]
    for launch_id, batch, hours, exit_code in batches:
        events.append(make_event(launch_id, "batch_start", 0, batch))
        events.append(make_event(launch_id, "batch_exit", hours, batch, exit_code))
    launches = [
        make_launch(1),
        make_launch(2),
        make_launch(3),
        make_launch(4),
        make_launch(5, site="local"),
    ]
    actual = run(compute_hours_by_fate, launches=launches, run_events=events * 2)
    hours_by_outcome = {
        "superseded": 1,
        "published": 2,
        "stranded": 3,
        "failed": 4,
        "killed": 43,
        "running": 59,
    }
    assert collect_multiset(actual.drop("scenario")) == Counter(
        [
            *((outcome, 1, 0, hours) for outcome, hours in hours_by_outcome.items()),
            ("unknown", 2, 1, 5),
        ]
    )


def test_survival_curve_censors_finished_launches(run):
    terminal_events = [
        ("batch_exit", 0.5),
        ("finish", 1.5),
        ("batch_exit", 2.5),
        ("setup_exit", 3.5),
    ]
    events = []
    for launch_id, (kind, hours) in enumerate(terminal_events):
        events += [
            make_event(launch_id, "start", 0),
            make_event(launch_id, kind, hours, exit_code=1),
        ]
    curve = run(
        launch_survival,
        launches=[make_launch(launch_id) for launch_id in range(4)],
        run_events=events,
    )
    expected = [(1, 4, 1, 0.75), (2, 3, 0, 0.75), (3, 2, 1, 0.375), (4, 1, 1, 0.0)]
    assert_same_rows(
        list(
            collect_multiset(
                curve, "hour", "at_risk", "failures", "survival"
            ).elements()
        ),
        expected,
    )


def test_population_file_missing_a_region_has_highest_drift(run):
    # These person records are synthetic.
    regions_by_file = {
        "a": ["North", "South"],
        "b": ["North", "South"] * 50,
        "c": ["North"],
    }
    lines = [
        {
            "file_name": f"population_initial_UK_{name}.csv",
            "line_no": line_no,
            "line": f",,30,F,{region},,,2",
        }
        for name, regions in regions_by_file.items()
        for line_no, region in enumerate(regions, start=1)
    ]
    drift = (
        run(compare_population_files, population_lines=lines)
        .orderBy("source_file")
        .collect()
    )
    assert [row.distance for row in drift if row.trait == "region"] == pytest.approx(
        [1 / 6, 1 / 6, 1 / 3]
    )
    assert {row.distance for row in drift if row.trait != "region"} == {0.0}
