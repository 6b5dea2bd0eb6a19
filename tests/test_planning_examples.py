"""Test settings, batches, seeds and model folders against hand-computed examples."""

from runledger.plans import design, inputs
from tests.awkward_tables import HEADER
from tests.helpers import assert_rows, at_hour
from tests.rows import make_event, make_launch, make_model_folder_rows

POPULATIONS = "input/InitialPopulations"


def test_audit_reports_every_setting_issue(run):
    numeric_settings = {
        "first_year": "5.9",
        "last_year": "1d",
        "population": "2.5e4",
        "starting_seed": str(2**53 + 1),
    }
    launches = [
        make_launch(1, scenario="", batches=None, **numeric_settings),
        make_launch(2, scenario=" ", batches="1_000"),
    ]
    assert_rows(
        run(design.audit_scenario_fields, launches=launches),
        (1, "scenario", "missing", "", None),
        (1, "first_year", "truncated", "5.9", 5),
        (1, "last_year", "invalid", "1d", None),
        (1, "starting_seed", "imprecise", "9007199254740993", 2**53),
        (1, "batches", "missing", None, None),
    )


def test_registry_keeps_latest_accepted_launch_and_breaks_ties_by_highest_id(run):
    launches = [
        make_launch(1),
        make_launch(2, submitted_at=at_hour(3), batches="2"),
        make_launch(3, batches="3"),
    ]
    launches += [make_launch(4, batches="many"), make_launch(5, scenario="Baseline")]
    registry_df = run(
        design.merge_scenario_registry,
        launches=launches,
        path_catalog=make_model_folder_rows(),
    )
    assert_rows(
        registry_df.select(
            "scenario", "launch_id", "submitted_at", "first_submitted_at", "batches"
        ),
        ("baseline", 3, at_hour(3), at_hour(1), 3),
        ("Baseline", 5, at_hour(5), at_hour(5), 10),
    )


def test_reverting_settings_creates_new_version_but_reformatting_does_not(run):
    launches = [
        make_launch(1),
        make_launch(2, population="2.5e3"),
        make_launch(3, last_year="2040", batches="1"),
    ]
    launches.append(make_launch(4, submitted_at=at_hour(3)))
    assert_rows(
        run(
            design.scenario_setting_history,
            launches=launches,
            path_catalog=make_model_folder_rows(),
        ),
        ("baseline", 1, 1, at_hour(1), at_hour(3), 2, ""),
        ("baseline", 2, 3, at_hour(3), at_hour(3), 1, "last_year,batches"),
        ("baseline", 3, 4, at_hour(3), None, 1, "last_year,batches"),
    )


def test_seed_uses_are_numbered_in_submission_order_per_scenario(run):
    launches = [
        make_launch(1, runs_per_batch="2", batches="1"),
        make_launch(2, submitted_at=at_hour(0), starting_seed="43", batches="2"),
        make_launch(3, scenario="other", batches="1"),
        make_launch(4, runs_per_batch="0"),
    ]
    assert_rows(
        run(
            design.expand_run_seeds,
            launches=launches,
            path_catalog=make_model_folder_rows(),
        ),
        (1, 1, 1, "baseline", 42, 1),
        (1, 1, 2, "baseline", 43, 2),
        (2, 1, 1, "baseline", 43, 1),
        (2, 2, 1, "baseline", 44, 1),
        (3, 1, 1, "other", 42, 1),
    )


def test_detects_duplicate_batches_within_and_across_launches(run):
    launches = [
        make_launch(1, batches="2"),
        make_launch(2, starting_seed="43", runs_per_batch="0", batches="2"),
    ]
    launches += [
        make_launch(3, starting_seed="43", batches="2"),
        make_launch(4, population="9"),
    ]
    assert_rows(
        run(
            design.duplicate_batches,
            launches=launches,
            path_catalog=make_model_folder_rows(),
        ),
        (2, 2, "baseline", 43, 2, 1, 1),
        (3, 1, "baseline", 43, 1, 2, 1),
    )


def test_batches_pair_with_baseline_as_of_submission_time_inclusive(run):
    launches = [
        make_launch(1, batches="2"),
        make_launch(2, scenario="policy", batches="3"),
        make_launch(4),
    ]
    launches.append(
        make_launch(3, submitted_at=at_hour(2), starting_seed="43", batches="1")
    )
    assert_rows(
        run(
            design.pair_batches_with_baseline,
            launches=launches,
            path_catalog=make_model_folder_rows(),
        ),
        (2, 1, "policy", 42, 1, 1),
        (2, 2, "policy", 43, 3, 1),
        (2, 3, "policy", 44, None, None),
    )


def test_workload_totals_roll_up_and_clamp_negative_settings_to_zero(run):
    launches = [
        make_launch(1, runs_per_batch="2"),
        make_launch(2, batches="-5"),
        make_launch(3, site=None, last_year="2000"),
    ]
    assert_rows(
        run(
            design.planned_workload_totals,
            launches=launches,
            path_catalog=make_model_folder_rows(),
        ),
        ("scenario", "cluster", "baseline", 2, 10.0, 20.0, 700_000.0),
        ("scenario", "unknown", "baseline", 1, 10.0, 10.0, 0.0),
        ("site", "cluster", "", 2, 10.0, 20.0, 700_000.0),
        ("site", "unknown", "", 1, 10.0, 10.0, 0.0),
        ("all", "", "", 3, 20.0, 30.0, 700_000.0),
    )


def test_resume_skips_only_batches_with_successful_exit(run):
    batch_exits = [(1, 137), (1, 0), (2, 1), (3, None)]
    events = [make_event(1, "batch_exit", 1, *batch_exit) for batch_exit in batch_exits]
    events += [make_event(1, "batch_start", 2, batch=4), make_event(2, "finish", 3)]
    launches = [make_launch(1, batches="5"), make_launch(2), make_launch(3)]
    assert_rows(
        run(
            design.resume_stopped_launches,
            launches=launches,
            path_catalog=make_model_folder_rows(),
            run_events=events,
        ),
        (1, 2, "baseline", 43, "failed"),
        (1, 3, "baseline", 44, "interrupted"),
        (1, 4, "baseline", 45, "interrupted"),
        (1, 5, "baseline", 46, "not_reached"),
    )


def test_staging_keeps_existing_file_only_when_checksum_matches(run):
    population_path = f"{POPULATIONS}/population_initial_UK_.csv"
    master_files = [
        ("multirun.jar", False, 5, "x"),
        ("singlerun.jar", False, 6, None),
        (population_path, False, 7, "y"),
    ]
    master_files += [
        ("Multirun.jar", False, 1, "z"),
        (f"{POPULATIONS}/population_initial_UK_a/b.csv", False, 1, "z"),
    ]
    catalog = [("m", True, None, None, None), ("n", True, None, None, None)]
    catalog += [
        ("m/multirun.jar", False, 5, "x", None),
        ("m/singlerun.jar", False, 6, None, None),
    ]
    catalog += [
        (f"n/{POPULATIONS}", True, None, None, None),
        ("n/multirun.jar", True, None, None, None),
    ]
    launches = [
        make_launch(1),
        make_launch(2),
        make_launch(3, model_path="n"),
        make_launch(4, model_path="absent"),
    ]
    assert_rows(
        run(
            inputs.stage_model_inputs,
            launches=launches,
            master_files=master_files,
            path_catalog=catalog * 2,
        ),
        ("m", "multirun.jar", "keep", 0),
        ("m", "singlerun.jar", "replace", 6),
        ("m", population_path, "blocked", 0),
        ("n", "multirun.jar", "blocked", 0),
        ("n", "singlerun.jar", "create", 6),
        ("n", population_path, "create", 7),
    )


def test_model_folders_are_matched_literally_and_counted_regardless_of_errors(run):
    catalog = [
        *make_model_folder_rows("m[1]"),
        {"path": "m1", "is_dir": True},
        {"path": "m1/multirun.jar", "is_dir": True},
    ]
    file_sizes = {
        f"m[1]/{POPULATIONS}/population_initial_UK_{suffix}": 1
        for suffix in ("1.csv", ".csv", "1.CSV")
    }
    file_sizes |= {"gone/input/input.mv.db": 70, "gone/input/input.mv.db.lock": None}
    catalog += [
        {"path": path, "is_dir": False, "size_bytes": size}
        for path, size in file_sizes.items()
    ]
    launches = [
        make_launch(launch_id, model_path=path)
        for launch_id, path in enumerate(["m[1]", "m[1]", "m1", "gone", "", None])
    ]
    assert_rows(
        run(inputs.check_model_folders, launches=launches, path_catalog=catalog * 2),
        ("m[1]", 2, None, 2, 0),
        ("m1", 1, "missing_file", 0, 0),
        ("gone", 1, "not_a_directory", 0, 70),
    )


def test_symlinks_are_classified_as_resolved_dangling_or_loop(run):
    targets = {
        "a": "b",
        "b": "real",
        "real": None,
        "broken": "nowhere",
        "self": "self",
        "into": "self",
    }
    catalog = [
        {"path": path, "link_target": target} for path, target in targets.items()
    ]
    assert_rows(
        run(inputs.resolve_path_links, path_catalog=catalog * 2),
        ("a", "resolved", "real", 2),
        ("b", "resolved", "real", 1),
        ("broken", "dangling", "nowhere", 1),
        ("self", "loop", None, None),
        ("into", "loop", None, None),
    )


def test_duplicate_person_ids_conflict_only_when_parsed_records_differ(run):
    # Synthetic person records; the last line is intentionally malformed.
    lines = [
        HEADER,
        "1,1,30,F,,,,2",
        '01,1,30,"F",,,,2.0',
        "2,1,30,F,,,,",
        "2,2,31,F,,,,1",
        ",3,,,,,,",
        "",
        "1,2",
    ]
    rows = [
        ("population_initial_UK_1.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    rows += [("population_initial_UK_2.csv", 1, HEADER), ("other.csv", 1, lines[1])]
    assert_rows(
        run(inputs.profile_population_files, population_lines=rows),
        ("population_initial_UK_1.csv", 5, 1, 2, 3, 1, 2, 1, 5.0),
        ("population_initial_UK_2.csv", 0, 0, 0, 0, 0, 0, 0, 0.0),
    )
