"""Test database cleanup, output salvage and recovery for killed or failed launches."""

from collections import Counter

from runledger.plans.cataloguing import salvage_stopped_outputs
from runledger.plans.inputs import plan_database_cleanup
from runledger.plans.operations import failed_launch_recoveries
from tests import awkward_tables
from tests.helpers import at_hour, collect_multiset
from tests.rows import make_event, make_launch, make_model_folder_rows, make_snapshot


def test_cleanup_keeps_databases_in_use_directly_or_via_symlink(spark, tmp_path):
    folders = ["killed", "busy", "shared", "alias", "done"]
    catalog = [
        {"path": f"{name}/input/input.mv.db", "is_dir": False}
        for name in folders
        if name != "alias"
    ]
    start_events = [
        make_event(0, "start", 1),
        make_event(1, "start", 2),
        make_event(3, "start", 9),
    ]
    tables = {
        "launches": [
            make_launch(launch_id, model_path=name)
            for launch_id, name in enumerate(folders)
        ],
        "path_catalog": [
            *catalog,
            {"path": "alias", "is_dir": True, "link_target": "shared"},
        ],
        "run_events": [*start_events, make_event(4, "finish", 50)],
    }
    cleanup_df = plan_database_cleanup(spark, awkward_tables.write(tables, tmp_path))
    expected_actions = {
        "killed": "delete",
        "busy": "keep",
        "shared": "keep",
        "done": "delete",
    }
    assert collect_multiset(cleanup_df, "path", "action") == Counter(
        (f"{name}/input/input.mv.db", action)
        for name, action in expected_actions.items()
    )


def test_salvages_only_output_written_by_successful_batch_with_no_concurrent_batch(
    spark, tmp_path
):
    def make_batch_events(launch_id, batch, start_hour, end_hour, exit_code):
        start_event = make_event(launch_id, "batch_start", start_hour, batch)
        return [
            start_event,
            make_event(launch_id, "batch_exit", end_hour, batch, exit_code),
        ]

    write_hours = {"setup": 0.5, "alone": 1.5, "in_company": 2.5, "half_written": 3.5}
    inventory = [
        make_snapshot(9, "before", f"{name}/a", modified_at=at_hour(hour))[0]
        for name, hour in write_hours.items()
    ]
    events = (
        make_batch_events(1, 1, 1, 2, 0)
        + make_batch_events(1, 2, 2, 3, 0)
        + make_batch_events(1, 3, 3, 4, 137)
    )
    tables = {
        "launches": [make_launch(1), make_launch(2, scenario="other")],
        "path_catalog": make_model_folder_rows(),
        "run_events": events + make_batch_events(2, 1, 2.2, 2.8, 1),
        "file_inventory": inventory,
    }
    salvaged_df = salvage_stopped_outputs(spark, awkward_tables.write(tables, tmp_path))
    assert collect_multiset(salvaged_df) == {
        ("baseline", 1, 1, 42, "m/output/alone", at_hour(1.5)): 1
    }


def test_only_cluster_launches_are_treated_as_killed_after_timeout(run):
    site_actions = {"local": "keep", None: "keep", "cluster": "delete"}
    cleanup_df = run(
        plan_database_cleanup,
        launches=[
            make_launch(launch_id, site=site, model_path=str(site))
            for launch_id, site in enumerate(site_actions)
        ],
        path_catalog=[
            {"path": f"{site}/input/input.mv.db", "is_dir": False}
            for site in site_actions
        ],
        run_events=[
            *(make_event(launch_id, "batch_start", 0, 1) for launch_id in range(3)),
            make_event(9, "start", 49),
        ],
    )
    assert collect_multiset(cleanup_df, "path", "action") == {
        (f"{site}/input/input.mv.db", site_actions[site]): 1 for site in site_actions
    }


def test_salvage_skips_damaged_folders_plain_files_and_empty_folders(run):
    file_attrs = {"modified_at": at_hour(1.5)}
    inventory = make_snapshot(
        9,
        "before",
        "whole/a",
        "whole/b",
        "lacking/a",
        "emptied/a",
        "plain_file",
        **file_attrs,
    )
    inventory += make_snapshot(9, "before", "emptied/b", size_bytes=0, **file_attrs)
    inventory += make_snapshot(9, "before", "hollow", is_dir=True, **file_attrs)
    events = [
        make_event(1, "batch_start", 1, 1),
        make_event(1, "batch_exit", 2, 1, 0),
        make_event(1, "batch_exit", 3, 2, 137),
    ]
    tables = {
        "launches": [make_launch(1)],
        "path_catalog": make_model_folder_rows(),
        "run_events": events,
    }
    assert collect_multiset(
        run(salvage_stopped_outputs, file_inventory=inventory, **tables), "path"
    ) == {("m/output/whole",): 1}


def test_recovery_launch_must_be_submitted_at_or_after_failure(run):
    launches = [
        make_launch(1),
        make_launch(2),
        make_launch(3),
        make_launch(10, batches="5"),
        make_launch(60),
        make_launch(70),
    ]
    events = [
        make_event(1, "setup_exit", 10, exit_code=1),
        make_event(2, "finish", 5),
        make_event(3, "start", 4),
    ]
    events += [
        make_event(10, "finish", 14),
        make_event(60, "finish", 62),
        make_event(70, "batch_exit", 71, 1, 137),
    ]
    recoveries_df = run(
        failed_launch_recoveries,
        launches=launches,
        path_catalog=make_model_folder_rows(),
        run_events=events,
    )
    assert collect_multiset(recoveries_df.drop("scenario")) == Counter(
        [
            (1, "failed", at_hour(10), 10, 4.0, "batches"),
            (3, "killed", at_hour(52), 60, 10.0, ""),
            (70, "failed", at_hour(71), None, None, None),
        ]
    )
