"""Test manifest, snapshot and storage jobs against hand-computed results."""

from datetime import date

from runledger.plans import cataloguing, housekeeping, steps
from runledger.streaming.cataloguing import stream_first_seen_entries
from tests.helpers import assert_rows, at_hour
from tests.rows import make_event, make_launch, make_snapshot


def finished(*launches: dict) -> dict:
    """Build input tables in which the given launches all finish, in launch ID order."""
    events = [
        make_event(launch["launch_id"], "finish", launch["launch_id"])
        for launch in launches
    ]
    return {"launches": list(launches), "run_events": events}


def test_nested_files_roll_up_to_top_level_entry(run):
    inventory = make_snapshot(1, "before", "r/a", "r/b/c", ".hidden") + make_snapshot(
        1, "after", "r/a"
    )
    assert_rows(
        run(steps.top_level_entries, file_inventory=inventory * 2),
        ("baseline", 1, "before", "r", "m/output/r"),
        ("baseline", 1, "before", ".hidden", "m/output/.hidden"),
        ("baseline", 1, "after", "r", "m/output/r"),
    )


def test_latest_finished_launch_overwrites_manifest_with_ties_broken_by_highest_id(run):
    scenarios = {1: "007", 2: "007", 3: "7", 4: "7"}
    inventory = [
        row
        for n in (1, 2, 3)
        for row in make_snapshot(n, "after", f"r{n}", "r10", scenario=scenarios[n])
    ]
    manifest = run(
        cataloguing.replace_manifest_table,
        launches=[
            make_launch(launch_id, scenario=scenario)
            for launch_id, scenario in scenarios.items()
        ],
        run_events=[
            make_event(1, "finish", 5),
            make_event(2, "finish", 5),
            make_event(3, "finish", 1),
            make_event(4, "finish", 9),
        ],
        file_inventory=inventory,
    )
    assert_rows(manifest, ("007", 1, 2, "m/output/r10"), ("007", 2, 2, "m/output/r2"))


def test_cumulative_manifest_lists_distinct_paths_in_code_point_order(run):
    inventory = (
        make_snapshot(1, "after", "a")
        + make_snapshot(2, "after", "a", "B")
        + make_snapshot(3, "after", "a", scenario="x")
    )
    assert_rows(
        run(cataloguing.cumulative_manifests, file_inventory=inventory * 2),
        ("baseline", 1, "m/output/B", 2, 1),
        ("baseline", 2, "m/output/a", 1, 2),
        ("x", 1, "m/output/a", 3, 1),
    )


def test_flags_entries_excluded_only_by_logs_suffix(run):
    inventory = make_snapshot(
        1,
        "after",
        "catalogs/a",
        "catalogs/b",
        "LOGS",
        "logs_old",
        "old_logs/b",
        size_bytes=4,
    )
    inventory += make_snapshot(1, "after", "logs", is_dir=True) + make_snapshot(
        1, "before", "old_logs/a"
    )
    assert_rows(
        run(cataloguing.excluded_new_entries, file_inventory=inventory * 2),
        ("baseline", 1, "m/output/catalogs", "catalogs", True, 2, 8),
        ("baseline", 1, "m/output/logs", "logs", False, 0, 0),
    )


def test_manifest_line_is_dangling_only_when_all_its_files_are_deleted(run):
    inventory = make_snapshot(1, "after", "a/1", "a/2", "b/1") + make_snapshot(
        2, "before", "a/1", "b/1"
    )
    inventory += make_snapshot(3, "before", "a/2", scenario="other")
    dangling = run(
        cataloguing.dangling_manifest_lines,
        file_inventory=inventory,
        **finished(make_launch(1)),
    )
    assert_rows(dangling, ("baseline", 2, 1, "m/output/b", at_hour(2)))


SHARED_OUTPUT_SNAPSHOTS = [
    *make_snapshot(1, "after", "a/1", "a/2"),
    *make_snapshot(2, "after", "a/1", "b"),
    *make_snapshot(3, "after", "b", scenario="Baseline"),
    *make_snapshot(4, "after", "a/1", root="./m/output"),
]


def test_contested_entries_require_exact_path_match(run):
    contested = run(
        cataloguing.contested_entries, file_inventory=SHARED_OUTPUT_SNAPSHOTS
    )
    assert_rows(contested, ("m/output/a", 2, 1, 1, 2), ("m/output/b", 2, 2, 2, 3))


def test_launches_sharing_outputs_are_grouped_transitively(run):
    groups = run(
        cataloguing.entangled_launch_groups, file_inventory=SHARED_OUTPUT_SNAPSHOTS
    )
    assert_rows(groups, (1, 1, 3, 2, 2), (2, 1, 3, 2, 2), (3, 1, 3, 2, 2))


def test_first_seen_entry_uses_lowest_launch_id_at_earliest_snapshot_time(run):
    inventory = make_snapshot(
        1, "after", "r/a", "logs", listed_at=at_hour(9)
    ) + make_snapshot(3, "before", "r/b")
    inventory += make_snapshot(2, "before", "r/c", listed_at=at_hour(3))
    assert_rows(
        run(stream_first_seen_entries, file_inventory=inventory),
        ("m/output", "r", at_hour(3), at_hour(9), 2),
    )


def test_snapshot_entries_sum_file_sizes_treating_null_as_zero(run):
    inventory = make_snapshot(
        1, "after", "r/a", "plain", size_bytes=5, modified_at=at_hour(1)
    )
    inventory += make_snapshot(1, "after", "r/b", size_bytes=None) + make_snapshot(
        1, "after", "hollow", is_dir=True
    )
    assert_rows(
        run(housekeeping.snapshot_entries, file_inventory=inventory * 2).drop(
            "launch_id", "phase", "root"
        ),
        ("r", True, 2, 5, at_hour(1)),
        ("plain", False, 1, 5, at_hour(1)),
        ("hollow", True, 0, 0, None),
    )


def test_snapshot_diff_ignores_null_metadata_and_unfinished_launches(run):
    inventory = make_snapshot(
        1, "before", "same", "grown", "unknown", "gone"
    ) + make_snapshot(1, "after", "same", "new")
    inventory += make_snapshot(1, "after", "grown", size_bytes=2) + make_snapshot(
        1, "after", "unknown", size_bytes=None
    )
    inventory += make_snapshot(2, "before", "left") + make_snapshot(3, "before", "last")
    assert_rows(
        run(
            housekeeping.snapshot_file_changes,
            file_inventory=inventory,
            run_events=[make_event(3, "finish", 4)],
        ),
        (1, "grown", "changed", 1, 2),
        (1, "gone", "removed", 1, None),
        (1, "new", "added", None, 1),
        (3, "last", "removed", 1, None),
    )


def test_recreated_entry_has_two_lifetimes(run):
    listings = [["a", "b"], ["a", "b"], ["b"], ["a", "b"]]
    inventory = [
        row
        for n, names in enumerate(listings, start=1)
        for row in make_snapshot(n, "before", *names)
    ]
    assert_rows(
        run(housekeeping.entry_lifetimes, file_inventory=inventory).drop("root"),
        ("a", at_hour(1), at_hour(2), 2, at_hour(3)),
        ("a", at_hour(4), at_hour(4), 1, None),
        ("b", at_hour(1), at_hour(4), 4, None),
    )


def test_directory_size_excludes_siblings_with_same_name_prefix(run):
    inventory = make_snapshot(1, "before", "old") + make_snapshot(
        2, "before", "run_10/a", "run_10/csv/b", "top", size_bytes=3
    )
    inventory += make_snapshot(2, "before", "run_1", is_dir=True)
    assert_rows(
        run(housekeeping.directory_sizes, file_inventory=inventory * 2).drop("root"),
        ("", 3, 9),
        ("run_1", 0, 0),
        ("run_10", 2, 6),
        ("run_10/csv", 1, 3),
    )


def test_folder_size_is_forward_filled_on_days_without_snapshot(run):
    inventory = make_snapshot(1, "before", "a", size_bytes=5) + make_snapshot(
        2, "before", "a", size_bytes=7
    )
    inventory += make_snapshot(24, "before", "b", root="n/output") + make_snapshot(
        72, "before", "a", size_bytes=None
    )
    assert_rows(
        run(housekeeping.daily_storage_use, file_inventory=inventory),
        (date(2025, 3, 29), 1, 7, 7),
        (date(2025, 3, 30), 1, 1, 8),
        (date(2025, 4, 1), 1, -7, 1),
    )


def test_classifies_orphaned_outputs_as_superseded_or_never_listed(run):
    inventory = make_snapshot(1, "after", "old/a") + make_snapshot(
        2, "before", "old/a", "stray"
    )
    inventory += make_snapshot(2, "after", "old/a", "old/b", "stray", "new", "logs")
    assert_rows(
        run(
            housekeeping.orphaned_outputs,
            file_inventory=inventory,
            **finished(make_launch(1), make_launch(2)),
        ),
        ("m/output/old", "superseded", 2, 2),
        ("m/output/stray", "never_listed", 1, 1),
    )


def test_ten_largest_added_files_break_ties_by_path(run):
    inventory = make_snapshot(1, "after", *"kjihgfedcba") + make_snapshot(
        2, "after", "k", "old", size_bytes=9
    )
    inventory += make_snapshot(2, "before", "old") + make_snapshot(
        3, "after", "A", size_bytes=None
    )
    assert_rows(
        run(housekeeping.largest_files_per_scenario, file_inventory=inventory).drop(
            "scenario"
        ),
        (1, "m/output/k", 9),
        *(
            (rank, f"m/output/{name}", 1)
            for rank, name in enumerate("abcdefghi", start=2)
        ),
    )


def test_duplicate_files_require_same_checksum_and_same_positive_size(run):
    metadata = {"checksum": "c", "size_bytes": 4}
    inventory = make_snapshot(1, "before", "earlier", **metadata) + make_snapshot(
        2, "before", "b", "a", **metadata
    )
    inventory += make_snapshot(
        3, "before", "a", root="n/output", **metadata
    ) + make_snapshot(2, "before", "x", checksum="c")
    inventory += make_snapshot(
        2, "before", "e", "f", checksum="0", size_bytes=0
    ) + make_snapshot(2, "before", "u", "v")
    duplicates = run(housekeeping.duplicate_output_files, file_inventory=inventory * 2)
    assert_rows(duplicates, ("c", 4, 3, 2, "m/output/a", 8))


def test_file_is_expected_only_if_present_in_majority_of_run_folders(run):
    rel_paths = [
        "1/a",
        "1/b",
        "1/half",
        "2/a",
        "2/b",
        "2/half",
        "3/a",
        "3/half",
        "4/a",
        "5/a",
        "notes/x",
    ]
    inventory = make_snapshot(1, "before", *rel_paths) + make_snapshot(
        1, "before", "3/b", size_bytes=None
    )
    inventory += make_snapshot(1, "before", "4/b", size_bytes=0)
    problems = run(housekeeping.incomplete_run_folders, file_inventory=inventory).drop(
        "root"
    )
    assert_rows(problems, ("4", "b", "empty"), ("5", "b", "missing"))
