from collections import Counter
from pathlib import Path

import pytest
from pyarrow import fs

from runledger.operators import manifests
from runledger.plans import campaign, cataloguing
from tests import awkward_tables
from tests.helpers import collect_multiset, make_df
from tests.rows import make_event, make_launch, make_model_folder_rows, make_snapshot


def write_data_folder(
    folder: Path,
    entries_by_scenario: dict[str, list[str]],
    unfinished: tuple[str, ...] = (),
) -> str:
    """Write a data folder with one launch per scenario and the given entries as its new outputs."""
    tables = {
        "launches": [],
        "run_events": [],
        "file_inventory": [],
        "path_catalog": make_model_folder_rows(),
    }
    for launch_id, (scenario, names) in enumerate(entries_by_scenario.items()):
        tables["launches"].append(make_launch(launch_id, scenario=scenario))
        tables["run_events"].append(
            make_event(launch_id, "start" if scenario in unfinished else "finish", 1)
        )
        tables["file_inventory"] += make_snapshot(
            launch_id, "after", *names, scenario=scenario
        )
    return awkward_tables.write(tables, folder)


def read_files_recursively(folder: Path) -> dict[str, str]:
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_new_entries_are_listed_in_code_point_order_without_logs(spark, tmp_path):
    expected_names = [
        ".hidden",
        "LOGS",
        "logs_old",
        "notes.txt",
        "run_10",
        "run_2",
        "～",
        "📈",
    ]
    after_paths = [
        *expected_names[::-1],
        "run_2/a/b",
        "run_1/old",
        "run_1/new",
        "logs/a",
        "run_logs/a",
        "catalogs",
    ]
    inventory = make_snapshot(1, "before", "run_1/old", "gone/a") + make_snapshot(
        1, "after", *after_paths
    )
    data_dir = awkward_tables.write({"file_inventory": inventory}, tmp_path)
    lines_df = cataloguing.catalog_new_outputs(spark, data_dir)
    assert collect_multiset(lines_df, "line_no", "path") == Counter(
        enumerate((f"m/output/{name}" for name in expected_names), 1)
    )


@pytest.mark.parametrize("job", [cataloguing.publish_manifests, campaign.run_scenarios])
def test_publishing_overwrites_only_finished_scenarios(spark, tmp_path, job):
    first_entries = {
        name: ["r2", "r1"] for name in ("replaced", "emptied", "failed", "absent")
    }
    second_entries = {"replaced": ["r3"], "emptied": [], "failed": ["r4"]}
    job(spark, write_data_folder(tmp_path / "first", first_entries), str(tmp_path))
    job(
        spark,
        write_data_folder(tmp_path / "second", second_entries, unfinished=("failed",)),
        str(tmp_path),
    )
    assert read_files_recursively(tmp_path / "results") == {
        "replaced/output_dirs.txt": "m/output/r3\n",
        "emptied/output_dirs.txt": "",
        "failed/output_dirs.txt": "m/output/r1\nm/output/r2\n",
        "absent/output_dirs.txt": "m/output/r1\nm/output/r2\n",
    }


def test_each_scenario_gets_unique_folder_under_results(spark, tmp_path):
    names = [
        "007",
        "7",
        "a/b",
        "a-b",
        "a%2Fb",
        "../up",
        "..",
        " ",
        "  ",
        "base",
        "Base",
        "_x",
        "試" * 170,
    ]
    data_dir = write_data_folder(
        tmp_path / "data", {name: [f"r{index}"] for index, name in enumerate(names)}
    )
    published_df = cataloguing.publish_manifests(spark, data_dir, str(tmp_path / "out"))
    assert collect_multiset(published_df, "scenario", "manifest") == Counter(
        (name, f"m/output/r{index}\n") for index, name in enumerate(names)
    )
    paths = [Path(path) for path in read_files_recursively(tmp_path / "out")]
    assert {path.parent.parent for path in paths} == {Path("results")}
    assert len({path.parent.name.casefold() for path in paths}) == len(names)


def test_rerun_after_interruption_is_idempotent(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    data_dir = write_data_folder(tmp_path / "data", {"a": ["r1"], "": []})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(campaign, "write_manifest_files", raise_interrupted)
        campaign.run_scenarios(spark, data_dir, str(tmp_path))
    status_df = campaign.run_scenarios(spark, data_dir, str(tmp_path))
    assert collect_multiset(status_df) == Counter(
        [(0, "a", "finished", 10, 1, True), (1, "", "rejected", None, None, False)]
    )
    assert spark.read.parquet(f"{tmp_path}/batches").count() == 10
    assert spark.read.parquet(f"{tmp_path}/rejected_launches").count() == 1
    assert read_files_recursively(tmp_path / "results") == {
        "a/output_dirs.txt": "m/output/r1\n"
    }


def test_manifests_are_rendered_in_ordered_parts(spark):
    rows = [("a", line_no, f"p{line_no}") for line_no in (3, 1, 2)]
    lines_df = make_df(spark, "scenario STRING, line_no BIGINT, path STRING", rows)
    parts_df = manifests.render_manifests(
        lines_df, make_df(spark, "scenario STRING", [("a",), ("idle",)]), 2
    )
    assert collect_multiset(parts_df) == Counter(
        [("a", 1, "p1\np2\n"), ("a", 2, "p3\n"), ("idle", 1, "")]
    )
