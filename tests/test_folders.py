from collections import Counter

import pytest
from pyarrow import fs

from runledger.plans.campaign import complete_launches, prepare_launches
from runledger.plans.cataloguing import catalog_new_outputs
from tests import awkward_tables
from tests.helpers import collect_multiset, make_df
from tests.rows import make_event, make_launch

ODD_NAMES = [
    ".hidden",
    "_SUCCESS",
    "a b%20+:[c]",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]


@pytest.fixture
def output(tmp_path):
    folder = tmp_path / "out put"
    (folder / "run_1/csv").mkdir(parents=True)
    (folder / "run_1/csv/a.csv").write_text("abc")
    (folder / "empty").mkdir()
    (folder / "broken").symlink_to("nowhere")
    (folder / "loop").symlink_to("loop")
    (folder / "up").symlink_to(folder)
    for name in ODD_NAMES:
        (folder / name).touch()
    return folder


def make_locations_df(spark, **paths):
    return make_df(
        spark,
        "root STRING, location STRING",
        [(root, str(path)) for root, path in paths.items()],
    )


def test_invalid_model_folders_on_disk_are_rejected_without_failing_job(
    spark, output, tmp_path
):
    (output / "run_1/multirun.jar").mkdir()
    expected_errors = {
        f"{output}/empty": "missing_file",
        f"{output}/run_1": "missing_file",
        f"{output}/up": "missing_file",
        "nowhere://host/model": "not_a_directory",
    }
    for name in ("absent", ".hidden", "broken", "loop", "n" * 300, "a\0b"):
        expected_errors[f"{output}/{name}"] = "not_a_directory"
    launches = [
        make_launch(launch_id, model_path=path)
        for launch_id, path in enumerate(expected_errors)
    ]
    data_dir = awkward_tables.write({"launches": launches}, tmp_path / "data")
    assert prepare_launches(spark, data_dir, f"{tmp_path}/out").isEmpty()
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_launches")
    assert collect_multiset(rejected_df, "model_path", "error") == Counter(
        expected_errors.items()
    )


def test_prepare_and_complete_launches_write_manifest_end_to_end(spark, tmp_path):
    model_dir = tmp_path / "model"
    out_dir = tmp_path / "out"
    (model_dir / "output/earlier").mkdir(parents=True)
    (model_dir / "multirun.jar").touch()
    tables = {
        "launches": [
            make_launch(1, model_path=str(model_dir)),
            make_launch(2, scenario="stuck", model_path=str(model_dir)),
        ],
        "run_events": [make_event(1, "finish", 5), make_event(2, "start", 6)],
    }
    data_dir = awkward_tables.write(tables, tmp_path / "data")

    assert prepare_launches(spark, data_dir, str(out_dir)).count() == 2 * 11
    for name in ("run_2", "run_10", "logs", "earlier/more"):
        (model_dir / "output" / name).mkdir()
    complete_launches(spark, data_dir, str(out_dir))

    assert [folder.name for folder in (out_dir / "results").iterdir()] == ["baseline"]
    manifest = (out_dir / "results/baseline/output_dirs.txt").read_text()
    assert manifest == f"{model_dir}/output/run_10\n{model_dir}/output/run_2\n"


def test_relative_model_path_is_preserved_and_rerun_keeps_manifest(spark, tmp_path):
    def prepare():
        prepare_launches(
            spark, data_dir, str(out_dir), base_dir=str(tmp_path / "checkout")
        )

    model_dir = tmp_path / "model"
    out_dir = tmp_path / "out"
    for folder in (model_dir, tmp_path / "checkout"):
        folder.mkdir()
    (model_dir / "multirun.jar").touch()
    tables = {
        "launches": [make_launch(1, scenario="A/B", model_path="../model")],
        "run_events": [make_event(1, "finish", 5)],
    }
    data_dir = awkward_tables.write(tables, tmp_path / "data")

    prepare()
    (model_dir / "output/run_1").mkdir(parents=True)
    complete_launches(spark, data_dir, str(out_dir))
    (model_dir / "output/run_of_another_launch").mkdir()
    prepare()
    lines_df = complete_launches(spark, data_dir, str(out_dir))

    expected = {("A/B", 1, 1, "../model/output/run_1"): 1}
    assert (
        collect_multiset(lines_df)
        == collect_multiset(catalog_new_outputs(spark, str(out_dir)))
        == expected
    )
    folder = (
        spark.read.parquet(f"{out_dir}/manifest_folders")
        .where("scenario = 'A/B'")
        .first()
        .folder
    )
    assert (
        out_dir / "results" / folder / "output_dirs.txt"
    ).read_text() == "../model/output/run_1\n"
