import pytest

from runledger.cli import main
from runledger.jobs import JOBS, STREAMS
from tests import awkward_tables
from tests.rows import make_launch, make_model_folder_rows


def test_list_describes_every_job_and_stream(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert [name for name, _ in entries] == [*JOBS, *STREAMS]


def test_describe_prints_job_description_and_parameters(capsys):
    main(["describe", "youth_employment_at_start"])
    stdout = capsys.readouterr().out
    assert (
        "one row per file and region" in stdout and "youngest=16, oldest=24" in stdout
    )


def test_run_passes_parameter_overrides_to_job(spark, tmp_path):
    # This person record is synthetic.
    lines = [("population_initial_UK_1.csv", 1, "1,1,29,F,North,employed,10,5")]
    data_dir = awkward_tables.write({"population_lines": lines}, tmp_path / "data")
    main(
        [
            "run",
            "youth_employment_at_start",
            "--set",
            "oldest=29",
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/youth_employment_at_start").first().people == 5
    )


def test_run_writes_tables_and_reports_to_output_dir(spark, tmp_path, capsys):
    data_dir = awkward_tables.write(
        {"launches": [make_launch()], "path_catalog": make_model_folder_rows()},
        tmp_path / "data",
    )
    jobs = ["plan_batches", "seed_coverage_ranges"]
    main(["run", *jobs, "--data", data_dir, "--out", str(tmp_path), "--show", "1"])
    assert spark.read.parquet(f"{tmp_path}/batches").count() == 10
    assert spark.read.parquet(f"{tmp_path}/seed_coverage_ranges").first()[:3] == (
        "baseline",
        42,
        51,
    )
    assert "first_seed" in capsys.readouterr().out


def test_watch_processes_available_inbox_files(spark, tmp_path):
    data_dir = awkward_tables.write(
        {"path_catalog": make_model_folder_rows()}, tmp_path / "data"
    )
    (tmp_path / "in").mkdir()
    awkward_tables.write_parquet_file(
        "launches",
        [make_launch(1), make_launch(2, batches="")],
        tmp_path / "in/a.parquet",
    )
    path_args = [
        "--inbox",
        f"{tmp_path}/in",
        "--data",
        data_dir,
        "--out",
        str(tmp_path),
    ]
    main(["watch", "work_list", *path_args, "--export"])
    assert spark.read.parquet(f"{tmp_path}/work_list_export").count() == 10
    assert spark.read.parquet(f"{tmp_path}/work_list").count() == 10
    assert (
        spark.read.parquet(f"{tmp_path}/work_list_quarantine").first().error_field
        == "batches"
    )


@pytest.mark.parametrize(
    "mistake", [["no_such_job"], ["--set", "loads=3"], ["--set", "loads=many"]]
)
def test_rejects_invalid_arguments_before_running_any_job(tmp_path, mistake):
    with pytest.raises(SystemExit):
        main(["run", "plan_batches", *mistake, "--data", "d", "--out", str(tmp_path)])
    assert not list(tmp_path.iterdir())
