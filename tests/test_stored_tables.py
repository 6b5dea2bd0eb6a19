from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from runledger.definitions import get_sql_definition
from runledger.plans.cataloguing import replace_manifest_table
from runledger.plans.design import merge_scenario_registry
from runledger.sinks.scenario_table import ScenarioTable
from tests import awkward_tables
from tests.helpers import assert_matches_sql, collect_multiset, get_final_plan, make_df
from tests.rows import make_event, make_launch, make_model_folder_rows, make_snapshot

SCORE_SCHEMA = "key BIGINT, score BIGINT"
SCENARIO_LINE_SCHEMA = "scenario STRING, line BIGINT"


def replace(spark, table, lines_by_scenario: dict[str, list[int]]) -> None:
    rows = [
        (scenario, line)
        for scenario, lines in lines_by_scenario.items()
        for line in lines
    ]
    table.replace(
        make_df(spark, SCENARIO_LINE_SCHEMA, rows),
        make_df(spark, "scenario STRING", [(name,) for name in lines_by_scenario]),
    )


def file_sizes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_size for file in folder.rglob("*.parquet")}


@pytest.mark.parametrize("job", [merge_scenario_registry, replace_manifest_table])
def test_bytes_written_scale_with_load_size_not_table_size(spark, tmp_path, job):
    def run_load(name: str, launch_ids: range):
        scenarios = {
            launch_id: f"policy {launch_id % 100_000}" for launch_id in launch_ids
        }
        tables = {
            "launches": [
                make_launch(launch_id, scenario=scenario)
                for launch_id, scenario in scenarios.items()
            ],
            "path_catalog": make_model_folder_rows(),
            "run_events": [
                make_event(launch_id, "finish", launch_id) for launch_id in launch_ids
            ],
            "file_inventory": [
                make_snapshot(n, "after", f"r{n}", scenario=scenarios[n])[0]
                for n in launch_ids
            ],
        }
        return job(
            spark, awkward_tables.write(tables, tmp_path / name), f"{tmp_path}/out"
        )

    run_load("first", range(100_000))
    sizes_before = file_sizes(tmp_path / "out")
    result_df = run_load("second", range(100_000, 100_100))
    sizes_after = file_sizes(tmp_path / "out")
    assert result_df.selectExpr(
        "count(*)", "count_if(launch_id >= 100000)"
    ).first() == (100_000, 100)
    assert sizes_before.items() <= sizes_after.items() and sum(
        sizes_after.values()
    ) < 1.03 * sum(sizes_before.values())


def test_failed_load_preserves_existing_rows(spark, tmp_path):
    table = ScenarioTable(spark, str(tmp_path), SCENARIO_LINE_SCHEMA)
    replace(spark, table, {"a": [1], "b": [2]})
    failing_df = spark.range(4).selectExpr(
        "'a' AS scenario", "if(id = 3, raise_error('stop'), id) AS line"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, make_df(spark, "scenario STRING", [("a",)]))
    assert collect_multiset(table.read()) == Counter([("a", 1), ("b", 2)])
    replace(spark, table, {"a": [3]})
    assert collect_multiset(table.read()) == Counter([("a", 3), ("b", 2)])


def test_replace_preserves_other_scenarios(spark, tmp_path):
    table = ScenarioTable(spark, f"{tmp_path}/t", SCENARIO_LINE_SCHEMA)
    replace(spark, table, {"007": [1, 2], "a/b": [3], " ": [4]})
    replace(spark, table, {"007": [5], " ": []})
    assert collect_multiset(table.read()) == Counter([("007", 5), ("a/b", 3)])
    replace(spark, table, {"007": [], "a/b": []})
    assert table.read().isEmpty()


def test_scenario_filter_is_pushed_down_to_every_scan(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table = ScenarioTable(spark, f"{tmp_path}/t", SCENARIO_LINE_SCHEMA)
    replace(spark, table, {f"s'{i}": [i] for i in range(40)})
    assert collect_multiset(table.read_scenario("s'3")) == Counter([("s'3", 3)])
    plan = get_final_plan(table.read_scenario("s'3"))
    assert plan.count("EqualTo(scenario,s'3)") == plan.count("FileScan") == 2


@pytest.mark.parametrize("job", [merge_scenario_registry, replace_manifest_table])
def test_reload_is_idempotent_with_different_load_boundaries(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path), loads=1)
    reloaded_df = job(spark, awkward_dir, str(tmp_path), loads=3)
    assert_matches_sql(reloaded_df, get_sql_definition(job.__name__), awkward_dir)
