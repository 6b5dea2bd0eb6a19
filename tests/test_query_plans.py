"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from runledger.conventions import NUMERIC_SETTINGS
from runledger.jobs import JOBS
from runledger.ledger import Ledger
from runledger.operators.results import join_folder_results
from tests.helpers import get_final_plan


def test_new_outputs_use_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    plan = get_final_plan(Ledger(spark, sample_dir).outputs)
    assert re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\w+", "", plan)) == [
        "launch_id,phase,scenario,root,rel_path"
    ]
    assert re.search(r"PushedFilters: \[[^\]]*In\(phase", plan)
    assert plan.count("Exchange") == 1


def test_jobs_reuse_cached_shared_views(spark, sample_dir):
    with Ledger(spark, sample_dir).shared_views():
        for name in ("contested_entries", "approx_batch_time_quantiles"):
            assert "InMemoryTableScan" in get_final_plan(JOBS[name](spark, sample_dir))
    assert "InMemoryTableScan" not in get_final_plan(
        JOBS["contested_entries"](spark, sample_dir)
    )


def test_shared_views_skip_missing_tables(spark, tmp_path):
    with Ledger(spark, str(tmp_path)).shared_views():
        assert "file_inventory" not in Ledger(spark, str(tmp_path))


def test_filter_does_not_reparse_numeric_settings(spark, sample_dir):
    filtered_df = Ledger(spark, sample_dir).accepted.where(
        "batches > 5 AND population > batches"
    )
    assert get_final_plan(filtered_df).count("regexp_extract") == len(NUMERIC_SETTINGS)


def test_largest_files_applies_partial_group_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(JOBS["largest_files_per_scenario"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_small_folder_table_is_broadcast_joined_before_shuffle(spark, sample_dir):
    ledger = Ledger(spark, sample_dir)
    plan = get_final_plan(join_folder_results(ledger.outputs, ledger["run_results"]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_skewed_result_path_is_split_when_folders_are_not_broadcast(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("runledger.operators.results.broadcast_if_small", lambda df: df)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    path_expr = "string(if(id % 20 > 0, 0, id)) AS path"
    results_df = spark.range(50_000).selectExpr(
        path_expr, "id AS run_seed", "2030 AS sim_year", "1D AS mean_pay"
    )
    folders_df = spark.range(1000).selectExpr("string(id) AS path")
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        join_folder_results(folders_df, results_df, ["mean_pay"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "expand_run_seeds",
        "profile_population_files",
        "parse_console_logs",
        "overlapping_launches",
        "attribute_entries_to_batches",
        "incomplete_run_folders",
        "result_convergence",
        "rerun_reproducibility",
        "shared_folder_periods",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, name
):
    plan = get_final_plan(JOBS[name](spark, sample_dir))
    assert not re.search("EvalPython|CartesianProduct|NestedLoop|SinglePartition", plan)
