"""Compare the results of the approximate jobs with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from runledger.definitions import prepend_dependencies
from runledger.operators import storage
from runledger.plans.housekeeping import (
    approx_distinct_files,
    approx_file_size_quantiles,
)
from runledger.plans.operations import approx_batch_time_quantiles
from tests.helpers import run_duckdb_query

EXACT_DISTINCT_FILES_SQL = """
    SELECT scenario, count(DISTINCT root || '/' || rel_path), count(DISTINCT checksum)
    FROM file_inventory WHERE NOT is_dir GROUP BY scenario"""
SIZES_PER_FILE_NAME_SQL = """
    SELECT split_part(rel_path, '/', -1), list(size_bytes ORDER BY size_bytes)
    FROM (SELECT DISTINCT root, rel_path, size_bytes FROM file_inventory WHERE NOT is_dir)
    WHERE size_bytes IS NOT NULL GROUP BY 1"""
SECONDS_PER_BATCH_SIZE_SQL = """-- uses: batch_attempts, accepted_launches
    SELECT (population, runs_per_batch), list(seconds ORDER BY seconds)
    FROM batch_attempts JOIN accepted_launches USING (launch_id)
    WHERE outcome = 'succeeded' AND seconds IS NOT NULL GROUP BY population, runs_per_batch"""


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, sorted_values, probability, slack):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank, "the estimate must be one of the values"
    assert (
        lower_rank / len(sorted_values) <= probability + slack
        and upper_rank / len(sorted_values) >= probability - slack
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        scenario: counts
        for scenario, *counts in run_duckdb_query(EXACT_DISTINCT_FILES_SQL, data_dir)[1]
    }
    estimated = {
        scenario: counts
        for scenario, *counts in approx_distinct_files(spark, data_dir).collect()
    }
    assert estimated == {
        scenario: pytest.approx(counts, rel=0.05, abs=2)
        for scenario, counts in exact.items()
    }


def test_file_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sizes = dict(run_duckdb_query(SIZES_PER_FILE_NAME_SQL, data_dir)[1])
    estimates = approx_file_size_quantiles(spark, data_dir).collect()
    observations = {row.leaf_name: row.observations for row in estimates}
    assert observations == {name: len(sizes[name]) for name in sizes}
    for name, _, *quantiles in estimates:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, sizes[name], probability, slack=0.005)


def test_batch_time_quantile_rank_error_is_within_one_percent(spark, data_dir):
    durations = dict(
        run_duckdb_query(prepend_dependencies(SECONDS_PER_BATCH_SIZE_SQL), data_dir)[1]
    )
    estimates = approx_batch_time_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.batch_count for row in estimates} == {
        key: len(durations[key]) for key in durations
    }
    for row in estimates:
        assert_quantile(row.p50_seconds, durations[row[:2]], 0.5, slack=0.01)
        assert_quantile(row.p95_seconds, durations[row[:2]], 0.95, slack=0.01)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    num_files = 300_000
    inventory_df = spark.range(2 * num_files).selectExpr(
        "'s' AS scenario",
        f"string(id % {num_files}) AS root",
        "'a.csv' AS rel_path",
        "false AS is_dir",
        f"id % {num_files} AS size_bytes",
        "string(id % 50000) AS checksum",
    )
    assert storage.estimate_distinct_files(inventory_df).first()[1:] == pytest.approx(
        (num_files, 50_000), rel=0.05
    )
    quantiles = storage.estimate_file_sizes(inventory_df).first()[2:]
    assert quantiles == pytest.approx(
        (0.5 * num_files, 0.9 * num_files, 0.99 * num_files), abs=0.005 * num_files
    )
