"""Test the skew-resistant primitives against native window functions and brute-force results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from runledger.distributed import graphs, intervals, ordered
from runledger.distributed.duplicates import deduplicate_rows
from runledger.distributed.joins import broadcast_if_small, in_key_range, skew_join
from runledger.distributed.quantiles import describe_groups
from tests.helpers import assert_same_rows, collect_multiset, get_final_plan, make_df

WINDOW_SPEC = "PARTITION BY key ORDER BY id"
NO_AUTOMATIC_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def windows(spark) -> dict[str, ordered.Scan]:
    """Map native window expressions to their equivalent scans."""
    return {
        f"bigint(row_number() OVER ({WINDOW_SPEC}))": ordered.row_number(),
        f"sum(id) OVER ({WINDOW_SPEC})": ordered.running_sum("id"),
        "count(*) OVER (PARTITION BY key)": ordered.group_count(),
        f"max(rare) OVER ({WINDOW_SPEC})": ordered.running_max("rare"),
        f"max(rare) OVER ({WINDOW_SPEC} DESC)": ordered.running_max(
            "rare", backward=True
        ),
        f"min(rare) OVER ({WINDOW_SPEC} DESC)": ordered.running_min(
            "rare", backward=True
        ),
        f"first(id) OVER ({WINDOW_SPEC})": ordered.first_value("id"),
        f"lag(id) OVER ({WINDOW_SPEC})": ordered.lag_value("id"),
        f"lead(id) OVER ({WINDOW_SPEC})": ordered.lead_value("id"),
    }


@pytest.fixture
def skewed(spark, configure):
    """Return 3,000 rows, half with one hot key and a quarter with a null key, using 12 shuffle partitions."""
    configure({"spark.sql.shuffle.partitions": "12"})
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 97) END AS key",
        "if(id % 701 < 4, hash(id), NULL) AS rare",
    )


def max_partition_size(df) -> int:
    return max(collect_multiset(df.select(F.spark_partition_id())).values())


def test_scans_match_native_window_functions(skewed, windows):
    scans = {f"scan_{index}": scan for index, scan in enumerate(windows.values())}
    assert collect_multiset(
        ordered.scan_groups(skewed, ["key"], ["id"], **scans)
    ) == collect_multiset(skewed.selectExpr("*", *windows))


def test_scans_skip_partitions_emptied_by_filter(skewed, windows):
    scans = {f"scan_{index}": scan for index, scan in enumerate(windows.values())}
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["id"]).where(
        F.col("id") % 1400 < 9
    )
    assert collect_multiset(groups.scan(**scans).rows) == collect_multiset(
        skewed.where("id % 1400 < 9").selectExpr("*", *windows)
    )


def test_scan_without_keys_uses_single_group(skewed):
    numbered_df = ordered.scan_groups(skewed, [], ["id"], place=ordered.row_number())
    assert collect_multiset(numbered_df, "id", "place") == Counter(
        (row_id, row_id + 1) for row_id in range(3000)
    )


def test_running_moments_are_numerically_stable_for_large_mean(skewed):
    values_df = skewed.selectExpr("id", "key", "1e4 + id % 7 / 1000 AS value")
    moments_df = ordered.scan_groups(
        values_df, ["key"], ["id"], so_far=ordered.running_moments("value")
    )
    assert_same_rows(
        moments_df.selectExpr(
            "id", "so_far.mean", "sqrt(so_far.m2 / so_far.n)"
        ).collect(),
        values_df.selectExpr(
            "id",
            f"avg(value) OVER ({WINDOW_SPEC})",
            f"stddev_pop(value) OVER ({WINDOW_SPEC})",
        ).collect(),
    )


def test_skewed_group_is_split_across_partitions(skewed):
    assert (
        max_partition_size(ordered.OrderedGroups.of(skewed, ["key"], ["id"]).rows) < 500
    )


@pytest.mark.parametrize("max_listed_rows", [0, 100, 3000])
def test_quantiles_are_exact_for_collected_and_ranked_groups(skewed, max_listed_rows):
    df = skewed.selectExpr(
        "coalesce(key, '') AS key", "id % 13 / 7 AS tied", "rare / 1e6 AS sparse"
    )
    probabilities = {"least": 0.0, "low": 0.025, "median": 0.5, "greatest": 1.0}
    percentiles = [
        F.percentile("value", probability) for probability in probabilities.values()
    ]
    expected_df = (
        df.unpivot("key", ["tied", "sparse"], "measure", "value")
        .dropna()
        .groupBy("key", "measure")
        .agg(F.count("*"), F.avg("value"), F.stddev("value"), *percentiles)
    )
    actual_df = describe_groups(
        df, ["key"], ["tied", "sparse"], probabilities, max_listed_rows
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_key_range_filter_is_pushed_down(spark, tmp_path):
    spark.range(100).write.parquet(f"{tmp_path}/t")
    source_df = spark.read.parquet(f"{tmp_path}/t")
    filtered_df = source_df.where(in_key_range(spark.range(40, 50, 3), "id"))
    assert filtered_df.count() == 10
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in get_final_plan(
        filtered_df
    )
    assert source_df.where(in_key_range(spark.range(0), "id")).isEmpty()


def test_join_to_aggregate_splits_skewed_key(spark, configure):
    configure(
        {
            **NO_AUTOMATIC_BROADCASTS,
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(60_000, numPartitions=8)
    df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 512)")
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(F.hash("*")))
    )


def test_table_is_broadcast_only_when_measured_size_is_small(spark, configure):
    configure(NO_AUTOMATIC_BROADCASTS)
    df, lookup_df = spark.range(100), spark.range(50)
    assert "Broadcast" in get_final_plan(
        skew_join(df, broadcast_if_small(lookup_df), ["id"])
    )
    assert "Broadcast" not in get_final_plan(
        skew_join(df, broadcast_if_small(lookup_df, max_bytes=100), ["id"])
    )


def test_streaming_deduplication_drops_most_duplicates_before_shuffle(spark, tmp_path):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "if(id = 3, 'x', NULL) AS text"
    )
    df.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in")
    writer = deduplicate_rows(stream_df).writeStream.trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress")
    query.awaitTermination()
    assert (
        collect_multiset(spark.read.parquet(f"{tmp_path}/out"))
        == collect_multiset(deduplicate_rows(df))
        == collect_multiset(df.distinct())
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_point_in_interval_joins_match_brute_force(spark):
    rng = random.Random(3)
    lower_bounds = [rng.randrange(-300, 300) for _ in range(150)]
    interval_rows = [
        (rng.choice("ab"), low, low + rng.randrange(2 ** rng.randrange(9)), n)
        for n, low in enumerate(lower_bounds)
    ]
    interval_rows.append(("b", -(2**50), 2**50, -1))
    point_rows = [(key, at) for key in "abc" for at in range(-320, 320)]
    matches = {
        (key, at): [
            n
            for interval_key, low, high, n in interval_rows
            if interval_key == key and low <= at <= high
        ]
        for key, at in point_rows
    }
    points_df = make_df(spark, "key STRING, at BIGINT", point_rows)
    intervals_df = make_df(
        spark, "key STRING, low BIGINT, high BIGINT, n BIGINT", interval_rows
    )

    joined_df = intervals.join_points_to_intervals(points_df, intervals_df, "key")
    assert collect_multiset(joined_df, "key", "at", "n") == Counter(
        (*point, n) for point in point_rows for n in matches[point]
    )
    min_intervals_per_key = min(Counter(key for key, *_ in interval_rows).values())
    for collect_limit in (0, min_intervals_per_key, len(interval_rows)):
        max_value_df = intervals.add_max_interval_value(
            points_df, intervals_df, "key", "n", collect_limit
        )
        assert collect_multiset(max_value_df) == Counter(
            (*point, max(matches[point], default=None)) for point in point_rows
        )
    unique_match_df = intervals.match_unique_interval(
        points_df, intervals_df, "key", ["n"]
    )
    assert collect_multiset(unique_match_df) == Counter(
        (*point, *matches[point]) for point in point_rows if len(matches[point]) == 1
    )


def test_resolves_pointer_chains_and_detects_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(700)]
    cycle_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    resolved_df = graphs.resolve_pointer_chains(
        make_df(spark, "node BIGINT, target BIGINT", chain_edges + cycle_edges)
    )
    assert collect_multiset(
        resolved_df.where("ended"), "node", "target", "hops"
    ) == Counter((n, 700, 700 - n) for n, _ in chain_edges)
    assert collect_multiset(resolved_df.where("NOT ended"), "node") == Counter(
        (node,) for node, _ in cycle_edges
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(-500, 500), 1000)
    chain = nodes[:400]
    ordered_chain = sorted(nodes[400:600])
    star = nodes[600:998]
    pair = nodes[998:]
    edges = [*zip(chain, chain[1:]), *zip(ordered_chain, ordered_chain[1:]), pair, pair]
    edges += [(max(star), node) for node in star if node != max(star)]
    edges_df = make_df(
        spark, "high BIGINT, low BIGINT", [(max(edge), min(edge)) for edge in edges]
    )
    assert collect_multiset(graphs.connected_components(edges_df)) == Counter(
        (node, min(component))
        for component in (chain, ordered_chain, star, pair)
        for node in component
    )
