"""Point-in-interval range joins that avoid a Cartesian product per key.

Each interval is binned on the coarsest grid whose cells are no longer than the interval: `_level` n has
cells of 4^n units, and the interval overlaps at most five of them. Each point probes its own cell on every
level that its key uses. This handles any mix of short and long intervals, with no cell size to tune.

Intervals have the bigint columns `low` and `high`, both inclusive, with `low <= high`. Points
have the bigint column `at`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import broadcast_if_small, find_hot_keys, skew_join
from runledger.distributed.ordered import running_max, running_sum, scan_groups
from runledger.functions.numbers import to_exact_decimal
from runledger.session import checkpoint

MAX_COLLECTED_INTERVALS = 1000

# Sort order for events with the same timestamp: interval starts, then points, then interval ends.
_OPENS, _POINT, _CLOSES = 0, 1, 2


def join_points_to_intervals(
    points: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Join each point to every interval with the same `key` that contains it."""
    return (
        skew_join(
            _explode_points_to_levels(points, intervals, key),
            _explode_intervals_to_cells(intervals),
            [key, "_level", "_cell"],
        )
        .where(F.col("at").between(F.col("low"), F.col("high")))
        .drop("_level", "_cell")
    )


def add_max_interval_value(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    value: str,
    max_collected: int = MAX_COLLECTED_INTERVALS,
) -> DataFrame:
    """Add to each point the maximum `value` of the intervals that contain it, or null if there are none.

    `points` must be distinct. Intervals are first counted per key. Keys with at most `max_collected` have
    theirs collected into an array, which needs a single join. Only hot keys use the grid and sweep line.
    """
    intervals = checkpoint(intervals)
    hot_keys = find_hot_keys(intervals, [key], max_collected)
    if hot_keys.isEmpty():
        return _max_from_arrays(points, intervals, key, value)
    inputs = checkpoint(points), intervals
    regular_df = _max_from_arrays(
        *(skew_join(df, hot_keys, [key], "left_anti") for df in inputs), key, value
    )
    skewed_df = _max_from_sweep(
        *(skew_join(df, hot_keys, [key], "left_semi") for df in inputs), key, value
    )
    return regular_df.unionByName(skewed_df)


def match_unique_interval(
    points: DataFrame, intervals: DataFrame, key: str, ids: Sequence[str]
) -> DataFrame:
    """Keep the points contained in exactly one interval, and add that interval's bigint `ids`.

    Runs a sweep line over each key, adding an interval's ids at its start and subtracting them at its
    end. When exactly one interval is open, the running sums equal its ids. No grid is needed.
    """
    endpoints = intervals.unpivot([key, *ids], ["low", "high"], "_end", "at")
    is_start = F.col("_end") == "low"
    sign = F.when(is_start, 1).when(~is_start, -1).otherwise(0)
    role = F.when(is_start, _OPENS).when(~is_start, _CLOSES).otherwise(_POINT)
    id_sums = {
        f"_{name}": running_sum(sign * to_exact_decimal(F.coalesce(name, F.lit(0))))
        for name in ids
    }
    scanned_df = scan_groups(
        points.unionByName(endpoints, allowMissingColumns=True).withColumn(
            "_role", role
        ),
        keys=[key],
        order=["at", "_role", *ids, *_tie_breaker_columns(points, key)],
        _open=running_sum(sign),
        **id_sums,
    )
    matched_df = scanned_df.where((F.col("_role") == _POINT) & (F.col("_open") == 1))
    return matched_df.select(
        *points.columns, *(F.col(f"_{name}").cast("bigint").alias(name) for name in ids)
    )


def _max_from_arrays(
    points: DataFrame, intervals: DataFrame, key: str, value: str
) -> DataFrame:
    arrays_df = intervals.groupBy(key).agg(
        F.collect_list(F.struct("low", "high", value)).alias("_intervals")
    )
    matches = F.filter(
        "_intervals",
        lambda interval: F.col("at").between(interval["low"], interval["high"]),
    )
    max_value = F.array_max(matches[value]).alias(value)
    return skew_join(points, arrays_df, [key], "left").select(
        *points.columns, max_value
    )


def _max_from_sweep(
    points: DataFrame, intervals: DataFrame, key: str, value: str
) -> DataFrame:
    """Compute each point's maximum without building point-interval pairs, however many intervals overlap.

    Within a cell, an interval either extends to the cell's end and covers every point from its
    `low` onward, or extends from the cell's start and covers every point up to its `high`. One
    running maximum in each direction therefore gives the result for every point in the cell.
    """
    reaches_cell_end = _cell_index(F.col("high") + 1) > F.col("_cell")
    endpoints = _explode_intervals_to_cells(intervals).select(
        key,
        "_level",
        "_cell",
        F.when(reaches_cell_end, F.col("low")).otherwise(F.col("high")).alias("at"),
        F.when(reaches_cell_end, _OPENS).otherwise(_CLOSES).alias("_role"),
        F.col(value).alias("_candidate"),
    )
    probes = _explode_points_to_levels(points, intervals, key).withColumn(
        "_role", F.lit(_POINT)
    )
    role = F.col("_role")
    candidate = F.col("_candidate")
    scanned_df = scan_groups(
        probes.unionByName(endpoints, allowMissingColumns=True),
        keys=[key, "_level", "_cell"],
        order=["at", "_role", "_candidate", *_tie_breaker_columns(points, key)],
        _opened=running_max(F.when(role == _OPENS, candidate)),
        _closing=running_max(F.when(role == _CLOSES, candidate), backward=True),
    )
    return (
        scanned_df.where(role == _POINT)
        .groupBy(*points.columns)
        .agg(F.max(F.greatest("_opened", "_closing")).alias(value))
    )


def _tie_breaker_columns(points: DataFrame, key: str) -> list[str]:
    """Return the extra sort columns that let points with the same timestamp be split across tasks."""
    return [column for column in points.columns if column not in (key, "at")]


def _grid_level() -> Column:
    """Return an interval's grid level, which is floor(log4(length))."""
    bit_length = F.length(F.bin(F.col("high") - F.col("low") + 1))
    return F.shiftright(bit_length - 1, 1)


def _cell_index(timestamp: Column | str) -> Column:
    return F.call_function("shiftright", timestamp, 2 * F.col("_level"))


def _explode_intervals_to_cells(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per cell that it overlaps on its grid level."""
    cells = F.sequence(_cell_index("low"), _cell_index("high"))
    return intervals.withColumn("_level", _grid_level()).withColumn(
        "_cell", F.explode(cells)
    )


def _explode_points_to_levels(
    points: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Explode each point into one row per grid level of its key (at most 32), or one row with nulls if none."""
    levels = intervals.groupBy(key).agg(F.collect_set(_grid_level()).alias("_level"))
    return (
        skew_join(points, broadcast_if_small(levels), [key], "left")
        .withColumn("_level", F.explode_outer("_level"))
        .withColumn("_cell", _cell_index("at"))
    )
