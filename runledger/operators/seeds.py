"""Track seed usage across launches. Runs with the same seed are not independent replications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.distributed.ordered import (
    OrderedGroups,
    lead_value,
    row_number,
    running_sum,
    scan_groups,
)
from runledger.distributed.ranges import count_up
from runledger.functions.numbers import (
    MAX_BIGINT,
    to_exact_decimal,
    integer_divide,
    sum_or_zero,
)


def get_seed_spans(accepted: DataFrame) -> DataFrame:
    """Filter to launches with at least one planned run and add `last_seed`, capped at `MAX_BIGINT`.

    Runs in a batch use consecutive seeds, so each launch covers one contiguous seed range.
    """
    batches = F.col("batches")
    runs_per_batch = F.col("runs_per_batch")
    last_seed = F.col("starting_seed") + to_exact_decimal(batches) * runs_per_batch - 1
    launches_with_runs = accepted.where((batches > 0) & (runs_per_batch > 0))
    return launches_with_runs.withColumn(
        "last_seed", F.least(last_seed, F.lit(MAX_BIGINT)).cast("bigint")
    )


def get_next_free_seeds(accepted: DataFrame) -> DataFrame:
    """Return each scenario's highest planned seed plus one as `next_seed`, or null on overflow."""
    next_seed = F.try_add(F.max("last_seed"), F.lit(1))
    return (
        get_seed_spans(accepted).groupBy("scenario").agg(next_seed.alias("next_seed"))
    )


def explode_planned_runs(accepted: DataFrame) -> DataFrame:
    """Return one row per planned run, with its batch, position within the batch and seed."""
    run_count = F.col("last_seed") - F.col("starting_seed") + 1
    run_offset = F.col("run_no") - 1
    runs_per_batch = F.col("runs_per_batch")
    return count_up(
        get_seed_spans(accepted), key="launch_id", count=run_count, name="run_no"
    ).select(
        "launch_id",
        (integer_divide(run_offset, runs_per_batch) + 1).alias("batch"),
        (run_offset % runs_per_batch + 1).alias("run"),
        "scenario",
        (F.col("starting_seed") + run_offset).alias("run_seed"),
        "submitted_at",
    )


def number_seed_uses(runs: DataFrame) -> DataFrame:
    """Add `use_no` to planned runs: a 1-based row number per scenario and seed, in submission order."""
    numbered_runs = scan_groups(
        runs,
        ["scenario", "run_seed"],
        ["submitted_at", "launch_id"],
        use_no=row_number(),
    )
    return numbered_runs.drop("submitted_at")


def merge_seed_spans(accepted: DataFrame) -> DataFrame:
    """Merge each scenario's overlapping or adjacent seed ranges and count the reused seeds.

    Uses a sweep line over the range endpoints, so the cost is independent of range length. A
    `boundary` of n lies between seeds n and n + 1; `depth` is the number of ranges covering the
    seeds from there to the next boundary.
    """
    is_start = F.col("side") == "opens"
    depth = F.col("depth")
    boundaries = (
        get_seed_spans(accepted)
        .select(
            "scenario",
            (F.col("starting_seed") - 1).alias("opens"),
            F.col("last_seed").alias("closes"),
        )
        .unpivot("scenario", ["opens", "closes"], "side", "boundary")
        .groupBy("scenario", "boundary")
        .agg(
            F.count_if(is_start).alias("opened"),
            (F.count_if(is_start) - F.count_if(~is_start)).alias("change"),
        )
    )
    is_new_range = depth == F.col("change")
    segments = (
        OrderedGroups.of(boundaries, ["scenario"], ["boundary"])
        .scan(depth=running_sum("change"), next_boundary=lead_value("boundary"))
        .where(depth > 0)
        .scan(range_no=running_sum(is_new_range.cast("int")))
    )
    reused_count = F.when(
        depth > 1, to_exact_decimal(F.col("next_boundary")) - F.col("boundary")
    )
    return (
        segments.rows.groupBy("scenario", "range_no")
        .agg(
            (F.min("boundary") + 1).alias("first_seed"),
            F.max("next_boundary").alias("last_seed"),
            F.sum("opened").alias("launch_count"),
            sum_or_zero(reused_count).try_cast("bigint").alias("reused_seeds"),
        )
        .drop("range_no")
    )
