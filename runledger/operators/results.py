"""Join simulation results to launches and scenarios by output path, their only shared key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.conventions import MEASURES
from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.functions.numbers import to_exact_decimal, finite_or_null, sum_or_zero
from runledger.operators.entries import LAUNCH_KEYS
from runledger.operators.seeds import explode_planned_runs
from runledger.session import checkpoint

# Runs that share these settings and a seed draw the same random numbers.
RUN_DESIGN = ("model_path", "population", "first_year")

# Years are packed into bigint bitmasks, 2^6 years per mask.
_YEAR_BITS = 6


def clean_results(results: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Select the keys and `measures`, replace NaN and infinite values with null, and deduplicate."""
    return _nullify_non_finite(results, measures).distinct()


def join_folder_results(
    folders: DataFrame, results: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Join the distinct rows of `folders` to the cleaned results on `path`.

    Deduplication runs after the join, so it never shuffles the results of unmatched folders.
    """
    return skew_join(
        _nullify_non_finite(results, measures), broadcast_if_small(folders), ["path"]
    ).distinct()


def get_uncontested_folders(accepted: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each output `path` with the scenario and run design of the accepted launch that wrote it.

    Folders claimed by multiple launches are excluded because their ownership is ambiguous.
    """
    owners = accepted.select(
        *LAUNCH_KEYS, F.struct("scenario", *RUN_DESIGN).alias("owner")
    )
    has_single_owner = F.min("launch_id") == F.max("launch_id")
    return (
        skew_join(outputs, owners, LAUNCH_KEYS, "left")
        .groupBy("path")
        .agg(F.when(has_single_owner, F.max("owner")).alias("owner"))
        .where(F.isnotnull("owner"))
        .select("path", "owner.*")
    )


def reconcile_runs(
    accepted: DataFrame, outputs: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each launch's run seeds that are missing, unplanned, duplicated or lack some planned years."""
    folder_count = F.col("folders")
    planned = explode_planned_runs(accepted).select(
        "launch_id", "run_seed", F.lit(True).alias("is_planned")
    )
    finding = (
        F.when(folder_count == 0, "missing")
        .when(F.isnull("is_planned"), "unplanned")
        .when(folder_count > 1, "repeated")
        .when(
            F.col("years_found")
            <= to_exact_decimal(F.col("last_year")) - F.col("first_year"),
            "short",
        )
    )
    return (
        planned.join(
            _count_delivered_runs(accepted, outputs, results),
            ["launch_id", "run_seed"],
            "full",
        )
        .fillna({"folders": 0, "years_found": 0})
        .select(
            "launch_id", "run_seed", finding.alias("finding"), "folders", "years_found"
        )
        .where(F.isnotnull("finding"))
    )


def compare_reruns(folders: DataFrame, results: DataFrame) -> DataFrame:
    """Check whether runs found in multiple folders from `get_uncontested_folders` have identical values.

    A cell is a (year, measure) pair and is compared if at least two folders have a value for it. Most
    runs appear in a single folder and are filtered out before any measure is read. The rest are
    compared using only min and max, so duplicate rows do not affect the result.
    """

    def flag_multiple_values(value: Column) -> Column:
        return F.when(F.min(value) < F.max(value), 1).otherwise(0)

    run_keys = ["scenario", *RUN_DESIGN, "run_seed"]
    run_folders = skew_join(
        results.select("path", "run_seed").distinct(), folders, ["path"]
    )
    run_folders = checkpoint(
        run_folders.withColumn("folder_no", F.monotonically_increasing_id())
    )
    repeated_runs = (
        run_folders.groupBy(*run_keys)
        .agg(F.count("*").alias("folders"))
        .where(F.col("folders") > 1)
    )
    reruns = broadcast_if_small(skew_join(run_folders, repeated_runs, run_keys))

    values = [finite_or_null(F.col(measure)) for measure in MEASURES]
    compared_count = sum(
        flag_multiple_values(F.when(value.isNotNull(), F.col("folder_no")))
        for value in values
    )
    return (
        skew_join(results, reruns, ["path", "run_seed"])
        .groupBy(*run_keys, "folders", "sim_year")
        .agg(
            compared_count.alias("compared"),
            sum(map(flag_multiple_values, values)).alias("differing"),
        )
        .groupBy(*run_keys, "folders")
        .agg(
            F.sum("compared").alias("compared_cells"),
            F.sum("differing").alias("differing_cells"),
        )
        .withColumn(
            "reproducible",
            F.when(F.col("compared_cells") > 0, F.col("differing_cells") == 0),
        )
    )


def _count_delivered_runs(
    accepted: DataFrame, outputs: DataFrame, results: DataFrame
) -> DataFrame:
    """Count the output `folders` and the planned years found in them, per launch and seed.

    Years are packed into bitmasks during partial aggregation, so about one row per run is
    shuffled instead of one per year. Only years within the launch's year range are counted.
    """
    year = F.col("sim_year")
    first_year = F.col("first_year")
    last_year = F.col("last_year")
    year_masks = results.groupBy(
        "path", "run_seed", _year_mask_index(year).alias("block")
    ).agg(F.bit_or(_shift_to_year_bit(1, year)).alias("years"))
    block, full_mask = F.col("block"), F.lit(-1)
    start_mask = F.when(
        block == _year_mask_index(first_year), _shift_to_year_bit(-1, first_year)
    ).otherwise(full_mask)
    end_mask = F.when(
        block == _year_mask_index(last_year),
        F.bitwise_not(_shift_to_year_bit(-2, last_year)),
    ).otherwise(full_mask)
    planned_years = F.when(
        block.between(_year_mask_index(first_year), _year_mask_index(last_year)),
        F.col("years").bitwiseAND(start_mask).bitwiseAND(end_mask),
    )
    run_keys = ["launch_id", "run_seed", "first_year", "last_year"]
    year_ranges = skew_join(
        outputs, accepted.select(*LAUNCH_KEYS, first_year, last_year), LAUNCH_KEYS
    )
    return (
        skew_join(year_masks, year_ranges, ["path"])
        .withColumn("years", planned_years)
        .groupingSets(
            [[*run_keys, "block"], [*run_keys, "path"]], *run_keys, "block", "path"
        )
        .agg(F.bit_count(F.bit_or("years")).alias("year_count"))
        .groupBy(*run_keys)
        .agg(
            F.count("path").alias("folders"),
            sum_or_zero(F.when(F.isnull("path"), F.col("year_count"))).alias(
                "years_found"
            ),
        )
    )


def _year_mask_index(year: Column) -> Column:
    """Return the index of the bitmask that contains `year`."""
    return F.shiftright(year, _YEAR_BITS)


def _shift_to_year_bit(bits: int, year: Column) -> Column:
    """Left-shift `bits` by the year's offset within its bitmask."""
    bit_offset = F.pmod(year, F.lit(2**_YEAR_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), bit_offset)


def _nullify_non_finite(results: DataFrame, measures: Sequence[str]) -> DataFrame:
    values = (finite_or_null(F.col(measure)).alias(measure) for measure in measures)
    return results.select("path", "run_seed", "sim_year", *values)
