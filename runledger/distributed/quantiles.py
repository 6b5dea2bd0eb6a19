"""Exact quantiles for groups of any size. Spark's built-in `percentile` holds a whole group in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import find_hot_keys, skew_join
from runledger.distributed.ordered import group_count, row_number, scan_groups
from runledger.session import checkpoint

MAX_COLLECTED_ROWS = 20_000


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Compute `count`, `mean`, `stddev` and the named `quantiles` per group and `measure` with non-null values.

    Quantile p is linearly interpolated at position p * (count - 1) of the sorted values. Group keys
    must not be null. Group sizes are counted first: groups of at most `max_collected_rows` rows are
    collected into a sorted array, which is cheap, while larger ones are ranked across tasks.
    """
    df = checkpoint(
        df.select(*keys, *measures, F.monotonically_increasing_id().alias("_row"))
    )
    hot_keys = find_hot_keys(df, keys, max_collected_rows)
    if hot_keys.isEmpty():
        return _describe_from_arrays(df, keys, measures, quantiles)
    regular_df = _describe_from_arrays(
        skew_join(df, hot_keys, keys, "left_anti"), keys, measures, quantiles
    )
    skewed_df = _describe_from_ranks(
        skew_join(df, hot_keys, keys, "left_semi"), keys, measures, quantiles
    )
    return regular_df.unionByName(skewed_df)


def _describe_from_arrays(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    def compute_quantile(p: float) -> Column:
        position = p * (F.col("count") - 1)
        lower = F.get("values", F.floor(position).cast("int"))
        upper = F.get("values", F.ceil(position).cast("int"))
        return lower + (upper - lower) * (position % 1)

    def summarize_measure(measure: str) -> Column:
        values = F.sort_array(F.collect_list(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            *_summary_aggregates(measure),
            values.alias("values"),
        )

    return (
        df.groupBy(*keys)
        .agg(F.inline(F.array(*map(summarize_measure, measures))))
        .where(F.col("count") > 0)
        .withColumns({name: compute_quantile(p) for name, p in quantiles.items()})
        .drop("values")
    )


def _describe_from_ranks(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    def compute_quantile(p: float) -> Column:
        distance = F.abs(F.col("place") - 1 - p * (F.col("size") - 1))
        return F.sum(F.when(distance < 1, F.col("value") * (1 - distance)))

    group_keys = [*keys, "measure"]
    unpivoted_df = df.unpivot([*keys, "_row"], measures, "measure", "value").dropna(
        subset="value"
    )
    return (
        scan_groups(
            unpivoted_df,
            group_keys,
            ["value", "_row"],
            place=row_number(),
            size=group_count(),
        )
        .groupBy(*group_keys)
        .agg(
            *_summary_aggregates("value"),
            *(compute_quantile(p).alias(name) for name, p in quantiles.items()),
        )
    )


def _summary_aggregates(column: str) -> list[Column]:
    return [
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("stddev"),
    ]
