"""Window functions over ordered groups of any size.

A standard window sends each group to a single task. This module range-partitions the rows by group keys
and sort order instead, which splits a large group into consecutive slices. The window then runs within
each slice, and its result is combined with a carry value that accounts for the rest of the group,
computed from one summary row per slice. The results match those of a standard window:

    scan_groups(lines, keys=["scenario"], order=["path"], line_no=row_number())
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runledger.session import checkpoint_and_aggregate

# monotonically_increasing_id starts each partition's ids at a multiple of this value.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Scan:
    """A window function, decomposed into parts that can be computed per slice.

    Attributes:
        within: Evaluates the function over the window of one slice's rows.
        summary: An aggregate of one slice's rows.
        carry: Computes a slice's carry value from the summaries, over the window of its group's slices.
        combine: Merges `within` and `carry` into the result. The carry is null in a single-slice group.
        backward: Whether both windows are sorted in descending order.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def scan_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, grouped by `keys` and sorted by `order`. With no keys, all rows form one group."""
    return OrderedGroups.of(df, keys, order).scan(**scans).rows


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into slices once, for reuse across scans and filters."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _cut_groups: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition `df` into slices. Rows that tie on `order` share a slice, so ties should be rare.

        Range boundaries are sampled, so the slices are checkpointed: every downstream step must see
        the same ones, even after an executor is lost. A group can only span partitions if it is the
        first group in one of them, so at most one group hash is collected per partition.
        """
        indexed_df = (
            df.repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *order)
            .select(
                "*",
                F.xxhash64(F.struct(*keys)).alias("_group"),
                F.spark_partition_id().alias("_slice"),
                F.monotonically_increasing_id().alias("_position"),
            )
        )
        is_boundary_row = (F.col("_slice") > 0) & (
            F.col("_position") % _IDS_PER_PARTITION == 0
        )
        boundary_groups = F.collect_set(F.when(is_boundary_row, F.col("_group")))
        sliced_df, group_hashes = checkpoint_and_aggregate(indexed_df, boundary_groups)
        return cls(sliced_df, keys, sorted(group_hashes))

    @property
    def rows(self) -> DataFrame:
        """The rows, including scan results and excluding internal columns."""
        return self._sliced.drop("_group", "_slice", "_position")

    def where(self, condition: Column) -> Self:
        """Filter the rows by `condition`. Subsequent scans see only the matching rows."""
        return replace(self, _sliced=self._sliced.where(condition))

    def scan(self, **scans: Scan) -> Self:
        """Add one column for each scan."""
        slice_window = Window.partitionBy("_group", *self._keys, "_slice")
        scanned_df = self._sliced.withColumns(
            {
                name: scan.within(_order_window(slice_window, "_position", scan))
                for name, scan in scans.items()
            }
        )
        if self._cut_groups:
            join_condition = F.struct(*self._keys, "_slice") == F.col("_carried_to")
            results = {
                name: scan.combine(F.col(name), F.col("_carry")[name])
                for name, scan in scans.items()
            }
            scanned_df = (
                scanned_df.join(
                    F.broadcast(self._carries(scans)), join_condition, "left"
                )
                .withColumns(results)
                .drop("_carried_to", "_carry")
            )
        return replace(self, _sliced=scanned_df)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row of carry values per slice of a split group, averaging under two rows per partition."""
        group_window = Window.partitionBy("_group", *self._keys)
        carries = [
            scan.carry(F.col(name), _order_window(group_window, "_slice", scan)).alias(
                name
            )
            for name, scan in scans.items()
        ]
        return (
            self._sliced.where(f"_group IN ({', '.join(map(str, self._cut_groups))})")
            .groupBy("_group", *self._keys, "_slice")
            .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
            .select(
                F.struct(*self._keys, "_slice").alias("_carried_to"),
                F.struct(*carries).alias("_carry"),
            )
        )


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum up to and including each row. `value` must not be null."""
    return _running_aggregate(
        F.sum, value, combine=lambda within, carry: within + F.coalesce(carry, F.lit(0))
    )


def row_number() -> Scan:
    """Number each group's rows from 1, as a bigint."""
    return running_sum(F.lit(1))


def running_max(value: Column | str, backward: bool = False) -> Scan:
    """Compute the maximum non-null value up to each row or, if `backward`, from each row onward."""
    return _running_aggregate(F.max, value, F.greatest, backward)


def running_min(value: Column | str, backward: bool = False) -> Scan:
    """Compute the minimum non-null value up to each row or, if `backward`, from each row onward."""
    return _running_aggregate(F.min, value, F.least, backward)


def group_count() -> Scan:
    """Count all rows in the group."""
    return Scan(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=F.count("*"),
        carry=lambda counts, window: F.sum(counts).over(_unbounded_frame(window)),
        combine=lambda within, carry: F.coalesce(carry, within),
    )


def first_value(value: Column | str) -> Scan:
    """Return `value` from the group's first row. `value` must not be null."""
    return Scan(
        within=lambda window: F.first(value).over(_running_frame(window)),
        summary=F.min_by(value, "_position"),
        carry=lambda first_values, window: F.first(first_values).over(
            _running_frame(window)
        ),
        combine=lambda within, carry: F.coalesce(carry, within),
    )


def lag_value(value: Column | str) -> Scan:
    """Return `value` from the previous row, or null on a group's first row. `value` must not be null."""
    return Scan(
        within=F.lag(value).over,
        summary=F.max_by(value, "_position"),
        carry=lambda last_values, window: F.lag(last_values).over(window),
        combine=F.coalesce,
    )


def lead_value(value: Column | str) -> Scan:
    """Return `value` from the next row, or null on a group's last row. `value` must not be null."""
    return Scan(
        within=F.lead(value).over,
        summary=F.min_by(value, "_position"),
        carry=lambda first_values, window: F.lead(first_values).over(window),
        combine=F.coalesce,
    )


def running_moments(value: Column | str) -> Scan:
    """Compute the running count `n`, `mean` and sum of squared deviations `m2`."""
    aggregates = F.count("*"), F.avg(value), F.var_pop(value)
    zero_moments = _moments_struct(F.lit(0).cast("bigint"), F.lit(0.0), F.lit(0.0))
    return Scan(
        within=lambda window: _moments_struct(
            *(aggregate.over(_running_frame(window)) for aggregate in aggregates)
        ),
        summary=_moments_struct(*aggregates),
        carry=lambda moments, window: F.reduce(
            F.collect_list(moments).over(_preceding_frame(window)),
            zero_moments,
            _merge_moments,
        ),
        combine=lambda within, carry: _merge_moments(
            F.coalesce(carry, zero_moments), within
        ),
    )


def _moments_struct(n: Column, mean: Column, variance: Column) -> Column:
    return F.struct(n.alias("n"), mean.alias("mean"), (variance * n).alias("m2"))


def _merge_moments(a: Column, b: Column) -> Column:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n, delta = a["n"] + b["n"], b["mean"] - a["mean"]
    mean = a["mean"] + delta * (b["n"] / n)
    m2 = a["m2"] + b["m2"] + delta * delta * a["n"] * (b["n"] / n)
    return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def _running_aggregate(
    aggregate: Callable, value: Column | str, combine: Callable, backward: bool = False
) -> Scan:
    """Build a scan for an aggregate that can be reapplied to its partial results, such as sum or max."""
    return Scan(
        within=lambda window: aggregate(value).over(_running_frame(window)),
        summary=aggregate(value),
        carry=lambda summaries, window: aggregate(summaries).over(
            _preceding_frame(window)
        ),
        combine=combine,
        backward=backward,
    )


def _order_window(window: WindowSpec, column: str, scan: Scan) -> WindowSpec:
    return window.orderBy(F.desc(column) if scan.backward else F.asc(column))


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
