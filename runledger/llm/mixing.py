"""Mixing sources to target weights by systematic sampling.

Each document's expected number of copies is `target / source_size`. A running sum of these values is
computed per source and shifted by one random offset, and a document is emitted once for each integer
in its interval of the sum. Documents are sorted by size, so the sampled word count differs from the
target by less than the source's longest document, which independent sampling cannot guarantee.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.distributed.ordered import row_number, running_sum, scan_groups
from runledger.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    repartition_if_small,
    unique_column_name,
)
from runledger.session import checkpoint, materialize_to_parquet

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copies are summed as decimals, so the sums are exact regardless of partitioning.
_DECIMAL_SCALE = 12
_COPIES_TYPE = f"decimal(17, {_DECIMAL_SCALE})"


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in `weights`, defaulting to `others`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = scan_groups(flagged, [], ["unnamed", "source"], place=row_number())
        weight = F.lit([float(value) for value in weights])[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("unnamed", "place")

    return add_weights


def compute_source_targets(
    sources: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column that allocates `fraction` of the total `source_size` by `weight`.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed by weight
    until no target exceeds its cap. If the caps sum to less than the budget, the mixture is that much smaller.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        budget, num_capped, capped_total, uncapped_weight = sources.agg(
            fraction * F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = max(scale, (budget - capped_total) / uncapped_weight)
        prev_num_capped = num_capped


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and the `copies` to emit.

    A null text has size 0, a null source forms its own group, and a source with no words gets no copies.
    Rows with a null id are dropped; the rest are deduplicated by id, keeping the greatest (text, source).
    Documents of equal size are ordered by a hash of `seed` and their id, so the result is deterministic.
    """
    texts = repartition_if_small(
        deduplicate_by_key(
            docs.select("doc_id", "source", "text"), "doc_id", "text", "source"
        )
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize_to_parquet(
        texts.select("doc_id", "source", word_count.alias("size"))
    )
    sources = checkpoint(
        weighting(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )

    join_key = F.struct("source").alias("group")
    targets = compute_source_targets(sources, fraction, max_epochs).select(
        join_key, "source_size", "target"
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    sampling_rates = skew_join(
        doc_sizes.select("*", join_key), broadcast_if_small(targets), ["group"]
    ).withColumns(
        {"expected": expected_copies, "draw": F.xxhash64(F.lit(seed), "doc_id")}
    )
    running_totals = scan_groups(
        sampling_rates,
        ["group"],
        ["size", "draw", "doc_id"],
        reached=running_sum("expected"),
    )
    interval_end = F.col("reached").cast(
        f"decimal(34, {_DECIMAL_SCALE})"
    ) + _sampling_offset(seed)
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "bigint"
    )
    return running_totals.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated by the number of copies from `plan_mixture`."""
    docs, copies_col = deduplicate_by_key(
        docs, "doc_id", "text", "source"
    ), unique_column_name(docs, "copies")
    plan = plan_mixture(docs, weighting, fraction, max_epochs, seed).where("copies > 0")
    sampled = docs.join(
        broadcast_if_small(plan.select("doc_id", F.col("copies").alias(copies_col))),
        "doc_id",
    )
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def _sampling_offset(seed: int) -> Column:
    """Return a deterministic pseudorandom offset in [0, 1) for each source."""
    scaled_offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**_DECIMAL_SCALE))
    return (scaled_offset / 10**_DECIMAL_SCALE).cast(_COPIES_TYPE)
