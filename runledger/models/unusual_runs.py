"""Outlier detection that compares each run's results with other runs for the same simulated years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.conventions import MEASURES
from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.session import checkpoint

# The interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_QUARTILE_ACCURACY = 1000
_MIN_SPREAD = 1e-9
_TREND_YEARS = 3


def fit_yearly_norms(results: DataFrame, prior_count: int = 20) -> DataFrame:
    """Estimate the `centre` and `spread` of each `measure` per year from deduplicated, finite results.

    The estimates use the median and IQR, which are robust to outliers. Launches end in different years,
    so late years can be sparse. Each year's estimates are therefore shrunk towards the trend of the
    neighbouring years, which has the weight of `prior_count` observations. The trend's RMSE, scaled by
    the year's shrinkage factor, widens the spread.
    """

    def compute_robust_stats(measure: str) -> Column:
        quartiles = F.percentile_approx(measure, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
        spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        return F.struct(
            F.count(measure).alias("known"),
            quartiles[1].alias("centre"),
            spread.alias("spread"),
        )

    def shrink_to_prior(estimate_col: str, prior_col: str) -> Column:
        return (1 - shrinkage) * F.col(estimate_col) + shrinkage * F.coalesce(
            prior_col, estimate_col
        )

    sample_size = F.col("known")
    shrinkage = prior_count / (sample_size + prior_count)
    yearly = checkpoint(
        results.groupBy("sim_year")
        .agg(*(compute_robust_stats(measure).alias(measure) for measure in MEASURES))
        .unpivot("sim_year", MEASURES, "measure", "norm")
        .select("sim_year", "measure", "norm.*")
        .where(sample_size > 0)
        .transform(_with_trend, weight=1 - shrinkage)
    )
    squared_error = (F.col("centre") - F.coalesce("trend", "centre")) ** 2
    measure_stats = yearly.groupBy("measure").agg(
        (F.sum(sample_size * F.col("spread")) / F.sum(sample_size)).alias(
            "mean_spread"
        ),
        F.sqrt(F.sum(sample_size * squared_error) / F.sum(sample_size)).alias(
            "trend_error"
        ),
    )
    spread = F.hypot(
        shrink_to_prior("spread", "nearby_spread"), shrinkage * F.col("trend_error")
    )
    return yearly.join(F.broadcast(measure_stats), "measure").select(
        "sim_year",
        "measure",
        shrink_to_prior("centre", "trend").alias("centre"),
        F.greatest(spread, F.col("mean_spread") / 2, F.lit(_MIN_SPREAD)).alias(
            "spread"
        ),
    )


def score_runs(
    results: DataFrame, norms: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score each run by its largest absolute robust z-score, and report the year and measure where it occurs.

    A run is `unusual` if its `score` exceeds `threshold`. The default is high because policies are
    expected to shift results by a few standard deviations. A run with only null values gets a null score.
    """

    def score_measure(measure: str) -> Column:
        norm = F.col("norms")[measure]
        z_score = F.abs(F.col(measure) - norm["centre"]) / norm["spread"]
        return F.struct(
            z_score.alias("score"), "sim_year", F.lit(measure).alias("measure")
        )

    norms_by_measure = F.map_from_entries(
        F.collect_list(F.struct("measure", F.struct("centre", "spread")))
    )
    yearly_norms = norms.groupBy("sim_year").agg(norms_by_measure.alias("norms"))
    score = F.col("farthest.score")
    return (
        skew_join(results, broadcast_if_small(yearly_norms), ["sim_year"], "left")
        .withColumn("farthest", F.greatest(*map(score_measure, MEASURES)))
        .groupBy("path", "run_seed")
        .agg(
            F.count(score).alias("scored_years"),
            F.count_if(score > threshold).alias("stray_years"),
            F.max(F.when(score.isNotNull(), F.col("farthest"))).alias("worst"),
        )
        .select(
            "path",
            "run_seed",
            "scored_years",
            "stray_years",
            F.col("worst.sim_year").alias("worst_year"),
            F.col("worst.measure").alias("worst_measure"),
            "worst.score",
            (F.col("stray_years") > 0).alias("unusual"),
        )
    )


def _with_trend(yearly: DataFrame, weight: Column) -> DataFrame:
    """Add `trend`, a local linear fit to the neighbouring years, and `nearby_spread`, their mean spread.

    Neighbours are weighted by `weight` over squared distance. Both columns are null for a year without neighbours.
    """
    distance = F.col("distance")
    centre = F.col("centre")
    neighbour_weight = F.when(distance != 0, weight / distance**2)

    def weighted_mean(value: Column) -> Column:
        return F.sum(neighbour_weight * value) / F.sum(neighbour_weight)

    covariance = weighted_mean(distance * centre) - weighted_mean(
        distance
    ) * weighted_mean(centre)
    slope = F.when(
        F.count(neighbour_weight) > 1,
        covariance / (weighted_mean(distance**2) - weighted_mean(distance) ** 2),
    ).otherwise(0)
    return (
        yearly.withColumn(
            "distance", F.explode(F.sequence(F.lit(-_TREND_YEARS), F.lit(_TREND_YEARS)))
        )
        .groupBy(F.try_subtract("sim_year", distance).alias("sim_year"), "measure")
        .agg(
            F.max(F.when(distance == 0, F.struct("known", "centre", "spread"))).alias(
                "own"
            ),
            (weighted_mean(centre) - slope * weighted_mean(distance)).alias("trend"),
            weighted_mean(F.col("spread")).alias("nearby_spread"),
        )
        .where(F.isnotnull("own"))
        .select("sim_year", "measure", "own.*", "trend", "nearby_spread")
    )
