"""Survival analysis of time to launch failure, using the Kaplan-Meier estimator (1958)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import to_hours
from runledger.operators.reports import is_failure, is_kind, event_time_if


def compute_survival_times(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the 1-based `hour` of runtime in which each started launch `failed` or logged its last event."""
    started_at = F.col("started_at")
    last_at = F.col("last_at")
    failed_at = F.min(event_time_if(is_failure()))
    observation_periods = events.groupBy("launch_id").agg(
        F.min(event_time_if(is_kind("start"))).alias("started_at"),
        F.coalesce(failed_at, F.max("event_time")).alias("last_at"),
        failed_at.isNotNull().alias("failed"),
    )
    return (
        launches.fillna({"site": "unknown"})
        .join(observation_periods.where(started_at <= last_at), "launch_id")
        .select(
            "launch_id",
            "site",
            (F.floor(to_hours(last_at - started_at)) + 1).alias("hour"),
            "failed",
        )
    )


def estimate_survival_curves(survival_times: DataFrame, key: str) -> DataFrame:
    """Estimate the survival probability per `key` at each `hour` in the output of `compute_survival_times`.

    A launch that ends without failing is right-censored: it is `at_risk` only through its last hour.
    `survival` is the cumulative product of the hourly survival rates.
    The window functions process one row per key and hour, regardless of the number of launches.
    """
    failures = F.col("failures")
    at_risk = F.col("at_risk")
    window = Window.partitionBy(key)
    hourly = survival_times.groupBy(key, "hour").agg(
        F.count("*").alias("ended"), F.count_if("failed").alias("failures")
    )
    # The logarithm is undefined if every at-risk launch fails, but that only happens in a curve's last hour.
    log_survival = F.sum(F.log1p(-failures / at_risk)).over(window.orderBy("hour"))
    survival = F.when(failures < at_risk, F.exp(log_survival)).otherwise(0.0)
    risk_table = hourly.withColumn(
        "at_risk", F.sum("ended").over(window.orderBy(F.desc("hour")))
    )
    return risk_table.select(key, "hour", at_risk, failures, survival.alias("survival"))
