"""Jobs that train models on historical launches and generate predictions for unseen launches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.conventions import CLUSTER_SITE, TIME_LIMIT_HOURS
from runledger.filesystem import HadoopPath
from runledger.functions.numbers import clamp_non_negative
from runledger.functions.times import SECONDS_PER_HOUR
from runledger.ledger import Ledger
from runledger.models import survival
from runledger.models.launch_models import BatchDuration, FailureRisk, LaunchModel
from runledger.operators import attempts, batches, reports
from runledger.session import checkpoint, run_concurrently
from runledger.sinks.outputs import Outputs

# Hold out every fifth launch with all its batches; they are nearly identical, so splitting them would leak data.
HOLD_OUT_EVERY = 5

DURATION_MODEL = "batch_seconds_model"
RISK_MODEL = "failure_risk_model"


def predict_batch_seconds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a batch duration model and compare predicted and actual durations on the holdout set.

    Returns one row per successful holdout batch. The model is saved as `batch_seconds_model`, which
    `score_waiting_launches` uses to estimate the runtime of later launches before they start.
    """
    ledger = Ledger(spark, data_dir)
    examples = _build_duration_examples(ledger.attempts, ledger.accepted)
    predictions = _fit_and_predict_holdout(
        BatchDuration, examples, Outputs(spark, out_dir).path(DURATION_MODEL)
    )
    return predictions.select(
        "launch_id",
        "batch",
        F.col("seconds").alias("actual_seconds"),
        "predicted_seconds",
    )


def predict_launch_failure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a failure risk model on launch settings and score the holdout set.

    Returns one row per started holdout launch, with its predicted `risk` from 0 to 1 and the actual
    outcome. The model is saved as `failure_risk_model` for use by `score_waiting_launches`.
    """
    ledger = Ledger(spark, data_dir)
    examples = _build_risk_examples(ledger.accepted, ledger["run_events"])
    predictions = _fit_and_predict_holdout(
        FailureRisk, examples, Outputs(spark, out_dir).path(RISK_MODEL)
    )
    return predictions.select("launch_id", "unfinished", "risk")


def score_waiting_launches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the runtime in hours and failure risk of each pending launch, while it can still be changed.

    Returns one row per accepted launch with no events, including whether it `fits` the time limit.
    Loads the models saved by `predict_batch_seconds` and `predict_launch_failure` in the same
    output directory. A missing model is trained on all historical launches and is not saved.
    """
    ledger = Ledger(spark, data_dir)
    sink = Outputs(spark, out_dir)
    accepted = checkpoint(ledger.accepted)
    events = ledger["run_events"]
    duration_examples = _build_duration_examples(ledger.attempts, accepted)
    risk_examples = _build_risk_examples(accepted, events)
    duration_model, risk_model = run_concurrently(
        spark,
        lambda: _load_or_fit_model(
            BatchDuration, duration_examples, sink.path(DURATION_MODEL)
        ),
        lambda: _load_or_fit_model(FailureRisk, risk_examples, sink.path(RISK_MODEL)),
    )
    pending_launches = accepted.join(
        reports.get_launch_outcomes(events), "launch_id", "left_anti"
    )
    predictions = risk_model.predict(duration_model.predict(pending_launches))
    hours = (
        F.col("predicted_seconds") * clamp_non_negative("batches") / SECONDS_PER_HOUR
    )
    within_limit = hours <= TIME_LIMIT_HOURS
    return predictions.select(
        "launch_id",
        "scenario",
        hours.alias("predicted_hours"),
        within_limit.alias("fits"),
        "risk",
    )


def split_launches_to_limit(
    spark: SparkSession, data_dir: str, headroom: float = 0.25
) -> DataFrame:
    """Split the remaining batches of cluster launches into chunks predicted to fit the time limit.

    Covers failed, killed and pending launches, skipping batches that have already succeeded.
    Running launches are excluded, as are launches at other sites, which have no time limit.
    Returns one row per chunk with its `first_batch`, starting seed and number of batches to submit.
    The duration model is trained on all past batches. `headroom` is the fraction of the limit to reserve.
    """
    ledger = Ledger(spark, data_dir)
    accepted = checkpoint(ledger.accepted)
    eligible_launches = accepted.where(F.col("site") == CLUSTER_SITE).join(
        ledger.states.where(~reports.is_stopped()), "launch_id", "left_anti"
    )
    model, batch_ranges = run_concurrently(
        spark,
        lambda: BatchDuration.fit(_build_duration_examples(ledger.attempts, accepted)),
        lambda: batches.remaining_stretches(
            checkpoint(eligible_launches), ledger["run_events"]
        ),
    )
    budget_seconds = TIME_LIMIT_HOURS * SECONDS_PER_HOUR * (1 - headroom)
    return batches.split_to_fit(model.predict(batch_ranges), budget_seconds)


def launch_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-site survival curves: the probability of running a given number of hours without failure.

    A launch that fails publishes no manifest, so the curves help to choose a launch's length. A raw failure
    rate would understate the risk of long launches, as most launches finish early (right censoring). Returns
    one row per site and elapsed `hour` in which a launch ended; `survival` is constant until the next row.
    """
    ledger = Ledger(spark, data_dir)
    return survival.estimate_survival_curves(
        survival.compute_survival_times(ledger["launches"], ledger["run_events"]),
        "site",
    )


def _build_duration_examples(
    batch_attempts: DataFrame, accepted: DataFrame
) -> DataFrame:
    return attempts.get_timed_successful_batches(batch_attempts, accepted).where(
        F.col("seconds") > 0
    )


def _build_risk_examples(accepted: DataFrame, events: DataFrame) -> DataFrame:
    started_launches = accepted.join(reports.get_launch_outcomes(events), "launch_id")
    return started_launches.withColumn("unfinished", ~F.col("finished"))


def _load_or_fit_model(
    model_type: type[LaunchModel], examples: DataFrame, model_path: str
) -> LaunchModel:
    model_exists = HadoopPath(examples.sparkSession, model_path).exists()
    return model_type.load(model_path) if model_exists else model_type.fit(examples)


def _fit_and_predict_holdout(
    model_type: type[LaunchModel], examples: DataFrame, model_path: str
) -> DataFrame:
    is_holdout = F.col("launch_id") % HOLD_OUT_EVERY == 0
    examples = checkpoint(examples)
    model = model_type.fit(examples.where(~is_holdout))
    model.save(model_path)
    return model.predict(examples.where(is_holdout))
