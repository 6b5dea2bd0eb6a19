"""Models that predict batch duration and failure risk from a launch's settings."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.numbers import clamp_non_negative
from runledger.session import checkpoint_and_aggregate

# Clamp predicted durations to between e^-50 and e^50 seconds to guard against extreme settings.
_MAX_LOG_SECONDS = 50.0


class LaunchModel(ABC):
    """A generalised linear model over the typed settings and the site of accepted launches."""

    family: ClassVar[str]
    penalty: ClassVar[float]

    def __init__(self, pipeline_model: PipelineModel | None):
        self.fitted = pipeline_model

    @staticmethod
    @abstractmethod
    def features() -> list[Column]:
        """Return the numeric and boolean feature columns."""

    @staticmethod
    @abstractmethod
    def label() -> Column:
        """Return the label column to train on."""

    @staticmethod
    @abstractmethod
    def forecast(prediction: Column) -> Column:
        """Convert a predicted label to the named output column that `predict` adds."""

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on `examples`. If there are none, the model predicts null.

        Examples with identical features are aggregated into one weighted row, which gives the same fit.
        The input is therefore scanned once, and the solver iterates over only the distinct settings.
        Zero-variance features are dropped because they would prevent convergence.
        """
        weighted = examples.groupBy(cls._feature_array().alias("features")).agg(
            F.avg(cls.label()).alias("label"), F.count("*").alias("weight")
        )
        weighted, num_rows = checkpoint_and_aggregate(weighted, F.count("*"))
        if not num_rows:
            return cls(None)
        regression = GeneralizedLinearRegression(
            featuresCol="varying",
            weightCol="weight",
            family=cls.family,
            regParam=cls.penalty,
            tol=1e-4,
        )
        estimator = Pipeline(
            stages=[VarianceThresholdSelector(outputCol="varying"), regression]
        )
        return cls(
            estimator.fit(weighted.withColumn("features", array_to_vector("features")))
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing one. Do nothing if it had no training data."""
        if self.fitted is not None:
            self.fitted.write().overwrite().save(path)

    def predict(self, accepted: DataFrame) -> DataFrame:
        """Add the forecast column to rows that have the settings and site of an accepted launch."""
        if self.fitted is None:
            scored = accepted.withColumn("prediction", F.lit(None).cast("double"))
        else:
            features = array_to_vector(self._feature_array())
            scored = self.fitted.transform(accepted.withColumn("features", features))
        return scored.select(*accepted.columns, self.forecast(F.col("prediction")))

    @classmethod
    def _feature_array(cls) -> Column:
        return F.array(*(feature.cast("double") for feature in cls.features()))


class BatchDuration(LaunchModel):
    """Predicts batch duration as `predicted_seconds`, trained on the `seconds` column.

    Duration follows a power law in population, runs and years, so the model is fitted in log-log space.
    """

    family = "gaussian"
    penalty = 1e-4

    @staticmethod
    def features() -> list[Column]:
        workload_factors = (
            F.col("population"),
            F.col("runs_per_batch"),
            _simulated_years(),
        )
        return [_has_work(), *map(_log10_or_zero, workload_factors), *_site_flags()]

    @staticmethod
    def label() -> Column:
        return F.ln("seconds")

    @staticmethod
    def forecast(prediction: Column) -> Column:
        clamped = F.signum(prediction) * F.least(
            F.abs(prediction), F.lit(_MAX_LOG_SECONDS)
        )
        return F.exp(clamped).alias("predicted_seconds")


class FailureRisk(LaunchModel):
    """Predicts the probability that a launch does not finish as `risk`, trained on the `unfinished` column.

    Memory usage depends on person-years per run, and runtime on the launch's total person-years. Neither
    matters until it nears its limit, so piecewise linear features let the model learn those thresholds.
    """

    family = "binomial"
    penalty = 1e-3

    @staticmethod
    def features() -> list[Column]:
        population = F.col("population")
        runs_per_batch = F.col("runs_per_batch")
        batches = F.col("batches")
        is_out_of_range = (
            (population < 0) | (runs_per_batch < 0) | (_simulated_years() < 1)
        )
        person_years = _simulated_years() * population
        return [
            (batches > 0) & is_out_of_range,
            (batches > 0) & _has_work(),
            _log10_or_zero(batches),
            *_piecewise_linear_features(person_years, decades=range(4, 8)),
            *_piecewise_linear_features(
                person_years * runs_per_batch * batches, decades=range(5, 9)
            ),
            *_site_flags(),
        ]

    @staticmethod
    def label() -> Column:
        return F.col("unfinished").cast("double")

    @staticmethod
    def forecast(prediction: Column) -> Column:
        return prediction.alias("risk")


def _simulated_years() -> Column:
    return F.col("last_year").cast("double") - F.col("first_year") + 1


def _has_work() -> Column:
    return (
        (F.col("population") > 0)
        & (F.col("runs_per_batch") > 0)
        & (_simulated_years() > 0)
    )


def _site_flags() -> list[Column]:
    return [F.col("site").eqNullSafe("local"), F.isnull("site")]


def _log10_or_zero(amount: Column) -> Column:
    """Return log10 of `amount`, or 0 if it is not positive or the launch has no work."""
    return F.when(_has_work() & (amount > 0), F.log10(amount)).otherwise(0)


def _piecewise_linear_features(amount: Column, decades: range) -> list[Column]:
    """Return hinge features of log10(`amount`), with a knot every half order of magnitude in `decades`."""
    log_amount = _log10_or_zero(amount)
    return [
        clamp_non_negative(log_amount - (decade + offset))
        for decade in decades
        for offset in (0, 0.5)
    ]
