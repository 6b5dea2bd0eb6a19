"""Tables that support per-scenario overwrites and reads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.distributed.joins import skew_join
from runledger.sinks.live_table import LiveTable

LINE_SCHEMA = "scenario STRING, line_no BIGINT, launch_id BIGINT, path STRING"


class ScenarioTable:
    """A versioned table where a load appends data rows and one marker row for each scenario it covers.

    The highest marker, ordered by the `precedence` columns and then by load, sets a scenario's current
    version. A load with no data rows therefore clears the scenario, and a lower version has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        precedence: Sequence[str] = (),
    ):
        self._version = F.struct(*precedence, "delivery")
        self._table = LiveTable(
            spark, path, f"{schema}, is_marker BOOLEAN", ["scenario"], self._in_force
        )

    def replace(self, df: DataFrame, scenarios: DataFrame) -> None:
        """Idempotently overwrite the given `scenarios` (one row each) with the rows of `df`.

        `df` must contain only those scenarios, and both inputs must have the `precedence` columns.
        """
        markers = scenarios.withColumn("is_marker", F.lit(True))
        updates = df.withColumn("is_marker", F.lit(False)).unionByName(
            markers, allowMissingColumns=True
        )
        self._table.load(updates)

    def read(self) -> DataFrame:
        """Read the current rows of all scenarios."""
        return self._table.read().where(~F.col("is_marker")).drop("is_marker")

    def read_scenario(self, scenario: str) -> DataFrame:
        """Read one scenario, scanning only its row groups."""
        return self.read().where(F.col("scenario") == scenario)

    def _in_force(self, df: DataFrame) -> DataFrame:
        latest_versions = (
            df.where("is_marker")
            .groupBy("scenario")
            .agg(F.max(self._version).alias("newest"))
        )
        return skew_join(df, latest_versions, ["scenario"]).where(
            self._version == F.col("newest")
        )


class ManifestTable(ScenarioTable):
    """Manifest lines from each scenario's latest finished launch, regardless of load order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{LINE_SCHEMA}, finished_at TIMESTAMP_NTZ",
            ["finished_at", "launch_id"],
        )

    def read(self) -> DataFrame:
        return super().read().drop("finished_at")
