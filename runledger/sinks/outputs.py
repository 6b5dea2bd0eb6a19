"""Paths and table writes within a job's output folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runledger.session import new_scratch_path, run_concurrently


class Outputs:
    """Manages a job's output tables under `out_dir`, which defaults to a new shared scratch folder.

    Jobs write only to subpaths and never overwrite the folder itself, so several jobs can share it.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self._spark = spark
        self.folder = out_dir or new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.folder}/{name}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet table `name` with `df` and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def store_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent `tables` concurrently, each under its name, and read them back."""
        writes = (partial(self.store, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self._spark, *writes), strict=True))
