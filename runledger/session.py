"""SparkSession setup and helpers for the shared folder that holds checkpoints and scratch outputs."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from runledger.filesystem import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Static settings that must be set before the session starts. The jobs share most of their query
# plans, so they can reuse generated code from the codegen cache.
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Performance tuning only; results are unaffected. AQE sizes shuffle partitions and handles skewed
# joins. Size thresholds are below Spark's defaults because paths compress about 20x. Most keys are
# paths, for which the small first-level aggregation hash map costs more than it saves.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.autoBroadcastJoinThreshold": "512k",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session configured with `settings`, using the recommended values for unset keys."""
    builder = SparkSession.builder.appName("runledger").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any `settings` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    A single job leaves most executors idle during its final tasks and output commit. The actions
    inherit the caller's job group, so they are cancelled with it. Exceptions are raised only after
    all actions have finished, so no writes are still in flight when the caller retries.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="runledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/runledger-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared folder for the lifetime of the session.

    Prefer this to a checkpoint for large tables: the files are compressed, readers can prune columns,
    and upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    applied_keys = set_defaults(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})
    try:
        df.write.option("compression", "zstd").parquet(scratch_path)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    HadoopPath(spark, scratch_path).delete_on_exit()
    return spark.read.schema(df.schema).parquet(scratch_path)


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_folder(spark)
    return run_concurrently(spark, *(df.checkpoint for df in dfs))


def checkpoint_and_aggregate(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and compute one small `aggregate` over it in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, aggregate.alias("measure")))
    return checkpointed, observation.get["measure"]
