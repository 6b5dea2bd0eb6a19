"""Base classes for streaming jobs: file sources, checkpointing and replay."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from runledger.filesystem import HadoopPath
from runledger.ledger import Ledger
from runledger.session import set_defaults
from runledger.sinks.outputs import Outputs
from runledger.sources.tables import SCHEMAS, read_table_or_empty, table_path

# State is never evicted, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark silently skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "100000d"


class StreamJob(ABC):
    """Streams new files from an input folder, transforms them and writes each micro-batch.

    Spark checkpoints each micro-batch's file list and resulting state under `<name>.progress`.
    It reprocesses the last micro-batch after an interruption, so `store` must be idempotent.
    The checkpoint folder and the job's tables must be kept in sync. Static tables are read
    from `data_dir`.
    """

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.ledger = Ledger(spark, data_dir)
        self.out = Outputs(spark, out_dir)

    @abstractmethod
    def watch(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Read the files in `inbox` as a stream."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformation. Aggregations emit only updated rows to `store`."""
        return stream_df

    @abstractmethod
    def store(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        """Apply one transformed micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main table."""

    def start(
        self,
        inbox: str,
        follow: bool = False,
        max_files: int | None = None,
        max_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start a query that processes the new files in `inbox`, then stops unless `follow` is set.

        Micro-batches are limited by `max_files`, or else by `max_bytes`, but contain at least one file.
        The state partition count is fixed on the first start: `spark.sql.shuffle.partitions` if set,
        otherwise one per core.
        """
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        elif max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        updates = self.transform(self.watch(reader, inbox))
        writer = updates.writeStream.outputMode("update").foreachBatch(self.store)
        if not follow:
            writer = writer.trigger(availableNow=True)
        # A query copies the session config on start, so these settings can be unset afterwards.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        applied_keys = set_defaults(
            self.spark, {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}
        )
        try:
            return writer.start(
                checkpointLocation=self.out.path(f"{self.name}.progress")
            )
        finally:
            for key in applied_keys:
                self.spark.conf.unset(key)

    def catch_up(self, inbox: str, max_files: int | None = None) -> DataFrame:
        """Process all new files in `inbox` and return the result."""
        self.start(inbox, max_files=max_files).awaitTermination()
        return self.result()

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_table_or_empty(
            self.spark, self.out.path(table), StructType.fromDDL(schema)
        )


class TableStream(StreamJob):
    """A streaming job that reads new rows of the `source` table from incoming Parquet files."""

    source: ClassVar[str]
    source_columns: ClassVar[Sequence[str]] = ("*",)

    def watch(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        stream_df = reader.schema(SCHEMAS[self.source]).parquet(
            inbox, recursiveFileLookup=True
        )
        return stream_df.select(*self.source_columns)

    def replay(self, num_micro_batches: int = 3) -> DataFrame:
        """Stream the source table's unprocessed files in place and return the result.

        Each micro-batch contains whole files totalling about 1 / `num_micro_batches` of the table's bytes.
        """
        source_path = table_path(self.ledger.data_dir, self.source)
        max_bytes = max(
            math.ceil(HadoopPath(self.spark, source_path).size() / num_micro_batches), 1
        )
        # Spark can stream a folder or a glob, but not a single file. This glob matches only the table.
        self.start(
            f"{source_path[:-1]}[{source_path[-1]}]", max_bytes=max_bytes
        ).awaitTermination()
        return self.result()
