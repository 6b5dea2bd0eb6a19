"""Append-only streaming ingestion of submitted launches and population files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from runledger.conventions import POPULATION_GLOB
from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.operators import batches, population, validation
from runledger.session import checkpoint
from runledger.sources import csv_family
from runledger.streaming.base import StreamJob, TableStream

_BATCH_SCHEMA = """
    launch_id BIGINT, batch BIGINT, scenario STRING, model_path STRING, batch_seed BIGINT,
    population BIGINT, runs_per_batch BIGINT, first_year BIGINT, last_year BIGINT"""


class WorkList(TableStream):
    """Validate launches as they are submitted, and append their batches to the work list.

    Rejected launches go to `work_list_quarantine` with the rejection reason. Each micro-batch rereads
    its required paths from the catalog, so model folders can be added while the stream runs.
    """

    name = "work_list"
    source = "launches"

    def store(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        required_paths = broadcast_if_small(validation.list_required_paths(micro_batch))
        catalog = skew_join(
            self.ledger["path_catalog"], required_paths, ["path"], "left_semi"
        )
        validated = checkpoint(validation.validate_launches(micro_batch, catalog))
        planned_batches = batches.expand_batches(validation.accepted(validated))
        tables = {
            self.name: planned_batches,
            f"{self.name}_quarantine": validation.get_rejected_launches(validated),
        }
        self.out.store_all(
            **{
                _partition_path(table, micro_batch_id): df
                for table, df in tables.items()
            }
        )

    def result(self) -> DataFrame:
        return self._read(self.name, _BATCH_SCHEMA)


class PopulationIntake(StreamJob):
    """Ingest each population CSV file exactly once as it lands in the input folder.

    Files must arrive by atomic rename. Malformed lines go to the `status=quarantined` partitions.
    """

    name = "population_records"

    def watch(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return csv_family.read_lines_stream(self.spark, reader, inbox, POPULATION_GLOB)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return population.parse_population(stream_df)

    def store(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        csv_family.write_parsed(
            micro_batch, self.out.path(_partition_path(self.name, micro_batch_id))
        )

    def result(self) -> DataFrame:
        return csv_family.read_records(
            self.spark, self.out.path(self.name), population.POPULATION_SCHEMA
        )


def stream_plan_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the work list by replaying all recorded launches.

    Produces the same batches as `plan_batches`. `WorkList` handles subsequent incremental appends.
    """
    return WorkList(spark, data_dir, out_dir).replay()


def _partition_path(table: str, micro_batch_id: int) -> str:
    """Return a micro-batch's partition path. Retries overwrite the same partition."""
    return f"{table}/delivery={micro_batch_id}"
