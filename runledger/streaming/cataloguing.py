"""Streaming jobs that maintain the output entry register and the manifest table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from runledger.distributed.joins import broadcast_if_small, in_key_range, skew_join
from runledger.distributed.tasks import repartition_by_row_count
from runledger.ledger import Ledger
from runledger.operators import entries, manifests, reports, snapshots
from runledger.session import checkpoint
from runledger.sinks.live_table import LiveTable
from runledger.sinks.scenario_table import ManifestTable
from runledger.streaming.base import TableStream

_ENTRY_KEYS = ("root", "name")
_REGISTER_SCHEMA = """
    root STRING, name STRING, first_seen_at TIMESTAMP_NTZ, last_seen_at TIMESTAMP_NTZ,
    first_launch_id BIGINT"""


class EntryRegister(TableStream):
    """Maintain a register of every output entry ever listed and the launch that first listed it.

    The listing time is the event time, so late-arriving snapshots correct the register. Observations
    are merged across micro-batches with min and max, so no other state is needed. The merge is
    repartitioned by row count, keeping task size bounded as micro-batches or the register grow.
    """

    name = "entry_register"
    source = "file_inventory"
    source_columns = ("launch_id", "listed_at", "root", "rel_path")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return snapshots.to_entry_observations(stream_df)

    def store(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        self._register.upsert(
            self._fold(
                snapshots.preaggregate_observations(micro_batch), micro_batch.count()
            ),
            micro_batch_id,
        )

    def result(self) -> DataFrame:
        return self._register.read()

    @cached_property
    def _register(self) -> LiveTable:
        path = self.out.path(self.name)
        return LiveTable(
            self.spark,
            path,
            _REGISTER_SCHEMA,
            _ENTRY_KEYS,
            lambda df: self._fold(df, df.count()),
        )

    @staticmethod
    def _fold(observations: DataFrame, count: int) -> DataFrame:
        return snapshots.merge_observations(
            repartition_by_row_count(observations, count, *_ENTRY_KEYS)
        )


class LiveManifests(TableStream):
    """Replace a scenario's stored manifest lines as soon as one of its launches has finished.

    Each micro-batch writes only the affected scenarios: their new lines plus a marker row for the
    finish event. The latest marker determines a scenario's lines, so an empty manifest clears the
    previous ones, and an older finish event that arrives late has no effect.

    A launch and its snapshots must be in the data folder by the time its finish event arrives. Each
    micro-batch diffs the snapshots of its own launches, unless precomputed numbered outputs are
    passed as `catalogued`.
    """

    name = "live_manifest_lines"
    source = "run_events"
    source_columns = ("launch_id", "kind", "event_time")

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        catalogued: DataFrame | None = None,
    ):
        super().__init__(spark, data_dir, out_dir)
        self._catalogued = catalogued
        self._table = ManifestTable(spark, self.out.path(self.name))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(reports.is_kind("finish"))

    def store(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        in_launch_range = in_key_range(micro_batch, "launch_id")
        finished = manifests.get_finished_launches(
            self.ledger["launches"].where(in_launch_range), micro_batch
        )
        current_launches = broadcast_if_small(manifests.get_current_launches(finished))
        if self._catalogued is None:
            outputs = entries.find_new_outputs(
                self.ledger["file_inventory"].where(in_launch_range)
            )
            lines = entries.order_entries(
                skew_join(outputs, current_launches, entries.LAUNCH_KEYS)
            )
        else:
            lines = skew_join(
                self._catalogued.where(in_launch_range),
                current_launches,
                entries.LAUNCH_KEYS,
            )
        self._table.replace(lines, current_launches)

    def result(self) -> DataFrame:
        return self._table.read()


def stream_first_seen_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the output entry register by replaying all recorded snapshots.

    Returns one row per output folder and entry, excluding logs, with its first and last seen times
    and the launch that first listed it. `EntryRegister` handles subsequent incremental updates.
    """
    return EntryRegister(spark, data_dir, out_dir).replay()


def stream_manifest_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the live manifest table by replaying all recorded run events.

    Produces the same lines as `replace_manifest_table`, regardless of the order in which finish
    events arrive. Snapshots are catalogued once and reused across micro-batches.
    """
    catalogued = checkpoint(entries.order_entries(Ledger(spark, data_dir).outputs))
    return LiveManifests(spark, data_dir, out_dir, catalogued).replay()
