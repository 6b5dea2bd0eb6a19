"""Access to a data directory's source tables and the derived views shared across jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from runledger.filesystem import HadoopPath
from runledger.operators import (
    attempts,
    entries,
    manifests,
    reports,
    storage,
    validation,
)
from runledger.sources.tables import read_table, table_path


@dataclass
class Ledger:
    """Lazy DataFrames over one data directory. `ledger["launches"]` reads a source table."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __contains__(self, name: str) -> bool:
        return HadoopPath(self.spark, table_path(self.data_dir, name)).exists()

    @contextmanager
    def shared_views(self) -> Iterator[None]:
        """Persist the views of the two large tables so that jobs in the block compute them only once.

        Spark reuses a persisted view in any later plan. Each view is materialised on first use,
        and partitions lost with an executor are recomputed.
        """
        views = []
        if "file_inventory" in self:
            views.append(self.outputs.persist(StorageLevel.DISK_ONLY))
        if "run_events" in self:
            views.append(self.attempts.persist(StorageLevel.DISK_ONLY))
        try:
            yield
        finally:
            for view in views:
                view.unpersist()

    @cached_property
    def validated(self) -> DataFrame:
        """Every launch with typed settings and its first validation failure, if any."""
        return validation.validate_launches(self["launches"], self["path_catalog"])

    @cached_property
    def accepted(self) -> DataFrame:
        """The launches that pass validation."""
        return validation.accepted(self.validated)

    @cached_property
    def states(self) -> DataFrame:
        """The state of each started launch: finished, failed, killed or running."""
        return reports.get_launch_states(self["launches"], self["run_events"])

    @cached_property
    def attempts(self) -> DataFrame:
        """Every reported batch attempt, with its timestamps and outcome."""
        return attempts.build_batch_attempts(self["run_events"])

    @cached_property
    def outputs(self) -> DataFrame:
        """The paths that each launch added to its output folder."""
        return entries.find_new_outputs(self["file_inventory"])

    @cached_property
    def finished(self) -> DataFrame:
        """The launches that specify a scenario and have a finish event."""
        return manifests.get_finished_launches(self["launches"], self["run_events"])

    @cached_property
    def current(self) -> DataFrame:
        """The launch that each scenario's manifest is built from."""
        return manifests.get_current_launches(self.finished)

    @cached_property
    def listing(self) -> DataFrame:
        """The latest listing of each output folder."""
        return storage.get_latest_listings(self["file_inventory"])
