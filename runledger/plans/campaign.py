"""End-to-end pipelines from launch settings to scenario manifests.

`run_scenarios` reads recorded snapshots. `prepare_launches` and `complete_launches` take their
own snapshots, before and after an external scheduler runs the simulator.
"""

from pyspark.sql import DataFrame, SparkSession

from runledger.distributed.joins import broadcast_if_small
from runledger.ledger import Ledger
from runledger.operators import batches, manifests, validation
from runledger.session import checkpoint_all
from runledger.sinks.manifest_files import write_manifest_files
from runledger.sinks.outputs import Outputs
from runledger.sources.folders import relative_to
from runledger.workflow import FolderWorkflow


def run_scenarios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, plan, catalogue and publish every launch, and report its status.

    Returns one row per launch. Its `status` is 'rejected', 'not_started', 'unfinished' or 'finished',
    and `published` marks each scenario's most recently finished accepted launch.

    Writes `rejected_launches`, `batches` and `launch_status`, plus each published launch's manifest
    under `results`. All outputs are overwritten, so the job is idempotent and can be rerun after
    an interruption.
    """
    ledger = Ledger(spark, data_dir)
    sink = Outputs(spark, out_dir)
    events = ledger["run_events"]

    validated, outputs = checkpoint_all(ledger.validated, ledger.outputs)
    accepted = validation.accepted(validated)
    sink.store_all(
        rejected_launches=validation.get_rejected_launches(validated),
        batches=batches.expand_batches(accepted),
    )

    current_launches = broadcast_if_small(
        manifests.get_current_launches(
            manifests.get_finished_launches(accepted, events)
        )
    )
    write_manifest_files(
        manifests.filter_outputs_by_launch(outputs, current_launches),
        current_launches,
        sink.path("results"),
    )
    return sink.store(
        "launch_status",
        manifests.summarize_launch_status(validated, events, outputs, current_launches),
    )


def prepare_launches(
    spark: SparkSession, data_dir: str, out_dir: str, base_dir: str = "."
) -> DataFrame:
    """Validate pending launches, snapshot their output folders and plan their simulator calls.

    Reads only the `launches` table. Executors check the model folders on disk, resolving relative paths
    against `base_dir`. Writes `accepted_launches`, `rejected_launches`, `batches` and `simulator_calls`,
    and returns `simulator_calls`. A previously prepared launch keeps its original snapshot.
    """
    workflow = FolderWorkflow(spark, out_dir)
    return workflow.prepare(
        workflow.validate(
            Ledger(spark, data_dir)["launches"], relative_to(spark, base_dir)
        )
    )


def complete_launches(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Snapshot the output folders of prepared launches again and publish the new outputs of finished ones.

    Writes the manifests under `results` and returns their lines, with paths in the same form as the model
    path. `manifest_folders` maps each scenario to its folder. If concurrent launches share a model folder,
    every new entry in it is attributed to each of them.
    """
    return FolderWorkflow(spark, out_dir).complete(
        Ledger(spark, data_dir)["run_events"]
    )
