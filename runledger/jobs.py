"""Registry of batch and streaming jobs, keyed by name for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from runledger.plans import (
    analysis,
    campaign,
    cataloguing,
    design,
    forecasts,
    housekeeping,
    imports,
    inputs,
    operations,
    steps,
)
from runledger.streaming import cataloguing as live_cataloguing
from runledger.streaming import intake, monitoring
from runledger.streaming.base import StreamJob

Job = Callable[..., DataFrame]


def _collect_public_functions(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


JOBS = _collect_public_functions(
    campaign,
    design,
    inputs,
    imports,
    cataloguing,
    housekeeping,
    operations,
    analysis,
    forecasts,
    intake,
    live_cataloguing,
    monitoring,
    steps,
)

STREAMS: dict[str, type[StreamJob]] = {
    stream.name: stream
    for stream in (
        intake.WorkList,
        intake.PopulationIntake,
        live_cataloguing.EntryRegister,
        live_cataloguing.LiveManifests,
        monitoring.LaunchProgress,
        monitoring.CompletedBatches,
        monitoring.NodeFailureRates,
        monitoring.OverdueLaunches,
    )
}
