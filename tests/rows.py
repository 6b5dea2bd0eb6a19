"""Row factories for the source tables, with realistic defaults so tests override only the relevant fields."""

from itertools import count

from runledger.conventions import NUMERIC_SETTINGS
from runledger.sources.tables import SCHEMAS
from tests.helpers import at_hour, make_df

_EVENT_IDS = count(1)


def make_launch(launch_id: int = 1, **overrides) -> dict:
    """Build a launch row that passes validation against `make_model_folder_rows()`."""
    return {
        "launch_id": launch_id,
        "submitted_at": at_hour(launch_id),
        "site": "cluster",
        "scenario": "baseline",
        "first_year": "2023",
        "last_year": "2036",
        "population": "2500",
        "starting_seed": "42",
        "runs_per_batch": "1",
        "batches": "10",
        "model_path": "m",
    } | overrides


def make_typed_launches_df(spark, *launches: dict):
    """Build a launches DataFrame with numeric settings cast to BIGINT, as they are after validation."""
    df = make_df(spark, SCHEMAS["launches"], launches)
    return df.withColumns({name: df[name].cast("bigint") for name in NUMERIC_SETTINGS})


def make_model_folder_rows(path: str = "m") -> list[dict]:
    """Build the path catalog rows for a runnable model folder."""
    return [
        {"path": path, "is_dir": True},
        {"path": f"{path}/multirun.jar", "is_dir": False},
    ]


def make_event(
    launch_id: int, kind: str, hours: float, batch=None, exit_code=None, node="n1"
) -> dict:
    """Build a run event row with a unique event ID."""
    return {
        "event_id": next(_EVENT_IDS),
        "launch_id": launch_id,
        "kind": kind,
        "batch": batch,
        "exit_code": exit_code,
        "node": node,
        "event_time": at_hour(hours),
        "received_at": at_hour(hours),
    }


def make_snapshot(
    launch_id: int, phase: str, *rel_paths: str, **overrides
) -> list[dict]:
    """Build the file inventory rows for one snapshot of 'm/output'."""
    defaults = {
        "launch_id": launch_id,
        "phase": phase,
        "listed_at": at_hour(launch_id + (0.5 if phase == "after" else 0)),
        "scenario": "baseline",
        "root": "m/output",
        "is_dir": False,
        "size_bytes": 1,
    }
    return [defaults | overrides | {"rel_path": rel_path} for rel_path in rel_paths]
