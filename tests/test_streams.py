import os
from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from runledger.streaming.cataloguing import EntryRegister, LiveManifests
from runledger.streaming.intake import WorkList
from runledger.streaming.monitoring import (
    CompletedBatches,
    LaunchProgress,
    NodeFailureRates,
    OverdueLaunches,
)
from tests import awkward_tables
from tests.helpers import at_hour, collect_multiset
from tests.rows import make_event, make_launch, make_snapshot

DEFINITIONS = {
    WorkList: "stream_plan_batches",
    EntryRegister: "stream_first_seen_entries",
    LiveManifests: "stream_manifest_table",
    LaunchProgress: "stream_launch_progress",
    CompletedBatches: "stream_completed_batches",
    NodeFailureRates: "stream_node_failure_rates",
    OverdueLaunches: "stream_overdue_launches",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes events to the input directory and starts a stream to process them."""
    file_counter = count()
    (tmp_path / "in").mkdir()

    def process_events(stream_cls, *events) -> Counter:
        awkward_tables.write_parquet_file(
            "run_events", events, tmp_path / f"in/{next(file_counter)}.parquet"
        )
        return collect_multiset(
            stream_cls(spark, f"{tmp_path}/data", f"{tmp_path}/out").catch_up(
                f"{tmp_path}/in"
            )
        )

    return process_events


def mirror_with_split_source(
    data_dir: str,
    target_dir: Path,
    source: str,
    num_files: int,
    num_arrived: int | None = None,
) -> str:
    """Symlink tables into `target_dir`, but split `source` into `num_files` and write the first `num_arrived` (default: all)."""
    (target_dir / f"{source}.parquet").mkdir(parents=True, exist_ok=True)
    for table_path in Path(data_dir).iterdir():
        if not (target_dir / table_path.name).exists():
            (target_dir / table_path.name).symlink_to(table_path)
    source_table = pq.read_table(f"{data_dir}/{source}.parquet")
    for file_index in range(num_arrived or num_files):
        if not (
            file_path := target_dir / f"{source}.parquet/{file_index}.parquet"
        ).exists():
            pq.write_table(source_table[file_index::num_files], file_path)
    return str(target_dir)


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    table_dir = tmp_path / "run_events.parquet"
    table_dir.mkdir()
    for batch in range(4):
        start_event = make_event(1, "batch_start", 1, batch)
        awkward_tables.write_parquet_file(
            "run_events", [start_event], table_dir / f"{batch}.parquet"
        )
    progress_df = LaunchProgress(spark, str(tmp_path), f"{tmp_path}/out").replay()
    assert collect_multiset(progress_df, "batches_started") == {(4,): 1}
    assert len(list(tmp_path.glob("out/launch_progress/*/delivery-*"))) > 1


def test_large_micro_batch_is_written_and_read_in_bounded_partitions(spark, tmp_path):
    num_entries = 3_000_000
    columns = (
        "id AS launch_id",
        "TIMESTAMP_NTZ '2025-01-01' AS listed_at",
        "'m' AS root",
        "string(id) AS rel_path",
    )
    spark.range(num_entries).selectExpr(*columns).write.parquet(f"{tmp_path}/in")
    entries_df = EntryRegister(spark, str(tmp_path), f"{tmp_path}/out").catch_up(
        f"{tmp_path}/in"
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/entry_register/*/*/*.parquet")
    ]
    assert sum(rows_per_file) == num_entries
    assert max(rows_per_file) < 550_000
    assert num_entries / entries_df.rdd.getNumPartitions() < 550_000


def test_out_of_order_finish_event_does_not_repopulate_emptied_manifest(
    deliver, tmp_path
):
    inventory = make_snapshot(1, "after", "r1") + make_snapshot(2, "after", "r2")
    launches = [make_launch(1), make_launch(2), make_launch(3)]
    awkward_tables.write(
        {"launches": launches, "file_inventory": inventory}, tmp_path / "data"
    )
    for _ in range(2):
        assert deliver(LiveManifests, make_event(1, "finish", 1)) == Counter(
            [("baseline", 1, 1, "m/output/r1")]
        )
    assert not deliver(LiveManifests, make_event(3, "finish", 3))
    assert not deliver(LiveManifests, make_event(2, "finish", 2))


def test_overdue_alert_is_triggered_by_other_launches_and_retracted_by_late_terminal_event(
    deliver,
):
    other_launch_id = 1_000_000
    launch_events = [
        make_event(1, "start", 0),
        make_event(1, "batch_start", 48, batch=2),
    ]
    assert not deliver(OverdueLaunches, *launch_events)
    assert deliver(
        OverdueLaunches, make_event(other_launch_id, "start", 49)
    ) == Counter([(1, at_hour(0), at_hour(48), 2)])
    assert deliver(OverdueLaunches, make_event(1, "finish", 48.5)) == Counter(
        [(1, at_hour(0), at_hour(48), 2)]
    )
    assert not deliver(
        OverdueLaunches, make_event(1, "batch_exit", 48, batch=2, exit_code=137)
    )


def test_completed_batch_uses_earliest_events(deliver):
    assert not deliver(
        CompletedBatches, make_event(1, "batch_exit", 27, batch=1, exit_code=0)
    )
    completed = deliver(CompletedBatches, make_event(1, "batch_start", 24, batch=1))
    assert completed == Counter([(1, 1, at_hour(24), at_hour(27), 0, 3 * 3600.0)])
    assert not deliver(
        CompletedBatches, make_event(1, "batch_exit", 23, batch=1, exit_code=1)
    )


def test_launch_batches_are_deduplicated_across_micro_batches(deliver):
    deliver(LaunchProgress, make_event(1, "batch_exit", 2, batch=1, exit_code=0))
    next_events = [
        make_event(1, "batch_exit", 3, batch=1, exit_code=0),
        make_event(1, "batch_start", 1, batch=1),
    ]
    assert deliver(LaunchProgress, *next_events) == Counter(
        [(1, "open", 1, 1, at_hour(1), at_hour(3))]
    )
    assert deliver(LaunchProgress, make_event(1, "finish", 2.5)) == Counter(
        [(1, "finished", 1, 1, at_hour(1), at_hour(3))]
    )


def test_failure_event_arriving_a_year_late_updates_its_windows(deliver):
    deliver(NodeFailureRates, make_event(1, "batch_exit", 0, batch=1, exit_code=0))
    deliver(
        NodeFailureRates,
        make_event(2, "batch_exit", 24 * 365, batch=1, exit_code=0, node="other"),
    )
    rates = deliver(
        NodeFailureRates, make_event(1, "batch_exit", 1, batch=1, exit_code=1)
    )
    assert {row for row in rates if row[0] == "n1"} == {
        ("n1", at_hour(-6 * offset), 1, 1, 1.0) for offset in range(4)
    }


def test_micro_batch_writes_only_changed_rows(spark, deliver, tmp_path):
    deliver(
        LaunchProgress, *(make_event(launch_id, "start", 0) for launch_id in range(50))
    )
    assert len(deliver(LaunchProgress, make_event(7, "finish", 1))) == 50
    changes_df = spark.read.parquet(
        f"{tmp_path}/out/launch_progress/generation-0/delivery-1"
    )
    assert collect_multiset(changes_df, "launch_id", "state") == {(7, "finished"): 1}


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, deliver, tmp_path
):
    deliver(LaunchProgress, make_event(1, "start", 0))
    assert (
        "RocksDB" in (tmp_path / "out/launch_progress.progress/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_file_with_old_modification_time_is_processed(spark, deliver, tmp_path):
    deliver(LaunchProgress, make_event(1, "start", 0))
    awkward_tables.write_parquet_file(
        "run_events", [make_event(2, "start", 0)], tmp_path / "in/old.parquet"
    )
    os.utime(tmp_path / "in/old.parquet", (1, 1))
    assert len(deliver(LaunchProgress)) == 2


def test_stream_resumes_with_live_input_after_backfill(spark, deliver, tmp_path):
    history = [
        make_event(1, "batch_start", batch, batch=batch) for batch in range(1, 4)
    ]
    data_dir = awkward_tables.write({"run_events": history}, tmp_path / "data")
    LaunchProgress(spark, data_dir, f"{tmp_path}/out").replay()
    progress = deliver(
        LaunchProgress, history[0], make_event(1, "batch_start", 4, batch=4)
    )
    assert progress == Counter([(1, "open", 4, 0, at_hour(1), at_hour(4))])
