from collections import Counter

import pytest

from runledger.operators.integrity import check_table
from runledger.plans.inputs import check_recorded_tables
from tests import awkward_tables
from tests.helpers import collect_multiset, get_final_plan
from tests.rows import make_event, make_launch, make_model_folder_rows, make_snapshot


def test_counts_each_violation_type_in_existing_tables(spark, tmp_path):
    # Synthetic rows; most intentionally violate an integrity constraint.
    tables = {
        "path_catalog": make_model_folder_rows() * 3,
        "launches": [make_launch(1), make_launch(1), make_launch(2)],
        "file_inventory": make_snapshot(1, "after", "a", "b")
        + make_snapshot(1, "after", "a", size_bytes=None),
        "run_events": [make_event(1, "start", 0) | {"kind": None}] * 2,
    }
    for name, rows in tables.items():
        awkward_tables.write_parquet_file(name, rows, tmp_path / f"{name}.parquet")
    expected = [
        ("path_catalog", 6, 4, 0, 0, True),
        ("launches", 3, 1, 0, 0, False),
        ("file_inventory", 3, 0, 0, 1, False),
        ("run_events", 2, 1, 2, 0, False),
    ]
    assert collect_multiset(check_recorded_tables(spark, str(tmp_path))) == Counter(
        expected
    )


def test_rows_are_filtered_by_key_before_full_row_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 990 AS key", "string(id % 995) AS payload")
    plan = get_final_plan(check_table(df, ["key"], [], copies_allowed=True))
    (full_row_exchange,) = (
        line for line in plan.splitlines() if "Exchange" in line and "payload" in line
    )
    assert "BroadcastHashJoin" in plan.partition(full_row_exchange)[2]


@pytest.mark.parametrize("words", [1, 2**20])
def test_counts_are_exact_despite_bitmap_collisions(spark, monkeypatch, words):
    monkeypatch.setattr("runledger.operators.integrity._BITMAP_WORDS", words)
    df = spark.range(1300).selectExpr(
        "nullif(id % 1000, 0) AS key", "if(id < 1200, id % 1000, id) AS payload"
    )
    assert collect_multiset(check_table(df, ["key"], [], copies_allowed=True)) == {
        (1300, 200, 2, 100, False): 1
    }


def test_folder_without_tables_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        check_recorded_tables(spark, str(tmp_path))
