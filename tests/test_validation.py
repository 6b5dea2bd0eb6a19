from collections import Counter

from runledger.operators import validation
from runledger.plans.design import validate_scenarios
from runledger.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.helpers import enumerate_strings, collect_multiset, make_df
from tests.rows import make_launch, make_model_folder_rows

VALID_NUMBERS = {
    "2023": 2023,
    "0": 0,
    " 7 ": 7,
    "\t7\r\n": 7,
    "2.5e4": 25000,
    "10E-1": 1,
    "2.9": 2,
    "-2.9": -2,
    "5.": 5,
    "+.5": 0,
    "1_000": 1000,
    "1_0.0_1e0_1": 100,
    "9007199254740993": 9007199254740992,
    "9223372036854774784": 9223372036854774784,
    "0_" * 20_000 + "3": 3,
}
INVALID_NUMBERS = [
    *[
        None,
        "",
        " ",
        "abc",
        "nan",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "1__0",
        "_1",
        "1_",
        "1_.5",
        ".",
        "1e",
        "1 0",
    ],
    *[
        "1e30",
        "1e999",
        "9223372036854775807",
        "-9223372036854775808",
        "١٢",
        "\N{NO-BREAK SPACE}7",
    ],
]


def test_coerce_integers_parses_as_double_and_truncates_toward_zero(spark):
    expected = VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)
    df = make_df(
        spark, "raw STRING, number STRING", [(text, text) for text in expected]
    )
    assert (
        dict(
            validation.coerce_integers(df, ["number"]).select("raw", "number").collect()
        )
        == expected
    )


def test_coerce_integers_matches_python_parsing_for_short_strings(spark):
    def parse_with_python(text: str) -> int | None:
        try:
            number = float(text)
        except ValueError:
            return None
        return int(number) if abs(number) < 2**63 else None

    expected = {
        text: parse_with_python(text)
        for text in enumerate_strings("07_.e+- ", longest=5)
    }
    df = make_df(
        spark, "raw STRING, number STRING", [(text, text) for text in expected]
    )
    assert (
        dict(
            validation.coerce_integers(df, ["number"]).select("raw", "number").collect()
        )
        == expected
    )


def test_reports_first_validation_error(spark):
    cases = [
        ({}, (None, None)),
        (
            {"scenario": " ", "last_year": "2000", "population": "-1", "batches": "0"},
            (None, None),
        ),
        ({"scenario": "", "population": "abc"}, ("missing", "scenario")),
        ({"population": "abc", "batches": None}, ("invalid", "population")),
        ({"first_year": "", "last_year": "x"}, ("missing", "first_year")),
        ({"batches": " ", "model_path": None}, ("invalid", "batches")),
        ({"batches": "x", "model_path": "absent"}, ("invalid", "batches")),
        ({"model_path": ""}, ("missing", "model_path")),
        ({"model_path": "m/"}, ("not_a_directory", "model_path")),
        ({"model_path": "m/multirun.jar"}, ("not_a_directory", "model_path")),
        ({"model_path": "bare"}, ("missing_file", "model_path")),
        ({"model_path": "odd"}, ("missing_file", "model_path")),
    ]
    launches = [
        make_launch(launch_id, **overrides)
        for launch_id, (overrides, _) in enumerate(cases)
    ]
    directories = [
        {"path": path, "is_dir": True} for path in ("bare", "odd", "odd/multirun.jar")
    ]
    validated_df = validation.validate_launches(
        make_df(spark, SCHEMAS["launches"], launches),
        make_df(
            spark, SCHEMAS["path_catalog"], make_model_folder_rows() * 2 + directories
        ),
    )
    actual_errors = (
        validated_df.orderBy("launch_id").select("error", "error_field").collect()
    )
    assert list(map(tuple, actual_errors)) == [
        expected_error for _, expected_error in cases
    ]


def test_rejected_launches_are_written_with_raw_values(spark, tmp_path):
    launches = [
        make_launch(1, population="2.5e3"),
        make_launch(2, population="2.5e3", batches="ten"),
    ]
    data_dir = awkward_tables.write(
        {"launches": launches, "path_catalog": make_model_folder_rows()},
        tmp_path / "data",
    )
    validate_scenarios(spark, data_dir, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted_launches")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_launches")
    assert collect_multiset(accepted_df, "launch_id", "population") == Counter(
        [(1, 2500)]
    )
    assert collect_multiset(
        rejected_df, "launch_id", "population", "batches", "error", "error_field"
    ) == Counter([(2, "2.5e3", "ten", "invalid", "batches")])
