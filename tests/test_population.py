from collections import Counter
from datetime import date

import pytest
from pyspark.sql.types import StructType

from runledger.plans.inputs import ingest_population_folder
from runledger.sources.csv_family import parse_lines, read_lines, scan_csv_family
from runledger.streaming.intake import PopulationIntake
from tests.awkward_tables import HEADER
from tests.helpers import enumerate_strings, collect_multiset, make_df

# Synthetic person records; the malformed lines are intentionally corrupted.
VALID_RECORDS = {
    "1,2,30,F,North,employed,10.5,7": (1, 2, 30, "F", "North", "employed", 10.5, 7.0),
    '"-1",007,,""," a, ""b"" ",\\,"",-0.25': (
        -1,
        7,
        None,
        None,
        ' a, "b" ',
        "\\",
        None,
        -0.25,
    ),
    ",,,,,,,": (None,) * 8,
}
MALFORMED_LINES = [
    "1,2,30,F,North,employed,10.5",
    "1,2,30,F,North,employed,10.5,7,",
    '1,2,30,F,No"rth,employed,10.5,7',
    '1,2,30,F,"North,employed,10.5,7',
    '1,2,30,F,"North" ,employed,10.5,7',
    "1,2,2147483648,F,North,employed,10.5,7",
    "1,2, 30,F,North,employed,10.5,7",
    "+1,2,30,F,North,employed,10.5,7",
    "1,2,30,F,North,employed,1e1,7",
    "1,2,30,F,North,employed,10.,7",
    "\t",
]
FILE_NAME = "population_initial_UK_é 5%+[x].csv"


def test_ingestion_parses_or_quarantines_lines_idempotently(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / FILE_NAME).write_text(
        "\n".join(
            [HEADER, *VALID_RECORDS, "", "  ", HEADER, *MALFORMED_LINES, *VALID_RECORDS]
        )
    )
    for _ in range(2):
        records_df = ingest_population_folder(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert collect_multiset(records_df) == Counter(
        {(FILE_NAME, *record): 2 for record in VALID_RECORDS.values()}
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/population/status=quarantined")
    assert collect_multiset(quarantine_df, "source_file", "line") == Counter(
        (FILE_NAME, line) for line in MALFORMED_LINES
    )


def test_parser_accepts_exactly_the_well_formed_csv_lines(spark):
    def get_csv_encodings(value: str) -> list[str]:
        quoted = '"' + value.replace('"', '""') + '"'
        return [quoted] if '"' in value or "," in value else [quoted, value]

    alphabet, max_length = 'a ",', 7
    values = enumerate_strings(alphabet, max_length - 1)
    fields = {
        text: value or None
        for value in values
        for text in get_csv_encodings(value)
        if len(text) < max_length
    }
    records = [
        (f"{left},{right}", fields[left], fields[right])
        for left in fields
        for right in fields
    ]

    lines_df = make_df(
        spark,
        "line STRING",
        [(line,) for line in enumerate_strings(alphabet, max_length)],
    )
    parsed_df = parse_lines(
        lines_df, StructType.fromDDL("first STRING, second STRING")
    ).where("NOT malformed")
    assert collect_multiset(parsed_df, "line", "first", "second") == Counter(
        row for row in records if len(row[0]) <= max_length
    )


def test_reads_only_top_level_files_matching_glob(spark, tmp_path):
    matching_names = ["p_.csv", "p_1.csv", "p_[1].csv", "p_*:.csv"]
    for name in [
        *matching_names,
        "P_1.csv",
        "p_1.csv.bak",
        "old/p_1.csv",
        "k=1/p_1.csv",
        "p_d.csv/p_1.csv",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("n\n1\n")
    schema = StructType.fromDDL("n INT")
    records_df = scan_csv_family(spark, f"{tmp_path}/", "p_*.csv", schema)
    assert collect_multiset(records_df) == Counter(
        (name, 1, None) for name in matching_names
    )
    assert collect_multiset(
        read_lines(spark, str(tmp_path), "p_*.csv"), "source_file"
    ) == {(name,): 2 for name in matching_names}
    empty_df = scan_csv_family(spark, str(tmp_path), "q_*.csv", schema)
    assert (empty_df.columns, empty_df.count()) == (["source_file", "n", "bad_line"], 0)


def test_scan_parses_valid_csv_and_reports_malformed_lines(spark, tmp_path):
    bad_lines = ["late,1,yesterday,true", "short,1"]
    lines = [
        '"name","pay","born","employed"',
        '"a, ""b""",1e+05,2001-02-03,TRUE',
        ",,,",
        *bad_lines,
    ]
    (tmp_path / "a[1]: 5%.csv").write_bytes("\r\n".join(lines).encode())
    schema = StructType.fromDDL("name STRING, pay DOUBLE, born DATE, employed BOOLEAN")
    records_df = scan_csv_family(spark, str(tmp_path), "*.csv", schema)
    assert collect_multiset(
        records_df.where("bad_line IS NULL").drop("bad_line")
    ) == Counter(
        [
            ("a[1]: 5%.csv", 'a, "b"', 100_000.0, date(2001, 2, 3), True),
            ("a[1]: 5%.csv", None, None, None, None),
        ]
    )
    assert collect_multiset(records_df, "bad_line") == Counter(
        (line,) for line in [None, None, *bad_lines]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        scan_csv_family(
            spark, str(tmp_path), "*.csv", schema, mode="FAILFAST"
        ).collect()


def test_strict_parser_rejects_unsupported_data_type(spark):
    with pytest.raises(TypeError, match="DateType"):
        parse_lines(make_df(spark, "line STRING", []), StructType.fromDDL("born DATE"))


def test_streaming_ingestion_reads_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    line = next(iter(VALID_RECORDS))
    input_dir.mkdir()
    for name in [FILE_NAME, "notes.csv", "population_initial_UK_2.csv"]:
        (input_dir / name).write_text(
            f"{HEADER}\n{line}\n{line}\n{MALFORMED_LINES[0]}\n"
        )
        records_df = PopulationIntake(spark, str(tmp_path), f"{tmp_path}/out").catch_up(
            str(input_dir)
        )
    assert collect_multiset(records_df, "source_file") == {
        (FILE_NAME,): 2,
        ("population_initial_UK_2.csv",): 2,
    }
    assert (
        spark.read.parquet(
            f"{tmp_path}/out/population_records/*/status=quarantined"
        ).count()
        == 2
    )
