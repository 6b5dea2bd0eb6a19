"""Synthetic edge-case tables that satisfy only the guarantees of the source schemas.

Values are sampled from short lists, so that ties, duplicates and collisions are common. The
malformed numbers, paths, banners and CSV lines are intentional.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from runledger.sources.tables import SCHEMAS, table_path
from tests.helpers import at_hour

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
LAUNCH_IDS = [*range(-5, 110), 2**40, 2**63 - 1]
SCENARIOS = [
    *["baseline"] * 8,
    *["policy"] * 4,
    *[
        "Baseline",
        " ",
        "007",
        "a/b",
        "..",
        "null",
        "é試算" * 60,
        "x=1%, \"y\": 'z'",
        "two\nlines",
    ],
]
MODELS = [
    *["/m"] * 8,
    "/m/output/x",
    "../b[1]*",
    "é 50%",
    "/no_jar",
    "/jar_is_dir",
    "/file",
    "/broken",
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "nan",
    "inf",
    "1d",
    "0x1p3",
    "1__0",
    "_1",
    "1e30",
    "9223372036854775808",
    "١٢",
]
NAMES = [
    *[
        "logs",
        "run_logs",
        "catalogs",
        "LOGS",
        "logs ",
        ".hidden",
        "_tmp",
        "",
        "..",
        "x",
    ],
    *["é", "é", "～", "📈", "a b%20+:c", "n" * 256, "run_1", "run_10", "run_2"],
]
INNER_PATHS = [
    "",
    "/a.csv",
    "/a.csv",
    "/b.csv",
    "/csv",
    "/csv/c.csv",
    "/",
    "//d",
    "/output/run_1/a.csv",
]
HEADER = "person_id,household_id,age,sex,region,activity,hourly_pay,weight"
ACTIVITIES = ["employed", '"employed"', "Employed", "student", "seeking", ""]
POPULATIONS = "input/InitialPopulations"
STAGED_PATHS = [
    *[
        "multirun.jar",
        "singlerun.jar",
        "lib/multirun.jar",
        "input/input.mv.db",
        "input/input.mv.db.lock",
    ],
    *[
        f"{POPULATIONS}/population_initial_UK_{suffix}"
        for suffix in (".csv", "1.csv", "1.CSV", "a/b.csv", "1xcsv")
    ],
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every table."""
    rng = random.Random(seed)
    launches = [
        _generate_launch(rng, launch_id)
        for launch_id in LAUNCH_IDS
        if rng.random() < 0.95
    ]
    inventory = _with_duplicates(rng, _generate_inventory(rng, launches), key=(0, 1, 5))
    tables = {
        "launches": launches,
        "path_catalog": _with_duplicates(rng, _generate_catalog(rng), key=(0,)),
        "master_files": [
            (path, False, rng.choice([None, 5, 9]), rng.choice([None, "a", "a"]))
            for path in STAGED_PATHS
        ],
        "file_inventory": inventory,
        "run_events": _with_duplicates(rng, _generate_events(rng), key=(0,)),
        "console_lines": _with_duplicates(
            rng, _generate_console_lines(rng), key=(0, 1, 2)
        ),
        "population_lines": list(_generate_population_lines(rng)),
        "run_results": _with_duplicates(
            rng, _generate_results(rng, inventory), key=(0, 1, 2)
        ),
    }
    for table, row in _generate_low_concurrency_folders(rng):
        tables[table].append(row)
    return tables


def write(tables: dict[str, list], data_dir: Path) -> str:
    """Write tables of tuples or dicts to a data directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_parquet_file(name, tables.get(name, []), table_path(str(data_dir), name))
    return str(data_dir)


def write_parquet_file(table: str, rows: list, path: Path | str) -> None:
    """Write rows of one table as a Parquet file."""
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _with_duplicates(rng, rows, key):
    unique_rows = list(
        {tuple(row[index] for index in key): row for row in rows}.values()
    )
    rows = unique_rows + rng.choices(unique_rows, k=len(unique_rows) // 4)
    rng.shuffle(rows)
    return rows


def _random_time(rng):
    hours = rng.choice([0, 6, 12, 24, 25.5, 26, 30, 48, 54, 72, 96, 120])
    return at_hour(hours) + timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))


def _generate_launch(rng, launch_id):
    def choose_number(*choices):
        return rng.choice(BAD_NUMBERS if rng.random() < 0.02 else choices)

    def choose_text(choices):
        return rng.choice([None, ""] if rng.random() < 0.04 else choices)

    return (
        launch_id,
        _random_time(rng),
        rng.choice(["cluster", "local", None, "unknown", ""]),
        choose_text(SCENARIOS),
        choose_number("2020", "2020", " 2_020\r", "2.02e3"),
        choose_number("2021", "2021", "2021.9", "2019"),
        choose_number("100", "100", "1e2", "-3"),
        choose_number(
            "1",
            "1",
            "1",
            "2",
            "4",
            "9",
            "-2.9",
            ".5",
            "9007199254740993",
            "9223372036854774784",
        ),
        choose_number("1", "1", "1", "+1.", "2", "0", "-1", "600"),
        choose_number("1", "2", "2", "3", "\x0b3", "0", "-1"),
        choose_text(MODELS),
    )


def _generate_catalog(rng):
    for model in MODELS:
        for rel_path in [*STAGED_PATHS, POPULATIONS]:
            if rng.random() < 0.7:
                is_dir = rng.choice([rel_path == POPULATIONS] * 4 + [True, None])
                yield f"{model}/{rel_path}", is_dir, rng.choice([None, 3]), rng.choice(
                    [None, "a", "b"]
                ), None
        yield model, {"/file": False, "/broken": None}.get(
            model, True
        ), None, None, None
        yield f"{model}/multirun.jar", {"/no_jar": None, "/jar_is_dir": True}.get(
            model, False
        ), 1, "a", None
    for link in range(60):
        target = (
            f"link{link + 1}"
            if rng.random() < 0.9
            else rng.choice(["/m", "", f"link{link // 2}"])
        )
        yield f"link{link}", None, None, None, target
    yield "itself", None, None, None, "itself"
    yield "alias", True, None, None, "/m"


def _generate_inventory(rng, launches):
    launches_by_id = {launch[0]: launch for launch in launches}
    for launch_id in LAUNCH_IDS:
        launch = launches_by_id.get(launch_id, launches[0])
        for phase in rng.sample(["before", "after", "after", "after", "during"], 3):
            listed_at = _random_time(rng)
            entry_names = [
                f"own_{launch_id}",
                f"shared_{launch_id // 2}",
                f"shared_{(launch_id + 1) // 2}",
            ]
            for name in rng.sample(entry_names, 1) + rng.sample(
                NAMES, rng.choice([0, 0, 2])
            ):
                for inner_path in rng.sample(INNER_PATHS, 4):
                    yield (
                        launch_id,
                        phase,
                        _random_time(rng) if rng.random() < 0.03 else listed_at,
                        (
                            rng.choice(SCENARIOS)
                            if rng.random() < 0.03
                            else launch[3] or ""
                        ),
                        f"{rng.choice(MODELS) if rng.random() < 0.03 else launch[10]}/output",
                        name + inner_path,
                        rng.random() < 0.1,
                        rng.choice([None, 0, 7, 7, 7, 12]),
                        rng.choice([None, _random_time(rng), at_hour(26), at_hour(26)]),
                        rng.choice([None, "", "a", "a", "b"]),
                    )


def _generate_events(rng):
    event_types = [
        "start",
        "start",
        "setup_exit",
        "finish",
        "finish",
        "Finish",
        *["batch_start", "batch_exit"] * 5,
    ]
    for event_id in rng.sample(range(1200), 1200):
        yield (
            event_id,
            rng.choice(LAUNCH_IDS[8:]),
            rng.choice(event_types),
            rng.choice([None, 0, 1, 1, 2, 2, 3]),
            rng.choice([None, 0, 0, 0, 0, 1, -9]),
            rng.choice([None, "unknown", "n1", "n2"]),
            _random_time(rng),
            _random_time(rng),
        )


def _generate_low_concurrency_folders(rng):
    """Yield rows for folders used by only two short launches each, so that some batches do not overlap."""
    for launch_id in range(200, 240):
        model = f"/quiet{launch_id // 2}"
        started_at = _random_time(rng)
        ended_at = started_at + timedelta(hours=rng.choice([0, 6, 24]))
        settings = rng.choice(SCENARIOS), "2020", "2021", "100", "5", "2", "2", model
        yield "launches", (
            launch_id,
            started_at,
            "cluster" if launch_id % 4 else "local",
            *settings,
        )
        yield "path_catalog", (model, True, None, None, None)
        yield "path_catalog", (f"{model}/multirun.jar", False, 1, "a", None)
        events = [
            ("batch_start", started_at),
            ("batch_exit", ended_at),
            ("finish", ended_at),
        ]
        for index, (event_type, time) in enumerate(
            events[: rng.choice([1, 2, 2, 2, 3])]
        ):
            exit_code = rng.choice([0, 0, 0, 1])
            yield "run_events", (
                launch_id * 10 + index,
                launch_id,
                event_type,
                2,
                exit_code,
                "n3",
                time,
                time,
            )
        for index, written_at in enumerate(
            [started_at, ended_at, _random_time(rng), None]
        ):
            file_fields = f"run_{launch_id}_{index}/a.csv", False, 7, written_at, None
            yield "file_inventory", (
                launch_id,
                "before",
                at_hour(200),
                "retry",
                f"{model}/output",
                *file_fields,
            )


def _generate_console_lines(rng):
    timestamps = [
        *[
            "Mon Mar 03 09:05:00 2025",
            "Fri Mar 30 01:30:00 2025",
            "Sun Feb 29 23:59:59 2024",
        ]
        * 3,
        *[
            "Sun Feb 29 00:00:00 2025",
            "Mon Mar 03 24:00:00 2025",
            "Mon Mar 03 09:05:60 2025",
        ],
        *[
            "Mon Mar  3 09:05:00 2025",
            "Mon MAR 03 09:05:00 2025",
            "Xyz Mar 03 09:05:00 2025",
        ],
        *[
            "Mon Oct 10 00:00:00 1582",
            "Mon Jan 01 00:00:00 0000",
            "Mon Mar 00 09:60:00 2025",
        ],
    ]
    for _ in range(1200):
        verb = rng.choice(["Started", "Finished", "started"])
        batch = rng.choice(["3", "007", "9" * 19, "٣"])
        line = rng.choice(
            [
                f"##------ {rng.choice(timestamps)} ------## - {verb} scenario {rng.choice([*SCENARIOS, ''])}",
                f"Running model simulation, batch {batch} of {rng.choice(['12', '9' * 18, '4 ', '4\n'])}",
                rng.choice(
                    [
                        "",
                        " \t",
                        "\n",
                        " ",
                        " job  12\tdied 3# ",
                        "job 7 died 88#",
                        "##------ Mon",
                    ]
                ),
            ]
        )
        yield rng.choice(LAUNCH_IDS), rng.choice(
            ["out", "out", "err", "OUT"]
        ), rng.randrange(1, 30), line


def _generate_population_lines(rng):
    integers = [
        *["1", "2", "3", "", '"2"', "-0", "007"] * 8,
        "+1",
        " 1",
        "1.0",
        "2147483648",
        "9" * 19,
    ]
    strings = [
        *["F", "", '""', '"a,b"', '"a ""b"""', " é ", '""""', "a\rb", "\\"] * 8,
        'a"b',
        '"a"b',
        '"a',
    ]
    doubles = [
        *["1.5", "2", "", "-0.0", "0", '"3.25"'] * 8,
        "1.",
        ".5",
        "1e3",
        "NaN",
        "9" * 400,
    ]
    suffixes = [
        ".csv",
        "1.csv",
        "é 5%20+[a]:b.csv",
        "1.csv.bak",
        "1.CSV",
        "d.csv/e.csv",
    ]
    other_names = [
        "year=1/population_initial_UK_1.csv",
        "old_population_initial_UK_1.csv",
    ]
    for file_name in [
        *(f"population_initial_UK_{suffix}" for suffix in suffixes),
        *other_names,
    ]:
        line = HEADER
        for line_no in range(1, 120):
            yield file_name, line_no, line
            fields = (
                rng.choices(integers, k=3)
                + rng.choices(strings, k=3)
                + rng.choices(doubles, k=2)
            )
            if rng.random() < 0.3:
                fields[2], fields[5] = rng.choice(["15", "16", "24", "25"]), rng.choice(
                    ACTIVITIES
                )
            record = ",".join([rng.choice([fields[0], str(line_no)]), *fields[1:]])
            edge_cases = [
                line,
                line,
                HEADER,
                "",
                "  ",
                "\t",
                record + ",",
                ",,,,,,,",
                "1,2",
            ]
            line = rng.choice([record] * 12 + edge_cases)
    yield "population_initial_UK_bare.csv", 1, HEADER


def _generate_results(rng, inventory):
    values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        0.1,
        *[0.7] * 12,
    ]
    for path in sorted({f"{row[4]}/{row[5].split('/')[0]}" for row in inventory}):
        for run_seed in rng.sample([1, 1, 2, 3, -2], rng.randrange(4)):
            for sim_year in rng.sample([2020, 2020, 2021, 2021, 2022], 3):
                yield path, run_seed, sim_year, *rng.choices(values, k=3)
