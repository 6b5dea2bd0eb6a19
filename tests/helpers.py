"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.sources.tables import SCHEMAS, table_path

TOLERANCE = 1e-9


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` after midnight on the day before DST starts in the test time zone."""
    return datetime(2025, 3, 29) + timedelta(hours=hours)


def enumerate_strings(alphabet: str, longest: int) -> list[str]:
    """Return all strings over `alphabet` up to length `longest`, including the empty string."""
    return [
        "".join(chars)
        for length in range(longest + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    fields = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB query result, ignoring row order."""
    columns, expected = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_same_rows([tuple(row) for row in df.collect()], expected)


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that `df` has exactly the `expected` rows, ignoring order."""
    assert_same_rows([tuple(row) for row in df.collect()], list(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual_keys = Counter(map(_non_float_key, actual))
    expected_keys = Counter(map(_non_float_key, expected))
    unexpected = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, lacking: {missing[:3]}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_values_match, got, wanted)), f"{got} is not {wanted}"


def _non_float_key(row: tuple) -> str:
    return repr([... if isinstance(value, float) else value for value in row])


def _sort_key(row: tuple) -> tuple:
    return _non_float_key(row), [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return got == wanted
