"""Helpers for small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.corpus import SCHEMAS
from tests.helpers import make_df

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "size",
    "count",
    "copies",
    "copy",
    "spans",
    "kept",
    "score",
    "group",
    "row",
    "toxic",
    "key",
    "words",
)


def random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate a string of random words, with little overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from {id: text} or (id, text, lang, source) rows, plus `CLASHING_NAMES` columns."""
    rows = rows.items() if isinstance(rows, dict) else rows
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    return make_df(spark, SCHEMAS["documents"], records).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("own"))
    )


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> dict:
    """Collect rows, or one column, into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    by_doc_id = {row.doc_id: row[column] if column else row for row in rows}
    assert len(by_doc_id) == len(rows)
    return by_doc_id


def read_sample_column(data_dir: str, table: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by `doc_id`."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def assert_columns_intact(result: DataFrame, docs: DataFrame) -> None:
    assert result.columns == docs.columns
    assert all(set(row) == {"own"} for row in result.select(*CLASHING_NAMES).collect())
