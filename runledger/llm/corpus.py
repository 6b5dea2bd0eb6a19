"""Corpus table schemas and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES_PER_CORE = 8 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def valid_text() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def most_rows_per(df: DataFrame, key: str) -> int:
    """Return the maximum row count for any value of `key`. Only that column is read."""
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def deduplicate_by_key(df: DataFrame, key: str = "doc_id", *order_by: str) -> DataFrame:
    """Keep the row with the greatest `order_by` columns (default `text`) per `key`, dropping null keys.

    Full rows are shuffled only if there are duplicate keys.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    if most_rows_per(non_null_df, key) <= 1:
        return non_null_df
    max_row = F.max_by(F.struct("*"), F.struct(*order_by or ["text"]))
    return non_null_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it is too small for its file splits to use them all."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in the open interval (0, 1), so results are reproducible."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52
