"""Read CSV files that match a glob pattern into one typed DataFrame.

`scan_csv_family` reads any CSV that Spark supports. `parse_lines` enforces a strict format and flags
lines that Spark's reader would silently repair.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from runledger.filesystem import HadoopPath
from runledger.functions.csv_fields import parse_field, has_overflow, split_fields
from runledger.functions.projections import pushdown_barrier
from runledger.functions.text import fullmatch
from runledger.sources.tables import read_table_or_empty

# Hadoop's checksumming local file system cannot open a file whose name contains ':'.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Disable glob expansion for explicit file lists. If one name looks like a glob, Spark lists the other
# files twice, so recursive lookup is needed to read each file only once.
_LITERAL_PATH_OPTIONS = {
    **_RAW_LOCAL_FS_OPTIONS,
    "__globPaths__": "false",
    "recursiveFileLookup": "true",
}


def scan_csv_family(
    spark: SparkSession,
    folder: str,
    glob: str,
    schema: StructType,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read the CSV files directly in `folder` that match `glob`; the result is empty if none match.

    Returns `source_file`, the fields of `schema`, and `bad_line`, which is null for valid records and
    holds the raw line for corrupt ones, so nothing is silently dropped. `options` are passed to Spark's
    CSV reader; `mode="FAILFAST"` raises an error on the first corrupt record.
    """
    reader = spark.read.schema(
        StructType([*schema, StructField("bad_line", StringType())])
    )
    csv_options = {
        "header": header,
        "escape": '"',
        "columnNameOfCorruptRecord": "bad_line",
        **options,
    }
    records = reader.options(**_LITERAL_PATH_OPTIONS, **csv_options).csv(
        HadoopPath(spark, folder).files_named(glob)
    )
    # Spark validates only the selected fields. Prevent column pruning so `bad_line` is consistent across queries.
    fields = pushdown_barrier({name: F.col(f"`{name}`") for name in records.columns})
    return records.select(_file_name().alias("source_file"), fields)


def read_lines(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Read `source_file` and `line` from the files directly in `folder` that match `glob`.

    Lines are LF-delimited, and large files are split across tasks.
    """
    files = HadoopPath(spark, folder).files_named(glob)
    return _select_source_lines(
        spark.read.options(**_LITERAL_PATH_OPTIONS).text(files, lineSep="\n")
    )


def read_lines_stream(
    spark: SparkSession, reader: DataStreamReader, folder: str, glob: str
) -> DataFrame:
    """Return the streaming equivalent of `read_lines`.

    Files are listed recursively and then filtered by depth. Otherwise, partition discovery would
    treat a subfolder like 'year=2020' as a partition and read it.
    """
    depth = len(re.split("/+", HadoopPath(spark, folder).qualified().rstrip("/")))
    is_direct_child = fullmatch(
        F.col("_metadata.file_path"), "[^/]++/++" * depth + "[^/]++"
    )
    return _select_source_lines(
        reader.options(**_RAW_LOCAL_FS_OPTIONS)
        .text(folder, lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=True)
        .where(is_direct_child)
    )


def parse_lines(lines: DataFrame, schema: StructType, header: bool = True) -> DataFrame:
    """Parse each `line`, adding the fields of `schema` and a `malformed` flag.

    Blank lines and header lines are dropped wherever they appear. A line is malformed if its
    quoting, field count or number format is invalid, or if a numeric value overflows.
    """
    line, fields = F.col("line"), F.col("_fields")
    lines = lines.where(F.trim(line) != "")
    if header:
        lines = lines.where(line != ",".join(schema.names))
    raw_values = {field: F.get(fields, index) for index, field in enumerate(schema)}
    parsed_values = {
        field.name: parse_field(raw_value, field.dataType)
        for field, raw_value in raw_values.items()
    }
    overflow_checks = [
        has_overflow(raw_value, F.col(f"`{field.name}`"))
        for field, raw_value in raw_values.items()
        if isinstance(field.dataType, NumericType)
    ]
    return (
        lines.withColumn("_fields", split_fields(line, schema))
        .select("*", pushdown_barrier(parsed_values))
        .withColumn("malformed", reduce(operator.or_, overflow_checks, fields.isNull()))
        .drop("_fields")
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records in `parsed`, each with its `source_file`."""
    return parsed.where(~F.col("malformed")).drop("line", "malformed")


def write_parsed(parsed: DataFrame, path: str) -> None:
    """Write parsed lines in a single pass, so that each is read and parsed only once.

    Valid records go to the `status=record` partition, and each malformed `line` to `status=quarantined`.
    """
    is_malformed = F.col("malformed")
    status = F.when(is_malformed, "quarantined").otherwise("record")
    with_status = parsed.withColumns(
        {"line": F.when(is_malformed, F.col("line")), "status": status}
    )
    with_status.drop("malformed").write.parquet(
        path, mode="overwrite", partitionBy="status"
    )


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the valid records written by `write_parsed` at or below `path`, each with its `source_file`."""
    stored_schema = StructType.fromDDL(
        f"source_file STRING, {schema.toDDL()}, status STRING"
    )
    return (
        read_table_or_empty(spark, path, stored_schema)
        .where(F.col("status") == "record")
        .drop("status")
    )


def _select_source_lines(df: DataFrame) -> DataFrame:
    return df.select(_file_name().alias("source_file"), F.col("value").alias("line"))


def _file_name() -> Column:
    """Return a row's decoded source file name. Spark URL-encodes it but leaves '+' unescaped."""
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
