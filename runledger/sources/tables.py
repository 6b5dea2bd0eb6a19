"""Source tables and their declared schemas. Each is stored in the data folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.filesystem import HadoopPath

SCHEMAS = {
    # One row per submitted launch, with its raw, unparsed settings.
    "launches": """
        launch_id BIGINT, submitted_at TIMESTAMP_NTZ, site STRING, scenario STRING,
        first_year STRING, last_year STRING, population STRING, starting_seed STRING,
        runs_per_batch STRING, batches STRING, model_path STRING""",
    # File metadata for the model folders and related paths.
    "path_catalog": """
        path STRING, is_dir BOOLEAN, size_bytes BIGINT, checksum STRING, link_target STRING""",
    # The master model folder, from which programs and populations are staged.
    "master_files": "rel_path STRING, is_dir BOOLEAN, size_bytes BIGINT, checksum STRING",
    # Snapshots of output folders.
    "file_inventory": """
        launch_id BIGINT, phase STRING, listed_at TIMESTAMP_NTZ, scenario STRING, root STRING,
        rel_path STRING, is_dir BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP_NTZ,
        checksum STRING""",
    # Launch progress events.
    "run_events": """
        event_id BIGINT, launch_id BIGINT, kind STRING, batch BIGINT, exit_code INT, node STRING,
        event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ""",
    # Console output of each launch.
    "console_lines": "launch_id BIGINT, channel STRING, line_no BIGINT, line STRING",
    # Raw lines of the starting-population files.
    "population_lines": "file_name STRING, line_no BIGINT, line STRING",
    # Yearly results of each run.
    "run_results": """
        path STRING, run_seed BIGINT, sim_year BIGINT, employed_share DOUBLE, mean_pay DOUBLE,
        hardship_share DOUBLE""",
}

# Non-nullable key columns of each table. Rows with the same key are duplicates.
KEYS = {
    "launches": ("launch_id",),
    "path_catalog": ("path",),
    "master_files": ("rel_path",),
    "file_inventory": ("launch_id", "phase", "rel_path"),
    "run_events": ("event_id",),
    "console_lines": ("launch_id", "channel", "line_no"),
    "population_lines": ("file_name", "line_no"),
    "run_results": ("path", "run_seed", "sim_year"),
}

# Non-nullable columns other than the keys.
REQUIRED_COLUMNS = {
    "launches": ("submitted_at",),
    "master_files": ("is_dir",),
    "file_inventory": ("listed_at", "scenario", "root", "is_dir"),
    "run_events": ("launch_id", "kind", "event_time", "received_at"),
    "console_lines": ("line",),
    "population_lines": ("line",),
}

# Tables that need unique keys because jobs would double-count duplicates.
UNIQUE_KEY_TABLES = ("launches", "master_files", "population_lines")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which is a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read an incrementally loaded table, or return an empty DataFrame if it does not exist yet."""
    paths = [path] if HadoopPath(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)
