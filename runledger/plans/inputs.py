"""Jobs that validate and prepare inputs: recorded tables, model folders and starting populations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.conventions import POPULATION_GLOB
from runledger.ledger import Ledger
from runledger.operators import integrity, model_folders, population
from runledger.sinks.outputs import Outputs
from runledger.sources import csv_family, tables


def check_recorded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the tables in `data_dir` satisfy the integrity constraints that all other jobs rely on.

    Those jobs treat rows with the same key as duplicates, so conflicting rows would silently distort
    their counts. Returns one row per existing table, with its violations and a `sound` flag. Run
    this whenever a new producer starts writing to the tables.
    """

    def check_integrity(name: str) -> DataFrame:
        required_columns = tables.REQUIRED_COLUMNS.get(name, ())
        allow_duplicates = name not in tables.UNIQUE_KEY_TABLES
        counts = integrity.check_table(
            ledger[name], tables.KEYS[name], required_columns, allow_duplicates
        )
        return counts.select(F.lit(name).alias("table_name"), "*")

    ledger = Ledger(spark, data_dir)
    existing_tables = [name for name in tables.SCHEMAS if name in ledger]
    if not existing_tables:
        raise FileNotFoundError(f"{data_dir} holds none of the recorded tables")
    return reduce(DataFrame.unionByName, map(check_integrity, existing_tables))


def stage_model_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan which program and population files each model folder needs, and write the plan to `copy_list`.

    Returns one row per model folder in use and master file that belongs there. Its `action` is
    'create', 'replace', 'keep' or 'blocked', so only new or changed files need to be copied.
    No files are transferred.
    """
    ledger = Ledger(spark, data_dir)
    copy_plan = model_folders.plan_file_copies(
        ledger["master_files"], ledger["launches"], ledger["path_catalog"]
    )
    return Outputs(spark, out_dir).store("copy_list", copy_plan)


def check_model_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model folder is runnable, and report files left by stopped launches.

    Returns one row per folder referenced by a launch, with any error that prevents it from running, its
    population file count, and the size in bytes of any database that a killed launch did not clean up.
    """
    ledger = Ledger(spark, data_dir)
    return model_folders.check_folder_health(ledger["launches"], ledger["path_catalog"])


def plan_database_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the large database files left in model folders and mark those that are safe to delete.

    A launch removes them on exit unless it is killed. Returns one row per file. Its `action` is
    'keep' if a launch may still be running in the folder, including via a symlink, and 'delete'
    otherwise. Only the cluster kills launches, so a launch at any other site is considered running
    until it reports a terminal event. No files are deleted.
    """
    ledger = Ledger(spark, data_dir)
    running = ledger.states.where(F.col("state") == "running")
    return model_folders.cleanup_list(
        ledger["launches"], running, ledger["path_catalog"]
    )


def resolve_path_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve symlinks to their target model folders, and detect broken links and cycles.

    Returns one row per link, with its final target and hop count. Links with the same
    `final_path` are aliases of the same folder.
    """
    return model_folders.resolve_links(Ledger(spark, data_dir)["path_catalog"])


def ingest_population_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the population CSV files in `data_dir` into the `population` table.

    Files are matched by a non-recursive glob. Returns one typed row per well-formed line, including
    duplicates. Malformed lines are written to the `status=quarantined` partition. Every row records
    its source file, and each run overwrites the table.
    """
    path = Outputs(spark, out_dir).path("population")
    lines = csv_family.read_lines(spark, data_dir, POPULATION_GLOB)
    csv_family.write_parsed(population.parse_population(lines), path)
    return csv_family.read_records(spark, path, population.POPULATION_SCHEMA)


def profile_population_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each population file before use: size, malformed lines, duplicate IDs and total weight.

    Returns one row per file, even if it has no records. A person ID is repeated if multiple records
    share it, and conflicting if they differ. The total weight is the number of people the file represents.
    """
    lines = population.filter_lines_by_glob(Ledger(spark, data_dir)["population_lines"])
    return population.profile_files(lines)


def youth_employment_at_start(
    spark: SparkSession, data_dir: str, youngest: int = 16, oldest: int = 24
) -> DataFrame:
    """Summarise employment among young people, the policies' target group, in each starting population.

    Returns one row per file and region with their weighted count, employment and hourly pay. These
    can be compared with published statistics before any compute time is spent on the file.
    """
    return population.summarize_employment_by_region(
        _read_population_records(Ledger(spark, data_dir)), youngest, oldest
    )


def compare_population_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between population files, to detect bad exports.

    A well-formed file can still omit a region or use a different label for an activity. Returns one row
    per file and `trait`: age, sex, region and activity. `distance` is the total variation distance: the
    share of the file's people who would have to change category for it to match the mean of all files.
    """
    return population.compute_distribution_drift(
        _read_population_records(Ledger(spark, data_dir))
    )


def _read_population_records(ledger: Ledger) -> DataFrame:
    lines = population.filter_lines_by_glob(ledger["population_lines"])
    return csv_family.filter_well_formed(population.parse_population(lines))
