"""Names and limits that must be consistent across the launcher, the simulator and these jobs."""

# Launch settings, in validation order. The middle six are numeric.
SETTINGS = (
    "scenario",
    "first_year",
    "last_year",
    "population",
    "starting_seed",
    "runs_per_batch",
    "batches",
    "model_path",
)
NUMERIC_SETTINGS = SETTINGS[1:-1]

# Model folder layout. Paths are relative to the model folder.
PROGRAM_FILE = "multirun.jar"
STAGED_PROGRAMS = ("multirun.jar", "singlerun.jar")
POPULATION_FOLDER = "input/InitialPopulations"
POPULATION_GLOB = "population_initial_UK_*.csv"
OUTPUT_FOLDER = "output"
DATABASE_FILES = ("input/input.mv.db", "input/input.mv.db.lock")

# Simulator command-line options: the value passed to each flag for setup and batch runs,
# and the fixed flags that disable the GUI and trigger setup.
SETUP_OPTIONS = {"-s": "first_year"}
BATCH_OPTIONS = {
    "-r": "batch_seed",
    "-p": "population",
    "-n": "runs_per_batch",
    "-s": "first_year",
    "-e": "last_year",
}
HEADLESS_ARGS = ("-g", "false")
SETUP_SWITCH = "-DBSetup"

# The cluster job name, which prefixes its log file names, and the program name used in its log.
JOB_NAME = "run_model"
PROGRAM_NAME = "model"

# The yearly results file, relative to a run's output folder.
RESULT_FILE = "csv/summary.csv"

# The manifest file name, and the suffix that excludes an output entry from the manifest.
MANIFEST_FILE = "output_dirs.txt"
LOG_SUFFIX = "logs"

# The baseline scenario for policy comparisons, and the measures that a run reports per year.
BASELINE = "baseline"
MEASURES = ("employed_share", "mean_pay", "hardship_share")

# The measure whose precision determines how many runs a scenario needs.
MAIN_MEASURE = "employed_share"

# The site that enforces a time limit, and its maximum runtime per launch.
CLUSTER_SITE = "cluster"
TIME_LIMIT_HOURS = 48
