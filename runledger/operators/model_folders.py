"""File staging, health checks, symlink resolution and cleanup for the simulator's model folders."""

import posixpath
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.conventions import (
    DATABASE_FILES,
    POPULATION_FOLDER,
    POPULATION_GLOB,
    STAGED_PROGRAMS,
)
from runledger.distributed.graphs import resolve_pointer_chains
from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.functions.paths import (
    join_path,
    last_segments,
    matches_glob,
    drop_last_segments,
)
from runledger.operators.validation import check_required_paths

_POPULATION_FILES = f"{POPULATION_FOLDER}/{POPULATION_GLOB}"
_STAGED_FILES = (*STAGED_PROGRAMS, _POPULATION_FILES)
_STAGED_SUBFOLDERS = sorted({posixpath.dirname(glob) for glob in _STAGED_FILES})


def get_folders_in_use(launches: DataFrame) -> DataFrame:
    """Return each `model_path` referenced by a launch, valid or not, with its `launch_count`."""
    launches_with_path = launches.where(F.col("model_path") != "")
    return launches_with_path.groupBy("model_path").agg(
        F.count("*").alias("launch_count")
    )


def plan_file_copies(
    master_files: DataFrame, launches: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Determine the copy action for each combination of model folder and staged master file.

    The action is 'blocked' if the copy would fail, 'create' if the destination file does not exist,
    'keep' if the checksums match, and 'replace' otherwise.
    """
    sources = master_files.where(
        ~F.col("is_dir") & matches_glob(F.col("rel_path"), *_STAGED_FILES)
    ).select(
        drop_last_segments("rel_path").alias("subfolder"),
        "rel_path",
        "size_bytes",
        "checksum",
    )
    destinations = catalog.select(
        "path", F.struct("is_dir", "checksum").alias("found")
    ).distinct()
    action = (
        F.when(~F.col("can_receive") | F.col("found.is_dir"), "blocked")
        .when(F.isnull("found"), "create")
        .when(F.col("found.checksum") == F.col("checksum"), "keep")
        .otherwise("replace")
    )
    bytes_to_copy = F.when(
        action.isin("create", "replace"), F.col("size_bytes")
    ).otherwise(0)
    return (
        skew_join(
            _get_staging_folders(launches, catalog),
            broadcast_if_small(sources),
            ["subfolder"],
        )
        .withColumn("path", join_path("model_path", "rel_path"))
        .join(destinations, "path", "left")
        .select(
            "model_path",
            "rel_path",
            action.alias("action"),
            bytes_to_copy.alias("bytes_to_copy"),
        )
    )


def check_folder_health(launches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check each model folder's required paths, and count its population files and leftover database bytes."""
    is_database_file = F.col("rel_path").isin(*DATABASE_FILES)
    file_stats = (
        _match_model_files(catalog, _POPULATION_FILES, *DATABASE_FILES)
        .groupBy("model_path")
        .agg(
            F.count_if(~is_database_file).alias("population_files"),
            F.sum(F.when(is_database_file, F.col("size_bytes"))).alias(
                "leftover_bytes"
            ),
        )
    )
    return (
        check_required_paths(get_folders_in_use(launches), catalog)
        .join(file_stats, "model_path", "left")
        .fillna({"population_files": 0, "leftover_bytes": 0})
    )


def resolve_links(catalog: DataFrame) -> DataFrame:
    """Resolve each symlink chain and classify its outcome as 'resolved', 'dangling' or 'loop'."""
    links = (
        catalog.where(F.isnotnull("link_target"))
        .select("path", "link_target")
        .distinct()
    )
    known_paths = catalog.select(
        F.col("path").alias("target"), F.lit(True).alias("is_known")
    ).distinct()
    chain_ended = F.col("ended")
    outcome = (
        F.when(~chain_ended, "loop")
        .when(F.col("is_known"), "resolved")
        .otherwise("dangling")
    )
    return skew_join(
        resolve_pointer_chains(links.toDF("node", "target")),
        known_paths,
        ["target"],
        "left",
    ).select(
        F.col("node").alias("path"),
        outcome.alias("outcome"),
        F.when(chain_ended, F.col("target")).alias("final_path"),
        F.when(chain_ended, F.col("hops")).alias("hops"),
    )


def with_real_folder(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the `real_folder` that each `model_path` resolves to, using `links` from `resolve_links`."""
    targets = links.select("path", "final_path").toDF("model_path", "real_folder")
    joined = skew_join(df, targets, ["model_path"], "left")
    return joined.withColumn("real_folder", F.coalesce("real_folder", "model_path"))


def cleanup_list(
    launches: DataFrame, running_launches: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the database files in the model folders in use, each with a 'delete' or 'keep' action.

    A file is kept while any of `running_launches` uses its folder, directly or through a symlink.
    """
    links = resolve_links(catalog)
    active_launch_counts = (
        with_real_folder(
            get_folders_in_use(
                launches.join(running_launches, "launch_id", "left_semi")
            ),
            links,
        )
        .groupBy("real_folder")
        .agg(F.sum("launch_count").alias("running_launches"))
    )
    database_files = _match_model_files(catalog, *DATABASE_FILES).join(
        get_folders_in_use(launches), "model_path"
    )
    return (
        skew_join(
            with_real_folder(database_files, links),
            active_launch_counts,
            ["real_folder"],
            "left",
        )
        .select(
            join_path("model_path", "rel_path").alias("path"),
            "size_bytes",
            "running_launches",
        )
        .fillna({"running_launches": 0})
        .withColumn(
            "action", F.when(F.col("running_launches") > 0, "keep").otherwise("delete")
        )
    )


def _get_staging_folders(launches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each staging `subfolder` of the existing model folders, with `can_receive` true if it exists."""
    directories = (
        catalog.where("is_dir").select("path", F.lit(True).alias("exists")).distinct()
    )
    return (
        get_folders_in_use(launches)
        .join(
            directories.withColumnRenamed("path", "model_path"),
            "model_path",
            "left_semi",
        )
        .withColumn("subfolder", F.explode(F.lit(_STAGED_SUBFOLDERS)))
        .withColumn(
            "path", F.concat_ws("/", "model_path", F.nullif("subfolder", F.lit("")))
        )
        .join(directories, "path", "left")
        .select("model_path", "subfolder", F.isnotnull("exists").alias("can_receive"))
    )


def _match_model_files(catalog: DataFrame, *rel_globs: str) -> DataFrame:
    """Find files whose path suffix matches any of `rel_globs`, split into `model_path` and `rel_path`."""

    def filter_by_glob(rel_glob: str) -> DataFrame:
        depth = rel_glob.count("/") + 1
        rel_path = last_segments("path", depth)
        return catalog.where(
            ~F.col("is_dir") & matches_glob(rel_path, rel_glob)
        ).select(
            drop_last_segments("path", depth).alias("model_path"),
            rel_path.alias("rel_path"),
            "size_bytes",
        )

    return reduce(DataFrame.unionByName, map(filter_by_glob, rel_globs)).distinct()
