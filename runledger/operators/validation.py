"""Parse raw launch settings into typed values and record the rejection reason for invalid launches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.conventions import NUMERIC_SETTINGS, PROGRAM_FILE, SETTINGS
from runledger.distributed.joins import skew_join
from runledger.functions.numbers import (
    FIRST_INEXACT_DOUBLE,
    to_double,
    truncate_to_bigint,
)
from runledger.functions.paths import join_path, drop_last_segments
from runledger.functions.projections import pushdown_barrier


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `missing_field`, naming the first of `columns` that is null or empty. Whitespace is not empty."""
    missing_checks = [F.when(_is_missing(column), column) for column in columns]
    return df.withColumn("missing_field", F.coalesce(*missing_checks))


def coerce_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string `columns` to bigint and add `invalid_field`, naming the first that is null after the cast.

    Values are parsed as doubles and truncated toward zero, so '2.5e4' becomes 25000 and '-2.9' becomes -2.
    """
    other_columns = [column for column in df.columns if column not in columns]
    invalid_checks = [F.when(F.isnull(column), column) for column in columns]
    return (
        df.withColumns({column: to_double(F.col(column)) for column in columns})
        .select(
            *other_columns,
            pushdown_barrier(
                {column: truncate_to_bigint(F.col(column)) for column in columns}
            ),
        )
        .select(*df.columns, F.coalesce(*invalid_checks).alias("invalid_field"))
    )


def list_required_paths(
    launches: DataFrame, required_file: str = PROGRAM_FILE
) -> DataFrame:
    """Return each distinct `path` that the catalog must cover to validate these launches."""
    launches_with_path = launches.where(F.col("model_path") != "")
    required_paths = F.array(
        "model_path", join_path("model_path", F.lit(required_file))
    )
    return launches_with_path.select(F.explode(required_paths).alias("path")).distinct()


def check_required_paths(
    df: DataFrame,
    catalog: DataFrame,
    required_file: str = PROGRAM_FILE,
    folder: str = "model_path",
) -> DataFrame:
    """Add `path_error`, which is null if the `folder` column points to a directory containing `required_file`.

    Otherwise it is 'not_a_directory' or 'missing_file'. The catalog is pre-aggregated to one row
    per folder, so both checks need only one join.
    """
    is_dir, path = F.col("is_dir"), F.col("path")
    folder_path = F.when(is_dir, path).otherwise(
        drop_last_segments(path, required_file.count("/") + 1)
    )
    folders = (
        catalog.where(is_dir | (~is_dir & path.endswith(f"/{required_file}")))
        .groupBy(folder_path.alias(folder))
        .agg(F.when(F.bool_or(is_dir), F.bool_or(~is_dir)).alias("_holds_file"))
    )
    error = F.when(F.isnull("_holds_file"), "not_a_directory").when(
        ~F.col("_holds_file"), "missing_file"
    )
    return skew_join(df, folders, [folder], "left").select(
        *df.columns, error.alias("path_error")
    )


def validate_launches(
    launches: DataFrame, catalog: DataFrame, folder: str = "model_path"
) -> DataFrame:
    """Parse each launch's settings and add its first validation failure as `error` and `error_field`.

    Settings are checked in order, each for presence and then for format. The model folder is checked
    last, using the `folder` column as the join key to the catalog. There are no range checks. The `raw`
    struct preserves the unparsed settings.
    """
    checked = require_fields(launches.withColumn("raw", F.struct(*SETTINGS)), SETTINGS)
    checked = coerce_integers(checked, NUMERIC_SETTINGS)
    checked = check_required_paths(checked, catalog, folder=folder)

    field_order = F.lit(",".join(SETTINGS))
    missing_pos = F.find_in_set("missing_field", field_order)
    invalid_pos = F.find_in_set("invalid_field", field_order)
    is_missing = missing_pos == F.least(missing_pos, invalid_pos)
    is_invalid = invalid_pos.isNotNull()
    error = (
        F.when(is_missing, "missing")
        .when(is_invalid, "invalid")
        .otherwise(F.col("path_error"))
    )
    error_field = (
        F.when(is_missing, F.col("missing_field"))
        .when(is_invalid, F.col("invalid_field"))
        .when(F.isnotnull("path_error"), "model_path")
    )
    return checked.select(
        *launches.columns, "raw", error.alias("error"), error_field.alias("error_field")
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the launches that passed validation, with their parsed settings."""
    return validated.where(F.isnull("error")).drop("raw", "error", "error_field")


def get_rejected_launches(validated: DataFrame) -> DataFrame:
    """Return the launches that failed validation, with their raw settings and the rejection reason."""
    rejected = validated.where(F.isnotnull("error"))
    return rejected.select(
        "launch_id", "submitted_at", "site", "raw.*", "error", "error_field"
    )


def audit_fields(launches: DataFrame) -> DataFrame:
    """Return every setting that is missing, is an invalid number, or is silently altered by parsing."""
    is_numeric_field = F.col("field").isin(*NUMERIC_SETTINGS)
    double_value = F.col("number")
    parsed_value = F.col("parsed_value")
    problem = (
        F.when(_is_missing("raw_value"), "missing")
        .when(is_numeric_field & parsed_value.isNull(), "invalid")
        .when(F.abs(double_value) >= FIRST_INEXACT_DOUBLE, "imprecise")
        .when(double_value != parsed_value, "truncated")
    )
    # Nearly all numeric values are short digit strings, which parse exactly and can skip the checks.
    is_safe_integer = F.coalesce(
        F.col("raw_value").rlike(r"\A[0-9]{1,15}\z"), F.lit(False)
    )
    return (
        launches.unpivot("launch_id", SETTINGS, "field", "raw_value")
        .where(~is_safe_integer)
        .withColumn("number", F.when(is_numeric_field, to_double(F.col("raw_value"))))
        .withColumn("parsed_value", truncate_to_bigint(double_value))
        .select(
            "launch_id", "field", problem.alias("problem"), "raw_value", "parsed_value"
        )
        .where(F.isnotnull("problem"))
    )


def _is_missing(column: str) -> Column:
    return F.coalesce(column, F.lit("")) == ""
