"""Parse and profile the initial population CSV files, which have one row per person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.conventions import POPULATION_GLOB
from runledger.distributed.joins import skew_join
from runledger.functions.numbers import clamp_non_negative
from runledger.functions.paths import matches_glob
from runledger.session import checkpoint
from runledger.sources.csv_family import parse_lines

# Field order matches the CSV header.
POPULATION_SCHEMA = (
    StructType()
    .add("person_id", "long")
    .add("household_id", "long")
    .add("age", "integer")
    .add("sex", "string")
    .add("region", "string")
    .add("activity", "string")
    .add("hourly_pay", "double")
    .add("weight", "double")
)

# Columns whose distributions are compared across files.
_DEMOGRAPHIC_COLUMNS = ("age_decade", "sex", "region", "activity")


def filter_lines_by_glob(
    population_lines: DataFrame, glob: str = POPULATION_GLOB
) -> DataFrame:
    """Return `source_file` and `line` for the raw lines whose file name matches `glob`."""
    file_name = F.col("file_name")
    matching_lines = population_lines.where(matches_glob(file_name, glob))
    return matching_lines.select(file_name.alias("source_file"), "line")


def parse_population(lines: DataFrame) -> DataFrame:
    """Parse each data line, adding the typed population columns and a `malformed` flag."""
    return parse_lines(lines, POPULATION_SCHEMA)


def profile_files(lines: DataFrame) -> DataFrame:
    """Compute record counts, malformed line counts, ID quality metrics and total weight per file.

    Identical records are grouped first, so a person with several remaining records has a conflict.
    Each record is then counted once by person ID and once by household ID. Lines are parsed once,
    and every aggregation but the last is keyed by ID, so a single large file does not cause skew.
    """
    row_count = F.col("count")
    has_missing_id = F.isnull("person_id") | F.isnull("household_id")
    id_stats = (
        parse_population(lines)
        .groupBy("source_file", "malformed", *POPULATION_SCHEMA.names)
        .count()
        .select(
            "*",
            F.posexplode(F.array("person_id", "household_id")).alias("id_field", "id"),
        )
        .groupBy("source_file", "malformed", "id_field", "id")
        .agg(
            F.sum(row_count).alias("lines"),
            F.count("*").alias("variants"),
            F.sum(F.when(has_missing_id, row_count)).alias("incomplete"),
            F.sum(row_count * F.col("weight")).alias("weight"),
        )
    )
    is_person_key = F.col("id_field") == 0
    is_malformed = F.col("malformed")
    has_id = F.isnotnull("id")
    is_record = is_person_key & ~is_malformed
    is_person = is_record & has_id
    is_household = ~is_person_key & ~is_malformed & has_id
    profiles = id_stats.groupBy("source_file").agg(
        F.sum(F.when(is_record, F.col("lines"))).alias("records"),
        F.sum(F.when(is_person_key & is_malformed, F.col("lines"))).alias("malformed"),
        F.count_if(is_person).alias("persons"),
        F.count_if(is_household).alias("households"),
        F.sum(F.when(is_record, F.col("incomplete"))).alias("missing_ids"),
        F.count_if(is_person & (F.col("lines") > 1)).alias("repeated_ids"),
        F.count_if(is_person & (F.col("variants") > 1)).alias("conflicting_ids"),
        F.sum(F.when(is_record, F.col("weight"))).alias("total_weight"),
    )
    return (
        lines.select("source_file")
        .distinct()
        .join(profiles, "source_file", "left")
        .fillna(0)
    )


def summarize_employment_by_region(
    records: DataFrame, min_age: int, max_age: int
) -> DataFrame:
    """Compute weighted employment and pay statistics for an age range, per file and region.

    Only records with a positive weight are included, and shares exclude records with a null activity.
    `neet_share` is the share that is neither in employment nor in education.
    """
    weight = F.col("weight")
    activity = F.col("activity")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value.cast("double")) / F.sum(
            F.when(value.isNotNull(), weight)
        )

    return (
        records.where(F.col("age").between(min_age, max_age) & (weight > 0))
        .fillna({"region": "unknown"})
        .groupBy("source_file", "region")
        .agg(
            F.count("*").alias("records"),
            F.sum(weight).alias("people"),
            weighted_mean(activity == "employed").alias("employed_share"),
            weighted_mean(~activity.isin("employed", "student")).alias("neet_share"),
            weighted_mean(F.col("hourly_pay")).alias("mean_pay"),
        )
    )


def compute_distribution_drift(records: DataFrame) -> DataFrame:
    """Compute the total variation `distance` of each file's weighted distributions from the cross-file mean.

    Files contribute equally to the mean, regardless of size. Only records with a positive weight
    are included, and null is its own category. A file's deficits in some categories equal its excess
    in others, so only the categories present in the file need to be evaluated.
    """
    distribution_keys = ["source_file", "trait"]
    category_keys = ["trait", "category"]
    weighted_counts = checkpoint(
        records.where(F.col("weight") > 0)
        .withColumn("age_decade", F.floor(F.col("age") / 10).cast("string"))
        .unpivot(["source_file", "weight"], _DEMOGRAPHIC_COLUMNS, "trait", "category")
        .fillna({"category": ""})
        .groupBy(*distribution_keys, "category")
        .agg(F.sum("weight").alias("people"))
    )
    totals = weighted_counts.groupBy(*distribution_keys).agg(
        F.sum("people").alias("everyone")
    )
    shares = skew_join(weighted_counts, totals, distribution_keys).withColumn(
        "share", F.col("people") / F.col("everyone")
    )
    share_sums = shares.groupBy(*category_keys).agg(F.sum("share").alias("all_shares"))
    file_count = weighted_counts.select(F.count_distinct("source_file")).scalar()
    return (
        skew_join(shares, share_sums, category_keys)
        .withColumn(
            "excess",
            clamp_non_negative(F.col("share") - F.col("all_shares") / file_count),
        )
        .groupBy(*distribution_keys)
        .agg(F.count("*").alias("categories"), F.sum("excess").alias("distance"))
    )
