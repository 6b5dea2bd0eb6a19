"""Parsing and analysis of launch console logs."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.conventions import PROGRAM_NAME
from runledger.functions.text import extract_full_match, fullmatch
from runledger.operators import reports
from runledger.session import checkpoint_and_aggregate

# Patterns for the launcher's banners and progress lines. Timestamps look like 'Mon Mar 03 09:05:00 2025'.
_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_TIME = rf"(?:{'|'.join(_MONTHS)}) \d\d \d\d:\d\d:[0-5]\d (?!0000)\d{{4}}"
_BANNER = rf"##------ (?:{'|'.join(_WEEKDAYS)}) ({_TIME}) ------## - (Started|Finished) scenario (.+)"
_SETUP = "Running %s setup"
_PROGRESS = r"Running %s simulation, batch (\d{1,18}) of (\d{1,18})"


def classify_lines(lines: DataFrame, program: str = PROGRAM_NAME) -> DataFrame:
    """Add each log line's `kind` and, for progress lines, the `batch` number.

    Lines on the 'out' channel can be 'started' or 'finished' banners, or 'setup' or 'progress'
    messages for `program`. All remaining lines are classified as 'other'.
    """
    line = F.col("line")
    pattern = _PROGRESS % re.escape(program)
    kind = (
        F.when(F.col("channel") != "out", "other")
        .when(F.isnotnull("local_time"), F.lower("verb"))
        .when(fullmatch(line, pattern), "progress")
        .when(line == _SETUP % program, "setup")
        .otherwise("other")
    )
    batch = F.when(
        F.col("kind") == "progress", extract_full_match(line, pattern, 1).cast("bigint")
    )
    return (
        _with_banner_fields(lines)
        .select(*lines.columns, kind.alias("kind"))
        .withColumn("batch", batch)
    )


def parse_logs(lines: DataFrame, program: str = PROGRAM_NAME) -> DataFrame:
    """Extract each launch's scenario, local start and finish times, and last logged batch.

    Uses the first start banner, the last finish banner and the last progress line. Banners that
    are truncated or have an invalid date are ignored like any other unrecognized line.
    """
    line = F.col("line")
    verb = F.col("verb")
    local_time = F.col("local_time")

    def match_banner(kind: str) -> Column:
        return F.when(
            (verb == kind) & local_time.isNotNull(),
            F.struct("line_no", local_time, line),
        )

    pattern = _PROGRESS % re.escape(program)
    progress_line = F.when(fullmatch(line, pattern), F.struct("line_no", line))
    return (
        _with_banner_fields(
            lines.withColumn("line", F.when(F.col("channel") == "out", line))
        )
        .groupBy("launch_id")
        .agg(
            F.min(match_banner("Started")).alias("started"),
            F.max(match_banner("Finished")).alias("finished"),
            F.max(progress_line).alias("progress"),
        )
        .select(
            "launch_id",
            extract_full_match(F.col("started.line"), _BANNER, 3).alias("scenario"),
            F.col("started.local_time").alias("started_local"),
            F.col("finished.local_time").alias("finished_local"),
            extract_full_match(F.col("progress.line"), pattern, 1)
            .cast("bigint")
            .alias("last_batch"),
            extract_full_match(F.col("progress.line"), pattern, 2)
            .cast("bigint")
            .alias("batches"),
        )
    )


def compare_logs_with_events(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile parsed logs with progress events and return the launches with discrepancies.

    'finish_not_reported' is the most severe `finding`: no manifest is published without a finish event.
    """
    event_summary = events.groupBy("launch_id").agg(
        F.bool_or(reports.is_kind("finish")).alias("finished"),
        F.max(F.when(reports.is_batch_event(), F.col("batch"))).alias("reported_batch"),
    )
    finish_reported = F.col("finished").eqNullSafe(True)
    finish_logged = F.isnotnull("finished_local")
    logged_batch = F.col("last_batch")
    reported_batch = F.col("reported_batch")
    finding = (
        F.when(finish_logged & ~finish_reported, "finish_not_reported")
        .when(F.isnotnull("started_local") & F.isnull("finished"), "no_reports")
        .when(F.isnull("has_log"), "no_log")
        .when(finish_reported & ~finish_logged, "finish_not_printed")
        .when(~logged_batch.eqNullSafe(reported_batch), "progress_differs")
    )
    return (
        logs.withColumn("has_log", F.lit(True))
        .join(event_summary, "launch_id", "full")
        .select(
            "launch_id",
            finding.alias("finding"),
            logged_batch.alias("printed_batch"),
            reported_batch,
        )
        .where(F.isnotnull("finding"))
    )


def extract_failure_messages(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Return the last non-blank error line of each unfinished launch as a `template`.

    Numbers are masked with '#' and whitespace is normalized, so messages with the same cause match.
    """
    masked_message = F.regexp_replace("message", "[0-9]+", "#")
    return (
        lines.where((F.col("channel") == "err") & F.col("line").rlike(r"[^ \t]"))
        .groupBy("launch_id")
        .agg(F.max_by("line", "line_no").alias("message"))
        .join(reports.get_latest_finishes(events), "launch_id", "left_anti")
        .select(
            "launch_id",
            F.trim(F.regexp_replace(masked_message, r"[ \t]+", " ")).alias("template"),
        )
    )


def count_templates(messages: DataFrame) -> DataFrame:
    """Count launches per template, with an example launch and the template's share of all messages."""
    template_stats = messages.groupBy("template").agg(
        F.count("*").alias("launch_count"),
        F.min("launch_id").alias("example_launch_id"),
    )
    counts, total_launches = checkpoint_and_aggregate(
        template_stats, F.sum("launch_count")
    )
    return counts.withColumn("share", F.col("launch_count") / total_launches)


def _with_banner_fields(lines: DataFrame) -> DataFrame:
    """Add the `verb` and `local_time` parsed from each banner. `local_time` is null for other lines."""
    line = F.col("line")
    return (
        lines.withColumn("verb", extract_full_match(line, _BANNER, 2))
        .withColumn(
            "time_parts",
            F.when(
                F.col("verb") != "",
                F.split(extract_full_match(line, _BANNER, 1), "[ :]"),
            ),
        )
        .withColumn("local_time", _build_timestamp(F.col("time_parts")))
    )


def _build_timestamp(parts: Column) -> Column:
    """Build a timestamp from month name, day, hour, minute, second and year, or null if invalid."""
    month = F.find_in_set(parts[0], F.lit(",".join(_MONTHS)))
    day, hour, minute, second, year = (
        parts[index].cast("int") for index in range(1, 6)
    )
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
