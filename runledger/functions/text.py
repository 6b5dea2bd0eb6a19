"""Column functions for full-string regex matching and line concatenation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fullmatch(text: Column, pattern: str) -> Column:
    """Check whether `pattern` matches all of `text`, including line breaks."""
    return text.rlike(_anchor_pattern(pattern))


def extract_full_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the given capture group if `pattern` matches all of `text`, otherwise ''."""
    return F.regexp_extract(text, _anchor_pattern(pattern), group)


def concat_lines(line_number_col: str, line_col: str) -> Column:
    """Concatenate a group's lines in order, with a newline after each. The group size must be bounded.

    Null lines are skipped, so a group with only a null line produces an empty string.
    """
    numbered_line = F.struct(
        line_number_col, F.concat(line_col, F.lit("\n")).alias("text")
    )
    return F.array_join(F.sort_array(F.collect_list(numbered_line))["text"], "")


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A(?:{pattern})\z"
