"""Projection helpers that avoid recomputing expensive columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Project `columns` while blocking predicate pushdown, so downstream filters reuse their values.

    Spark pushes a filter through a projection by inlining the projection's expressions. For parsing
    expressions, this duplicates work and makes the generated code too large for the JVM to compile.
    Filters on a generator's output cannot be pushed down, so a single-row generator emits the columns.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
