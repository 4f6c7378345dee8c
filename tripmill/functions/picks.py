"""Aggregate expressions that select one value per group, with consistent tie-breaking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def argmax_non_null(column: str, measure: str = "trip_count") -> Column:
    """Return the value with the highest `measure`, ignoring nulls. Ties resolve to the first by code point."""
    both_non_null = col(column).isNotNull() & col(measure).isNotNull()
    return F.min(when(both_non_null, struct(-col(measure), column)))[column]


def peak_hour() -> Column:
    """Return the non-null `hour` with the highest `trip_count`. Ties resolve to the latest hour."""
    return F.max(when(col("hour").isNotNull(), struct("trip_count", "hour")))["hour"]


def total(column: str | Column) -> Column:
    """Sum a column, returning zero instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))
