"""Aggregate measures shared by the reports.

Means and percentages are computed from integer sums and counts and rounded
with exact integer arithmetic, so every report gives the same digits whatever
the partitioning, and each aggregate runs as Spark's partial-then-final hash
aggregation (map-side combine before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketscope.functions.columns import rounded_ratio_sql

# Whole seconds behind a resolution_time_min value (see seconds_from_minutes).
_SECS = "CAST(round(resolution_time_min * 60) AS BIGINT)"


def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))


def sla_percent(flag: str = "sla_met") -> Column:
    """100 x sum(flag) / rows, rounded half up to 2 places."""
    return F.expr(rounded_ratio_sql(f"sum({flag})", "count(1)", scale=100))


def mean_minutes(minutes: str = "resolution_time_min") -> Column:
    """Mean of non-NULL minutes rounded half up to 2 places; NULL if none."""
    secs = _SECS.replace("resolution_time_min", minutes)
    return F.expr(rounded_ratio_sql(f"sum({secs})", f"count({secs}) * 60"))


def mean_minutes_exact(minutes: str = "resolution_time_min") -> Column:
    """Unrounded mean of non-NULL minutes; NULL if none."""
    secs = _SECS.replace("resolution_time_min", minutes)
    return F.expr(f"CASE WHEN count({secs}) > 0 THEN CAST(sum({secs}) AS DOUBLE) / "
                  f"CAST(count({secs}) * 60 AS DOUBLE) END")


def mean_rating(rating: str = "csat_rating") -> Column:
    """Mean of non-NULL ratings as stored, rounded half up to 2 places; NULL if none."""
    return F.expr(rounded_ratio_sql(f"sum({rating})", f"count({rating})"))
