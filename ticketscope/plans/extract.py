"""The compact table behind an interactive dashboard, and the reports read from it.

The extract holds one row per day, agent and member gender with counts and sums
that can be added up. Every report and filter is a sum over some of its rows, so
none reads tickets again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.columns import calendar_date, iso_week, rounded_ratio, seconds_from_minutes
from ticketscope.operators.measures import rows

MEASURES = ["tickets", "timed", "resolution_seconds", "sla_met", "responses", "rating_sum"]


def dashboard_extract(facts: DataFrame) -> DataFrame:
    """Counts and sums per creation date, agent (id, name, team, location) and member gender, as stored."""
    seconds, nothing = seconds_from_minutes("resolution_time_min"), F.lit(0).cast("long")
    return (facts.groupBy(calendar_date("created_at").alias("date"), "agent_id", F.col("name").alias("agent_name"),
                          "team", "location", "gender")
            .agg(rows().alias("tickets"), F.count("resolution_time_min").alias("timed"),
                 F.coalesce(F.sum(seconds), nothing).alias("resolution_seconds"),
                 F.sum("sla_met").cast("long").alias("sla_met"), F.count("csat_rating").alias("responses"),
                 F.coalesce(F.sum("csat_rating"), nothing).alias("rating_sum")))


def _summed(extract: DataFrame, *keys: str | Column) -> DataFrame:
    return extract.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def _sla() -> Column:
    return rounded_ratio("sla_met", "tickets", scale=100)


def _minutes() -> Column:
    return rounded_ratio("resolution_seconds", F.col("timed") * 60)


def _csat() -> Column:
    return rounded_ratio("rating_sum", "responses")


def daily_metrics(extract: DataFrame) -> DataFrame:
    """Per creation day: tickets, mean resolution time and SLA compliance."""
    return _summed(extract, "date").select("date", F.col("tickets").alias("total_tickets"), _minutes().alias("avg_resolution_time"),
                                           _sla().alias("sla_compliance_pct")).orderBy("date")


def daily_volume(extract: DataFrame) -> DataFrame:
    """Tickets created per day."""
    return _summed(extract, "date").select(F.col("date").alias("day"), "tickets").orderBy("day")


def agent_weekly_summary(extract: DataFrame) -> DataFrame:
    """Weekly scorecard per agent."""
    sums = _summed(extract, "agent_id", "agent_name", "team", "location", iso_week("date").alias("week_num"))
    minutes = F.when(F.col("timed") > 0, F.col("resolution_seconds").cast("double") / (F.col("timed") * 60).cast("double"))
    return sums.select("agent_id", "agent_name", "team", "location", "week_num", F.col("tickets").alias("total_tickets"),
                       minutes.alias("avg_resolution_time"), F.col("sla_met").alias("sla_met_count"),
                       _sla().alias("sla_compliance_pct"), _csat().alias("avg_csat"))


def agent_leaderboard(extract: DataFrame) -> DataFrame:
    """Agents by volume, busiest first."""
    return (_summed(extract, "agent_id")
            .select("agent_id", F.col("tickets").alias("total_tickets"), _minutes().alias("avg_resolution"),
                    _sla().alias("sla_compliance_pct"), _csat().alias("avg_csat"))
            .orderBy(F.desc("total_tickets"), F.asc_nulls_first("agent_id")))


def team_sla(extract: DataFrame) -> DataFrame:
    """SLA share per team."""
    return _summed(extract, "team").select("team", _sla().alias("sla_pct"))


def team_csat_trends(extract: DataFrame) -> DataFrame:
    """Weekly mean CSAT per team."""
    return (_summed(extract, "team", iso_week("date").alias("week"))
            .select("team", "week", F.col("tickets").alias("ticket_count"), _csat().alias("avg_csat"))
            .orderBy(F.asc_nulls_first("team"), "week"))


def location_csat(extract: DataFrame) -> DataFrame:
    """Mean CSAT per agent location."""
    return _summed(extract, "location").select("location", _csat().alias("avg_csat"))


def csat_heatmap(extract: DataFrame) -> DataFrame:
    """CSAT by agent location and member gender."""
    return _summed(extract, "location", "gender").select(
        "location", "gender", F.col("tickets").alias("ticket_count"), F.col("responses").alias("response_count"), _csat().alias("avg_csat"))


# Reports that the extract answers, under the names they have over the wide table.
REPORTS = (daily_metrics, daily_volume, agent_weekly_summary, agent_leaderboard, team_sla, team_csat_trends, location_csat, csat_heatmap)
