"""Dashboard reports over the wide ticket table (`build_facts`).

Every report groups by exact stored values (case and padding matter, NULL is
its own group), counts repeated wide rows each time, and rounds with the exact
integer rule of `rounded_ratio`. Reports sort only where the order is part of
the result, and sort last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.columns import (
    age_band, calendar_date, iso_week, iso_year, rounded_ratio, rounded_ratio_sql, seconds_from_minutes,
)
from ticketscope.operators.measures import (
    mean_minutes, mean_minutes_exact, mean_rating, rows, sla_percent,
)


# Columns of the matrix form of the CSAT heatmap; every rating falls under one of them.
GENDERS = ("Female", "Male", "Non-binary", "Other")


def _week_keys(by_year: bool, week_name: str) -> list[Column]:
    keys = [iso_year("created_at").alias("iso_year")] if by_year else []
    return keys + [iso_week("created_at").alias(week_name)]


def agent_weekly_summary(facts: DataFrame, by_year: bool = False) -> DataFrame:
    """Weekly scorecard per agent: volume, mean resolution, SLA hits and share, mean CSAT.

    With by_year, weeks are keyed by ISO year too, so late-December tickets
    do not merge with early January.
    """
    keys = [F.col("agent_id"), F.col("name").alias("agent_name"), F.col("team"),
            F.col("location"), *_week_keys(by_year, "week_num")]
    return facts.groupBy(*keys).agg(
        F.count("ticket_id").alias("total_tickets"),
        mean_minutes_exact().alias("avg_resolution_time"),
        F.sum("sla_met").cast("long").alias("sla_met_count"),
        F.expr(rounded_ratio_sql("sum(sla_met)", "count(ticket_id)", scale=100)).alias("sla_compliance_pct"),
        mean_rating().alias("avg_csat"),
    )


def agent_weekly_head(facts: DataFrame, n: int = 10, by_year: bool = False) -> DataFrame:
    """First n rows of the weekly agent scorecard by week, then agent id (NULL first)."""
    order = (["iso_year"] if by_year else []) + ["week_num", "agent_id"]
    return agent_weekly_summary(facts, by_year).orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def daily_metrics(facts: DataFrame) -> DataFrame:
    """Per creation day: rows, mean resolution time and SLA compliance, by date."""
    return (facts.groupBy(calendar_date("created_at").alias("date"))
            .agg(rows().alias("total_tickets"),
                 mean_minutes().alias("avg_resolution_time"),
                 sla_percent().alias("sla_compliance_pct"))
            .orderBy("date"))


def team_csat_trends(facts: DataFrame, by_year: bool = False) -> DataFrame:
    """Weekly mean CSAT per team; ticket_count includes unanswered tickets."""
    keys = [F.col("team"), *_week_keys(by_year, "week")]
    order = ["team"] + (["iso_year"] if by_year else []) + ["week"]
    return (facts.groupBy(*keys)
            .agg(rows().alias("ticket_count"), mean_rating().alias("avg_csat"))
            .orderBy(*[F.asc_nulls_first(c) for c in order]))


def agent_leaderboard(facts: DataFrame) -> DataFrame:
    """Agents by volume, busiest first (ties by agent id, NULL first), all agents."""
    return (facts.groupBy("agent_id")
            .agg(rows().alias("total_tickets"),
                 mean_minutes().alias("avg_resolution"),
                 sla_percent().alias("sla_compliance_pct"),
                 mean_rating().alias("avg_csat"))
            .orderBy(F.desc("total_tickets"), F.asc_nulls_first("agent_id")))


def team_sla(facts: DataFrame) -> DataFrame:
    """Share of each team's rows within the SLA; unknown agents fall in the NULL team."""
    return facts.groupBy("team").agg(sla_percent().alias("sla_pct"))


def team_sla_with_volume(facts: DataFrame) -> DataFrame:
    """Rows and SLA share per team."""
    return facts.groupBy("team").agg(rows().alias("tickets"), sla_percent().alias("sla_pct"))


def daily_volume(facts: DataFrame) -> DataFrame:
    """Rows created per day, by day."""
    return (facts.groupBy(calendar_date("created_at").alias("day"))
            .agg(rows().alias("tickets")).orderBy("day"))


def location_csat(facts: DataFrame) -> DataFrame:
    """Mean CSAT per agent location."""
    return facts.groupBy("location").agg(mean_rating().alias("avg_csat"))


def csat_heatmap(facts: DataFrame, region: str | Column = "location",
                 demographic: str | Column = "gender",
                 values: Sequence[str] | None = None) -> DataFrame:
    """CSAT by a region column and a demographic column, the table behind a heatmap.

    Long form (default): the two keys, ticket_count, response_count, avg_csat.
    Matrix form (`values` given): one row per region and one avg_csat column
    per listed demographic value, built with a pivot over those values only.
    """
    r = F.col(region) if isinstance(region, str) else region
    d = F.col(demographic) if isinstance(demographic, str) else demographic
    if values is None:
        return facts.groupBy(r, d).agg(
            rows().alias("ticket_count"),
            F.count("csat_rating").alias("response_count"),
            mean_rating().alias("avg_csat"),
        )
    return facts.groupBy(r).pivot(demographic if isinstance(demographic, str) else "demographic",
                                  list(values)).agg(mean_rating())


def csat_heatmap_state_age(facts: DataFrame) -> DataFrame:
    """CSAT by member state and age band ('<30', '30-44', '45-59', '60+')."""
    return csat_heatmap(facts, "state", age_band("age").alias("age_band"))


def csat_distribution(facts: DataFrame) -> DataFrame:
    """Histogram of ratings per team with each rating's share of the team's rated rows."""
    counts = (facts.where(F.col("csat_rating").isNotNull())
              .groupBy("team", "csat_rating").agg(rows().alias("responses")))
    # The window runs over the small per-(team, rating) histogram, not over the rows.
    team_total = F.sum("responses").over(Window.partitionBy("team"))
    return (counts.withColumn("share_pct", rounded_ratio(F.col("responses"), team_total, scale=100))
            .orderBy(F.asc_nulls_first("team"), "csat_rating"))


def monthly_team_scorecard(facts: DataFrame) -> DataFrame:
    """Per team and calendar month: rows, mean resolution, SLA share and mean CSAT."""
    month = F.trunc(calendar_date("created_at"), "month").alias("month")
    return (facts.groupBy("team", month)
            .agg(rows().alias("tickets"), mean_minutes().alias("avg_resolution_min"),
                 sla_percent().alias("sla_pct"), mean_rating().alias("avg_csat"))
            .orderBy(F.asc_nulls_first("team"), "month"))


def sla_rollup(facts: DataFrame) -> DataFrame:
    """SLA by team and location with team subtotals and a grand total.

    `level` distinguishes subtotal rows from a stored NULL key.
    """
    gid = F.grouping_id("team", "location")
    return (facts.rollup("team", "location")
            .agg(gid.alias("gid"), rows().alias("tickets"),
                 F.sum("sla_met").cast("long").alias("sla_met"), sla_percent().alias("sla_pct"))
            .select(F.when(F.col("gid") == 0, "team_location").when(F.col("gid") == 1, "team")
                    .otherwise("all").alias("level"),
                    "team", "location", "tickets", "sla_met", "sla_pct"))


def _daily_sums(facts: DataFrame) -> DataFrame:
    secs = seconds_from_minutes("resolution_time_min")
    return facts.groupBy(calendar_date("created_at").alias("date")).agg(
        rows().alias("n"), F.sum("sla_met").alias("met"),
        F.sum(secs).alias("secs"), F.count(secs).alias("timed"))


def daily_metrics_rolling_7d(facts: DataFrame, days: int = 7) -> DataFrame:
    """Trailing 7-calendar-day volume, mean resolution and SLA share for each day with rows.

    Each day's sums are sent to the `days` dates whose window contains it and
    summed there: a plain aggregation, with no single-partition window.
    """
    daily = _daily_sums(facts)
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"), "*"
    ).select(F.date_add("date", F.col("offset")).alias("date"),
             F.when(F.col("offset") == 0, F.col("n")).alias("own"), "n", "met", "secs", "timed")
    return (spread.groupBy("date")
            .agg(F.sum("own").alias("own"), F.sum("n").alias("tickets_7d"),
                 rounded_ratio(F.sum("secs"), F.sum("timed") * F.lit(60)).alias("avg_resolution_7d"),
                 rounded_ratio(F.sum("met"), F.sum("n"), scale=100).alias("sla_pct_7d"))
            .where(F.col("own").isNotNull())
            .select("date", F.col("tickets_7d").cast("long").alias("tickets_7d"),
                    "avg_resolution_7d", "sla_pct_7d")
            .orderBy("date"))


def _week_start(ts: str) -> Column:
    """Monday of the ISO week of a wall-clock timestamp, as a date."""
    return F.date_sub(calendar_date(ts), F.weekday(F.col(ts)))


def team_week_over_week(facts: DataFrame) -> DataFrame:
    """Each team's weekly SLA share beside the previous calendar week's, with the change."""
    weekly = (facts.groupBy("team", _week_start("created_at").alias("week_start"))
              .agg(rows().alias("tickets"), sla_percent().alias("sla_pct")))
    # The window runs over one row per team and week.
    w = Window.partitionBy("team").orderBy("week_start")
    joined = weekly.withColumn("prev_sla_pct", F.when(
        F.date_add(F.lag("week_start").over(w), 7) == F.col("week_start"), F.lag("sla_pct").over(w)))
    return joined.select(
        "team", iso_year("week_start").alias("iso_year"), iso_week("week_start").alias("week"),
        "tickets", "sla_pct", "prev_sla_pct",
        (F.col("sla_pct") - F.col("prev_sla_pct")).alias("change_pct"))


def agent_rank_in_team(facts: DataFrame) -> DataFrame:
    """Agents ranked within team and ISO week by SLA share; ties share a rank."""
    per_agent = (facts.groupBy("team", iso_year("created_at").alias("iso_year"),
                               iso_week("created_at").alias("week"), "agent_id")
                 .agg(rows().alias("tickets"), sla_percent().alias("sla_pct")))
    # Partitions hold one team-week's agents: bounded by the directory size.
    w = Window.partitionBy("team", "iso_year", "week").orderBy(F.desc("sla_pct"))
    return per_agent.withColumn("rank_in_team", F.rank().over(w).cast("int"))


def member_contact_summary(facts: DataFrame) -> DataFrame:
    """Per member: distinct tickets, SLA share, mean CSAT, first and last contact."""
    return (facts.where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.count_distinct("ticket_id").alias("tickets"), sla_percent().alias("sla_pct"),
                 mean_rating().alias("avg_csat"), F.min("created_at").alias("first_contact"),
                 F.max("created_at").alias("last_contact")))


def dashboard_schema(facts: DataFrame) -> DataFrame:
    """Position, name, Spark type and nullability of each wide-table column; only the ticket's id and creation are always there."""
    spark = facts.sparkSession
    rows_ = [(i + 1, f.name, f.dataType.simpleString(), f.name not in ("ticket_id", "created_at"))
             for i, f in enumerate(facts.schema.fields)]
    return spark.createDataFrame(rows_, "position int, column_name string, data_type string, nullable boolean")


def preview(facts: DataFrame, n: int = 10, order_by: str | None = "ticket_id") -> DataFrame:
    """First n wide rows in ticket order (any n rows when order_by is None)."""
    return (facts.orderBy(order_by) if order_by else facts).limit(n)
