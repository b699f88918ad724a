"""Reports over tickets, each ticket counted once (no member or survey fan-out)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.columns import (
    calendar_date, epoch_seconds, folded, iso_week, iso_year, parse_date, rounded_ratio,
    seconds_from_minutes, squeeze_space, tenure_band,
)
from ticketscope.operators.enrich import join_agents
from ticketscope.operators.measures import mean_minutes, mean_rating, rows, sla_percent
from ticketscope.operators.quantiles import approx_quantiles, exact_quantiles

# SLA targets in minutes swept by default: a quarter hour up to a day.
DEFAULT_THRESHOLDS = (15, 30, 60, 120, 240, 480, 1440)
# Resolution-time percentiles reported per team, and their column names.
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_NAMES = ("p50_min", "p90_min", "p99_min")


def sla_threshold_sweep(resolved: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Tickets within each SLA threshold, from one scan and one global aggregate."""
    minutes = F.col("resolution_time_min")
    sums = resolved.agg(rows().alias("tickets"),
                        *[F.count(F.when(minutes <= F.lit(t), 1)).alias(f"m{i}")
                          for i, t in enumerate(thresholds)])
    per = F.explode(F.array(*[F.struct(F.lit(int(t)).alias("threshold_min"), F.col(f"m{i}").alias("met"))
                              for i, t in enumerate(thresholds)])).alias("p")
    return (sums.select("tickets", per)
            .select(F.col("p.threshold_min").cast("int").alias("threshold_min"), "tickets",
                    F.col("p.met").cast("long").alias("met"),
                    rounded_ratio(F.col("p.met"), F.col("tickets"), scale=100).alias("sla_pct")))


def sla_by_channel_priority(resolved: DataFrame) -> DataFrame:
    """SLA share, open count and mean resolution by tidied channel and priority."""
    return (resolved.groupBy(folded("channel").alias("channel"), folded("priority").alias("priority"))
            .agg(rows().alias("tickets"), F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
                 mean_minutes().alias("avg_resolution_min"), sla_percent().alias("sla_pct")))


def hourly_load_profile(resolved: DataFrame) -> DataFrame:
    """Tickets, mean resolution and SLA share by ISO weekday (1 = Monday) and hour."""
    return (resolved.groupBy((F.weekday("created_at") + 1).cast("int").alias("weekday"),
                             F.hour("created_at").cast("int").alias("hour"))
            .agg(rows().alias("tickets"), mean_minutes().alias("avg_resolution_min"),
                 sla_percent().alias("sla_pct"))
            .orderBy("weekday", "hour"))


def open_backlog(tickets: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Tickets open at `as_of` per agent, with the oldest and how many waited over a day.

    `as_of` defaults to the latest created_at, evaluated as a scalar subquery
    when the plan runs.
    """
    if as_of is None:
        at = tickets.select(F.max("created_at")).scalar()
    elif isinstance(as_of, Column):
        at = as_of
    else:
        at = F.lit(as_of).cast("timestamp_ntz")
    is_open = (F.col("created_at") <= at) & (F.col("closed_at").isNull() | (F.col("closed_at") > at))
    waited = F.col("created_at") < at - F.expr("INTERVAL 24 HOURS")
    return (tickets.where(is_open).groupBy("agent_id")
            .agg(rows().alias("open_tickets"), F.min("created_at").alias("oldest_created_at"),
                 F.count_if(waited).alias("waiting_over_day")))


def survey_response_rate(tickets: DataFrame, agents: DataFrame, surveys: DataFrame) -> DataFrame:
    """Share of each team's tickets with at least one survey row, whatever its member."""
    answered = surveys.select("ticket_id").distinct().withColumn("_answered", F.lit(1))
    t = join_agents(tickets.select("ticket_id", "agent_id"), agents).join(answered, "ticket_id", "left")
    return (t.groupBy("team")
            .agg(rows().alias("tickets"), F.count("_answered").alias("answered"))
            .withColumn("response_pct", rounded_ratio(F.col("answered"), F.col("tickets"), scale=100)))


def agent_tenure_sla(resolved: DataFrame, agents: DataFrame) -> DataFrame:
    """SLA share and mean resolution by the agent's tenure when the ticket was created."""
    t = join_agents(resolved, agents)
    days = F.datediff(calendar_date("created_at"), parse_date("hire_date", "yyyy-MM-dd"))
    return (t.groupBy(tenure_band(days).alias("tenure_band"))
            .agg(rows().alias("tickets"), mean_minutes().alias("avg_resolution_min"),
                 sla_percent().alias("sla_pct")))


def top_members_by_tickets(tickets: DataFrame, k: int = 100) -> DataFrame:
    """The k members with the most tickets, ranked 1..k (ties by member id)."""
    counts = (tickets.where(F.col("member_id").isNotNull())
              .groupBy("member_id").agg(rows().alias("tickets")))
    top = counts.orderBy(F.desc("tickets"), "member_id").limit(k)
    # Numbering runs over the k rows that survive the top-k, never over the counts.
    w = Window.orderBy(F.desc("tickets"), "member_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id", "tickets")


def repeat_contacts(tickets: DataFrame, window_days: int = 7) -> DataFrame:
    """Tickets whose member's preceding ticket was created at most `window_days` days before.

    A member's tickets are ordered by created_at, then ticket_id. The order is
    evaluated per (member, hour of creation), so a very active member is
    spread over many tasks; the first ticket of an hour takes as predecessor
    the last ticket of the member's previous hour with tickets, found by a
    window over one summary row per (member, hour), which the calendar bounds.
    """
    secs = epoch_seconds("created_at")
    t = (tickets.where(F.col("member_id").isNotNull())
         .select("ticket_id", "member_id", "created_at", secs.alias("secs"),
                 F.floor(secs / 3600).alias("hour")))
    me = F.struct("created_at", "ticket_id", "secs")
    in_hour = Window.partitionBy("member_id", "hour").orderBy("created_at", "ticket_id")
    within = t.withColumn("_me", me).withColumn("_prev", F.lag("_me").over(in_hour))
    hours = within.groupBy("member_id", "hour").agg(F.max("_me").alias("_last"))
    by_hour = Window.partitionBy("member_id").orderBy("hour")
    hours = hours.select("member_id", "hour", F.lag("_last").over(by_hour).alias("_prev_hour"))
    pairs = (within.join(hours, ["member_id", "hour"], "left")
             .select("ticket_id", "member_id", "created_at", "secs", F.coalesce("_prev", "_prev_hour").alias("p"))
             .where(F.col("p").isNotNull()))
    gap = F.col("secs") - F.col("p.secs")
    return (pairs.where(F.col("created_at") <= F.col("p.created_at") + F.make_dt_interval(F.lit(window_days)))
            .select("ticket_id", "member_id", F.col("p.ticket_id").alias("prior_ticket_id"),
                    (gap / F.lit(60)).alias("gap_minutes")))


def comment_phrase_counts(surveys: DataFrame) -> DataFrame:
    """Tidied survey comments by frequency, with the mean rating of each."""
    phrase = F.lower(squeeze_space("comments"))
    return (surveys.where(F.col("comments").isNotNull())
            .select(phrase.alias("phrase"), "csat_rating")
            .where(F.col("phrase") != "")
            .groupBy("phrase").agg(rows().alias("responses"), mean_rating().alias("avg_rating"))
            .orderBy(F.desc("responses"), "phrase"))


def _closed_with_team(resolved: DataFrame, agents: DataFrame) -> DataFrame:
    t = join_agents(resolved.where(F.col("resolution_time_min").isNotNull()), agents)
    return t.select("team", seconds_from_minutes("resolution_time_min").alias("secs"))


def _minutes_out(df: DataFrame) -> DataFrame:
    return df.select("team", F.col("n").alias("closed_tickets"),
                     *[(F.col(nm) / F.lit(60)).alias(nm) for nm in QUANTILE_NAMES])


def resolution_time_quantiles(resolved: DataFrame, agents: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile resolution minutes per team."""
    q = exact_quantiles(_closed_with_team(resolved, agents), ["team"], "secs", QUANTILES, QUANTILE_NAMES)
    return _minutes_out(q)


def approx_resolution_quantiles(resolved: DataFrame, agents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile minutes per team, one pass, sketch-sized state."""
    q = approx_quantiles(_closed_with_team(resolved, agents), ["team"], "secs", QUANTILES,
                         QUANTILE_NAMES, accuracy)
    return _minutes_out(q)


def approx_distinct_members_per_agent(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact ticket count and a HyperLogLog++ estimate of distinct members per agent."""
    return tickets.groupBy("agent_id").agg(
        rows().alias("tickets"),
        F.approx_count_distinct("member_id", rsd).cast("long").alias("members_est"))



def daily_backlog(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Per team and creation day: tickets created, closed, open at day end, and waiting over a day.

    A ticket is open at the end of day D when it was created on or before D
    and closed after D (or not at all); it has waited over a day when it is
    open at the end of D and was created before D (so more than 24 hours
    before the day ended). Each ticket becomes a few events (+1 when it
    starts to count, -1 when it stops), and both counts are running sums
    of the events over one summary row per (team, day). No join of days with
    tickets is needed. Days on which the team created no ticket give no row.
    """
    t = join_agents(tickets.select("agent_id", "created_at", "closed_at"), agents).select(
        "team", calendar_date("created_at").alias("cd"), calendar_date("closed_at").alias("xd"))
    closes = F.col("xd").isNotNull()

    def event(day: Column, created=0, closed=0, open_=0, waiting=0, where: Column | None = None) -> DataFrame:
        rows_ = t if where is None else t.where(where)
        return rows_.select("team", day.alias("day"), F.lit(created).alias("created"), F.lit(closed).alias("closed"),
                            F.lit(open_).alias("open"), F.lit(waiting).alias("waiting"))

    next_day = F.date_add("cd", 1)
    events = (event(F.col("cd"), created=1, open_=1)
              .unionByName(event(F.col("xd"), closed=1, where=closes))
              # Closed on or before its creation day: never open at a day end.
              .unionByName(event(F.greatest("xd", "cd"), open_=-1, where=closes))
              .unionByName(event(next_day, waiting=1, where=~closes | (F.col("xd") > next_day)))
              .unionByName(event(F.col("xd"), waiting=-1, where=closes & (F.col("xd") > next_day))))
    per_day = events.groupBy("team", "day").agg(*[F.sum(c).alias(c) for c in ("created", "closed", "open", "waiting")])
    # One row per (team, day with events): bounded by the calendar, not by tickets.
    running = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.withColumn("open_at_end", F.sum("open").over(running))
            .withColumn("waiting_over_day", F.sum("waiting").over(running))
            .where(F.col("created") > 0)
            .select("team", "day", *[F.col(c).cast("long").alias(c)
                                     for c in ("created", "closed", "open_at_end", "waiting_over_day")])
            .orderBy(F.asc_nulls_first("team"), "day"))


def reopen_rate(reopened: DataFrame, agents: DataFrame) -> DataFrame:
    """Per team of the ticket's latest agent: changed tickets, reopened ones and their share."""
    t = join_agents(reopened, agents)
    return (t.groupBy("team")
            .agg(rows().alias("changed_tickets"),
                 F.count_if(F.col("reopenings") > 0).alias("reopened_tickets"),
                 F.sum("reopenings").cast("long").alias("reopenings"))
            .withColumn("reopen_pct", rounded_ratio(F.col("reopened_tickets"), F.col("changed_tickets"), scale=100)))


def first_contact_resolution(current: DataFrame, feed_stats: DataFrame) -> DataFrame:
    """Per current agent and ISO week of creation: closed tickets and the share resolved at first contact.

    `current` holds each ticket's current state (created_at, closed_at,
    agent_id); `feed_stats` the hand-overs and reopenings of changed tickets.
    A closed ticket counts as resolved at first contact when it was never
    handed over between agents and never reopened; tickets without changes
    qualify by definition.
    """
    t = (current.where(F.col("closed_at").isNotNull())
         .join(feed_stats, "ticket_id", "left")
         .withColumn("_first", (F.coalesce(F.col("handovers"), F.lit(0)) == 0)
                     & (F.coalesce(F.col("reopenings"), F.lit(0)) == 0)))
    return (t.groupBy("agent_id", iso_year("created_at").alias("iso_year"), iso_week("created_at").alias("week"))
            .agg(rows().alias("closed_tickets"), F.count_if("_first").alias("first_contact"))
            .withColumn("fcr_pct", rounded_ratio(F.col("first_contact"), F.col("closed_tickets"), scale=100)))
