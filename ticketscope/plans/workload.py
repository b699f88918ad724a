"""Reports that follow the tickets of one agent or member through time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.columns import folded, rounded_ratio
from ticketscope.operators.measures import mean_minutes, rows, sla_percent
from ticketscope.operators.sequences import over_earlier


def sla_by_agent_load(resolved: DataFrame) -> DataFrame:
    """SLA share and mean resolution by how many tickets their agent already had open.

    Every ticket is an opening and, if it closes later, a closing; the running sum of
    both is the agent's load. A ticket closed when another one opens is no longer open,
    and one closed by its own creation never was. Tickets without an agent are left out.
    """
    lasting = F.coalesce(F.col("closed_at") > F.col("created_at"), F.lit(True))
    opening = F.struct(F.col("created_at").alias("at"), F.lit(1).alias("opens"), lasting.cast("int").alias("change"))
    closing = F.struct(F.col("closed_at").alias("at"), F.lit(0).alias("opens"), F.lit(-1).alias("change"))
    events = (resolved.where(F.col("agent_id").isNotNull())
              .select("agent_id", "ticket_id", "resolution_time_min", "sla_met",
                      F.explode(F.when(lasting & F.col("closed_at").isNotNull(), F.array(opening, closing))
                                .otherwise(F.array(opening))).alias("e"))
              .select("agent_id", "ticket_id", "resolution_time_min", "sla_met", "e.*"))
    loaded = over_earlier(events, "agent_id", "at", ["opens", "ticket_id"], F.col("change"), "open_before", total=True)
    return (loaded.where("opens = 1").groupBy("open_before")
            .agg(rows().alias("tickets"), sla_percent().alias("sla_pct"), mean_minutes().alias("avg_resolution")))


def contact_episodes(tickets: DataFrame, surveys: DataFrame, gap_days: int = 7) -> DataFrame:
    """Successive tickets of a member, each created at most `gap_days` days after the one before, as one episode.

    Shows how many tickets, agents and channels an issue took, when it was settled
    (NULL while a ticket is open) and the mean rating of all responses that match a
    ticket and its member. Tickets without a member are left out.
    """
    ticket = F.struct("created_at", "ticket_id")
    own = tickets.where(F.col("member_id").isNotNull()).select("ticket_id", "member_id", "created_at", "closed_at", "agent_id", "channel")
    own = over_earlier(own, "member_id", "created_at", ["ticket_id"], ticket, "_before")
    starts = F.col("_before").isNull() | (F.col("created_at") > F.col("_before.created_at") + F.make_dt_interval(F.lit(gap_days)))
    own = over_earlier(own.withColumn("_start", F.when(starts, ticket)).drop("_before"),
                       "member_id", "created_at", ["ticket_id"], F.col("_start"), "_since")
    ratings = (surveys.where("csat_rating IS NOT NULL").groupBy("ticket_id", "member_id")
               .agg(F.sum("csat_rating").alias("_ratings"), rows().alias("_rated")))
    closed = F.count("closed_at")
    # Sets, as two distinct counts would send each ticket three times.
    different = lambda column: F.size(F.collect_set(column)).cast("long")
    return (own.join(ratings, ["ticket_id", "member_id"], "left")
            .groupBy(F.coalesce("_start", "_since").ticket_id.alias("first_ticket_id"), "member_id")
            .agg(rows().alias("tickets"), (rows() - closed).alias("open_tickets"),
                 different("agent_id").alias("agents"), different(folded("channel")).alias("channels"),
                 F.min("created_at").alias("started_at"), F.when(rows() == closed, F.max("closed_at")).alias("settled_at"),
                 rounded_ratio(F.sum("_ratings"), F.sum("_rated")).alias("avg_csat")))
