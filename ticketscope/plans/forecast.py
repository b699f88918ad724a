"""Forecast of daily ticket volumes for staffing, with a test on days already known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.columns import calendar_date
from ticketscope.operators.enrich import join_agents
from ticketscope.operators.measures import rows


def ticket_volume_forecast(tickets: DataFrame, agents: DataFrame, days: int = 28, half_life_weeks: float = 13.0) -> DataFrame:
    """Each team's tickets a day over the last `days` known days and the next `days`, with a forecast for both.

    The forecast of a day is the mean volume of the same weekday, in which a week counts half
    as much as one `half_life_weeks` later. Days without tickets count as 0 from the team's first
    ticket on. For the known days only tickets from before all of them are used, so their
    errors show what to expect. A team that is younger than a week is forecast by its daily mean,
    and one without earlier tickets by 0. Tickets of unknown agents form a team without a name.

    Tickets are counted per agent and day before anything else, and one row per team then holds
    sums by weekday, so no task sees a team's tickets.
    """
    fade = 0.5 ** (1 / half_life_weeks)
    last = F.to_date(tickets.agg(F.max("created_at").alias("at")).scalar())
    daily = (join_agents(tickets.groupBy("agent_id", calendar_date("created_at").alias("day")).agg(rows().alias("n")), agents)
             .groupBy("team", "day").agg(F.sum("n").alias("n"))
             .withColumn("last", last)
             .select("team", "day", "n", F.explode(F.array(F.date_sub("last", days), "last")).alias("origin"), "last")
             .withColumn("age", F.datediff("origin", "day")))
    age, known = F.col("age"), F.col("age") >= 0
    faded = F.col("n") * F.pow(F.lit(fade), F.floor(age / 7))
    by_weekday = [F.coalesce(F.sum(F.when(known & (age % 7 == k), faded)), F.lit(0.0)) for k in range(7)]
    teams = daily.groupBy("team", "origin", "last").agg(
        F.max("age").alias("oldest"), F.sum(F.when(known, F.col("n"))).alias("total"), F.array(*by_weekday).alias("sums"),
        F.map_from_entries(F.collect_list(F.when(~known, F.struct(-age, "n")))).alias("seen"))  # at most `days` entries
    slot = (7 - F.col("ahead") % 7) % 7  # age of the latest known day of the same weekday
    weeks = F.floor((F.col("oldest") - slot) / 7) + 1
    forecast = (F.when(F.col("oldest") < 0, 0.0)
                .when(F.col("oldest") < 6, F.col("total") / (F.col("oldest") + 1))
                .otherwise(F.get("sums", slot) * (1 - fade) / (1 - F.pow(F.lit(fade), weeks))))
    return (teams.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
            .select("team", F.date_add("origin", F.col("ahead")).alias("date"),
                    F.when(F.col("origin") < F.col("last"), F.coalesce(F.try_element_at("seen", "ahead"), F.lit(0))).alias("tickets"),
                    F.round(forecast, 6).alias("forecast")))
