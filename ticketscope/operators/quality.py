"""Ingestion with data-quality rules, quarantine, and data-quality reports.

Every check is a column expression or a left anti/semi join, so the checks
run in the same scan as the clean-up and never gather rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.columns import (
    canonical_label, folded, label_is_bad, parse_date, title_words, trim_space,
)
from ticketscope.sources.schemas import TICKET_COLUMNS

# Listed spellings of the ticket labels.
CHANNELS = ("Phone", "Email", "Chat", "Branch")
PRIORITIES = ("Low", "Medium", "High", "Urgent")
STATUSES = ("Open", "Closed", "Resolved")

SURVEY_COLUMNS = ["ticket_id", "member_id", "csat_rating", "comments", "submitted_at"]


def ticket_reject_reason(c: str = "closed_at", s: str = "created_at") -> Column:
    """Why a raw ticket is rejected, or NULL when it is valid."""
    return (F.when(F.col(c) < F.col(s), F.lit("closed_before_created"))
            .when(label_is_bad("channel", CHANNELS), F.lit("bad_channel"))
            .when(label_is_bad("priority", PRIORITIES), F.lit("bad_priority"))
            .when(label_is_bad("status", STATUSES), F.lit("bad_status")))


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Valid tickets with labels in their listed spelling and trimmed ids."""
    return (tickets.where(ticket_reject_reason().isNull())
            .select("ticket_id", "created_at", "closed_at",
                    canonical_label("channel", CHANNELS).alias("channel"),
                    trim_space("agent_id").alias("agent_id"),
                    trim_space("member_id").alias("member_id"),
                    canonical_label("priority", PRIORITIES).alias("priority"),
                    canonical_label("status", STATUSES).alias("status")))


def ticket_quarantine(tickets: DataFrame) -> DataFrame:
    """Rejected tickets exactly as stored, with the reason."""
    return (tickets.select(*TICKET_COLUMNS, ticket_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def gender_code(gender: str = "gender") -> Column:
    """Female, Male or Non-binary from the register's spellings; NULL for anything else."""
    g = folded(gender)
    return (F.when(g.isin("f", "female"), F.lit("Female"))
            .when(g.isin("m", "male"), F.lit("Male"))
            .when(g == "non-binary", F.lit("Non-binary")))


def clean_members(members: DataFrame) -> DataFrame:
    """One row per member with typed join dates and tidy demographic codes."""
    age = F.when(F.col("age").between(1, 120), F.col("age"))
    # Rows sharing a member_id are copies, so any one of them stands for the member.
    return (members.dropDuplicates(["member_id"])
            .select("member_id", age.alias("age"), gender_code().alias("gender"),
                    F.upper(trim_space("state")).alias("state"),
                    parse_date("join_date", "yyyy-MM-dd", "MM/dd/yyyy").alias("join_date")))


def clean_agents(agents: DataFrame) -> DataFrame:
    """Agents with trimmed names, title-cased team and location and typed hire dates."""
    return agents.select("agent_id", trim_space("name").alias("name"),
                         title_words("team").alias("team"), title_words("location").alias("location"),
                         parse_date("hire_date", "yyyy-MM-dd").alias("hire_date"))


def _rating_bad() -> Column:
    r = F.col("csat_rating")
    return r.isNotNull() & ~r.between(1, 5)


def clean_surveys(surveys: DataFrame) -> DataFrame:
    """Responses without exact double submissions or impossible ratings, comments trimmed."""
    comment = trim_space("comments")
    return (surveys.select(*SURVEY_COLUMNS).distinct().where(~_rating_bad())
            .select("ticket_id", "member_id", "csat_rating",
                    F.when(comment != "", comment).alias("comments"), "submitted_at"))


def survey_quarantine(surveys: DataFrame) -> DataFrame:
    """Distinct responses whose rating lies outside 1-5, with the reason."""
    return (surveys.select(*SURVEY_COLUMNS).distinct().where(_rating_bad())
            .withColumn("reason", F.lit("rating_out_of_range")))


def status_mismatch(tickets: DataFrame) -> DataFrame:
    """Tickets whose status label disagrees with whether they have a close time."""
    s = folded("status")
    kind = (F.when((s == "open") & F.col("closed_at").isNotNull(), F.lit("open_with_close"))
            .when(s.isin("closed", "resolved") & F.col("closed_at").isNull(), F.lit("closed_without_close")))
    return (tickets.select("ticket_id", "status", "closed_at", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def orphan_references(tickets: DataFrame, agents: DataFrame, members: DataFrame,
                      surveys: DataFrame) -> DataFrame:
    """Non-NULL ids that name no row of the table they refer to."""
    agent_orphans = (tickets.where(F.col("agent_id").isNotNull())
                     .join(agents.select("agent_id"), "agent_id", "left_anti")
                     .select(F.lit("support_tickets").alias("table_name"), "ticket_id",
                             F.lit("agent_id").alias("column_name"), F.col("agent_id").alias("value")))
    member_orphans = (tickets.where(F.col("member_id").isNotNull())
                      .join(members.select("member_id"), "member_id", "left_anti")
                      .select(F.lit("support_tickets").alias("table_name"), "ticket_id",
                              F.lit("member_id").alias("column_name"), F.col("member_id").alias("value")))
    survey_orphans = (surveys.select("ticket_id").distinct()
                      .join(tickets.select("ticket_id"), "ticket_id", "left_anti")
                      .select(F.lit("survey_responses").alias("table_name"), "ticket_id",
                              F.lit("ticket_id").alias("column_name"), F.col("ticket_id").alias("value")))
    return agent_orphans.unionByName(member_orphans).unionByName(survey_orphans)


def duplicate_surveys(surveys: DataFrame) -> DataFrame:
    """Tickets with more than one survey row, telling double submissions from retakes."""
    # Count distinct whole rows per ticket via a distinct pass, so no group ever
    # collects its rows: both steps are plain aggregations.
    per_row = (surveys.select(*SURVEY_COLUMNS).groupBy(*SURVEY_COLUMNS)
               .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_row.groupBy("ticket_id")
            .agg(F.sum("_copies").cast("long").alias("responses"),
                 F.count(F.lit(1)).alias("distinct_responses"),
                 F.min("csat_rating").alias("min_rating"), F.max("csat_rating").alias("max_rating"),
                 F.min("submitted_at").alias("first_submitted"),
                 F.max("submitted_at").alias("last_submitted"))
            .where(F.col("responses") > 1))


def data_quality_summary(tickets: DataFrame, agents: DataFrame, members: DataFrame,
                         surveys: DataFrame) -> DataFrame:
    """Rows failing each check, per table, with the table's row count; every check always present."""
    known_agent = agents.select("agent_id").distinct().withColumn("_ka", F.lit(True))
    known_member = members.select("member_id").distinct().withColumn("_km", F.lit(True))
    t = (tickets.select("ticket_id", "closed_at", "created_at", "status", "agent_id", "member_id")
         .join(known_agent, "agent_id", "left").join(known_member, "member_id", "left"))
    s = folded("status")
    ticket_checks = t.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("closed_at").isNull()).alias("open"),
        F.count_if(F.col("closed_at") < F.col("created_at")).alias("closed_before_created"),
        F.count_if(((s == "open") & F.col("closed_at").isNotNull())
                   | (s.isin("closed", "resolved") & F.col("closed_at").isNull())).alias("status_mismatch"),
        F.count_if(F.col("agent_id").isNull()).alias("null_agent"),
        F.count_if(F.col("agent_id").isNotNull() & F.col("_ka").isNull()).alias("unknown_agent"),
        F.count_if(F.col("member_id").isNull()).alias("null_member"),
        F.count_if(F.col("member_id").isNotNull() & F.col("_km").isNull()).alias("unknown_member"),
    )
    member_checks = (members.groupBy(*members.columns).agg(F.count(F.lit(1)).alias("_c"))
                     .agg(F.sum("_c").alias("total"), F.sum(F.col("_c") - 1).alias("repeated_row")))

    ticket_members = tickets.select("ticket_id", F.col("member_id").alias("_tm")).withColumn("_kt", F.lit(True))
    sv = surveys.select(*SURVEY_COLUMNS)
    survey_rows = (sv.groupBy(*SURVEY_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
                   .join(ticket_members, "ticket_id", "left"))
    member_ok = F.col("member_id").isNotNull() & F.col("_tm").isNotNull() & (F.col("member_id") == F.col("_tm"))
    survey_checks = survey_rows.agg(
        F.sum("_c").alias("total"),
        F.sum(F.col("_c") - 1).alias("repeated_row"),
        F.sum(F.when(F.col("_kt").isNull(), F.col("_c")).otherwise(0)).alias("orphan_ticket"),
        F.sum(F.when(~member_ok | F.col("_kt").isNull(), F.col("_c")).otherwise(0)).alias("member_mismatch"),
        F.sum(F.when(_rating_bad(), F.col("_c")).otherwise(0)).alias("rating_out_of_range"),
    )

    def unpivot(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("failing"))
                                    for c in checks])).alias("p")
        return df.select(F.lit(table).alias("table_name"), F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total_rows"), pairs) \
                 .select("table_name", "p.check_name", "total_rows",
                         F.coalesce(F.col("p.failing"), F.lit(0).cast("long")).alias("failing"))

    return (unpivot(ticket_checks, "support_tickets",
                    ["open", "closed_before_created", "status_mismatch", "null_agent", "unknown_agent",
                     "null_member", "unknown_member"])
            .unionByName(unpivot(member_checks, "members", ["repeated_row"]))
            .unionByName(unpivot(survey_checks, "survey_responses",
                                 ["repeated_row", "orphan_ticket", "member_mismatch", "rating_out_of_range"])))


def sample_tickets(tickets: DataFrame, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each ticket with probability `rate`, decided by a hash of seed and ticket_id only.

    Reruns, other partitionings and added data keep the same decision for
    the same ticket.
    """
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("ticket_id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return tickets.where(u < F.lit(float(rate)))
