"""Per-ticket enrichment and the wide ticket table every dashboard report reads.

All joins are left equi-joins by column name with no hint. The agent
directory is small and Spark broadcasts it when its statistics are under
`spark.sql.autoBroadcastJoinThreshold` (and adaptive execution re-checks the
real size at run time); members and survey responses grow with the desk and
are joined by shuffle, where adaptive skew-join splitting handles the hot
member id and the NULL keys of the left side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketscope.functions.columns import SLA_MINUTES, resolution_minutes, sla_flag
from ticketscope.sources.schemas import TICKET_COLUMNS

AGENT_COLUMNS = ["name", "team", "location", "hire_date"]
MEMBER_COLUMNS = ["age", "gender", "state", "join_date"]
SURVEY_COLUMNS = ["csat_rating", "comments"]

# Column order of the wide table: join keys first, as a by-name join leaves them.
WIDE_COLUMNS = [
    "ticket_id", "member_id", "agent_id", "created_at", "closed_at", "channel", "priority",
    "status", "resolution_time_min", "sla_met", *AGENT_COLUMNS, *MEMBER_COLUMNS, *SURVEY_COLUMNS,
]


def with_resolution(tickets: DataFrame, threshold_min: int = SLA_MINUTES) -> DataFrame:
    """Append resolution_time_min (double) and sla_met (int) to each ticket.

    The status label is never consulted: an open ticket with a close time gets
    a time, a ticket without one gets NULL and counts as a miss.
    """
    minutes = resolution_minutes("created_at", "closed_at")
    return tickets.withColumns({
        "resolution_time_min": minutes,
        "sla_met": sla_flag(minutes, threshold_min),
    })


def join_agents(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Left join the agent directory on agent_id; unknown or NULL agents get NULL columns."""
    return tickets.join(agents.select("agent_id", *AGENT_COLUMNS), "agent_id", "left")


def join_members(tickets: DataFrame, members: DataFrame) -> DataFrame:
    """Left join members on member_id; a repeated member row repeats the ticket."""
    return tickets.join(members.select("member_id", *MEMBER_COLUMNS), "member_id", "left")


def join_surveys(tickets: DataFrame, surveys: DataFrame) -> DataFrame:
    """Left join responses matching both ticket_id and member_id; NULL matches nothing."""
    return tickets.join(surveys.select("ticket_id", "member_id", *SURVEY_COLUMNS),
                        ["ticket_id", "member_id"], "left")


def tickets_with_agents(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """The eight ticket columns followed by the agent's name, team, location and hire date."""
    return join_agents(tickets, agents).select(*TICKET_COLUMNS, *AGENT_COLUMNS)


def tickets_with_members(tickets: DataFrame, members: DataFrame) -> DataFrame:
    """The eight ticket columns followed by the member's age, gender, state and join date."""
    return join_members(tickets, members).select(*TICKET_COLUMNS, *MEMBER_COLUMNS)


def tickets_with_surveys(tickets: DataFrame, surveys: DataFrame) -> DataFrame:
    """The eight ticket columns followed by the matching response's rating and comment."""
    return join_surveys(tickets, surveys).select(*TICKET_COLUMNS, *SURVEY_COLUMNS)


def build_facts(tickets: DataFrame, agents: DataFrame, members: DataFrame, surveys: DataFrame,
                threshold_min: int = SLA_MINUTES) -> DataFrame:
    """The 20-column wide table: resolution, SLA flag, agent, member and survey columns.

    Every ticket appears at least once and repeats once per combination of
    matching member rows and matching responses; no value is changed.
    """
    facts = with_resolution(tickets, threshold_min)
    facts = join_agents(facts, agents)
    facts = join_members(facts, members)
    facts = join_surveys(facts, surveys)
    return facts.select(*WIDE_COLUMNS)
