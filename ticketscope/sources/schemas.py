"""Declared schemas of the support desk's raw tables.

Each table is read with these types instead of whatever a file happens to
infer; a file that lacks a required column is rejected before any job runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS = T.StringType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AGENTS = _schema(("agent_id", S), ("name", S), ("team", S), ("location", S), ("hire_date", S))

MEMBERS = _schema(("member_id", S), ("age", L), ("gender", S), ("state", S), ("join_date", S))

TICKETS = _schema(
    ("ticket_id", S), ("created_at", TS), ("closed_at", TS), ("channel", S),
    ("agent_id", S), ("member_id", S), ("priority", S), ("status", S),
)

SURVEYS = _schema(
    ("ticket_id", S), ("member_id", S), ("csat_rating", L), ("comments", S), ("submitted_at", TS),
)

UPDATES = _schema(
    ("change_id", L), ("ticket_id", S), ("changed_at", TS), ("status", S), ("created_at", TS),
    ("closed_at", TS), ("channel", S), ("agent_id", S), ("member_id", S), ("priority", S),
)

DELIVERIES = _schema(("delivery_id", L), ("change_id", L), ("delivered_at", TS))

EVENTS = _schema(("event_id", L), ("ticket_id", S), ("event", S), ("occurred_at", TS), ("agent_id", S))

# Table name -> declared schema.
DESK_SCHEMAS: dict[str, T.StructType] = {
    "agents": AGENTS,
    "members": MEMBERS,
    "support_tickets": TICKETS,
    "survey_responses": SURVEYS,
    "ticket_updates": UPDATES,
    "update_deliveries": DELIVERIES,
    "ticket_events": EVENTS,
}

# Columns a job cannot run without. Older survey exports lack submitted_at,
# so it is optional and read as NULL when absent.
REQUIRED: dict[str, tuple[str, ...]] = {
    "agents": ("agent_id", "name", "team", "location", "hire_date"),
    "members": ("member_id", "age", "gender", "state", "join_date"),
    "support_tickets": ("ticket_id", "created_at", "closed_at", "channel", "agent_id",
                        "member_id", "priority", "status"),
    "survey_responses": ("ticket_id", "member_id", "csat_rating", "comments"),
    "ticket_updates": ("change_id", "ticket_id", "changed_at", "status", "created_at", "closed_at",
                       "channel", "agent_id", "member_id", "priority"),
    "update_deliveries": ("delivery_id", "change_id", "delivered_at"),
    "ticket_events": ("event_id", "ticket_id", "event", "occurred_at", "agent_id"),
}

TICKET_COLUMNS = [f.name for f in TICKETS.fields]
