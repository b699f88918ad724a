"""Refresh the dashboard: build the wide table once, save it, publish the reports.

The reports are published as session views over the saved table, so each
report reads the stored rows instead of recomputing the three joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ticketscope.operators.enrich import build_facts
from ticketscope.plans import reports
from ticketscope.sources import catalog
from ticketscope.sources.desk import Desk
from ticketscope.sources.export import export_sample

# The eight dashboard reports, by view name.
REPORTS = {
    "agent_weekly_summary": reports.agent_weekly_summary,
    "agent_weekly_head": reports.agent_weekly_head,
    "daily_metrics": reports.daily_metrics,
    "team_csat_trends": reports.team_csat_trends,
    "agent_leaderboard": reports.agent_leaderboard,
    "team_sla": reports.team_sla,
    "daily_volume": reports.daily_volume,
    "location_csat": reports.location_csat,
}


@dataclass(frozen=True)
class Refreshed:
    """What a refresh produced: the saved table, its sample and the report views."""

    table: str
    sample: DataFrame
    views: tuple[str, ...]


def publish_reports(facts: DataFrame, names: dict | None = None) -> tuple[str, ...]:
    """Register the wide table and each report as a replaceable session view."""
    views = {"dashboard_data": facts}
    views.update({name: fn(facts) for name, fn in (names or REPORTS).items()})
    catalog.register_views(views)
    return tuple(views)


def refresh_dashboard(desk: Desk, database: str, table: str, sample_dir: str,
                      sample_rows: int = 100) -> Refreshed:
    """Build and save the wide table, publish the eight reports over it, export a sample."""
    facts = build_facts(desk.tickets, desk.agents, desk.members, desk.surveys)
    qualified = catalog.save_table(facts, database, table)
    saved = facts.sparkSession.table(qualified)
    views = publish_reports(saved)
    sample = export_sample(saved, sample_dir, sample_rows)
    return Refreshed(qualified, sample, views)
