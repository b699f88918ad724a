"""Physical plans stay on the JVM, never pair rows blindly, and read only the
columns they need."""

from __future__ import annotations

import re

import pytest

from ticketscope.plans import jobs
from tests.conftest import data_dir

READ_ONLY = [
    "ticket_resolution", "tickets_with_agents", "tickets_with_members", "tickets_with_surveys",
    "dashboard_data", "preview_dashboard", "agent_weekly_summary", "agent_weekly_summary_by_year",
    "agent_weekly_head", "daily_metrics", "daily_metrics_rolling_7d", "team_csat_trends",
    "team_csat_trends_by_year", "agent_leaderboard", "team_sla", "daily_volume", "location_csat",
    "csat_heatmap", "csat_heatmap_matrix", "csat_heatmap_state_age", "csat_distribution",
    "monthly_team_scorecard", "sla_rollup", "team_week_over_week", "agent_rank_in_team",
    "member_contact_summary", "sla_threshold_sweep", "sla_by_channel_priority", "hourly_load_profile",
    "open_backlog", "daily_backlog", "survey_response_rate", "agent_tenure_sla", "top_members_by_tickets",
    "repeat_contacts", "comment_phrase_counts", "resolution_time_quantiles",
    "approx_resolution_quantiles", "approx_distinct_members_per_agent", "data_quality_summary",
    "orphan_references", "duplicate_surveys", "status_mismatch", "sample_tickets",
    "ticket_state_history", "agent_reassignments", "reopen_rate", "first_contact_resolution",
    "merged_team_sla", "late_changes", "sla_by_agent_load", "contact_episodes",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_cartesian_step(spark, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
    assert "FileScan parquet" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name, table, columns", [
    ("status_mismatch", "support_tickets", {"ticket_id", "closed_at", "status"}),
    ("hourly_load_profile", "support_tickets", {"created_at", "closed_at"}),
    ("team_sla", "agents", {"agent_id", "team"}),
    ("team_sla", "members", {"member_id"}),
    ("location_csat", "survey_responses", {"ticket_id", "member_id", "csat_rating"}),
])
def test_scans_read_only_needed_columns(spark, capsys, name, table, columns):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
    reads = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*?" + table + r"\.parquet", plan)
    assert reads
    for cols in reads:
        assert {re.sub(r"#\d+L?", "", c) for c in cols.split(",")} <= columns
