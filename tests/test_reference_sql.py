"""Every job with reference SQL returns exactly what the SQL states, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ticketscope.plans import jobs
from ticketscope.plans.reference import available, reference_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

ORDERED = {"daily_backlog", "daily_metrics", "daily_volume", "team_csat_trends", "team_csat_trends_by_year",
           "agent_leaderboard", "hourly_load_profile", "csat_distribution", "monthly_team_scorecard",
           "daily_metrics_rolling_7d", "top_members_by_tickets", "agent_weekly_head", "csat_by_waiting_time"}

JOBS = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck(path), reference_sql(name), ordered=name in ORDERED)
