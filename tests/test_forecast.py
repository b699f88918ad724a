"""Forecast of ticket volumes: its error on known days, a plain computation, and young teams."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tests.conftest import data_dir
from ticketscope.plans import jobs
from ticketscope.plans.forecast import ticket_volume_forecast
from ticketscope.sources.schemas import AGENTS


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_errors_on_known_days_beat_the_mean(spark, folder):
    path = data_dir(folder)
    got = jobs.ticket_volume_forecast(spark, path).collect()
    teams = {r.agent_id: r.team for r in jobs.ingest_agents(spark, path).collect()}
    days = (spark.read.parquet(f"{path}/support_tickets.parquet")
            .groupBy("agent_id", F.to_date("created_at").alias("day")).count().collect())
    volume = Counter()
    for r in days:
        volume[teams.get(r.agent_id), r.day] += r["count"]
    first, last = min(d for _, d in volume), max(d for _, d in volume)
    test_start = last - dt.timedelta(days=27)
    names = {team for team, _ in volume}
    assert {(r.team, r.date) for r in got} == {(t, test_start + dt.timedelta(days=k)) for t in names for k in range(56)}
    assert len(got) == 56 * len(names) and all(r.forecast >= 0 for r in got)
    assert all(r.tickets == (volume[r.team, r.date] if r.date <= last else None) for r in got)
    mean = {t: sum(n for (own, d), n in volume.items() if own == t and d < test_start) / (test_start - first).days for t in names}
    known = [r for r in got if r.date <= last]
    assert sum(abs(r.forecast - r.tickets) for r in known) <= 0.85 * sum(abs(mean[r.team] - r.tickets) for r in known)


def test_weighted_weekday_means(spark):
    """Made-up volumes: one team from the first day, one of three days, and one ticket without an agent."""
    start, rows = dt.date(2024, 1, 1), []
    for k in range(100):
        rows += [(start + dt.timedelta(days=k), "A1")] * (k * 7 % 5)
    rows += [(start + dt.timedelta(days=k), "A2") for k in (97, 97, 99)] + [(start + dt.timedelta(days=99), None)]
    tickets = fixtures.tickets_df(spark, [(f"T{i}", f"{day} 10:00:00", None, a, None) for i, (day, a) in enumerate(rows)])
    got = {(r.team, r.date): r for r in ticket_volume_forecast(tickets, spark.createDataFrame(fixtures.AGENT_ROWS, AGENTS)).collect()}
    volume = Counter(day for day, a in rows if a == "A1")
    for origin in (start + dt.timedelta(days=71), start + dt.timedelta(days=99)):
        for ahead in range(1, 29):
            day, top, bottom = origin + dt.timedelta(days=ahead), 0.0, 0.0
            for age in range((origin - start).days, -1, -1):
                then = origin - dt.timedelta(days=age)
                if then >= min(volume) and then.weekday() == day.weekday():
                    weight = 0.5 ** (age // 7 / 13)
                    top, bottom = top + weight * volume[then], bottom + weight
            assert got["East", day].forecast == pytest.approx(top / bottom, abs=1e-6)
    assert got["West", start + dt.timedelta(days=97)].forecast == 0 and got["West", start + dt.timedelta(days=97)].tickets == 2
    assert got["West", start + dt.timedelta(days=120)].forecast == 1
    assert got[None, start + dt.timedelta(days=120)].forecast == 1 and len(got) == 3 * 56


def test_no_tickets(spark):
    assert ticket_volume_forecast(fixtures.tickets_df(spark, []), spark.createDataFrame([], AGENTS)).count() == 0
