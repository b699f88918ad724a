"""Load and episodes of one very busy agent and member, against a plain walk through their tickets."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tests import fixtures
from ticketscope.operators.enrich import with_resolution
from ticketscope.plans.workload import contact_episodes, sla_by_agent_load
from ticketscope.sources.schemas import SURVEYS

START = dt.datetime(2024, 1, 1)


def busy_desk(spark):
    """Made-up tickets: most belong to one agent and one member; many share their second, some close before they open."""
    rng, rows = random.Random(5), []
    for k in range(900):
        opened = START + dt.timedelta(minutes=rng.choice([0, 30, 60]), days=rng.choice([0, 1, 5, 20, 40]), hours=rng.randrange(30))
        closed = rng.choice([None, opened, opened + dt.timedelta(minutes=rng.randrange(-60, 3000))])
        who = rng.random()
        rows.append((f"T{k:04}", str(opened), closed and str(closed), "A1" if who < 0.8 else rng.choice(["A2", None]),
                     "M1" if who < 0.8 else rng.choice(["M2", None])))
    return fixtures.tickets_df(spark, rows)


def test_load_of_a_busy_agent(spark):
    tickets = busy_desk(spark)
    rows = sorted((r for r in tickets.collect() if r.agent_id), key=lambda r: (r.created_at, r.ticket_id))
    want = Counter(sum(e.agent_id == t.agent_id and (e.closed_at is None or e.closed_at > t.created_at) for e in rows[:k])
                   for k, t in enumerate(rows))
    assert {r.open_before: r.tickets for r in sla_by_agent_load(with_resolution(tickets)).collect()} == want


def test_episodes_of_a_busy_member(spark):
    tickets = busy_desk(spark)
    want, last = {}, {}
    for t in sorted((r for r in tickets.collect() if r.member_id), key=lambda r: (r.created_at, r.ticket_id)):
        before = last.get(t.member_id)
        first = before[1] if before and t.created_at - before[0] <= dt.timedelta(days=7) else t.ticket_id
        last[t.member_id] = (t.created_at, first)
        want.setdefault(first, []).append(t)
    got = {r.first_ticket_id: r for r in contact_episodes(tickets, spark.createDataFrame([], SURVEYS)).collect()}
    assert {k: (r.tickets, r.open_tickets, r.agents, r.settled_at) for k, r in got.items()} == {
        k: (len(own), sum(t.closed_at is None for t in own), len({t.agent_id for t in own} - {None}),
            None if any(t.closed_at is None for t in own) else max(t.closed_at for t in own)) for k, own in want.items()}
    assert len(got) > 2


def test_episodes_send_each_ticket_once(spark):
    plan = contact_episodes(busy_desk(spark), spark.createDataFrame([], SURVEYS))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
