"""Breach alerts are the same for any split, order or restart, and each is raised once."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from ticketscope.plans import jobs
from ticketscope.plans.reference import reference_sql
from ticketscope.sources.schemas import EVENTS
from ticketscope.streaming.alerts import BreachAlerts, judged
from tests.fixtures import ts


def test_alerts_for_shuffled_arrivals_and_restarts(spark):
    source, landing, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="alerts-")
    table = pq.read_table(os.path.join(source, "ticket_events.parquet"))
    frame = table.to_pandas().sample(frac=1.0, random_state=3)
    for k in range(3):  # each part arrives after the query was stopped
        part = pa.Table.from_pandas(frame.iloc[k::3], schema=table.schema, preserve_index=False)
        pq.write_table(part, os.path.join(landing, f"ticket_events-{k}.parquet"))
        got = jobs.sla_breach_alerts_stream(spark, landing, root)
    assert_same(got, duck(source), reference_sql("sla_breach_alerts_stream"))


def test_alerts_are_raised_once_and_withdrawn(spark):
    """Made-up events: T1 stays open, T2's closing arrives late, T3's earlier opening arrives late."""
    def batch(*rows):
        data = [(k, t, e, ts(f"2024-01-01 {at}"), "A1") for k, t, e, at in rows]
        events = [*seen, *data]
        seen[:] = events
        touched = {r[1] for r in data}
        return judged(spark.createDataFrame([r for r in events if r[1] in touched], EVENTS))

    seen: list = []
    log = BreachAlerts(spark, tempfile.mkdtemp(prefix="alerts-"))
    steps = [batch((1, "T1", "opened", "09:00:00"), (2, "T2", "opened", "09:10:00"), (3, "T3", "opened", "09:30:00")),
             batch((9, "T4", "opened", "10:10:00.5")), batch((10, "T5", "opened", "10:20:00")),
             batch((4, "T2", "closed", "10:10:00")), batch((5, "T1", "closed", "10:30:00"), (0, "T3", "opened", "09:15:00"))]
    for k, step in enumerate(steps):
        log.on_batch(step, k)
        log.on_batch(step, k)  # repeated after a stop
    rows = log._earlier(log.alerts, "ticket_id string, due_at timestamp_ntz, raised boolean").collect()
    assert Counter((r.ticket_id, r.raised, r.batch_id) for r in rows) == Counter(
        [("T1", True, 1), ("T2", True, 2), ("T2", False, 3), ("T3", True, 4)])
    assert {(r.ticket_id, str(r.due_at)) for r in log.read().collect()} == {("T1", "2024-01-01 10:00:00"), ("T3", "2024-01-01 10:15:00")}
