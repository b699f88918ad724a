"""Stored tables survive writes that stop part way, and replayed batches add no rows."""

from __future__ import annotations

import pytest

from tests import fixtures
from tests.test_edge_cases import _feed
from ticketscope.operators.changefeed import TicketStateTable
from ticketscope.operators.enrich import build_facts
from ticketscope.sources import catalog


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_a_merge_that_stops_before_it_counts_changes_nothing(spark, scratch_dir, monkeypatch):
    table = TicketStateTable(spark, f"{scratch_dir}/state")
    table.initialize(fixtures.tickets_df(spark, [("T1", "2024-01-01 09:00:00", None, "A1", "M1"), ("T2", "2024-02-01 09:00:00", None, "A1", "M1")]))
    before, feed = _rows(table.read()), _feed(spark, [(1, "T1", "2024-01-02 08:00:00", "Closed", "A2"), (2, "T9", "2024-01-02 08:00:00", "Open", "A2")])

    def stopped(folder):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(table.table, "_written", stopped)  # all rows are stored, the list isn't
        with pytest.raises(KeyboardInterrupt):
            table.merge(feed)
    assert _rows(table.read()) == before
    table.merge(feed)
    after = {r.ticket_id: (r.status, r.agent_id) for r in table.read().collect()}
    assert after["T1"] == ("Closed", "A2") and after["T9"] == ("Open", "A2") and len(after) == 3
    assert _rows(table.table.read(version=0).select(*table.read().columns)) == before


def test_feed_on_an_empty_snapshot(spark, scratch_dir):
    table = TicketStateTable(spark, f"{scratch_dir}/state")
    table.initialize(fixtures.tickets_df(spark).limit(0))
    assert table.exists() and table.read().count() == 0
    table.merge(_feed(spark, [(1, "T1", "2024-01-02 08:00:00", "Open", "A1")]))
    assert [r.ticket_id for r in table.read().collect()] == ["T1"]


def test_saving_into_a_database_with_its_own_location(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS elsewhere LOCATION '{scratch_dir}/own'")
    catalog.save_table(spark.range(3), "elsewhere", "numbers")
    assert spark.read.parquet(f"{scratch_dir}/own/numbers").count() == 3
