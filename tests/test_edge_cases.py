"""Reports over a hand-built desk with the edge cases: inclusive SLA bound,
open tickets, unknown and NULL keys, year-boundary weeks, repeated responses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketscope.operators.enrich import WIDE_COLUMNS, build_facts, with_resolution
from ticketscope.plans import reports, ticket_reports
from tests import fixtures

D = dt.date


@pytest.fixture()
def facts(spark):
    return build_facts(*fixtures.desk(spark))


def rows(df, *cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=str)


def test_resolution_and_flag(spark):
    r = {x.ticket_id: x for x in with_resolution(fixtures.tickets_df(spark)).collect()}
    assert (r["T1"].resolution_time_min, r["T1"].sla_met) == (60.0, 1)
    assert (r["T2"].resolution_time_min, r["T2"].sla_met) == (3601 / 60, 0)
    assert (r["T4"].resolution_time_min, r["T4"].sla_met) == (None, 0)


def test_wide_table_shape(facts):
    assert facts.columns == WIDE_COLUMNS
    assert facts.count() == 7
    assert [f.dataType.simpleString() for f in facts.schema.fields][8:10] == ["double", "int"]


def test_weekly_summary(facts):
    got = rows(reports.agent_weekly_summary(facts), "agent_id", "week_num", "total_tickets",
               "avg_resolution_time", "sla_met_count", "sla_compliance_pct", "avg_csat")
    assert got == sorted([("A1", 1, 4, 23401 / 240, 2, 50.0, 3.67), ("A2", 2, 2, 45.0, 1, 50.0, None),
                          ("A9", 2, 1, 5.0, 1, 100.0, None)], key=str)


def test_weekly_summary_by_year(facts):
    got = rows(reports.agent_weekly_summary(facts, by_year=True).where("agent_id = 'A1'"),
               "iso_year", "week_num", "total_tickets", "sla_compliance_pct", "avg_csat")
    assert got == [(2024, 1, 3, 66.67, 3.5), (2025, 1, 1, 0.0, 4.0)]


def test_daily_metrics_and_volume(facts):
    want = [(D(2024, 1, 1), 2, 60.01, 50.0), (D(2024, 1, 7), 1, 30.0, 100.0), (D(2024, 1, 8), 2, 5.0, 50.0),
            (D(2024, 1, 9), 1, 45.0, 100.0), (D(2024, 12, 30), 1, 240.0, 0.0)]
    assert [tuple(r) for r in reports.daily_metrics(facts).collect()] == want
    assert [tuple(r) for r in reports.daily_volume(facts).collect()] == [w[:2] for w in want]


def test_team_reports(facts):
    assert [tuple(r) for r in reports.team_csat_trends(facts).collect()] == [
        (None, 2, 1, None), ("East", 1, 4, 3.67), ("West", 2, 2, None)]
    assert rows(reports.team_sla(facts), "team", "sla_pct") == sorted(
        [("East", 50.0), ("West", 50.0), (None, 100.0)], key=str)
    assert rows(reports.location_csat(facts), "location", "avg_csat") == sorted(
        [("Texas", 3.67), (None, None)], key=str)


def test_leaderboard_order(facts):
    assert [tuple(r) for r in reports.agent_leaderboard(facts).collect()] == [
        ("A1", 4, 97.5, 50.0, 3.67), ("A2", 2, 45.0, 50.0, None), ("A9", 1, 5.0, 100.0, None)]


def test_heatmap(facts):
    got = rows(reports.csat_heatmap(facts), "location", "gender", "ticket_count", "response_count", "avg_csat")
    assert got == sorted([("Texas", "Female", 2, 2, 3.5), ("Texas", "Male", 2, 0, None),
                          ("Texas", None, 2, 1, 4.0), (None, "Female", 1, 0, None)], key=str)
    matrix = reports.csat_heatmap(facts, values=["Female", "Male"])
    assert matrix.columns == ["location", "Female", "Male"]
    assert rows(matrix, "location", "Female", "Male") == sorted([("Texas", 3.5, None), (None, None, None)], key=str)


def test_repeated_response_repeats_ticket(spark):
    facts = build_facts(*fixtures.desk(spark, surveys=fixtures.SURVEY_ROWS + [("T1", "M1", 1)]))
    assert facts.count() == 8
    a1 = reports.agent_weekly_summary(facts).where("agent_id = 'A1'").first()
    assert a1.total_tickets == 5


def test_negative_time_passes(spark):
    t = fixtures.tickets_df(spark, [("T1", "2024-01-01 10:10:00", "2024-01-01 10:00:00", "A1", "M1")])
    r = with_resolution(t).first()
    assert (r.resolution_time_min, r.sla_met) == (-10.0, 1)


def test_fractional_seconds_truncate_each_timestamp(spark):
    t = fixtures.tickets_df(spark, [("T1", "2024-01-01 00:00:00.900000", "2024-01-01 01:00:01.100000", "A1", "M1")])
    r = with_resolution(t).first()
    assert (r.resolution_time_min * 60, r.sla_met) == (3601.0, 0)


def test_wall_clock_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = fixtures.tickets_df(spark, [("T1", "2024-03-10 01:30:00", "2024-03-10 03:30:00", "A1", "M1")])
        assert with_resolution(t).first().resolution_time_min == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_exact_rounding(spark):
    flags = spark.createDataFrame([(1 if i < 23 else 0,) for i in range(160)], "sla_met int")
    assert flags.agg(reports.sla_percent()).first()[0] == 14.38
    ratings = spark.createDataFrame([(2 if i == 0 else 1,) for i in range(40)], "csat_rating long")
    assert ratings.agg(reports.mean_rating()).first()[0] == 1.03


def test_no_tickets_keeps_schemas(spark):
    facts = build_facts(*fixtures.desk(spark, tickets=[]))
    for fn in (reports.agent_weekly_summary, reports.daily_metrics, reports.team_csat_trends,
               reports.agent_leaderboard, reports.team_sla, reports.daily_volume, reports.location_csat):
        out = fn(facts)
        assert out.count() == 0 and len(out.columns) >= 2


def test_threshold_sweep_is_monotone(spark):
    resolved = with_resolution(fixtures.tickets_df(spark))
    got = [tuple(r) for r in ticket_reports.sla_threshold_sweep(resolved, (5, 30, 60, 240, 1440)).collect()]
    mets = [g[2] for g in got]
    assert mets == sorted(mets)
    assert dict((g[0], g[2]) for g in got)[60] == resolved.agg(F.sum("sla_met")).first()[0]


def test_repeat_contacts_across_days(spark):
    rows_ = [("T1", "2024-01-01 09:00:00", None, "A1", "M1"), ("T2", "2024-01-07 08:00:00", None, "A1", "M1"),
             ("T3", "2024-01-07 08:00:00", None, "A1", "M1"), ("T4", "2024-01-20 08:00:00", None, "A1", "M1"),
             ("T5", "2024-01-27 08:00:00", None, "A1", "M1"), ("T6", "2024-01-27 08:00:00", None, "A1", None)]
    got = rows(ticket_reports.repeat_contacts(fixtures.tickets_df(spark, rows_)),
               "ticket_id", "prior_ticket_id", "gap_minutes")
    assert got == [("T2", "T1", (6 * 24 - 1) * 60.0), ("T3", "T2", 0.0), ("T5", "T4", 7 * 24 * 60.0)]


def _feed(spark, rows):
    """A change feed made up for the tests from (change_id, ticket, time, status, agent)."""
    from ticketscope.sources.schemas import UPDATES
    data = [(cid, t, fixtures.ts(at), st, fixtures.ts("2024-01-01 09:00:00"), None, "Phone", ag, "M1", "Low")
            for cid, t, at, st, ag in rows]
    return spark.createDataFrame(data, UPDATES)


def test_reopenings_and_handovers_across_days(spark):
    from ticketscope.operators.changefeed import agent_reassignments, reopened_tickets
    snapshot = fixtures.tickets_df(spark, [
        ("T1", "2024-01-01 09:00:00", "2024-01-01 10:00:00", "A1", "M1"),   # closed, then reopened later
        ("T2", "2024-01-01 09:00:00", "2024-01-03 10:00:00", "A2", "M1"),   # feed holds its history
        ("T3", "2024-01-01 09:00:00", None, "A1", "M1")])
    feed = _feed(spark, [
        (1, "T1", "2024-01-02 08:00:00", "Open", "A1"),
        (2, "T1", "2024-01-02 09:00:00", "Closed", None),
        (3, "T1", "2024-01-05 09:00:00", "Pending", None),
        (4, "T2", "2024-01-01 09:00:00", "Open", "A2"),
        (5, "T2", "2024-01-03 10:00:00", "Closed", "A3"),
        (6, "T3", "2024-01-01 12:00:00", "Open", None),
        (7, "T3", "2024-01-04 12:00:00", "Open", "A1"),
        (7, "T3", "2024-01-04 12:00:00", "Open", "A1")])
    reopen = {r.ticket_id: r.reopenings for r in reopened_tickets(snapshot, feed).collect()}
    assert reopen == {"T1": 2, "T2": 0, "T3": 0}
    hand = {r.ticket_id: tuple(r)[1:] for r in agent_reassignments(snapshot, feed).collect()}
    assert hand == {"T1": (3, 1, "A1", None), "T2": (2, 1, "A2", "A3"), "T3": (2, 2, "A1", "A1")}
