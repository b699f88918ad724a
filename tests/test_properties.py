"""Laws and tolerances of jobs whose result is not fixed row by row."""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticketscope.operators import quality
from ticketscope.plans import jobs
from ticketscope.sources import catalog
from ticketscope.sources.desk import MissingColumnError, read_table
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("rate", [0.0, 0.1, 0.5, 1.0])
def test_sample_rate_and_stability(spark, rate):
    tickets = read_table(spark, data_dir("sf0.01"), "support_tickets")
    n = tickets.count()
    kept = {r[0] for r in quality.sample_tickets(tickets, rate, 3).select("ticket_id").collect()}
    assert abs(len(kept) - n * rate) <= 5 * math.sqrt(n * rate * (1 - rate)) + 1
    again = {r[0] for r in quality.sample_tickets(tickets.repartition(7), rate, 3).select("ticket_id").collect()}
    assert kept == again
    part = {r[0] for r in quality.sample_tickets(tickets.limit(500), rate, 3).select("ticket_id").collect()}
    assert part <= kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, folder):
    path = data_dir(folder)
    got = {r.team: r for r in jobs.approx_resolution_quantiles(spark, path).collect()}
    r = jobs.ticket_resolution(spark, path).join(spark.read.parquet(path + "/agents.parquet"), "agent_id", "left")
    pdf = r.where("resolution_time_min IS NOT NULL").select("team", "resolution_time_min").toPandas()
    for team, g in pdf.groupby(pdf.team.fillna("<none>"), dropna=False):
        key = None if team == "<none>" else team
        vals = g.resolution_time_min.sort_values().to_numpy()
        n = len(vals)
        assert got[key].closed_tickets == n
        for q, col in ((0.5, "p50_min"), (0.9, "p90_min"), (0.99, "p99_min")):
            v = got[key][col]
            assert v in set(vals)
            target = math.ceil(q * n)
            low, high = (vals < v).sum() + 1, (vals <= v).sum()
            assert low - 0.01 * n <= target <= high + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_members(spark, folder):
    path = data_dir(folder)
    got = {r.agent_id: r for r in jobs.approx_distinct_members_per_agent(spark, path).collect()}
    exact = duck(path).sql("SELECT agent_id, count(*), count(DISTINCT member_id) FROM support_tickets "
                           "GROUP BY agent_id").fetchall()
    assert len(got) == len(exact)
    for agent, n, d in exact:
        assert got[agent].tickets == n
        est = got[agent].members_est
        assert abs(est - d) <= (2 if d < 40 else 0.05 * d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_changes_against_brute_force(spark, folder):
    path = data_dir(folder)
    got = {(r.delivery_id, r.redelivery) for r in jobs.late_changes(spark, path).collect()}
    changes = {r.change_id: r for r in read_table(spark, path, "ticket_updates").collect()}
    want, newest, seen = set(), {}, set()
    for d in sorted(read_table(spark, path, "update_deliveries").collect(), key=lambda d: (d.delivered_at, d.delivery_id)):
        if d.change_id in changes:
            change = changes[d.change_id]
            key = (change.changed_at, change.change_id)
            if newest.get(change.ticket_id, key) > key:
                want.add((d.delivery_id, d.change_id in seen))
            newest[change.ticket_id] = max(newest.get(change.ticket_id, key), key)
            seen.add(d.change_id)
    assert got == want and got


def test_ingest_tickets_law(spark):
    path = data_dir("odd")
    clean = jobs.ingest_tickets(spark, path).count()
    bad = spark.table("ticketscope.tickets_quarantine").count()
    assert clean + bad == read_table(spark, path, "support_tickets").count()


def test_member_codes_ignore_case_and_padding(spark):
    # Made-up member rows with padded, mixed-case and unreadable values.
    raw = spark.createDataFrame([("M1", 30, " female ", " ny ", "01/02/2020"), ("M2", 0, "F", "NY", "2020-01-02"),
                                 ("M3", 121, "NON-BINARY", None, "bad"), ("M3", 121, "NON-BINARY", None, "bad")],
                                "member_id string, age long, gender string, state string, join_date string")
    got = {r.member_id: r for r in quality.clean_members(raw).collect()}
    assert len(got) == 3
    assert (got["M1"].gender, got["M1"].state, str(got["M1"].join_date)) == ("Female", "NY", "2020-01-02")
    assert (got["M2"].age, got["M2"].gender, str(got["M2"].join_date)) == (None, "Female", "2020-01-02")
    assert (got["M3"].age, got["M3"].gender, got["M3"].join_date) == (None, "Non-binary", None)


def test_missing_column_fails(spark):
    # A ticket export with one column deliberately removed for the test.
    folder = tempfile.mkdtemp(prefix="missing-")
    t = pq.read_table(os.path.join(data_dir("sf0.001"), "support_tickets.parquet")).drop(["priority"])
    pq.write_table(t, os.path.join(folder, "support_tickets.parquet"))
    with pytest.raises(MissingColumnError):
        read_table(spark, folder, "support_tickets")


def test_save_twice_keeps_second(spark):
    df1 = spark.range(5).withColumnRenamed("id", "x")
    df2 = spark.range(3).withColumnRenamed("id", "x")
    catalog.save_table(df1, "scratch_db", "t")
    name = catalog.save_table(df2, "scratch_db", "t")
    assert sorted(r.x for r in spark.table(name).collect()) == [0, 1, 2]


def test_dashboard_schema(spark):
    got = jobs.dashboard_schema(spark, data_dir("sf0.001")).collect()
    assert [r.position for r in got] == list(range(1, 21))
    assert [r.data_type for r in got][8:10] == ["double", "int"]
    assert got[3].data_type == "timestamp_ntz"


def test_reports_add_up(spark):
    path = data_dir("odd")
    wide = jobs.dashboard_data(spark, path).count()
    assert jobs.daily_volume(spark, path).agg(F.sum("tickets")).first()[0] == wide
    assert jobs.team_csat_trends(spark, path).agg(F.sum("ticket_count")).first()[0] == wide
    levels = jobs.sla_rollup(spark, path).groupBy("level").agg(F.sum("tickets").alias("t")).collect()
    assert {r.t for r in levels} == {wide}
    vol = [tuple(r) for r in jobs.daily_volume(spark, path).collect()]
    met = [tuple(r)[:2] for r in jobs.daily_metrics(spark, path).collect()]
    assert vol == met


def test_export_round_trips_awkward_text(spark):
    from ticketscope.sources.export import read_csv, write_csv
    # Made-up comments with separators, quotes, line breaks and non-ASCII text.
    data = [("a,b", 'say "hi"', "line1\nline2", "", None, "  pad  ", "tab\there", "café 😀")]
    df = spark.createDataFrame(data, "a string, b string, c string, d string, e string, f string, g string, h string")
    out = tempfile.mkdtemp(prefix="csv-")
    write_csv(df, out)
    assert read_csv(spark, out, df.schema).collect() == df.collect()


def test_exported_sample_is_first_rows(spark):
    out = tempfile.mkdtemp(prefix="sample-")
    got = jobs.export_sample_csv(spark, data_dir("sf0.001"), out, 100)
    want = jobs.dashboard_data(spark, data_dir("sf0.001")).orderBy("ticket_id").limit(100)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    header = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]).readline()
    assert header.strip().split(",")[:3] == ["ticket_id", "member_id", "agent_id"]


def test_reapplying_feed_changes_nothing(spark):
    path = data_dir("sf0.001")
    from ticketscope.operators.changefeed import TicketStateTable
    table = TicketStateTable(spark, tempfile.mkdtemp(prefix="state-") + "/t")
    table.initialize(read_table(spark, path, "support_tickets"))
    feed = read_table(spark, path, "ticket_updates")
    table.merge(feed)
    first = sorted(map(tuple, table.read().collect()), key=str)
    table.merge(feed)
    assert sorted(map(tuple, table.read().collect()), key=str) == first


def test_history_intervals_chain(spark):
    from ticketscope.operators.changefeed import state_history
    feed = read_table(spark, data_dir("odd"), "ticket_updates")
    h = state_history(feed).toPandas().sort_values(["ticket_id", "valid_from", "change_id"])
    for _, g in h.groupby("ticket_id"):
        assert g.is_current.sum() == 1 and bool(g.is_current.iloc[-1])
        assert list(g.valid_to.iloc[:-1]) == list(g.valid_from.iloc[1:])


def test_conform_casts_and_fills(spark):
    from ticketscope.sources.desk import conform
    # A made-up agent export with an integer hire year and no location column.
    raw = spark.createDataFrame([("A1", "Ann", "East", 2020)], "agent_id string, name string, team string, hire_date int")
    with pytest.raises(MissingColumnError):
        conform(raw, "agents")
    raw = raw.withColumn("location", F.lit(None).cast("string"))
    out = conform(raw, "agents")
    assert out.columns == ["agent_id", "name", "team", "location", "hire_date"]
    assert out.schema["hire_date"].dataType.simpleString() == "string"
    assert out.first().hire_date == "2020"


def test_use_database_returns_previous(spark):
    catalog.ensure_database(spark, "scratch_db")
    before = spark.catalog.currentDatabase()
    previous = catalog.use_database(spark, "scratch_db")
    try:
        assert previous == before and spark.catalog.currentDatabase() == "scratch_db"
    finally:
        catalog.use_database(spark, previous)


def test_command_line_writes_a_job(spark):
    from ticketscope.__main__ import job_names, main
    assert "team_sla" in job_names() and "dashboard_data" in job_names()
    out = tempfile.mkdtemp(prefix="cli-") + "/team_sla"
    assert main(["team_sla", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.team_sla(spark, data_dir("sf0.001")).count()
