"""Replaced exports, empty input, and changes that move tickets between months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketscope.operators.changefeed import TicketStateTable
from ticketscope.operators.effects import fit_effects
from ticketscope.plans import jobs
from ticketscope.sources.desk import MissingColumnError, read_table
from ticketscope.sources.schemas import DESK_SCHEMAS

from tests.conftest import data_dir


def test_export_replaced_without_a_required_column_is_rejected(spark, scratch_dir):
    path = f"{scratch_dir}/support_tickets.parquet"
    tickets = spark.createDataFrame([], DESK_SCHEMAS["support_tickets"])
    tickets.write.parquet(path)
    read_table(spark, scratch_dir, "support_tickets")
    tickets.drop("priority").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, scratch_dir, "support_tickets")


def test_schema_report_nullability(spark):
    got = jobs.dashboard_schema(spark, data_dir("sf0.001")).collect()
    assert {r.column_name for r in got if not r.nullable} == {"ticket_id", "created_at"}


def test_heatmap_matrix_places_every_rating(spark):
    path = data_dir("odd")
    facts = jobs.dashboard_data(spark, path)
    rated = {r.location for r in facts.where("csat_rating is not null").select("location").distinct().collect()}
    matrix = jobs.csat_heatmap_matrix(spark, path).collect()
    assert rated == {r.location for r in matrix if any(r[c] is not None for c in ("Female", "Male", "Non-binary", "Other"))}


def test_no_ratings_give_no_effects(spark):
    fit = fit_effects(spark.createDataFrame([], "agent_id string, member_id string, rating long"))
    assert fit.agents.count() == 0


def test_ticket_that_leaves_an_emptied_month_is_stored_once(spark, scratch_dir):
    # Made-up ticket whose change gives it another creation month.
    at = lambda month: dt.datetime(2024, month, 5, 10)
    ticket = ("T1", at(1), None, "Chat", "A1", "M1", "Low", "Open")
    snapshot = spark.createDataFrame([ticket], DESK_SCHEMAS["support_tickets"])
    table = TicketStateTable(spark, f"{scratch_dir}/state")
    assert not table.exists()
    table.initialize(snapshot)
    change = (snapshot.withColumns({"change_id": F.lit(1).cast("long"), "changed_at": F.lit(at(3)).cast("timestamp_ntz"),
                                    "created_at": F.lit(at(2)).cast("timestamp_ntz")}))
    table.merge(change)
    assert [(r.ticket_id, r.created_at) for r in table.read().collect()] == [("T1", at(2))]


def test_streams_without_rows_give_no_rows(spark, scratch_dir):
    for name in ("support_tickets", "survey_responses", "agents"):
        spark.createDataFrame([], DESK_SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_hourly_volume, jobs.stream_daily_sla, jobs.stream_team_csat):
        full = job(spark, data_dir("sf0.001"))
        empty = job(spark, scratch_dir)
        assert empty.count() == 0
        assert empty.dtypes == full.dtypes
