"""One entry point per job: read the desk tables from a folder and return the result.

Each function takes a SparkSession and the folder holding the desk's Parquet
tables (`support_tickets.parquet`, `agents.parquet`, ...) and returns a lazy
DataFrame; nothing runs until the caller acts on it, except for jobs whose
purpose is to write (saving, exporting, merging, streaming).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.operators import changefeed, effects, enrich, models, quality
from ticketscope.plans import deidentify, extract, forecast, refresh, reports, satisfaction, ticket_reports, workload
from ticketscope.sources import catalog, export
from ticketscope.sources.desk import read_desk, read_table
from ticketscope.sources.schemas import TICKET_COLUMNS
from ticketscope.streaming import aggregates, alerts, incremental, upsert


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    d = read_desk(spark, folder)
    return enrich.build_facts(d.tickets, d.agents, d.members, d.surveys)


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_resolution(read_table(spark, folder, "support_tickets"))


# Per-ticket enrichment and the wide table.

def ticket_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with resolution_time_min and the 60-minute sla_met flag."""
    return _resolved(spark, folder)


def tickets_with_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with their agent's name, team, location and hire date."""
    d = read_desk(spark, folder)
    return enrich.tickets_with_agents(d.tickets, d.agents)


def tickets_with_members(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with their member's age, gender, state and join date."""
    d = read_desk(spark, folder)
    return enrich.tickets_with_members(d.tickets, d.members)


def tickets_with_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with the rating and comment of responses matching ticket and member."""
    d = read_desk(spark, folder)
    return enrich.tickets_with_surveys(d.tickets, d.surveys)


def dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    """The 20-column wide ticket table."""
    return _facts(spark, folder)


def dashboard_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and nullability of each wide-table column."""
    return reports.dashboard_schema(_facts(spark, folder))


def preview_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """First ten wide rows by ticket id."""
    return reports.preview(_facts(spark, folder), 10)


# Dashboard reports over the wide table.

def agent_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly agent scorecard keyed by ISO week number."""
    return reports.agent_weekly_summary(_facts(spark, folder))


def agent_weekly_summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly agent scorecard keyed by ISO year and week."""
    return reports.agent_weekly_summary(_facts(spark, folder), by_year=True)


def agent_weekly_head(spark: SparkSession, folder: str) -> DataFrame:
    """First ten scorecard rows by week, then agent id."""
    return reports.agent_weekly_head(_facts(spark, folder), 10)


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day volume, mean resolution and SLA share."""
    return reports.daily_metrics(_facts(spark, folder))


def daily_metrics_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day volume, mean resolution and SLA share."""
    return reports.daily_metrics_rolling_7d(_facts(spark, folder))


def team_csat_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly CSAT per team."""
    return reports.team_csat_trends(_facts(spark, folder))


def team_csat_trends_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly CSAT per team keyed by ISO year and week."""
    return reports.team_csat_trends(_facts(spark, folder), by_year=True)


def agent_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Agents by ticket volume, busiest first."""
    return reports.agent_leaderboard(_facts(spark, folder))


def team_sla(spark: SparkSession, folder: str) -> DataFrame:
    """SLA share per team."""
    return reports.team_sla(_facts(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets created per day."""
    return reports.daily_volume(_facts(spark, folder))


def location_csat(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CSAT per agent location."""
    return reports.location_csat(_facts(spark, folder))


def csat_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """CSAT by agent location and member gender, long form."""
    return reports.csat_heatmap(_facts(spark, folder))


def csat_heatmap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CSAT by agent location, one column per member gender; `Other` also holds unknown ones."""
    facts = _facts(spark, folder).withColumn("gender", F.coalesce(quality.gender_code(), F.lit("Other")))
    return reports.csat_heatmap(facts, values=list(reports.GENDERS))


def csat_heatmap_state_age(spark: SparkSession, folder: str) -> DataFrame:
    """CSAT by member state and age band."""
    return reports.csat_heatmap_state_age(_facts(spark, folder))


def csat_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rating histogram per team with shares."""
    return reports.csat_distribution(_facts(spark, folder))


def monthly_team_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly team volume, SLA share, mean resolution and CSAT."""
    return reports.monthly_team_scorecard(_facts(spark, folder))


def sla_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """SLA by team and location with subtotals and a grand total."""
    return reports.sla_rollup(_facts(spark, folder))


def team_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly team SLA share beside the previous week's."""
    return reports.team_week_over_week(_facts(spark, folder))


def agent_rank_in_team(spark: SparkSession, folder: str) -> DataFrame:
    """Agents ranked within team and week by SLA share."""
    return reports.agent_rank_in_team(_facts(spark, folder))


def member_contact_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-member contacts, SLA share, CSAT, first and last contact."""
    return reports.member_contact_summary(_facts(spark, folder))


# Reports over tickets, each counted once.

def sla_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance at thresholds from 15 minutes to a day."""
    return ticket_reports.sla_threshold_sweep(_resolved(spark, folder))


def sla_by_channel_priority(spark: SparkSession, folder: str) -> DataFrame:
    """SLA share and mean resolution by tidied channel and priority."""
    return ticket_reports.sla_by_channel_priority(_resolved(spark, folder))


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Load and service level by ISO weekday and hour."""
    return ticket_reports.hourly_load_profile(_resolved(spark, folder))


def open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open tickets per agent at the latest creation time."""
    return ticket_reports.open_backlog(read_table(spark, folder, "support_tickets"))


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and day: created, closed and open at day end."""
    d = read_desk(spark, folder)
    return ticket_reports.daily_backlog(d.tickets, d.agents)


def survey_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each team's tickets with a survey response."""
    d = read_desk(spark, folder)
    return ticket_reports.survey_response_rate(d.tickets, d.agents, d.surveys)


def agent_tenure_sla(spark: SparkSession, folder: str) -> DataFrame:
    """SLA share by agent tenure band."""
    return ticket_reports.agent_tenure_sla(_resolved(spark, folder), read_table(spark, folder, "agents"))


def top_members_by_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 members with the most tickets."""
    return ticket_reports.top_members_by_tickets(read_table(spark, folder, "support_tickets"), 100)


def repeat_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets raised within seven days of the member's previous ticket."""
    return ticket_reports.repeat_contacts(read_table(spark, folder, "support_tickets"))


def sla_by_agent_load(spark: SparkSession, folder: str) -> DataFrame:
    """SLA share and mean resolution by the number of tickets the agent already had open."""
    return workload.sla_by_agent_load(_resolved(spark, folder))


def contact_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Successive tickets of a member at most seven days apart, as one episode each."""
    return workload.contact_episodes(read_table(spark, folder, "support_tickets"),
                                     read_table(spark, folder, "survey_responses"))


def comment_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tidied survey comments by frequency with mean rating."""
    return ticket_reports.comment_phrase_counts(read_table(spark, folder, "survey_responses"))


def comment_words_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Words of survey comments, and how much they go with unhappy ratings."""
    return satisfaction.comment_words_by_rating(read_table(spark, folder, "survey_responses"))


def csat_by_waiting_time(spark: SparkSession, folder: str) -> DataFrame:
    """CSAT by minutes to resolution, with the best falling curve."""
    return satisfaction.csat_by_waiting_time(_facts(spark, folder))


def ticket_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tickets per team, forecast for the last and the next four weeks."""
    return forecast.ticket_volume_forecast(read_table(spark, folder, "support_tickets"),
                                           quality.clean_agents(read_table(spark, folder, "agents")))


def resolution_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact resolution-time percentiles per team."""
    return ticket_reports.resolution_time_quantiles(_resolved(spark, folder),
                                                    read_table(spark, folder, "agents"))


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate resolution-time percentiles per team."""
    return ticket_reports.approx_resolution_quantiles(_resolved(spark, folder),
                                                      read_table(spark, folder, "agents"))


def approx_distinct_members_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct members served per agent."""
    return ticket_reports.approx_distinct_members_per_agent(read_table(spark, folder, "support_tickets"))


# Ingestion and data quality. Ingest jobs write their clean table (and
# quarantine) into the `database` of the session catalog, replacing earlier
# contents, and return the saved table read back.

DATABASE = "ticketscope"


def ingest_tickets(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Clean tickets saved as `tickets_clean`; rejected rows saved as `tickets_quarantine`."""
    raw = read_table(spark, folder, "support_tickets")
    catalog.save_table(quality.ticket_quarantine(raw), database, "tickets_quarantine")
    return spark.table(catalog.save_table(quality.clean_tickets(raw), database, "tickets_clean"))


def ticket_quarantine(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Rejected ticket rows with the reason, saved as `tickets_quarantine`."""
    raw = read_table(spark, folder, "support_tickets")
    return spark.table(catalog.save_table(quality.ticket_quarantine(raw), database, "tickets_quarantine"))


def ingest_members(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Clean member dimension saved as `members_clean`."""
    raw = read_table(spark, folder, "members")
    return spark.table(catalog.save_table(quality.clean_members(raw), database, "members_clean"))


def ingest_agents(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Clean agent dimension saved as `agents_clean`."""
    raw = read_table(spark, folder, "agents")
    return spark.table(catalog.save_table(quality.clean_agents(raw), database, "agents_clean"))


def ingest_surveys(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Clean survey responses saved as `surveys_clean`; bad ratings as `surveys_quarantine`."""
    raw = read_table(spark, folder, "survey_responses")
    catalog.save_table(quality.survey_quarantine(raw), database, "surveys_quarantine")
    return spark.table(catalog.save_table(quality.clean_surveys(raw), database, "surveys_clean"))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows per data-quality check across the desk tables."""
    d = read_desk(spark, folder)
    return quality.data_quality_summary(d.tickets, d.agents, d.members, d.surveys)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that name no row of the table they refer to."""
    d = read_desk(spark, folder)
    return quality.orphan_references(d.tickets, d.agents, d.members, d.surveys)


def duplicate_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with more than one survey row."""
    return quality.duplicate_surveys(read_table(spark, folder, "survey_responses"))


def status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose status disagrees with their close time."""
    return quality.status_mismatch(read_table(spark, folder, "support_tickets"))


def sample_tickets(spark: SparkSession, folder: str, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable 10% sample of tickets."""
    return quality.sample_tickets(read_table(spark, folder, "support_tickets"), rate, seed)


# The ticket change feed.

def apply_ticket_updates(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merge the change feed into the current-state table, started from the snapshot if there is none, and read it back.

    The table lives at `path` (default: a fresh folder under the session's
    checkpoint folder); the merge rewrites only the creation months it touches.
    """
    table = changefeed.TicketStateTable(spark, path or catalog.run_folder(spark, "tickets_current"))
    if not table.exists():
        table.initialize(read_table(spark, folder, "support_tickets"))
    table.merge(read_table(spark, folder, "ticket_updates"))
    return table.read()


def ticket_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of ticket states from the change feed."""
    return changefeed.state_history(read_table(spark, folder, "ticket_updates"))


def agent_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """Agent hand-overs per changed ticket."""
    return changefeed.agent_reassignments(read_table(spark, folder, "support_tickets"),
                                          read_table(spark, folder, "ticket_updates"))


def reopen_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each team's changed tickets that were reopened after closing."""
    reopened = changefeed.reopened_tickets(read_table(spark, folder, "support_tickets"),
                                           read_table(spark, folder, "ticket_updates"))
    return ticket_reports.reopen_rate(reopened, read_table(spark, folder, "agents"))


def first_contact_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each agent's closed tickets per week never handed over or reopened."""
    tickets = read_table(spark, folder, "support_tickets")
    feed = read_table(spark, folder, "ticket_updates")
    current = changefeed.current_tickets(tickets, feed, ["created_at", "closed_at", "agent_id"])
    return ticket_reports.first_contact_resolution(
        current, changefeed.handovers_and_reopenings(tickets, feed))


def merged_team_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Team SLA share over current ticket states after the feed is applied."""
    d = read_desk(spark, folder)
    needed = ["created_at", "closed_at", "agent_id", "member_id"]
    current = changefeed.current_tickets(d.tickets, read_table(spark, folder, "ticket_updates"), needed)
    tickets = current.select("ticket_id", *needed, *[F.lit(None).cast("string").alias(c)
                                                     for c in ("channel", "priority", "status")])
    facts = enrich.build_facts(tickets.select(*TICKET_COLUMNS), d.agents, d.members, d.surveys)
    return reports.team_sla_with_volume(facts)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of the feed that came after a newer change of the same ticket."""
    return changefeed.late_changes(read_table(spark, folder, "ticket_updates"), read_table(spark, folder, "update_deliveries"))


# Publishing.

def dashboard_refresh(spark: SparkSession, folder: str, database: str = "support_desk",
                      table: str = "dashboard_data", sample_dir: str | None = None) -> DataFrame:
    """Build, save and publish the dashboard; return the saved table read back."""
    done = refresh.refresh_dashboard(read_desk(spark, folder), database, table,
                                     sample_dir or catalog.run_folder(spark, "dashboard_sample"))
    return spark.table(done.table)


def export_sample_csv(spark: SparkSession, folder: str, out: str | None = None, n: int = 100) -> DataFrame:
    """Write the first n wide rows by ticket id as CSV and return the file read back."""
    return export.export_sample(_facts(spark, folder), out or catalog.run_folder(spark, "sample_csv"), n)


def report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the wide table and three reports as views; read the weekly summary back."""
    facts = _facts(spark, folder)
    refresh.publish_reports(facts, {"agent_weekly_summary": reports.agent_weekly_summary,
                                    "daily_metrics": reports.daily_metrics,
                                    "team_csat_trends": reports.team_csat_trends})
    return catalog.query_views(spark, "SELECT * FROM agent_weekly_summary")


def dashboard_extract(spark: SparkSession, folder: str, database: str = "support_desk") -> DataFrame:
    """The additive measures behind the dashboard, saved as `dashboard_extract` and read back."""
    return spark.table(catalog.save_table(extract.dashboard_extract(_facts(spark, folder)), database, "dashboard_extract"))


def deidentified_export(spark: SparkSession, folder: str, out: str | None = None, secret: str | None = None,
                        k: int = 10) -> DataFrame:
    """Write the wide table without identifying data as CSV files and return them read back.

    Keys repeat between exports only under the same `secret`; without one, each export draws its own.
    """
    shared = deidentify.deidentified(_facts(spark, folder), secret or secrets.token_hex(32), k)
    path = out or catalog.run_folder(spark, "deidentified")
    export.write_csv(shared, path, one_file=False)
    return export.read_csv(spark, path, shared.schema)


# Streaming. Each job streams the folder's Parquet files (and any later files
# whose names start the same way) to the end of what has arrived, keeping
# progress and results under `root` (default: a fresh folder under the
# session's checkpoint folder), then returns the current result.

def _root(spark: SparkSession, root: str | None, purpose: str) -> str:
    return (root or catalog.run_folder(spark, purpose)).rstrip("/")


def _source(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}*.parquet"


def stream_ticket_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the streamed change feed into the current-state ticket table."""
    r = _root(spark, root, "ticket_upsert")
    table = changefeed.TicketStateTable(spark, f"{r}/current")
    if not table.exists():
        table.initialize(read_table(spark, folder, "support_tickets"))
    feed = aggregates.stream_table(spark, _source(folder, "ticket_updates"), "ticket_updates")
    aggregates.run_to_end(upsert.start_ticket_upsert(table, feed, f"{r}/_progress"))
    return table.read()


def stream_hourly_volume(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hourly ticket, SLA-hit and open counts from streamed tickets."""
    r = _root(spark, root, "hourly_volume")
    sink = aggregates.hourly_sink(spark, f"{r}/partials")
    stream = aggregates.stream_table(spark, _source(folder, "support_tickets"), "support_tickets")
    aggregates.run_to_end(sink.start(stream, aggregates.hourly_partials, f"{r}/_progress"))
    sink.compact()
    return aggregates.hourly_volume(sink)


def stream_daily_sla(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily count, mean resolution and SLA share from streamed tickets."""
    r = _root(spark, root, "daily_sla")
    sink = aggregates.daily_sink(spark, f"{r}/partials")
    stream = aggregates.stream_table(spark, _source(folder, "support_tickets"), "support_tickets")
    aggregates.run_to_end(sink.start(stream, aggregates.daily_partials, f"{r}/_progress"))
    sink.compact()
    return aggregates.daily_sla(sink)


def stream_team_csat(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running responses and mean CSAT per team from streamed survey responses."""
    r = _root(spark, root, "team_csat")
    sink = aggregates.team_csat_sink(spark, f"{r}/partials")
    responses = aggregates.stream_table(spark, _source(folder, "survey_responses"), "survey_responses")
    reduce = aggregates.team_csat_reducer(read_table(spark, folder, "support_tickets"),
                                          read_table(spark, folder, "agents"))
    aggregates.run_to_end(sink.start(responses, reduce, f"{r}/_progress"))
    sink.compact()
    return aggregates.team_csat(sink)


def sla_breach_alerts_stream(spark: SparkSession, folder: str, root: str | None = None, target_min: int = 60) -> DataFrame:
    """Alerts on tickets still open `target_min` minutes after their opening, from the streamed event log."""
    log = alerts.BreachAlerts(spark, _root(spark, root, "breach_alerts"), target_min)
    aggregates.run_to_end(log.start(aggregates.stream_table(spark, _source(folder, "ticket_events"), "ticket_events")))
    return log.read()


def incremental_dashboard_append(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the incrementally kept wide table up to date with arrived tickets and responses."""
    r = _root(spark, root, "incremental_dashboard")
    dash = incremental.IncrementalDashboard(spark, r, read_table(spark, folder, "agents"),
                                            read_table(spark, folder, "members"))
    dash.run(aggregates.stream_table(spark, _source(folder, "support_tickets"), "support_tickets"),
             aggregates.stream_table(spark, _source(folder, "survey_responses"), "survey_responses"))
    return dash.read()


# Models.

def csat_rating_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Held-out rating predictions from a model trained on 80% of tickets (model saved)."""
    return models.csat_rating_model(_facts(spark, folder),
                                    model_path or catalog.run_folder(spark, "csat_model"))


def sla_breach_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Held-out SLA-breach probabilities from creation-time features (model saved)."""
    resolved = enrich.join_agents(_resolved(spark, folder), read_table(spark, folder, "agents"))
    return models.sla_breach_model(resolved, model_path or catalog.run_folder(spark, "breach_model"))


def agent_csat_adjusted(spark: SparkSession, folder: str, lam: float = 5.0) -> DataFrame:
    """Agent CSAT adjusted for member leniency, from a ridge two-way effects fit."""
    return effects.agent_csat_adjusted(_facts(spark, folder), lam)
