"""Small hand-built desk tables with the edge cases every report must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticketscope.sources.schemas import AGENTS, MEMBERS, SURVEYS, TICKETS


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


AGENT_ROWS = [("A1", "Ann", "East", "Texas", "2020-01-01"),
              ("A2", "Bo", "West", "Texas", "2021-06-01"),
              ("A3", "Cy", "Central", "Florida", "2022-03-15")]
MEMBER_ROWS = [("M1", 25, "Female", "TX", "2022-01-01"),
               ("M2", 47, "Male", "FL", "2023-02-02")]
TICKET_ROWS = [
    ("T1", "2024-01-01 09:00:00", "2024-01-01 10:00:00", "A1", "M1"),
    ("T2", "2024-01-01 09:00:00", "2024-01-01 10:00:01", "A1", "M2"),
    ("T3", "2024-01-07 23:50:00", "2024-01-08 00:20:00", "A1", "M1"),
    ("T4", "2024-01-08 08:00:00", None, "A2", "M2"),
    ("T5", "2024-01-08 12:00:00", "2024-01-08 12:05:00", "A9", "M1"),
    ("T6", "2024-12-30 10:00:00", "2024-12-30 14:00:00", "A1", "M9"),
    ("T7", "2024-01-09 10:00:00", "2024-01-09 10:45:00", "A2", None),
]
SURVEY_ROWS = [("T1", "M1", 5), ("T3", "M1", 2), ("T5", "M2", 1), ("T6", "M9", 4), ("T7", None, 3)]


def tickets_df(spark: SparkSession, rows=TICKET_ROWS) -> DataFrame:
    data = [(t, ts(c), ts(d), "Phone", a, m, "Low", "Closed" if d else "Open") for t, c, d, a, m in rows]
    return spark.createDataFrame(data, TICKETS)


def surveys_df(spark: SparkSession, rows=SURVEY_ROWS) -> DataFrame:
    data = [(t, m, r, "ok", dt.datetime(2025, 1, 2)) for t, m, r in rows]
    return spark.createDataFrame(data, SURVEYS)


def desk(spark: SparkSession, tickets=TICKET_ROWS, surveys=SURVEY_ROWS):
    return (tickets_df(spark, tickets), spark.createDataFrame(AGENT_ROWS, AGENTS),
            spark.createDataFrame(MEMBER_ROWS, MEMBERS), surveys_df(spark, surveys))
