"""Read the desk's raw tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketscope.sources.schemas import DESK_SCHEMAS, REQUIRED


class MissingColumnError(ValueError):
    """A raw table lacks a column that the jobs require."""


def file_columns(spark: SparkSession, path: str) -> frozenset[str]:
    """Column names stored in a Parquet file or folder, read anew each time as exports are replaced."""
    return frozenset(spark.read.parquet(path).columns)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a raw DataFrame onto the declared schema of table `name`.

    Fails when a required column is missing; optional columns that are absent
    come back as typed NULLs. Casts are no-ops when the stored type already
    matches, so column pruning and filter pushdown still reach the scan.
    """
    schema: T.StructType = DESK_SCHEMAS[name]
    have = set(df.columns)
    missing = [c for c in REQUIRED[name] if c not in have]
    if missing:
        raise MissingColumnError(f"{name} lacks required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in have:
            src = df.schema[f.name].dataType
            cols.append(F.col(f.name) if src == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with the declared schema of that table.

    Fails when the file lacks a required column; optional columns it lacks
    read as NULL.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    have = file_columns(spark, path)
    missing = [c for c in REQUIRED[name] if c not in have]
    if missing:
        raise MissingColumnError(f"{name} lacks required column(s): {', '.join(missing)}")
    return spark.read.schema(DESK_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Desk:
    """The desk's raw tables as lazy DataFrames."""

    tickets: DataFrame
    agents: DataFrame
    members: DataFrame
    surveys: DataFrame


def read_desk(spark: SparkSession, folder: str) -> Desk:
    """Read tickets, agents, members and survey responses from one folder."""
    return Desk(
        tickets=read_table(spark, folder, "support_tickets"),
        agents=read_table(spark, folder, "agents"),
        members=read_table(spark, folder, "members"),
        surveys=read_table(spark, folder, "survey_responses"),
    )

