"""Session views, databases and saved tables.

Saved tables are Parquet by default (any installed format can be passed) and
always have an explicit location under their database's folder, so a
rerun overwrites the same folder instead of failing on files that a
forgotten catalog entry left behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register or replace each DataFrame as a session view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def query_views(spark: SparkSession, sql: str) -> DataFrame:
    """Run one SQL statement over the registered views and tables."""
    return spark.sql(sql)


def use_database(spark: SparkSession, database: str) -> str:
    """Make `database` current and return the previous one, so callers can restore it."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    return previous


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database unless it exists."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Folder a saved table lives in: `<location of the database>/<table>`."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}"


def save_table(df: DataFrame, database: str, table: str, fmt: str = "parquet",
               path: str | None = None, partition_by: Sequence[str] | None = None) -> str:
    """Save df as `database.table`, replacing earlier contents; returns the qualified name.

    A rerun, or a rerun after a write stopped part way, leaves exactly one
    complete copy: the overwrite replaces the whole folder.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    location = path or table_location(spark, database, table)
    w = df.write.mode("overwrite").format(fmt).option("path", location)
    if partition_by:
        w = w.partitionBy(*partition_by)
    qualified = f"{database}.{table}"
    w.saveAsTable(qualified)
    return qualified


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's files, under the session's shared checkpoint folder.

    On a cluster `spark.checkpoint.dir` names storage every executor can
    reach; when it is unset the session's warehouse folder is used. Never a
    machine-local temporary directory.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_runs")
    return f"{root.rstrip('/')}/ticketscope/{purpose}-{uuid.uuid4().hex}"
