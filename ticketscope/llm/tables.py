"""Reading tables and cutting lineage for the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketscope.sources.catalog import run_folder

BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Unless the session says otherwise, have Spark hand rows to Python in batches of at most BATCH_BYTES.

    Spark and each Python worker hold whole batches, and with Spark's own
    bound those of long texts fill much of a small executor.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Store a table under the session's shared checkpoint folder and go on from the files.

    Later steps don't repeat its work, and lost executors don't lose it. The
    shuffle files that led to the table go as soon as it is stored. Spark
    removes the table's files once the table is no longer referenced, if
    `spark.cleaner.referenceTracking.cleanCheckpoints` is set.
    """
    bound_batches(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir", None)
                                 or run_folder(df.sparkSession, "checkpoints"))
    before = df.sparkSession.conf.get(_CLEANUP_SETTING, None)
    df.sparkSession.conf.set(_CLEANUP_SETTING, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for tables made after it
    finally:
        if before is None:
            df.sparkSession.conf.unset(_CLEANUP_SETTING)
        else:
            df.sparkSession.conf.set(_CLEANUP_SETTING, before)
