"""Alerts on tickets still open past their SLA target, from the streamed event log.

Spark's streaming state keeps the few events of each ticket, so a ticket is
judged anew whenever one of its events arrives, however late. The clock is the
latest event time seen. Tickets that are still in time wait, like a timer, in a
small table that each batch replaces: it holds the tickets opened within the
last target. Alerts are a log: a row raises an alert once the clock has passed
the due time, or withdraws it when a late event shows that it was wrong.

All tables are partitioned by batch. A batch reads only earlier ones and
replaces its own, so one that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

ALERT = "ticket_id string, agent_id string, opened_at timestamp_ntz, due_at timestamp_ntz"


def judged(events: DataFrame, target_min: int = 60) -> DataFrame:
    """Per ticket: its first opening, due time, whether it was late, and the latest time of all its events.

    A ticket is late if its last opening, closing or reopening up to the due time isn't a
    closing. Times are cut to whole seconds; repeated events count once.
    """
    second = F.expr("occurred_at - make_dt_interval(0, 0, 0, extract(SECOND FROM occurred_at) % 1)")
    event = F.struct(second.alias("at"), "event_id", "event", "agent_id")
    log = events.groupBy("ticket_id").agg(F.array_sort(F.collect_set(event)).alias("log"))
    opened = log.select("ticket_id", F.expr("log[size(log) - 1].at").alias("seen"), "log",
                        F.expr("get(filter(log, e -> e.event = 'opened'), 0)").alias("first"))
    due = F.col("first.at") + F.make_dt_interval(mins=F.lit(target_min))
    last = F.expr("filter(log, e -> e.event IN ('opened', 'closed', 'reopened') AND e.at <= due_at)")
    return (opened.select("ticket_id", "seen", "log", F.col("first.agent_id").alias("agent_id"),
                          F.col("first.at").alias("opened_at"), due.alias("due_at"))
            .select("ticket_id", "agent_id", "opened_at", "due_at", "seen",
                    F.coalesce(F.try_element_at(last, F.lit(-1)).event != "closed", F.lit(False)).alias("late")))


class BreachAlerts:
    """The alert log under `root`, fed by a stream of ticket events."""

    def __init__(self, spark: SparkSession, root: str, target_min: int = 60):
        self.spark, self.target_min = spark, target_min
        root = root.rstrip("/")
        self.alerts, self.waiting, self.clocks, self.progress = (f"{root}/{n}" for n in ("alerts", "waiting", "clocks", "_progress"))

    def _earlier(self, path: str, columns: str, before: int | None = None) -> DataFrame:
        try:
            rows = self.spark.read.schema(f"{columns}, batch_id long").parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], f"{columns}, batch_id long")
        return rows if before is None else rows.where(F.col("batch_id") < before)

    @staticmethod
    def _replace(rows: DataFrame, path: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    def _standing(self, log: DataFrame) -> DataFrame:
        """Alerts that the log raised and didn't withdraw."""
        newest = F.row_number().over(Window.partitionBy("ticket_id").orderBy(F.desc("batch_id")))
        return log.withColumn("_n", newest).where("_n = 1 AND raised").drop("_n")

    def on_batch(self, updated: DataFrame, batch_id: int) -> None:
        """Judge the tickets with new events, raise what has come due and withdraw what was wrong."""
        updated = updated.persist()
        try:
            seen, low, high = updated.agg(F.max("seen"), F.min("ticket_id"), F.max("ticket_id")).first()
            last = self._earlier(self.clocks, "clock timestamp_ntz", batch_id).agg(F.max("clock"), F.max("batch_id")).first()
            clock = max((t for t in (seen, last[0]) if t is not None), default=dt.datetime.min)
            columns, due = [c.split()[0] for c in ALERT.split(", ")], F.col("due_at") < F.lit(clock).cast("timestamp_ntz")
            waited = (self._earlier(self.waiting, ALERT, batch_id).where(F.col("batch_id") == (-1 if last[1] is None else last[1]))
                      .join(updated, "ticket_id", "left_anti").select(*columns))
            own = updated.where("late").select(*columns)
            self._replace(waited.union(own).where(~due), self.waiting, batch_id)

            # Files are sorted by ticket id, so the batch's range of ids skips most of the log.
            log = self._earlier(self.alerts, f"{ALERT}, raised boolean", batch_id).where(F.col("ticket_id").between(low, high))
            standing = self._standing(log.join(updated, "ticket_id", "left_semi")).select(*columns)
            raised = own.where(due)
            new = raised.exceptAll(standing).union(waited.where(due)).withColumn("raised", F.lit(True))
            wrong = standing.join(raised, "ticket_id", "left_anti").withColumn("raised", F.lit(False))
            self._replace(new.union(wrong).repartitionByRange("ticket_id").sortWithinPartitions("ticket_id"), self.alerts, batch_id)
            self._replace(self.spark.createDataFrame([(clock,)], "clock timestamp_ntz"), self.clocks, batch_id)
        finally:
            updated.unpersist()

    def start(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Follow the stream of events, keeping progress and each ticket's events in the checkpoint."""
        w = (judged(events, self.target_min).writeStream.outputMode("update")
             .option("checkpointLocation", self.progress).foreachBatch(self.on_batch))
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()

    def read(self) -> DataFrame:
        """The alerts that stand now: ticket_id, agent_id, opened_at, due_at."""
        return self._standing(self._earlier(self.alerts, f"{ALERT}, raised boolean")).select("ticket_id", "agent_id", "opened_at", "due_at")
