"""The ticket change feed: current state, merges, history and feed diagnostics.

Each feed row is the full after-image of one ticket after one change. A
ticket's latest change is the one with the greatest (changed_at, change_id);
redelivered rows share a change_id and are identical. Picking the latest
change is an aggregation (max of a struct), so it is partial-aggregated and
independent of row order, arrival delay and how the feed is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketscope.functions.columns import folded, resolution_minutes
from ticketscope.operators.sequences import over_earlier
from ticketscope.sources.schemas import TICKET_COLUMNS, TICKETS
from ticketscope.sources.versions import VersionedTable

STATE_FIELDS = ["created_at", "closed_at", "channel", "agent_id", "member_id", "priority", "status"]
CURRENT_COLUMNS = [*TICKET_COLUMNS, "last_change_id"]


def latest_changes(updates: DataFrame, fields: list[str] = STATE_FIELDS) -> DataFrame:
    """One row per ticket: its latest change's `fields`, change id and time.

    Naming only the fields a caller needs keeps the others out of the scan.
    """
    newest = F.max(F.struct("changed_at", "change_id", *fields)).alias("c")
    return (updates.groupBy("ticket_id").agg(newest)
            .select("ticket_id", *[F.col(f"c.{f}").alias(f) for f in fields],
                    F.col("c.change_id").alias("last_change_id"),
                    F.col("c.changed_at").alias("last_changed_at")))


def current_tickets(tickets: DataFrame, updates: DataFrame, fields: list[str] = STATE_FIELDS) -> DataFrame:
    """Each ticket's current state: latest change if any, else its snapshot row.

    Tickets only in the feed are inserted. Re-applying the same feed changes
    nothing. Only `fields` (and ticket_id, last_change_id) are returned.
    """
    latest = latest_changes(updates, fields)
    snap = tickets.select("ticket_id", *fields)
    joined = snap.alias("s").join(latest.alias("l"), "ticket_id", "full_outer")
    changed = F.col("l.last_change_id").isNotNull()
    return joined.select(
        "ticket_id",
        *[F.when(changed, F.col(f"l.{f}")).otherwise(F.col(f"s.{f}")).alias(f) for f in fields],
        F.col("l.last_change_id").alias("last_change_id"))


def _distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per change_id (redeliveries are identical), with the hour it was made.

    Windows over a ticket's changes run per (ticket, hour), plus one over a
    summary row per (ticket, hour): a ticket changed very often still spreads
    over many tasks, and the summary window is bounded by the calendar.
    """
    return (updates.dropDuplicates(["change_id"])
            .withColumn("_slot", F.floor(F.unix_timestamp("changed_at") / 3600)))


def state_history(updates: DataFrame) -> DataFrame:
    """Validity intervals of each ticket's states; one row per distinct change.

    Changes are ordered within (ticket, hour); the last change of an hour
    takes its end from the first change of the ticket's next hour with
    changes, found over one summary row per (ticket, hour). No task ever
    holds all changes of one ticket.
    """
    ch = _distinct_changes(updates)
    in_slot = Window.partitionBy("ticket_id", "_slot").orderBy("changed_at", "change_id")
    ch = ch.withColumn("_next", F.lead("changed_at").over(in_slot))
    slots = ch.groupBy("ticket_id", "_slot").agg(F.min(F.struct("changed_at", "change_id")).alias("_first"))
    by_slot = Window.partitionBy("ticket_id").orderBy("_slot")
    slots = slots.select("ticket_id", "_slot", F.lead("_first").over(by_slot).alias("_next_slot"))
    valid_to = F.coalesce(F.col("_next"), F.col("_next_slot.changed_at"))
    return (ch.join(slots, ["ticket_id", "_slot"], "left")
            .select("ticket_id", "change_id", F.col("changed_at").alias("valid_from"),
                    valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
                    "status", "agent_id", "priority", "closed_at"))


def _with_previous(tickets: DataFrame | None, updates: DataFrame, column: str) -> DataFrame:
    """Each distinct change with `_before`, the ticket's previous value of `column`.

    The previous value comes from the same (ticket, hour) or, for an hour's
    first change, from the last change of the ticket's previous hour with changes,
    or for the ticket's first change from its snapshot row, if `tickets` is
    given, holds the ticket and wasn't taken after that change (its ticket
    was still open, or closed by then).
    `_has_before` tells whether there was a previous value at all, and
    `_feed_before_at` when the previous change in the feed was made. Windows
    never span more than one ticket-hour, or one row per ticket-hour.
    """
    ch = _distinct_changes(updates)
    in_slot = Window.partitionBy("ticket_id", "_slot").orderBy("changed_at", "change_id")
    ch = ch.withColumn("_prev", F.lag(F.struct(F.col(column).alias("v"), F.col("changed_at").alias("at")))
                       .over(in_slot))
    order = F.struct("changed_at", "change_id", F.col(column).alias("v"))
    slots = ch.groupBy("ticket_id", "_slot").agg(F.max(order).alias("_last"))
    by_slot = Window.partitionBy("ticket_id").orderBy("_slot")
    slots = slots.select("ticket_id", "_slot", F.lag("_last").over(by_slot).alias("_prev_slot"))
    steps = ch.join(slots, ["ticket_id", "_slot"], "left")
    if tickets is not None:
        # ticket_id is unique in the snapshot, so this join adds no rows.
        snap = tickets.select("ticket_id", F.struct(F.col(column).alias("v"), "closed_at").alias("_snap"))
        steps = steps.join(snap, "ticket_id", "left")
        taken_before = F.col("_snap.closed_at").isNull() | (F.col("_snap.closed_at") <= F.col("changed_at"))
        steps = steps.withColumn("_snap", F.when(taken_before, F.col("_snap")))
    else:
        steps = steps.withColumn("_snap", F.lit(None).cast(f"struct<v:{ch.schema[column].dataType.simpleString()}>"))
    # Chosen by which earlier row exists, not by value: a previous value may itself be NULL.
    before = (F.when(F.col("_prev").isNotNull(), F.col("_prev").getField("v"))
              .when(F.col("_prev_slot").isNotNull(), F.col("_prev_slot.v"))
              .otherwise(F.col("_snap").getField("v")))
    feed_before_at = F.coalesce(F.col("_prev").getField("at"), F.col("_prev_slot.changed_at"))
    return (steps
            .withColumn("_has_feed_before", F.col("_prev").isNotNull() | F.col("_prev_slot").isNotNull())
            .withColumn("_feed_before_at", feed_before_at)
            .withColumn("_has_before", F.col("_prev").isNotNull() | F.col("_prev_slot").isNotNull()
                        | F.col("_snap").isNotNull())
            .withColumn("_before", before))


def agent_reassignments(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """How often each changed ticket passed between agents.

    The sequence is the snapshot's agent, if the snapshot was taken before the
    first change, then each change's agent.
    """
    steps = _with_previous(tickets, updates, "agent_id")
    moved = F.col("_has_before") & ~F.col("agent_id").eqNullSafe(F.col("_before"))
    order = F.struct("changed_at", "change_id", "agent_id")
    starts_with = F.when(F.col("_snap").isNotNull(), F.col("_snap.v")).otherwise(F.col("agent_id"))
    return steps.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(moved).alias("reassignments"),
        F.min(F.struct("changed_at", "change_id", starts_with.alias("agent_id"))).agent_id.alias("first_agent"),
        F.max(order).agent_id.alias("last_agent"))


def reopened_tickets(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Per changed ticket: its latest agent and how often it went from closed back to open.

    A reopening is a change to Open or Pending made after the ticket was
    closed: its previous change in the feed set it Closed or Resolved, or
    the snapshot's close time falls after the previous change (or the ticket
    has no earlier change) and before this one. Labels are compared without
    case or padding. The snapshot's status is not used as the state before
    the first change, since a snapshot often holds the ticket's final state.
    """
    steps = _with_previous(None, updates, "status").join(
        tickets.select("ticket_id", F.col("closed_at").alias("_snap_closed")), "ticket_id", "left")
    closed_by_feed = F.col("_has_feed_before") & folded("_before").isin("closed", "resolved")
    closed_in_snapshot = (F.col("_snap_closed").isNotNull() & (F.col("_snap_closed") < F.col("changed_at"))
                          & (F.col("_feed_before_at").isNull() | (F.col("_feed_before_at") < F.col("_snap_closed"))))
    reopen = folded("status").isin("open", "pending") & (closed_by_feed | closed_in_snapshot)
    order = F.struct("changed_at", "change_id", "agent_id")
    return steps.groupBy("ticket_id").agg(F.count_if(reopen).alias("reopenings"),
                                          F.max(order).agent_id.alias("agent_id"))


def late_changes(updates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries that came after a newer change of the same ticket had arrived, with their delay.

    Of two changes of a ticket the newer has the later changed_at, or else the greater
    change_id. Deliveries are ordered by delivered_at, then delivery_id; those of
    unknown changes are left out. `redelivery` is false for a change's first delivery.
    """
    changes = updates.select("change_id", "ticket_id", "changed_at").dropDuplicates(["change_id"])
    first = deliveries.groupBy("change_id").agg(F.min(F.struct("delivered_at", "delivery_id")).alias("_first"))
    came = deliveries.select("delivery_id", "change_id", "delivered_at").join(changes, "change_id").join(first, "change_id")
    change = F.struct("changed_at", "change_id")
    return (over_earlier(came, "ticket_id", "delivered_at", ["delivery_id"], change, "_newest")
            .where(F.col("_newest") > change)
            .select("delivery_id", "change_id", "ticket_id", "changed_at", "delivered_at",
                    resolution_minutes("changed_at", "delivered_at").alias("delay_min"),
                    (F.col("_first.delivery_id") != F.col("delivery_id")).alias("redelivery")))


def _order_key(changed_at: Column, change_id: Column) -> Column:
    return F.struct(changed_at.alias("t"), change_id.alias("i"))


_STORED = T.StructType([*TICKETS.fields, T.StructField("last_change_id", T.LongType()), T.StructField("last_changed_at", T.TimestampNTZType()),
                        T.StructField("created_month", T.StringType())])


class TicketStateTable:
    """Current-state ticket table, kept in complete versions and cut by creation month.

    `merge` writes only the months touched by a batch of changes, and the
    new version counts once all of it is stored. A change older than the stored
    state never overwrites it and a repeat of an applied change has no effect,
    so a batch can be applied any number of times, in any order, and after a
    stop at any point, with the same result.
    """

    PART = "created_month"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path, _STORED, self.PART)

    @staticmethod
    def _month(c: str = "created_at") -> Column:
        return F.date_format(F.col(c), "yyyy-MM")

    def initialize(self, snapshot: DataFrame) -> None:
        """Replace the table with a snapshot of tickets (no changes applied yet)."""
        self.table.write(snapshot.select(*TICKET_COLUMNS, F.lit(None).cast("long").alias("last_change_id"),
                                         F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
                                         self._month().alias(self.PART)), "ticket_id")

    def exists(self) -> bool:
        """Whether the table has been initialized."""
        return self.table.version() is not None

    def read(self) -> DataFrame:
        """The stored rows, with internal columns dropped."""
        return self.table.read().select(*CURRENT_COLUMNS)

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of feed rows to the stored table.

        Stored rows are looked up only within the batch's ticket-id range,
        which reaches the Parquet scan of the id-sorted files, and only the
        touched months are read back for rewriting.
        """
        latest = latest_changes(changes).persist()
        try:
            low, high = latest.agg(F.min("ticket_id"), F.max("ticket_id")).first()
            if low is None:
                return
            hit = self.table.read().where(F.col("ticket_id").between(low, high)).join(latest.select("ticket_id"), "ticket_id", "left_semi")
            both = hit.alias("s").join(latest.alias("l"), "ticket_id", "full_outer")
            newer = (F.col("s.ticket_id").isNull()
                     | F.col("s.last_change_id").isNull()
                     | (_order_key(F.col("l.last_changed_at"), F.col("l.last_change_id"))
                        > _order_key(F.col("s.last_changed_at"), F.col("s.last_change_id"))))
            cols = [*STATE_FIELDS, "last_change_id", "last_changed_at"]
            merged = both.select(
                "ticket_id",
                *[F.when(newer, F.col(f"l.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols],
                F.col(f"s.{self.PART}").alias("_old_month"))
            # A ticket stays in the month it was first stored under, so none has to leave a month.
            merged = merged.withColumn(self.PART, F.coalesce("_old_month", self._month())).drop("_old_month").persist()
            try:
                # Months a batch touches: a short list, bounded by the calendar.
                months = [r[0] for r in merged.select(self.PART).distinct().collect()]
                untouched = self.table.read(months).join(latest.select("ticket_id"), "ticket_id", "left_anti")
                self.table.write(untouched.unionByName(merged), "ticket_id", months)
            finally:
                merged.unpersist()
        finally:
            latest.unpersist()


def handovers_and_reopenings(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Per changed ticket: hand-overs between agents within the feed, and reopenings.

    Hand-overs compare each change's agent with the previous change's (the
    snapshot agent is not used, as a snapshot often holds the final state);
    reopenings follow `reopened_tickets`. Both are aggregations per ticket.
    """
    steps = _with_previous(None, updates, "agent_id")
    moved = F.col("_has_feed_before") & ~F.col("agent_id").eqNullSafe(F.col("_before"))
    handovers = steps.groupBy("ticket_id").agg(F.count_if(moved).alias("handovers"))
    return handovers.join(reopened_tickets(tickets, updates).select("ticket_id", "reopenings"), "ticket_id")
