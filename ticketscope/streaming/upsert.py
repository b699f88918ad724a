"""Continuous upsert of the ticket change feed into the current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticketscope.operators.changefeed import TicketStateTable


def start_ticket_upsert(table: TicketStateTable, updates: DataFrame, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of feed rows into `table`.

    Progress is kept in `checkpoint`. A batch replayed after a restart is
    merged again with no effect, and an older change arriving after a newer
    one never overwrites it, so any split or arrival order ends in the same
    table.
    """
    w = (updates.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, _batch_id: table.merge(batch)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
