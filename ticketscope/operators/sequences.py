"""Running values over the events of one key, however many events the key has.

A window over a whole key would put all its events into one task. Here the
events are ordered per key and hour, and what earlier hours add comes from one
summary row per key and hour, so a busy key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def over_earlier(rows: DataFrame, key: str, at: str, order: Sequence[str], value: Column, name: str,
                 total: bool = False) -> DataFrame:
    """Add `name`: the greatest `value` of the key's earlier rows, or their sum with `total`.

    Rows are ordered by the time `at`, then by `order`. Without earlier values the
    greatest is NULL and the sum 0. Rows with a NULL key or time get neither from others.
    """
    fold = F.sum if total else F.max
    rows = rows.withColumns({"_slot": F.floor(F.unix_timestamp(at) / 3600), "_value": value})
    before = (Window.unboundedPreceding, -1)
    own = rows.withColumn("_own", fold("_value").over(
        Window.partitionBy(key, "_slot").orderBy(at, *order).rowsBetween(*before)))
    slots = rows.groupBy(key, "_slot").agg(fold("_value").alias("_all"))
    slots = slots.select(key, "_slot", fold("_all").over(
        Window.partitionBy(key).orderBy("_slot").rowsBetween(*before)).alias("_carried"))
    none = F.lit(0)
    joined = F.coalesce("_own", none) + F.coalesce("_carried", none) if total else F.greatest("_own", "_carried")
    return (own.join(slots, [key, "_slot"], "left").withColumn(name, joined)
            .drop("_slot", "_value", "_own", "_carried"))
