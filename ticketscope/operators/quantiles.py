"""Per-group quantiles of an integer measure, exact and approximate.

`exact_quantiles` returns nearest-rank percentiles (the smallest observed
value v with at least ceil(q x n) values <= v) without ever holding a group's
values in one task: a coarse histogram finds the bin that holds each target
rank, then only the values of those bins are counted individually. Both
passes are partial-then-final aggregations, so a group holding a third of all
rows is summed in parallel like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys_match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]):
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], bin_width: int = 3600,
                    max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Nearest-rank quantiles of integer column `value` per group.

    Returns the group columns, `n` (values counted) and one column per name
    holding that quantile's value. Rows with a NULL value are ignored.

    The second pass matches rows to the bins chosen in the first. That table
    has one row per group and quantile; it is counted, and broadcast when it
    holds at most `max_broadcast_rows` rows, so the rows are only filtered
    where they are read. Beyond that bound it is joined by shuffle.
    """
    qs = [Fraction(str(p)) for p in probs]
    data = df.where(F.col(value).isNotNull()).select(
        *groups, F.col(value).alias("_v"), F.floor(F.col(value) / F.lit(bin_width)).alias("_bin"))

    # Pass 1: rows per (group, bin); cumulative counts over the few bins of a group.
    hist = data.groupBy(*groups, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    per_group = Window.partitionBy(*groups)
    hist = (hist.withColumn("_cum", F.sum("_c").over(per_group.orderBy("_bin")))
            .withColumn("_n", F.sum("_c").over(per_group)))
    spec = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(q.numerator).alias("num"),
                              F.lit(q.denominator).alias("den")) for i, q in enumerate(qs)])
    target = F.call_function("div", F.col("_q.num") * F.col("_n") + F.col("_q.den") - 1, F.col("_q.den"))
    chosen = (hist.withColumn("_q", F.explode(spec))
              .withColumn("_target", target)
              .where((F.col("_cum") - F.col("_c") < F.col("_target")) & (F.col("_target") <= F.col("_cum")))
              .select(*[F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)],
                      F.col("_bin").alias("_kbin"), F.col("_q.qi").alias("_qi"), "_n", "_target",
                      (F.col("_cum") - F.col("_c")).alias("_before")))

    # Pass 2: count the distinct values of the chosen bins only. `chosen` holds
    # at most one row per group and quantile.
    chosen = chosen.cache()
    small = chosen.count() <= max_broadcast_rows
    pairs = [(g, f"_k{i}") for i, g in enumerate(groups)] + [("_bin", "_kbin")]
    right = F.broadcast(chosen) if small else chosen
    picked = data.join(right, _keys_match(data, right, pairs), "inner").select(
        *groups, "_qi", "_n", "_target", "_before", "_v")
    keys = [*groups, "_qi", "_n", "_target", "_before"]
    vals = picked.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    vals = vals.withColumn("_cum", F.col("_before") + F.sum("_c").over(
        Window.partitionBy(*groups, "_qi").orderBy("_v")))
    answers = (vals.where(F.col("_cum") >= F.col("_target"))
               .groupBy(*groups, "_qi", "_n").agg(F.min("_v").alias("_ans")))
    out = answers.groupBy(*groups).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_qi") == i, F.col("_ans"))).alias(nm) for i, nm in enumerate(names)])
    return out


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from Spark's mergeable quantile sketch.

    The rank error is at most n / accuracy and every answer is an observed value.
    """
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, list(probs), accuracy).alias("_qs"))
    return agg.select(*groups, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])
