"""How quality filters interact: what each one removes at every place of every order.

Each document is reduced to a mask of the filters that it fails. Documents with the
same mask, part and labels behave alike, so they are counted first: at most 32
masks remain for each part. Each of them is folded over all orders of the
filters, and the weighted results are added up, element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketscope.llm.tables import checkpointed, read

FILTERS = "ABCDE"
#: White space that separates words.
_GAP = r"[\x20\x09-\x0D]+"

_FAILS = "mask & shiftleft(1, f) != 0"
#: What one step of one order does to the documents with a mask; `open` tells whether they are still there.
MEASURES = {
    "kept": f"if(state.open AND NOT {_FAILS}, n, 0L)",
    "removed": f"if(state.open AND {_FAILS}, n, 0L)",
    "redundant": f"if(NOT state.open AND {_FAILS}, n, 0L)",
    "unique_fails": "if(mask = shiftleft(1, f), n, 0L)",
    "good_lost": f"if(state.open AND {_FAILS}, good, 0L)",
    "toxic_lost": f"if(state.open AND {_FAILS}, toxic, 0L)",
}
_STEP = "named_struct(" + ", ".join(f"'{m}', {value}" for m, value in MEASURES.items()) + ")"
_NO_STEPS = "cast(array() AS array<struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">>)"
#: The steps of all orders one after the other, for one mask.
FOLD = f"""
flatten(transform(orders, filters -> aggregate(
    filters, named_struct('open', true, 'steps', {_NO_STEPS}),
    (state, f) -> named_struct('open', state.open AND NOT {_FAILS}, 'steps', concat(state.steps, array({_STEP}))),
    state -> state.steps)))"""
#: The steps of all masks of a part, added up element by element.
MERGE = f"""
aggregate(slice(cells, 2, size(cells)), cells[0], (total, cell) -> zip_with(total, cell, (x, y) -> named_struct(
    {", ".join(f"'{m}', x.{m} + y.{m}" for m in MEASURES)})))"""


def failed_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at one text alone.

    A: under 50 words. B: fewer than 65 % of the words are different ones. C: over 5 % of
    the characters are A to Z. D: holds one of `#$%&*|`.
    """
    words = F.array_remove(F.split(text, _GAP), "")
    n, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n < 50, "B": 100 * different < 65 * n, "C": 100 * capitals > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def filter_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents by the filters they fail (bit k for the k-th of FILTERS).

    `docs` has doc_id, text and source, `labels` doc_id, quality and toxic. A null text is
    an empty one and a null source an empty string. Filter E fails every document whose text
    a smaller doc_id has too; of rows that repeat a doc_id, one counts as the first. A
    document with several label rows is good or toxic if any of them says so.

    Copies of a text are counted before they are compared: all copies are taken as
    failing E, and the first of each text is moved over to those that don't.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    bits = sum(F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failed_filters(text).values()))
    measured = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), bits.alias("mask"))
    zero = F.lit(0).cast("long")
    kinds = F.struct("part", "mask", F.coalesce("good", zero).alias("good"), F.coalesce("toxic", zero).alias("toxic")).alias("kind")
    copies = checkpointed(measured.join(marks, "doc_id", "left").select("digest", "doc_id", kinds)
                          .groupBy("digest", "kind").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")))
    firsts = copies.groupBy("digest").agg(F.min(F.struct("doc_id", "kind")).alias("first")).select("first.kind")
    last = 1 << FILTERS.index("E")
    change = F.explode(F.array(F.struct(F.lit(0).alias("e"), F.lit(1).alias("n")), F.struct(F.lit(last).alias("e"), F.lit(-1).alias("n"))))
    counted = (copies.select("kind", F.lit(last).alias("e"), "n")
               .union(firsts.select("kind", change.alias("c")).select("kind", "c.e", "c.n")))
    return (counted.groupBy(F.col("kind.part").alias("part"), (F.col("kind.mask") + F.col("e")).alias("mask"))
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("kind.good")).alias("good"),
                 F.sum(F.col("n") * F.col("kind.toxic")).alias("toxic")))


def order_audit(masks: DataFrame) -> DataFrame:
    """For every part, order of the filters and step in it: documents kept, removed, and lost to other filters.

    `masks` is the result of `filter_masks`. `removed` fail this filter and no earlier one,
    `redundant` fail it but were removed earlier, `unique_fails` fail no other filter.
    `shapley` is what the step's filter removes, summed over all orders.
    """
    names = ["".join(order) for order in permutations(FILTERS)]
    orders = F.expr(f"array({', '.join(str(tuple(map(FILTERS.index, name))).replace('(', 'array(') for name in names)})")
    steps = masks.withColumn("orders", orders).select("part", F.expr(FOLD).alias("steps"))
    # A part has at most 32 masks, so its list stays small.
    sums = steps.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.posexplode(F.expr(MERGE)).alias("at", "sums"))
    rows = sums.select("part", F.split(F.lit(" ".join(names)), " ")[F.floor(F.col("at") / len(FILTERS))].alias("filter_order"),
                       (F.col("at") % len(FILTERS) + 1).alias("step"), "sums.*")
    same_filter = Window.partitionBy("part", F.substr("filter_order", "step", F.lit(1)))  # 120 rows
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters over all documents of a folder, with its quality and toxicity labels."""
    return order_audit(filter_masks(read(spark, folder, "documents"), read(spark, folder, "labels")))
