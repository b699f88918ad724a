"""Mixing sources to target weights by drawing blocks of documents without replacement.

A hash deals each source's documents into blocks. The mix takes every block of a
source as often as its target allows in whole, then further blocks up to the
target, the last one in part. A splitting tree shares these draws among the
output shards: each node splits its exact per-source quotas between its halves
by one multivariate hypergeometric draw. Only block sums reach the driver, at
most `BUCKETS` a source; documents are joined to the drawn blocks in place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.llm.tables import checkpointed, read

#: A hash deals a source's documents into so many buckets; neighbouring buckets make a block of at least BLOCK_DOCS documents.
BUCKETS = 1024
BLOCK_DOCS = 64
FIRST, LAST = -(1 << 63), (1 << 63) - 1


def word_count(text: str = "text") -> Column:
    """Words split at white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> list[float]:
    """Words to take of each source: `share` of all words, dealt by the repeating weights.

    No source gives more than `most` times its size; what it can't give is dealt
    again among the others by weight until nobody is above.
    """
    open_, targets = set(range(len(sizes))), [0.0] * len(sizes)
    left = share * sum(sizes)
    while open_:
        total = sum(weights[k % len(weights)] for k in open_)
        wanted = {k: left * weights[k % len(weights)] / total for k in open_}
        full = {k for k in open_ if wanted[k] > most * sizes[k]}
        for k in full or open_:
            targets[k] = most * sizes[k] if full else wanted[k]
        if not full:
            break
        left -= sum(targets[k] for k in sorted(full))
        open_ -= full
    return targets


def shard_quotas(draws: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many of each source's draws go to each shard, (shards, sources); columns add up to `draws`."""
    out = np.zeros((shards, len(draws)), dtype=np.int64)
    nodes = [(0, shards, np.asarray(draws, dtype=np.int64))]
    while nodes:
        first, end, quota = nodes.pop()
        if end - first == 1:
            out[first] = quota
            continue
        middle = (first + end) // 2
        take = int(round(quota.sum() * (middle - first) / (end - first)))
        half = np.random.default_rng([seed, first, end]).multivariate_hypergeometric(quota, take, method="marginals")
        nodes += [(first, middle, half), (middle, end, quota - half)]
    return out


def nearest_part(size: np.ndarray, words: float) -> tuple[int, list[int], float]:
    """Take documents in order while they fit into `words`, then ones that fill the gap: (length of the run, others, words missed)."""
    n = int(np.searchsorted(size.cumsum(), words, side="right"))
    gap, left, others = words - size[:n].sum(), np.arange(n, len(size)), []
    while len(left):
        k = left[np.abs(size[left] - gap).argmin()]
        if abs(size[k] - gap) >= abs(gap):
            break
        gap -= size[k]
        others.append(int(k))
        left = left[left != k]
    return n, others, abs(gap)


def part_of_block(block: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block whose sizes come nearest to `rest` words, as ranges of `at` in each bucket.

    In a small block, where one document weighs much, the best of many starting points counts.
    """
    block = block.sort_values(["at", "size"], ignore_index=True)
    rest, size, at, bucket = block["rest"][0], block["size"].to_numpy(), block["at"].to_numpy(), block["bucket"].to_numpy()
    n, others, missed = nearest_part(size, rest)
    ranges = [(b, FIRST, at[n - 1]) for b in np.unique(bucket)] if n else []
    ranges += [(bucket[k], at[k], at[k]) for k in others]
    for turn in range(1, len(size) if len(size) <= 4 * BLOCK_DOCS else 0):
        order = np.roll(np.arange(len(size)), -turn)
        n, others, off = nearest_part(size[order], rest)
        if off < missed:
            missed, ranges = off, [(bucket[k], at[k], at[k]) for k in order[[*range(n), *others]]]
    out = pd.DataFrame(ranges, columns=["bucket", "first", "last"])
    return out.assign(source_no=block["source_no"][0], **{"pass": block["pass"][0]})[["source_no", "pass", "bucket", "first", "last"]]


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
          words_per_shard: int = 50_000_000, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mix of `docs` (doc_id, text, source and any others), and its sources.

    The mix has a row for each copy taken, with the columns of `docs` and
    `shard` and `position`: reading a shard in the order of `position` gives its
    shuffled documents. Input columns of these two names are replaced. The
    sources table has source, source_size and target. Null is a source of its
    own, ordered last. Texts without words are taken with their block and count
    nothing. The same documents and seed give the same mix.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "position")
    order = F.xxhash64(F.lit(seed), "doc_id")
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(BUCKETS))
    sized = checkpointed(docs.select("source", bucket.alias("bucket"), order.alias("at"), word_count().alias("size")))

    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).toPandas()
    sources = sorted(set(sums["source"]), key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    number = {s: k for k, s in enumerate(sources)}
    sums["source_no"] = [number[s] for s in sums["source"]]
    sums = sums.sort_values(["source_no", "bucket"])
    by_source = [sums[sums["source_no"] == k] for k in range(len(sources))]
    sizes = [int(own["size"].sum()) for own in by_source]
    targets = source_targets(sizes, weights, share, most)

    draws: list[tuple] = []  # (source_no, pass, [(bucket, first and last `at` taken)])
    partial = []  # (source_no, bucket, pass, words to take of this block)
    for k, own in enumerate(by_source):
        whole = int(targets[k] // sizes[k]) if sizes[k] else 0
        rest = targets[k] - whole * sizes[k]
        for _, block in own.groupby(own["docs"].cumsum() // BLOCK_DOCS):
            buckets, size = block["bucket"].tolist(), int(block["size"].sum())
            draws += [(k, p, [(b, FIRST, LAST) for b in buckets]) for p in range(whole + (size <= rest))]
            if 0 < rest < size:
                partial += [(k, b, whole, float(rest)) for b in buckets]
            rest = max(0, rest - size)

    names = spark.createDataFrame([(s, k, sizes[k], float(targets[k])) for s, k in number.items()],
                                  "source string, source_no int, source_size long, target double")
    if partial:
        cut = spark.createDataFrame(partial, "source_no int, bucket long, pass int, rest double")
        ranges = (sized.join(names, sized["source"].eqNullSafe(names["source"])).join(cut, ["source_no", "bucket"])
                  .select("source_no", "bucket", "pass", "rest", "at", "size").groupBy("source_no")
                  .applyInPandas(part_of_block, "source_no int, pass int, bucket long, first long, last long").toPandas())
        draws += [(int(k), int(p), [tuple(map(int, r)) for r in own[["bucket", "first", "last"]].to_numpy()])
                  for (k, p), own in ranges.groupby(["source_no", "pass"])]

    counts = np.bincount([d[0] for d in draws], minlength=len(sources)) if sources else np.zeros(0, dtype=int)
    shards = max(1, -(-int(sum(targets)) // words_per_shard))
    quotas = shard_quotas(counts, shards, seed)
    rows = []
    for k in range(len(sources)):
        own = sorted(d for d in draws if d[0] == k)
        places = np.repeat(np.arange(shards), quotas[:, k])
        rows += [(k, own[i][1], *r, int(s)) for i, s in zip(np.random.default_rng([seed, k]).permutation(len(own)), places, strict=True)
                 for r in own[i][2]]
    drawn = (spark.createDataFrame(rows, "source_no int, __pass int, __bucket long, __first long, __last long, shard int")
             .join(names.select(F.col("source").alias("__source"), "source_no"), "source_no").drop("source_no"))
    taken = (docs.withColumns({"__own_bucket": bucket, "__at": order})
             .join(drawn, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__own_bucket") == F.col("__bucket"))
                   & F.col("__at").between(F.col("__first"), F.col("__last")))
             .withColumn("position", F.xxhash64("__at", "__pass"))
             .drop("__own_bucket", "__at", "__source", "__bucket", "__pass", "__first", "__last"))
    return taken, names.drop("source_no")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = read(spark, folder, "documents")
    mix, sources = mixed(docs.select("doc_id", "source", "text"))
    copies = mix.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
    sources = sources.withColumnRenamed("source", "name")
    return (docs.select("doc_id", "source", word_count().alias("size")).join(copies, "doc_id", "left")
            .join(sources, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken")))
