"""Joining documents whose word shingles overlap (Jaccard similarity), with signature trees.

Equal shingle sets are handled once. Linked sets differ in few shingles, so if
the hash space is cut into more parts than that, at least one part holds the same
shingles in both: sets that agree in a part meet in a block, named after its
smallest document. Blocks are small because whole parts must agree. In each
block a signature tree finds the links: its nodes hold the combined token
bitmap and the size range of the sets below, and a traversal of node pairs stops
where the largest possible overlap is too small or everything is linked already.
A block too large for one task is cut into chunks that share the block's first
document; what that leaves unlinked is compared with every chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketscope.llm.components import components
from ticketscope.llm.tables import checkpointed, read
from ticketscope.llm.textbytes import LOWER, chunks, mix, prefix_sums, span_hashes, words

LEAF = 32
CHUNK_DOCS, CHUNK_SHINGLES = 256, 1 << 20
#: Parts are compared in so many groups; a task packs about so many parts at a time for them.
GROUP_BITS, PACKED_PARTS = 12, 1 << 19
#: Bytes of a part's hash that are kept within its group.
KEY_BYTES = 5
#: Up to so many parts, a set is dealt again by another hash until all parts that it keeps are filled.
FEW_PARTS = 16


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different runs of `size` words; fewer words make one run."""
    for _, data, offsets in chunks(texts):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets)
        word = span_hashes(prefix_sums(data), starts, ends)
        n = len(word)
        run = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            run[:n - k] = run[:n - k] * np.uint64(0x9E3779B97F4A7C15) + word[k:]
        run = mix(run)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin >= size:
                yield np.unique(run[begin:end - size + 1])
            elif end > begin:
                whole = np.uint64(0)
                for h in word[begin:end]:
                    whole = mix(np.array([whole ^ h]))[0]
                yield np.array([whole], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


@cache
def size_classes(percent: int) -> np.ndarray:
    """First size of each class; sets of linked documents fall into the same class or neighbouring ones."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts: two linked sets have at least one in common.

    Linked sets differ in at most `differ` shingles. There are `spare` parts more
    than needed to agree in one, so each set leaves out that many of its smallest:
    the largest part in which both agree stays in both. Small parts would bring
    together all documents that share a common line.
    """
    firsts, keys = size_classes(percent), []
    own = int(np.searchsorted(firsts, len(shingles), side="right")) - 1
    for level in (own, own + 1):
        differ = 2 * (int(firsts[level + 1]) - 1) * (100 - percent) // (100 + percent)
        spare = (differ + 3) // 4
        parts = differ + 1 + spare
        if parts > firsts[max(0, level - 1)]:  # more parts than shingles, at low percentages: any shared shingle counts
            keys.append(mix(shingles ^ np.uint64(level << 44)))
            continue
        for turn in count():
            h = shingles if not turn else np.sort(mix(shingles + np.uint64(turn)))
            cuts = np.searchsorted(((h >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(h + np.uint64(1)))])
            size = np.diff(cuts)
            kept = np.argsort(size, kind="stable")[spare:]
            kept = kept[size[kept] > 0]
            label = kept.astype(np.uint64) + np.uint64((level << 44) + (turn << 34))
            keys.append(mix((sums[cuts[kept + 1]] - sums[cuts[kept]]) ^ mix(label)))
            if parts > FEW_PARTS or len(kept) == parts - spare:
                break
    return np.concatenate(keys)


class SignatureTree:
    """Sets in leaves of LEAF; each node has the OR of the bitmaps below, the size range, and the most tokens lost to shared bits."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        size = np.array([len(s) for s in sets])
        bits = max(10, int(4 * size.max()).bit_length())
        maps = np.zeros((len(sets), 1 << (bits - 3)), dtype=np.uint8)
        for row, s in zip(maps, sets, strict=True):
            at = (s >> np.uint64(64 - bits)).astype(np.int64)
            np.bitwise_or.at(row, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
        self.maps = maps.view(np.uint64)
        self.size, self.lost = size, size - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        edges = np.arange(0, len(sets), LEAF)
        self.levels = [(np.bitwise_or.reduceat(self.maps, edges), np.minimum.reduceat(size, edges),
                        np.maximum.reduceat(size, edges), np.maximum.reduceat(self.lost, edges))]
        while len(self.levels[-1][0]) > 1:
            edges = np.arange(0, len(self.levels[-1][0]), 2)
            self.levels.append(tuple(f.reduceat(x, edges) for f, x in zip(
                (np.bitwise_or, np.minimum, np.maximum, np.maximum), self.levels[-1], strict=True)))

    def links(self, percent: int, side: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
        """Enough links to connect all sets that links connect. With `side`, only those between its true and false rows."""
        label, top = np.arange(len(self.sets)), len(self.levels) - 1
        stack = [(top, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            width = LEAF << level
            left, right = slice(a * width, (a + 1) * width), slice(b * width, (b + 1) * width)
            if (label[left] == label[a * width]).all() and (label[right] == label[a * width]).all():
                continue
            if side is not None and side[left].all() and side[right].all():
                continue
            maps, low, high, lost = self.levels[level]
            if a != b:
                most = min(high[a], high[b], int(np.bitwise_count(maps[a] & maps[b]).sum(dtype=np.int64)) + min(lost[a], lost[b]))
                if (100 + percent) * most < percent * (low[a] + low[b]):
                    continue
            if level:
                n = len(self.levels[level - 1][0])
                stack += {(level - 1, *sorted((x, y))) for x in (2 * a, 2 * a + 1) for y in (2 * b, 2 * b + 1) if max(x, y) < n}
                continue
            shared = np.bitwise_count(self.maps[left][:, None] & self.maps[right][None]).sum(axis=2, dtype=np.int64)
            most = shared + np.minimum(self.lost[left][:, None], self.lost[right][None])
            for i, j in zip(*np.nonzero((100 + percent) * most >= percent * (self.size[left][:, None] + self.size[right][None])), strict=True):
                i, j = a * width + int(i), b * width + int(j)
                if label[i] == label[j] or side is not None and side[i] and side[j]:
                    continue
                both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if 100 * both >= percent * (len(self.sets[i]) + len(self.sets[j]) - both):
                    label[label == label[j]] = label[i]
                    yield i, j


def shingle_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document of `docs` (doc_id, text).

    Two documents link when their sets of `size`-word shingles share at least
    `percent` per cent of their union; component_id is the smallest doc_id that
    links reach. A text of fewer words is one shingle; a null text or one
    without words has none and links with nothing. doc_id identifies a row.
    """
    docs = docs.select("doc_id", "text")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                    for s in shingle_sets(batch.column("text"), size)]
            n, first, second = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(n, pa.int64()),
                                              "set_a": pa.array(first, pa.int64()), "set_b": pa.array(second, pa.int64())})

    sets = checkpointed(docs.mapInArrow(measured, "doc_id long, n_shingles long, set_a long, set_b long"))
    different = checkpointed(sets.where("n_shingles > 0").groupBy("set_a", "set_b")
                             .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task sends each set once, so copies don't pile up under a key
        for batch in batches:
            ids, found, n = batch.column("doc_id").to_numpy(), [], 0
            for k, s in enumerate(shingle_sets(batch.column("text"), size)):
                whole = hash(s.tobytes())
                if len(s) and whole not in seen:
                    if len(seen) < 1 << 20:
                        seen.add(whole)
                    found.append((ids[k], part_keys(s, percent)))
                    n += len(found[-1][1])
                if found and (n > 1 << 18 or k == len(ids) - 1):
                    yield pa.RecordBatch.from_pydict({"part": np.concatenate([x for _, x in found]).view(np.int64),
                                                      "doc_id": np.repeat([i for i, _ in found], [len(x) for _, x in found])})
                    found, n = [], 0

    met = _sharing(docs, keyed)
    first_copy = sets.join(different.select("set_a", "set_b", F.col("doc_id").alias("one")), ["set_a", "set_b"]).select("doc_id", "one")
    blocks = (_merged(met).join(first_copy, "doc_id").select("block", F.col("one").alias("doc_id"))
              .join(first_copy.toDF("block", "one"), "block")
              .select(F.col("one").alias("block"), "doc_id").where("block != doc_id").distinct())

    sized = blocks.join(different.select("doc_id", "n_shingles"), "doc_id")
    load = sized.groupBy("block").agg(F.greatest(F.ceil(F.count(F.lit(1)) / CHUNK_DOCS),
                                                 F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES)).alias("chunks"))
    members = checkpointed(sized.join(load, "block")
                           .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks"))))
    texts = checkpointed(docs.join(members.select("doc_id").union(load.select("block")).distinct(), "doc_id"))
    heads = load.select("block", F.col("block").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    first = _links(members.select("block", "doc_id", "chunk").union(heads).withColumn("old", F.lit(False)), texts, size, percent)
    found = components(first)

    # Documents of cut blocks that aren't with the block's largest component meet all its chunks.
    cut = (members.where("chunks > 1").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
           .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    main = cut.groupBy("block", "component_id").count().groupBy("block").agg(F.max_by("component_id", "count").alias("main"))
    apart = checkpointed(cut.join(main, "block").where("component_id != main")
                         .select("block", "doc_id", "n_shingles", "chunks"))
    if not apart.isEmpty():
        parts = apart.groupBy("block").agg(F.greatest(F.ceil(F.count(F.lit(1)) / CHUNK_DOCS),
                                                      F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES)).alias("parts"))
        apart = apart.join(parts, "block").withColumn("with", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        groups = apart.select("block", "with").distinct()
        old = members.join(groups, "block").select("block", "doc_id", "chunk", "with", F.lit(True).alias("old"))
        new = (apart.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
               .select("block", "doc_id", "chunk", "with", F.lit(False).alias("old")))
        pairs = new.union(old).groupBy("block", "chunk", "with", "doc_id").agg(F.min("old").alias("old"))
        found = components(found.toDF("a", "b").union(_links(pairs, texts, size, percent)))

    known = different.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (sets.join(known, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest `width` bytes of each value: all first bytes, then all second ones, so equal high bytes compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(planes: bytes, n: int) -> np.ndarray:
    """The `n` values that `_planes` packed."""
    read = np.frombuffer(planes, dtype=np.uint8).reshape(-1, n)
    out = np.zeros((n, 8), dtype=np.uint8)
    out[:, :len(read)] = read.T
    return out.view("<u8").ravel()


def _packed(part: np.ndarray, doc_id: np.ndarray) -> pa.RecordBatch:
    """Rows (part_group, n, known, keys, ids) with one entry of each part, and one row with all entries of parts that repeat here.

    So a part that very many documents have adds few entries to its group.
    """
    key = mix(part.astype(np.uint64)) >> np.uint64(64 - GROUP_BITS - 8 * KEY_BYTES)
    _, first, at, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    again = times[at] > 1
    first.sort()
    group = (key[first] >> np.uint64(8 * KEY_BYTES)).astype(np.int64)
    order = first[np.argsort(group, kind="stable")]
    cuts = np.flatnonzero(np.diff(np.sort(group), prepend=-1, append=-1))
    rows = [(int(key[order[x]] >> np.uint64(8 * KEY_BYTES)), int(y - x), False, _planes(key[order[x:y]], KEY_BYTES), _planes(doc_id[order[x:y]]))
            for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
    if again.any():
        rows.append((rows[len(rows) // 2][0], int(again.sum()), True, _planes(key[again]), _planes(doc_id[again])))
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
        zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()), strict=True)],
        ["part_group", "n", "known", "keys", "ids"])


def _repeated(group: pa.Table) -> pa.Table:
    """(part, doc_id) of the parts that occur more than once in the rows of one part_group."""
    keys, ids, known = [], [], []
    for row in group.to_pylist():
        keys.append(_values(row["keys"], row["n"]) | np.uint64(0 if row["known"] else row["part_group"] << 8 * KEY_BYTES))
        ids.append(_values(row["ids"], row["n"]))
        known.append(np.full(row["n"], row["known"]))
    key, doc_id, told = np.concatenate(keys), np.concatenate(ids), np.concatenate(known)
    new = np.flatnonzero(~told)
    _, at, times = np.unique(key[new], return_inverse=True, return_counts=True)
    told[new] = times[at] > 1
    return pa.table({"part": key[told].view(np.int64), "doc_id": doc_id[told].view(np.int64)})


def _sharing(rows: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Blocks (block, doc_id) of the documents that have a part in common, named after the smallest.

    `parts` turns batches of `rows` into batches (part, doc_id). Nearly all parts occur once. To drop them,
    all parts are shuffled once, packed into a few bytes each: 52 bits of a hash, as a chance match only brings
    two more documents together to be compared. Blocks are then named by an aggregation and
    joined back, so the rows of a very common part can be split between tasks.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in parts(batches):
            held.append([batch.column(c).to_numpy().view(np.uint64) for c in ("part", "doc_id")])
            n += batch.num_rows
            if n >= PACKED_PARTS:
                yield _packed(*map(np.concatenate, zip(*held, strict=True)))
                held, n = [], 0
        if n:
            yield _packed(*map(np.concatenate, zip(*held, strict=True)))

    met = checkpointed(rows.mapInArrow(packed, "part_group int, n int, known boolean, keys binary, ids binary")
                       .groupBy("part_group").applyInArrow(_repeated, "part long, doc_id long"))
    shared = (met.groupBy("part").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("last"))
              .where("block < last").select("part", "block"))
    return met.join(shared, "part").select("block", "doc_id").distinct()


def _merged(met: DataFrame) -> DataFrame:
    """Blocks (block, doc_id) moved into the earliest block that any of their documents is in; who shared a block still does."""
    own = checkpointed(met.withColumn("earliest", F.min("block").over(Window.partitionBy("doc_id"))))
    target = own.groupBy("block").agg(F.min("earliest").alias("target"))
    return own.join(target, "block").select(F.col("target").alias("block"), "doc_id").distinct()


def _links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Each linked document with the smallest that links reach in its group of `members`, found by a signature tree.

    Rows marked `old` aren't compared with each other.
    """
    keys = [c for c in members.columns if c not in ("doc_id", "old")]

    def joined(group: pa.Table) -> pa.Table:
        sets = list(shingle_sets(group.column("text"), size))
        order = sorted(range(len(sets)), key=lambda k: int(sets[k][0]))
        ids, old = group.column("doc_id").to_numpy()[order], group.column("old").to_numpy()[order]
        least = np.arange(len(ids))  # the row with the smallest doc_id among those linked so far
        for i, j in SignatureTree([sets[k] for k in order]).links(percent, old if old.any() else None):
            a, b = least[i], least[j]
            least[(least == a) | (least == b)] = a if ids[a] < ids[b] else b
        linked = np.flatnonzero(least != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[least[linked]], pa.int64())})

    return members.join(texts, "doc_id").groupBy(*keys).applyInArrow(joined, "a long, b long")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return shingle_components(read(spark, folder, "documents"), size=4, percent=85)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, all columns kept.

    Of rows that share a doc_id one stays.
    """
    groups = shingle_components(docs)
    first = checkpointed(groups.where("doc_id = component_id").groupBy("doc_id").count())
    once = docs.join(first.where("count = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(first.where("count > 1").select("doc_id"), "doc_id", "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id"]))  # so only the texts of repeated rows are shuffled
