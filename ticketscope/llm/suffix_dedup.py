"""Removing long passages that occur more than once, with suffix arrays.

A passage is repeated if one of its windows of LENGTH bytes also starts anywhere
else. Every window has an anchor: the stretch of half its length whose hash is
smallest, so equal windows have equal anchors. Documents are cut at the anchors,
and only stretches whose anchor occurs again go on: equal ones are settled by
counting, the others are sorted. Their suffix array is built by the
difference-cover method (sort the sampled triples, recurse on their names,
merge the remaining suffixes) over blocks of whole anchor groups, and neighbours in
the array are compared. Groups too large for one block are settled window by
window with a distributed count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticketscope.llm.tables import checkpointed, read
from ticketscope.llm.textbytes import chunks, mix, prefix_sums, span_hashes

SEGMENT = 1 << 19
BLOCK_BYTES = 1 << 19
#: Differing stretches with one anchor that a block takes; more are counted window by window.
GROUP = 500


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a row of numbers from 1 up, in sorted order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    padded = np.concatenate([text, np.zeros(3, dtype=np.int64)]).astype(np.int64)
    ones = np.arange(1, n + (n % 3 == 1), 3)
    twos = np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    radix = int(padded.max()) + 1
    if radix >= 1 << 21:
        names, padded = np.unique(padded, return_inverse=True)
        radix = len(names)
    _, names = np.unique((padded[sample] * radix + padded[sample + 1]) * radix + padded[sample + 2], return_inverse=True)
    if names.max() + 1 < len(sample):
        order = suffix_array(names + 1)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    width = len(sample) + 2
    zeros = np.arange(0, n, 3)
    key = padded[zeros] * width + rank[zeros + 1]
    turn = np.argsort(key)
    zeros, key = zeros[turn], key[turn]
    sorted_sample = sample[order]
    sorted_sample = sorted_sample[sorted_sample < n]
    first, second = sorted_sample[sorted_sample % 3 == 1], sorted_sample[sorted_sample % 3 == 2]
    smaller = np.searchsorted(padded[first] * width + rank[first + 1], key)
    smaller += np.searchsorted((padded[second] * radix + padded[second + 1]) * width + rank[second + 2],
                               (padded[zeros] * radix + padded[zeros + 1]) * width + rank[zeros + 2])
    out = np.full(n, -1, dtype=np.int64)
    out[smaller + np.arange(len(zeros))] = zeros
    out[out < 0] = sorted_sample
    return out


def anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of a chunk of texts into runs with one anchor: (text, first and last window start, anchor, content)."""
    sums, half = prefix_sums(data), length // 2
    at = np.arange(len(data) - half + 1)
    gram = span_hashes(sums, at, at + half)
    least = (gram >> np.uint64(24) << np.uint64(24)) | at.astype(np.uint64)
    reach, span = length - half + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[:span - reach], least[reach - span:])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(edges, offsets[:-1], 1)
    np.add.at(edges, ends, -1)
    inside = np.cumsum(edges)[:len(anchor)] > 0
    start = inside.copy()
    start[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    start[offsets[:-1][(ends > offsets[:-1])]] = True
    first = np.flatnonzero(start)
    text = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(np.append(first[1:], len(data)), ends[text]) - 1
    return text, first, last, gram[anchor[first]], span_hashes(sums, first, last + length)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, data, offsets in chunks(batch.column("text")):
                for begin in range(0, max(1, len(data) - length + 1), SEGMENT):
                    end = min(len(data), begin + SEGMENT + length - 1)
                    if end - begin < length:
                        continue
                    own = np.clip(offsets, begin, end) - begin
                    text, first, last, anchor, content = anchored(data[begin:end], own, length)
                    shift = begin - offsets[text]
                    yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "content": content.view(np.int64),
                                                      "doc_id": ids[at + text], "first": first + shift, "last": last + shift})

    return docs.mapInArrow(cut, "anchor long, content long, doc_id long, first long, last long")


def _ranges(ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Neighbouring window starts of a document as ranges."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return pa.RecordBatch.from_pydict({"doc_id": ids[first], "first": starts[first],
                                       "last": starts[np.append(first[1:], len(ids)) - 1] if len(ids) else starts})


def repeated_windows(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, first, last): ranges of byte positions of `docs` (doc_id, text) where a repeated window starts."""
    docs = docs.select("doc_id", "text")
    runs = _runs(docs, length)
    again = checkpointed(runs.groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = checkpointed(runs.join(again, "anchor"))
    kinds = checkpointed(runs.groupBy("anchor", "content")
                         .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one")))
    equal = runs.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("doc_id", "first", "last")

    sizes = checkpointed(kinds.groupBy("anchor").count().where("count > 1")
                         .select("anchor", (F.col("count") > GROUP).alias("large")))
    wanted = (kinds.join(sizes, "anchor")
              .select("one.doc_id", F.struct("anchor", "one.first", "one.last", (F.col("n") > 1).alias("known"), "large").alias("run"))
              .groupBy("doc_id").agg(F.collect_list("run").alias("runs")))

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each wanted run; of runs in large groups, the hash of each window."""
        for batch in batches:
            for k, runs_ in enumerate(batch.column("runs")):
                doc, (_, data, _) = batch.column("doc_id")[k].as_py(), next(chunks(batch.column("text").slice(k, 1)))
                own = runs_.as_py()
                small, large = [r for r in own if not r["large"]], [r for r in own if r["large"]]
                rows = [(r["anchor"], doc, r["first"], r["last"], r["known"], data[r["first"]:r["last"] + length].tobytes()) for r in small]
                if large:
                    sums = prefix_sums(data)
                    for r in large:
                        at = np.arange(r["first"], r["last"] + 1)
                        rows += [(int(h), doc, int(p), int(p), r["known"], None)
                                 for h, p in zip(span_hashes(sums, at, at + length).view(np.int64), at, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()), strict=True)],
                    names=["key", "doc_id", "first", "last", "known", "bytes"])

    pieces = checkpointed(docs.join(wanted, "doc_id").mapInArrow(
        copied, "key long, doc_id long, first long, last long, known boolean, bytes binary"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) > 2 * GROUP:
                table = pa.Table.from_batches(held).combine_chunks()
                key, total = table.column("key").to_numpy(), np.cumsum(pa.compute.binary_length(table.column("bytes")).to_numpy())
                edges = np.flatnonzero(key[1:] != key[:-1]) + 1
                if not len(edges):
                    break
                cut = int(edges[max(0, np.searchsorted(total[edges - 1], BLOCK_BYTES, side="right") - 1)])
                yield repeats_in_block(table.slice(0, cut), length)
                held = table.slice(cut).to_batches()
        if held:
            yield repeats_in_block(pa.Table.from_batches(held), length)

    sorted_ = (pieces.where("bytes is not null").repartition("key").sortWithinPartitions("key")
               .mapInArrow(compared, "doc_id long, first long, last long"))
    single = pieces.where("bytes is null")
    counted = (single.join(single.groupBy("key").count().where("count > 1").select("key"), "key").where("not known")
               .select("doc_id", "first", "last"))
    return equal.union(sorted_).union(counted)


def repeats_in_block(block: pa.Table, length: int) -> pa.RecordBatch:
    """Window starts of not yet `known` runs whose window begins another suffix too."""
    texts = [np.frombuffer(x.as_py(), dtype=np.uint8) for x in block.column("bytes")]
    size = np.array([len(t) + 1 for t in texts])
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    text = np.ones(size.sum(), dtype=np.int64)
    for b, t in zip(begin, texts, strict=True):
        text[b:b + len(t)] = t.astype(np.int64) + 2
    run = np.repeat(np.arange(len(texts)), size)
    order = suffix_array(text)
    order = order[order - begin[run[order]] + length < size[run[order]]]
    sums = prefix_sums(np.maximum(text - 2, 0).astype(np.uint8))
    window = span_hashes(sums, order, order + length)
    same = window[1:] == window[:-1]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    found = order[repeated & ~block.column("known").to_numpy()[run[order]]]
    own = run[found]
    return _ranges(block.column("doc_id").to_numpy()[own], block.column("first").to_numpy()[own] + found - begin[own])


def with_windows(docs: DataFrame, length: int) -> tuple[DataFrame, Column]:
    """`docs` joined with the ranges of its repeated windows, and the column that holds them."""
    ranges = (repeated_windows(docs, length).groupBy(F.col("doc_id").alias("__doc"))
              .agg(F.collect_list(F.struct("first", "last")).alias("__windows")))
    return docs.join(ranges, docs["doc_id"] == ranges["__doc"], "left").drop("__doc"), F.col("__windows")


def removed(data: bytes, windows: list[dict] | None, length: int) -> tuple[bytes, int]:
    """The bytes outside all repeated windows, and the number of stretches taken out."""
    if not windows:
        return data, 0
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(edges, [w["first"] for w in windows], 1)
    np.add.at(edges, [w["last"] + length for w in windows], -1)
    hit = np.cumsum(edges)[:-1] > 0
    return np.frombuffer(data, dtype=np.uint8)[~hit].tobytes(), int(hit[0]) + int((hit[1:] & ~hit[:-1]).sum())


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def repeats_report(spark: SparkSession, folder: str, length: int = 400) -> DataFrame:
    """Bytes and stretches taken out of every document, and the digest of what stays."""
    docs, windows = with_windows(read(spark, folder, "documents").select("doc_id", "text"), length)
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    @arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def measured(texts: pa.Array, windows: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, windows, strict=True):
            data = _bytes(text)
            kept, spans = removed(data, own.as_py(), length)
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans,
                         "kept_sha256": hashlib.sha256(kept).hexdigest()})
        return pa.array(rows, kind)

    return docs.select("doc_id", measured("text", windows).alias("m")).select("doc_id", "m.*")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """`docs` with every repeated passage of at least `length` bytes cut from its text, all columns kept.

    Fifty words take 200 bytes or more in nearly all writing, so repeated passages of that many words go.
    A character that a cut splits goes. Documents of which nothing but white
    space stays are left out; those that had no text before stay as they are.
    """
    joined, windows = with_windows(docs, length)

    @arrow_udf("string")
    def kept(texts: pa.Array, windows: pa.Array) -> pa.Array:
        return pa.array([removed(_bytes(t), w.as_py(), length)[0].decode("utf-8", "ignore") if w.as_py() else t.as_py()
                         for t, w in zip(texts, windows, strict=True)], pa.string())

    cut = kept.asNondeterministic()  # else Spark cuts each text twice, for the filter and for the result, in two workers a task
    return (joined.withColumn("text", cut("text", windows))
            .where(windows.isNull() | F.col("text").rlike(r"\S")).select(*docs.columns))
