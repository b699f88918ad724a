"""Scoring text by a subword language model that sums over all segmentations.

The pieces come from an existing tokenizer's vocabulary, whose scores are the
first weights; expected counts over the different training words refit them, each
word counting once, because the lattice is there to spell words not seen before.
A word's probability is the sum over all ways to cut it into pieces, found by a
forward recursion in log space, and over one more way: being taken whole from the
training words, whose counts are discounted to make room for the others. Each
word is handled once for the whole corpus; frequent ones are looked up in a table
of fixed size on every worker, all others by a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.llm.language import held_out
from ticketscope.llm.tables import checkpointed, read
from ticketscope.llm.textbytes import IS_SPACE, LOWER, chunks, prefix_sums, span_hashes, words

_FOLD = bytes(32 if IS_SPACE[b] else int(LOWER[b]) for b in range(256))


def load_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """A SentencePiece vocabulary's pieces as bytes, a space marking a word's start, and their log weights.

    Every single byte is a piece, so any word can be cut. Vocabularies of merges
    score pieces by minus their rank; their weights fall with the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {bytes([b]): -20.0 * 1000 for b in range(256)}
    for k in range(model.get_piece_size()):
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)):
            piece = model.id_to_piece(k).replace("▁", " ").encode().translate(_FOLD)
            if b" " not in piece[1:]:
                found[piece] = max(found.get(piece, -np.inf), model.get_score(k))
    scores = np.array(list(found.values()))
    if scores.min() < -100:
        scores = -np.log(2 + np.argsort(np.argsort(-scores, kind="stable"), kind="stable"))
    return list(found), scores - np.logaddexp.reduce(scores)


class Lattice:
    """All segmentations of words into weighted pieces."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.weights = np.append(weights, -np.inf)
        self.longest = max(map(len, pieces))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = span_hashes(prefix_sums(data), np.concatenate([[0], ends[:-1]]), ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def _found(self, tokens: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For words of equal length: their positions, and the piece at each start and length (or -1), (words, start, length)."""
        size = np.array([len(t) + 1 for t in tokens])
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            for own in np.array_split(own, -(-len(own) * int(n) // 100_000)):
                sums = prefix_sums(np.frombuffer(b"".join(b" " + tokens[k] for k in own), dtype=np.uint8))
                first = np.arange(len(own)) * n
                piece = np.full((len(own), n, min(n, self.longest)), -1, dtype=np.int32)
                for length in range(1, piece.shape[2] + 1):
                    begin = (first[:, None] + np.arange(n - length + 1)).ravel()
                    wanted = span_hashes(sums, begin, begin + length)
                    at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                    piece[:, :n - length + 1, length - 1] = np.where(self.hashes[at] == wanted, self.order[at], -1).reshape(len(own), -1)
                yield own, piece

    def _forward(self, weight: np.ndarray) -> np.ndarray:
        words_, n, longest = weight.shape
        total = np.full((words_, n + 1), -np.inf)
        total[:, 0] = 0
        for end in range(1, n + 1):
            begin = np.arange(max(0, end - longest), end)
            terms = total[:, begin] + weight[:, begin, end - begin - 1]
            top = terms.max(axis=1)
            total[:, end] = top + np.log(np.exp(terms - top[:, None]).sum(axis=1))
        return total

    def log_probability(self, tokens: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability over all segmentations."""
        out = np.zeros(len(tokens))
        for own, piece in self._found(tokens):
            out[own] = self._forward(self.weights[piece])[:, -1]
        return out

    def expected_counts(self, tokens: list[bytes]) -> np.ndarray:
        """How often each piece is used in these words, over all segmentations by their probability."""
        counts = np.zeros(len(self.weights))
        for own, piece in self._found(tokens):
            weight = self.weights[piece]
            n, longest = weight.shape[1:]
            forward = self._forward(weight)
            back = np.full_like(forward, -np.inf)
            back[:, n] = 0
            for begin in range(n - 1, -1, -1):
                ends = np.arange(begin + 1, min(n, begin + longest) + 1)
                terms = back[:, ends] + weight[:, begin, :len(ends)]
                top = terms.max(axis=1)
                back[:, begin] = top + np.log(np.exp(terms - top[:, None]).sum(axis=1))
            for length in range(1, longest + 1):
                share = np.exp(forward[:, :n - length + 1] + weight[:, :n - length + 1, length - 1] + back[:, length:] - forward[:, -1:])
                counts += np.bincount(piece[:, :n - length + 1, length - 1].ravel() % len(counts), share.ravel(), len(counts))
        return counts[:-1]


def _counted(docs: DataFrame, flush: int = 300_000) -> DataFrame:
    """Every different word with its number in the rows where `train` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught, other = Counter(), set()

        def rows() -> pa.RecordBatch:
            rest = list(other - taught.keys())
            return pa.RecordBatch.from_pydict({"word": pa.array([*taught, *rest], pa.binary()),
                                               "n": pa.array([*taught.values(), *[0] * len(rest)], pa.int64())})

        for batch in batches:
            for text, train in zip(batch.column("text"), batch.column("train").to_pylist(), strict=True):
                (taught if train else other).update((text.as_py() or "").encode("utf-8", "surrogatepass").translate(_FOLD).split())
                if len(taught) + len(other) > flush:
                    yield rows()
                    taught.clear()
                    other.clear()
        yield rows()

    return docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def text_scores(docs: DataFrame, pieces_path: str, rounds: int = 3, frequent_words: int = 100_000) -> DataFrame:
    """Score `docs` (doc_id, text, train) with a model of the rows where `train` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that training
    has), train_tokens, base_score (log10 probability by smoothed token counts)
    and score (by the lattice). A null text is empty: just an end. `rounds` refits
    the piece weights; `frequent_words` bounds the table sent to workers, which
    changes the speed and not the result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "train")
    counts = checkpointed(_counted(docs))
    ends = docs.where("train").count()
    n, kinds, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), *[F.count_if(x) for x in (
        F.col("n") > 0, F.col("n") == 1, F.col("n") == 2)]).first()
    n, kinds = n + ends, kinds + (ends > 0)
    discount = once / (once + 2 * twice) if once and twice else 0.5
    base = lambda c: np.log10((c + 0.1) / (n + 0.1 * (kinds + 1)))

    pieces, weights = load_pieces(pieces_path)
    for _ in range(rounds if n else 0):
        shared = spark.sparkContext.broadcast((pieces, weights))

        def expected(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(*shared.value)
            total = sum((lattice.expected_counts(b.column("word").to_pylist()) for b in batches),
                        np.zeros(len(shared.value[0])))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": used, "n": total[used]})

        used = counts.where("n > 0").mapInArrow(expected, "piece long, n double").groupBy("piece").agg(F.sum("n")).toArrow()
        total = np.full(len(pieces), 0.1)
        total[used.column(0).to_numpy()] += used.column(1).to_numpy()
        weights = np.log(total / total.sum())
    shared = spark.sparkContext.broadcast((pieces, weights))

    def model(c: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 of a token's probability: seen whole, or spelled by the lattice (natural logarithm `spelled`)."""
        if not n:
            return spelled / np.log(10)
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(c - discount, 0) / n)
        return np.logaddexp(whole, spelled + np.log(discount * kinds / n)) / np.log(10)

    end_score = float(model(np.float64(ends), np.float64(-np.inf))) if ends else 0.0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            tokens, c = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            ends = np.cumsum([len(t) for t in tokens])
            sums = prefix_sums(np.frombuffer(b"".join(tokens), dtype=np.uint8))
            yield pa.RecordBatch.from_pydict({
                "word": span_hashes(sums, np.concatenate([[0], ends[:-1]]), ends).view(np.int64), "n": c, "base": base(c),
                "lattice": model(c, lattice.log_probability(tokens))})

    table = checkpointed(counts.mapInArrow(scored, "word long, n long, base double, lattice double"))
    top = table.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow().sort_by("word")
    frequent = spark.sparkContext.broadcast(tuple(top.column(k).to_numpy() for k in range(4)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over each text's frequent words and end, and one for each other word."""
        hashes, c, base_, lattice = frequent.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, data, offsets in chunks(batch.column("text")):
                data = LOWER[data]
                starts, stops, bounds = words(data, offsets)
                word = span_hashes(prefix_sums(data), starts, stops).view(np.int64)
                place = np.minimum(np.searchsorted(hashes, word), max(0, len(hashes) - 1))
                known = hashes[place] == word if len(hashes) else np.zeros(len(word), dtype=bool)
                sums = []
                for value in (c > 0, base_, lattice):
                    running = np.concatenate([[0.0], np.cumsum(np.where(known, value[place], 0))]) if len(word) else np.zeros(1)
                    sums.append(running[bounds[1:]] - running[bounds[:-1]])
                own = ids[at:at + len(offsets) - 1]
                rest = np.flatnonzero(~known)
                text = np.searchsorted(bounds, rest, side="right") - 1
                none = np.zeros(len(rest))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.concatenate([own, own[text]]), "word": np.concatenate([own, word[rest]]),
                    "rare": np.repeat([False, True], [len(own), len(rest)]),
                    "tokens": np.concatenate([np.diff(bounds) + 1, none.astype(np.int64)]),
                    "known": np.concatenate([sums[0].astype(np.int64) + (ends > 0), none.astype(np.int64)]),
                    "base_sum": np.concatenate([sums[1] + base(ends), none]),
                    "lattice_sum": np.concatenate([sums[2] + end_score, none])})

    parts = docs.mapInArrow(summed, "doc_id long, word long, rare boolean, tokens long, known long, base_sum double, lattice_sum double")
    rare = lambda value: F.when(F.col("rare"), value).otherwise(F.lit(0))
    return (parts.join(table, "word", "left").groupBy("doc_id")
            .agg(F.sum("tokens").alias("n_tokens"), F.sum(F.col("known") + rare((F.col("n") > 0).cast("long"))).alias("n_known"),
                 F.lit(n).cast("long").alias("train_tokens"), F.sum(F.col("base_sum") + rare(F.col("base"))).alias("base_score"),
                 F.sum(F.col("lattice_sum") + rare(F.col("lattice"))).alias("score")))


def document_scores(spark: SparkSession, folder: str, pieces_path: str | None = None) -> DataFrame:
    """Score every document with a model of nine tenths of them; the last tenth is `held_out`."""
    out = held_out(F.col("doc_id"), 10, 0)
    docs = read(spark, folder, "documents").select("doc_id", "text", (~out).alias("train"))
    path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return text_scores(docs, path).select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
