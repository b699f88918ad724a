"""Aligning the tokens that two tokenizers make of the same texts.

Tokens become intervals of bytes. All intervals of both tokenizers are sorted
by their start and coalesced: where a start reaches the running maximum of the
ends, both tokenizers have a boundary and a new group begins. Inside a group,
tokens of one side are expanded to the tokens of the other that they overlap.
Counting how often each pair of ids ends together in the whole corpus shows
which token of one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketscope.llm.tables import bound_batches, read
from ticketscope.llm.textbytes import CHUNK_BYTES
from ticketscope.sources.catalog import run_folder

#: How byte-level vocabularies split texts before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the fast encoder can't backtrack over it.
_LONG_GAP = re.compile(r"\s{2000}")

#: Columns of `aligned_texts`; `links` holds id pairs as (first id << 32) + second id.
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, groups_sha256 string, links array<long>")


class ByteTokens:
    """A byte-level BPE vocabulary: ids of a text, and the bytes of each id."""

    def __init__(self, spec: bytes):
        model = json.loads(spec)
        special = {t["content"] for t in model["added_tokens"]}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {chr(b): b for b in plain}
        spelled |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(spelled[c] for c in token): k for token, k in model["model"]["vocab"].items() if token not in special}
        self.spelling = {k: b for b, k in ranks.items()}
        self._fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._spec, self._slow = spec, None

    def encode(self, text: str) -> list[int]:
        """Ids of the text; names of special tokens in it are ordinary text."""
        if _LONG_GAP.search(text):
            if self._slow is None:
                self._slow = Tokenizer.from_str(self._spec.decode("utf-8"))
                self._slow.encode_special_tokens = True
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)

    def spelled(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return self._fast.decode_bytes(ids)


class PieceTokens:
    """A SentencePiece vocabulary: ids of a text, and the bytes of each id."""

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelling = {k: bytes([int(p[1:-1], 16)]) if self._pieces.is_byte(k) else p.replace("▁", " ").encode("utf-8")
                         for k in range(self._pieces.get_piece_size()) for p in [self._pieces.id_to_piece(k)]}

    def encode(self, text: str) -> list[int]:
        """Ids of the text, before which the model puts a space."""
        return self._pieces.encode(text, num_threads=1)

    def spelled(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.spelling.__getitem__, ids))


@cache
def _vocabularies(byte_spec: bytes, piece_model: bytes) -> tuple:
    """Both vocabularies, with the byte lengths of their ids, built once in each worker process."""
    sides = ByteTokens(byte_spec), PieceTokens(piece_model)
    return tuple((v, np.array([len(v.spelling.get(k, b"")) for k in range(max(v.spelling) + 1)])) for v in sides)


def coalesced(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of two rows of touching intervals, given by their ends, that cover the same bytes.

    Returns the group of each interval of A and of B, and all overlapping pairs as places in A and in B.
    """
    starts_a, starts_b = np.append(0, ends_a)[:-1], np.append(0, ends_b)[:-1]
    start, end = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(order), dtype=np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reach[:-1])
    first = np.searchsorted(ends_b, starts_a, side="right")
    n = np.searchsorted(starts_b, ends_a, side="left") - first
    left = np.repeat(np.arange(len(ends_a)), n)
    return group[:len(ends_a)], group[len(ends_a):], left, np.arange(len(left)) - np.repeat(np.cumsum(n) - n - first, n)


def _written(ids: np.ndarray, group: np.ndarray, side: np.ndarray, labels: list[str]) -> str:
    """`a1,a2|b1;a3|b2`: the ids of each group, those of A first."""
    order = np.lexsort((side, group))  # stable, so the tokens of a side stay in order
    group, side = group[order], side[order]
    sign = np.where(group[1:] != group[:-1], 2, np.where(side[1:] != side[:-1], 1, 0))
    return "".join(map(labels.__getitem__, (4 * ids[order] + np.append(sign, 3)).tolist()))


def aligned_texts(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Both tokenizers' tokens of every text of `docs` (doc_id, text), aligned: one row per row of `docs`, as in ALIGNED.

    The first tokenizer gets a space before the text, as the second adds one. A text that is
    null or empty, or that either tokenizer doesn't spell byte for byte, has no tokens: its
    numbers are 0 and its digest is an empty string.
    The two vocabulary files have a fixed size and are sent to every worker.
    """
    bound_batches(docs.sparkSession)
    files = []
    for path in (bytes_path, pieces_path):
        with open(path, "rb") as f:
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a, length_a), (b, length_b) = _vocabularies(*shared.value)
        labels = [f"{k}{sign}" for k in range(max(len(length_a), len(length_b))) for sign in (",", "|", ";", "")]
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows, size = [], 0
            for k, text in enumerate(batch.column("text")):
                text, row = text.as_py() or "", row + 1
                out = {"row": row, "doc_id": batch.column("doc_id")[k].as_py(), "n_a": 0, "n_b": 0, "n_groups": 0, "n_overlaps": 0,
                       "groups_sha256": "", "links": []}
                if text:
                    wanted, ids_a, ids_b = f" {text}".encode(), a.encode(f" {text}"), b.encode(text)
                    if a.spelled(ids_a) == wanted and b.spelled(ids_b) == wanted:
                        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
                        ends_a, ends_b = np.cumsum(length_a[ids_a]), np.cumsum(length_b[ids_b])
                        group_a, group_b, left, right = coalesced(ends_a, ends_b)
                        together = ends_a[left] == ends_b[right]
                        written = _written(np.concatenate([ids_a, ids_b]), np.concatenate([group_a, group_b]),
                                           np.repeat([0, 1], [len(ids_a), len(ids_b)]), labels)
                        out |= {"n_a": len(ids_a), "n_b": len(ids_b), "n_groups": int(group_a[-1]) + 1, "n_overlaps": len(left),
                                "groups_sha256": hashlib.sha256(written.encode()).hexdigest(),
                                "links": (ids_a[left[together]] << 32) + ids_b[right[together]]}
                rows.append(out)
                size += len(text)
                if size > CHUNK_BYTES or k == batch.num_rows - 1:
                    yield _table(rows)
                    rows, size = [], 0

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def _table(rows: list[dict]) -> pa.RecordBatch:
    links = pa.ListArray.from_arrays(np.cumsum([0, *(len(r["links"]) for r in rows)]).astype(np.int32),
                                     np.concatenate([np.asarray(r["links"], dtype=np.int64) for r in rows]))
    plain = {c: pa.array([r[c] for r in rows], pa.string() if c == "groups_sha256" else pa.int64()) for c in rows[0] if c != "links"}
    return pa.RecordBatch.from_pydict(plain | {"links": links})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often each id pair ends together in the corpus, and whether no other pair of its second id does so more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    # A second id meets at most the whole first vocabulary, whatever the size of the corpus.
    most = F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND((1 << 32) - 1)))
    return counts.select("link", "n", (F.col("n") == most).alias("best"))


def alignment_report(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """For each row of `docs` (doc_id, text): tokens, groups and links, and how usual its links are in the corpus.

    A link is a pair of tokens that end at the same byte. `n_best` counts the links whose id
    pair is the most frequent one of its second id, ties included; `count_sum` adds up the
    corpus-wide counts of all links. Repeated rows are counted and returned each. Texts are tokenized
    once; the result is stored, and read for the counts and again for the sums.
    """
    spark = docs.sparkSession
    aligned_path, pairs_path = run_folder(spark, "aligned"), run_folder(spark, "token-pairs")
    aligned_texts(docs, bytes_path, pieces_path).write.parquet(aligned_path)
    aligned = spark.read.parquet(aligned_path)
    pair_counts(aligned).write.parquet(pairs_path)  # stored, so Spark knows its size when it picks the join
    sums = (aligned.select("row", F.explode("links").alias("link")).join(spark.read.parquet(pairs_path), "link")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_links"), F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")))
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256", "n_overlaps")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align both vocabularies on every document; `tokenizers` names the folder with their files (default: TOKENIZER_DIR)."""
    own = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment_report(read(spark, folder, "documents"), os.path.join(own, "byte_bpe_50k.json"),
                            os.path.join(own, "piece_bpe_32k.model"))
