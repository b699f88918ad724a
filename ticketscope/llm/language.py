"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of the filter holds one bit per language, so looking up an n-gram
returns every language that uses it in one read. A text gets the language that
uses most of its n-grams, after taking off the hits that the filter's false
positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticketscope.llm.tables import bound_batches, read
from ticketscope.llm.textbytes import chunks

GRAM_BYTES = 4
#: Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA77)

#: Lower-case ASCII letters and bytes of other letters stay; all else becomes a space.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All 4-byte n-grams of a chunk of texts as numbers, and where each text's own ones begin and end.

    Runs of anything but letters count as one space.
    """
    text = _LETTERS[data]
    keep = np.ones(len(text), dtype=bool)
    keep[1:] = (text[1:] != 32) | (text[:-1] != 32)
    at = np.concatenate([[0], np.cumsum(keep)])[offsets]
    text = np.concatenate([text[keep], np.zeros(GRAM_BYTES - 1, dtype=np.uint8)]).astype(np.uint32)
    n = len(text) - GRAM_BYTES + 1
    found = text[:n].copy()
    for k in range(1, GRAM_BYTES):
        found |= text[k:n + k] << np.uint32(8 * k)
    return found, at[:-1], np.maximum(at[:-1], at[1:] - GRAM_BYTES + 1)


@dataclass
class LanguageFilter:
    """languages: their names; slots: (2^bits, words of 64 languages); false_hits: chance per language of a false hit."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    @staticmethod
    def build(languages: list[str], gram: np.ndarray, language: np.ndarray, bits: int = 20) -> LanguageFilter:
        """From rows (n-gram, position of a language that uses it)."""
        slots = np.zeros((1 << bits, (len(languages) + 63) // 64), dtype=np.uint64)
        for h in HASHES:
            np.bitwise_or.at(slots, (LanguageFilter._slot(gram, h, bits), language // 64),
                             np.uint64(1) << (language % 64).astype(np.uint64))
        filled = [np.mean((slots[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(languages))]
        return LanguageFilter(languages, slots, np.array(filled) ** len(HASHES))

    @staticmethod
    def _slot(gram: np.ndarray, multiplier: int, bits: int) -> np.ndarray:
        h = gram * np.uint32(multiplier)
        return ((h ^ (h >> np.uint32(15))) * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - bits)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of each text's n-grams that each language uses, without false hits; number of n-grams."""
        found, begin, end = grams(data, offsets)
        bits = len(self.slots).bit_length() - 1
        masks = self.slots[self._slot(found, HASHES[0], bits)]
        for h in HASHES[1:]:
            masks &= self.slots[self._slot(found, h, bits)]
        n = end - begin
        out = np.zeros((len(n), len(self.languages)))
        for k, wrong in enumerate(self.false_hits):
            hits = np.concatenate([[0], np.cumsum((masks[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1), dtype=np.int64)])
            out[:, k] = ((hits[end] - hits[begin]) / np.maximum(n, 1) - wrong) / max(1 - wrong, 1e-9)
        return np.clip(out, 0, 1), n


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of a key's text leaves the remainder `part`."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part


def learn_languages(labelled: DataFrame, docs_per_language: int = 5000, least_share: float = 1e-5,
                    least_ratio: float = 0.25) -> LanguageFilter:
    """Fit the filter on columns doc_id, text and lang.

    Training reads about `docs_per_language` texts of each language, chosen by a
    hash of the id. An n-gram counts for a language when it makes up at least
    `least_share` of the language's n-grams (so a language has at most
    1 / least_share of them) and is at least `least_ratio` times as frequent as
    in the language that uses it most. Rows without text or language teach
    nothing; without any labelled row there is no language.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count()
    sample = (labelled.join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("count") < docs_per_language * (1 << 20)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, data, offsets in chunks(batch.column("text")):
                found, begin, end = grams(data, offsets)
                for name in set(names[first:first + len(begin)]):
                    own = np.flatnonzero(names[first:first + len(begin)] == name)
                    gram, n = np.unique(np.concatenate([found[begin[i]:end[i]] for i in own]), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(gram), pa.string()),
                                                      "gram": pa.array(gram.astype(np.int64)), "n": pa.array(n)})

    counts = (sample.select("lang", "text").mapInArrow(counted, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    used = (counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
            .where(F.col("share") >= least_share)
            .groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("lang", "share")).alias("by"))
            .select("gram", F.explode(F.filter("by", lambda x: x["share"] >= least_ratio * F.col("most"))["lang"]).alias("lang")))
    table = used.toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    place = {name: k for k, name in enumerate(languages)}
    return LanguageFilter.build(languages, table.column("gram").to_numpy().astype(np.uint32),
                                np.array([place[x] for x in table.column("lang").to_pylist()], dtype=np.int64))


def language_of(spark: SparkSession, model: LanguageFilter) -> callable:
    """A column function: text -> struct(lang, score, n_grams).

    `lang` is "und" where the text is null or has no letter. A text whose
    n-grams no language knows gets the first language with score 0.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("n_grams", pa.int64())])

    @arrow_udf("lang string, score double, n_grams long")
    def predict(texts: pa.Array) -> pa.Array:
        model, names, scores, sizes = shared.value, [], [], []
        for first, data, offsets in chunks(texts):
            shares, n = model.shares(data, offsets) if model.languages else (np.zeros((len(offsets) - 1, 1)), np.diff(offsets))
            best = shares.argmax(axis=1)
            letters = np.concatenate([[0], np.cumsum((_LETTERS[data] > 32) & (data < 128))])
            plain = letters[offsets[1:]] > letters[offsets[:-1]]
            for k, b in enumerate(best):
                known = model.languages and (plain[k] or any(map(str.isalpha, texts[first + k].as_py() or "")))
                names.append(model.languages[b] if known else "und")
                scores.append(float(shares[k, b]) if known else 0.0)
            sizes.append(n)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(np.concatenate(sizes) if sizes else [], pa.int64())], fields=list(kind))

    return predict


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones.

    The last third, `held_out`, is for measuring accuracy.
    """
    docs = read(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 3, 1)
    predict = language_of(spark, learn_languages(docs.where(~out)))
    return (docs.select("doc_id", out.alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def known_language(docs: DataFrame, least_score: float = 0.2, least_grams: int = 50) -> DataFrame:
    """The documents written in a language that the labelled ones teach, all columns kept.

    Rejected: texts that are null or have no letter, and texts of at least
    `least_grams` n-grams of which the best language uses less than `least_score`.
    """
    found = language_of(docs.sparkSession, learn_languages(docs))("text")
    return docs.where((found["lang"] != "und") & ((found["score"] >= least_score) | (found["n_grams"] < least_grams)))
