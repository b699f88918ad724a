"""Finding benchmark questions and answers inside training documents.

All benchmark items are normalised and cut into windows of consecutive words.
One Aho-Corasick automaton holds every window, so each document is normalised
and scanned once, whatever the number of items. Matches are mapped back to
character positions of the original text. Only a benchmark too large for one
automaton in a worker's memory is dealt to several, used one after the other.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticketscope.llm.tables import bound_batches, checkpointed, read

#: Words are runs of ASCII letters, digits and all characters beyond ASCII; the rest separates them.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

MATCHES = "struct<n_words: long, n_hit: long, items: array<long>, spans: array<struct<start: long, stop: long>>>"


def folded_words(text: str | None) -> list[bytes]:
    """The text's words, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WindowScanner:
    """The automaton over all windows of `size` words of the items; a shorter item is one window."""

    def __init__(self, items: list[tuple[int | None, str | None]], size: int):
        self.items, self.size, self._automaton = items, size, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        """Built at first use in each worker process, then kept."""
        if self._automaton is None:
            owners: dict[str, set] = {}
            lengths: dict[str, int] = {}
            for item, text in self.items:
                words = folded_words(text)
                for k in range(max(1, len(words) - self.size + 1) if words else 0):
                    window = words[k:k + self.size]
                    key = (b" " + b" ".join(window) + b" ").decode("latin-1")
                    owners.setdefault(key, set()).add(item)
                    lengths[key] = len(window)
            built = ahocorasick.Automaton()
            for key, own in owners.items():
                built.add_word(key, (lengths[key], len(key), own))
            if owners:
                built.make_automaton()
            self._automaton = built
        return self._automaton

    def scan(self, text: str | None, before: dict | None = None) -> dict:
        """Words, words inside matches, matched items and the matched stretches as character positions.

        `before` is what another scanner found in the same text; the result holds the matches of both.
        """
        words = folded_words(text)
        found = []
        if words and len(self.automaton()):
            line = (b" " + b" ".join(words) + b" ").decode("latin-1")
            found = list(self.automaton().iter(line))
        if not found:
            return before or {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
        begins = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])  # position of the space before each word
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        items: set = set()
        for end, (n, length, own) in found:
            first = int(np.searchsorted(begins, end - length + 1))
            edges[first] += 1
            edges[first + n] -= 1
            items |= own
        places = [m.span() for m in _WORD.finditer(text)]
        if before and before["spans"]:
            firsts = np.array([place[0] for place in places])
            np.add.at(edges, np.searchsorted(firsts, [span["start"] for span in before["spans"]]), 1)
            np.add.at(edges, np.searchsorted(firsts, [span["stop"] for span in before["spans"]]), -1)
            items |= set(before["items"])
        hit = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
        starts, stops = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:]) - 1
        return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(items - {None}),
                "spans": [{"start": places[a][0], "stop": places[b][1]} for a, b in zip(starts, stops, strict=True)]}


def _matcher(spark: SparkSession, items: DataFrame, window_words: int) -> callable:
    """A column function (text, earlier matches) -> matches, with one automaton over the items."""
    rows = items.select("item_id", "text").where("text is not null").collect()
    shared = spark.sparkContext.broadcast(WindowScanner([(r[0], r[1]) for r in rows], window_words))
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                      ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])

    @arrow_udf(MATCHES)
    def matches(texts: pa.Array, before: pa.Array) -> pa.Array:
        scanner = shared.value
        return pa.array([scanner.scan(text.as_py(), found.as_py()) for text, found in zip(texts, before, strict=True)], kind)

    return matches


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str = "matches", window_words: int = 13,
                 automaton_bytes: int = 64 << 20) -> DataFrame:
    """`docs` with a column `name`: struct(n_words, n_hit, items, spans) of each text.

    `benchmark` has item_id and text. Its texts are measured first: up to
    `automaton_bytes` go to every worker at once, in one automaton. More are dealt
    to automata of about half that size. The documents are then stored between
    one and the next, so that a worker holds one of them at a time; the result is
    the same. Items without words match nothing. An item without an id marks its
    words but isn't listed. Null or empty texts have no words. Repeated documents
    are each reported, and a column called `name` is replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 if size <= automaton_bytes else -(-2 * size // automaton_bytes)
    found = docs.withColumn(name, F.lit(None).cast(MATCHES))
    for part in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        found = (checkpointed(found) if part else found).withColumn(name, _matcher(spark, items, window_words)("text", name))
    return found


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark window."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, the items found and the verdict."""
    m = F.col("m")
    return (with_matches(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"), "m")
            .select("doc_id", m["n_words"].alias("n_words"), m["n_hit"].alias("n_hit"),
                    F.size(m["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort(m["items"].cast("array<string>")), ","), 256).alias("items_sha256"),
                    is_contaminated(m["n_hit"], m["n_words"]).alias("contaminated"), m["spans"].alias("spans")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, all columns kept."""
    m = F.col("_benchmark_matches")
    return (with_matches(docs, benchmark, "_benchmark_matches")
            .where(~is_contaminated(m["n_hit"], m["n_words"])).drop("_benchmark_matches"))
