"""Finding personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns find what is written by the book. A character tagger, trained on what
the patterns find in the corpus and on the same kinds of data in other usual
notations, adds what they miss, such as phone numbers without a country code.
It reads overlapping windows; each character takes its tag from the window that
shows most text around it, and spans are read off the joined tags of the text.
"""

from __future__ import annotations

import pickle
import random
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticketscope.llm.tables import bound_batches, read
from ticketscope.llm.tagger import Tagger, classes

KINDS = ["email", "ip", "card", "phone"]
#: A window has CORE characters whose tags count, and MARGIN more on each side.
CORE, MARGIN = 48, 24
BLOCK = 512

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNAL = re.compile("[0-9@]")

#: Usual notations that the tagger learns besides those in the corpus; None is other data with digits.
#: 0 stands for any digit, n for a number up to 255, x for a hexadecimal digit, w for a word.
NOTATIONS = {
    "email": ["w@w.com", "w.w@w.org", "w00@w0.w.com", "w_w@w-w.net", "w+w@w.co.uk"],
    "ip": ["n.n.n.n"],
    "card": ["0000000000000000", "0000 0000 0000 0000", "0000-0000-0000-0000", "0000.0000.0000.0000", "000000000000000", "0000 000000 00000"],
    "phone": ["+0 (000) 000-0000", "+00 000 0000000", "+00 00 000 00 00", "(000) 000-0000", "000-000-0000", "000.000.0000", "0000 000 0000", "00 00 00 00 00"],
    None: ["0000-00-00", "00/00/0000", "00:00", "$0,000.00", "0.0", "00%", "0000", "0", "0.00.0", "xxxxxxxxxxxxxxxxxxxxxxxx", "w000", "#000000", "00,000,000",
           "000-0-00-000000-0", "w@", "@w"],
}


def _luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str, mistyped: bool = False) -> list[tuple[int, int, str]]:
    """(start, stop, kind) of all data that the patterns find, by start; with `mistyped` also cards whose last digit doesn't fit."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
        # Nothing before this sign can be part of a later address, as the sign itself can't.
        done = match.end() if match else at + 1
        at = text.find("@", done)
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(n.lstrip("0")) < 4 and int(n) < 256 for n in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and (mistyped or _luhn(digits)):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _tags(text: str, spans: list[tuple[int, int, str]]) -> np.ndarray:
    tags = np.zeros(len(text), dtype=np.int64)
    for start, stop, kind in spans:
        if not tags[start:stop].any():
            tags[start:stop] = 2 * KINDS.index(kind) + 2
            tags[start] -= 1
    return tags


def _written(notation: str, rng: random.Random) -> str:
    """Made-up data in a notation."""
    draw = {"0": lambda: rng.choice("0123456789"), "x": lambda: rng.choice("0123456789abcdef"), "n": lambda: str(rng.randrange(256)),
            "w": lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))}
    known = (".com", ".org", ".net", ".co.uk")
    end = next((k for k in known if notation.endswith(k)), "")
    return "".join(draw.get(c, lambda c=c: c)() for c in notation[:len(notation) - len(end)]) + end


def labelled_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character classes and their tags: each text as it is, and twice with made-up data put between its words."""
    rng, size, windows, tags = random.Random(seed), CORE + 2 * MARGIN, [], []
    for text in texts:
        for kind in ("", *rng.choices([*KINDS, None], k=2)):
            own, spans = text, pattern_spans(text, mistyped=True)
            if kind != "":
                gaps = [m.start() for m in re.finditer(" ", text) if not any(a < m.start() < b for a, b, _ in spans)] or [0]
                at, new = rng.choice(gaps), _written(rng.choice(NOTATIONS[kind]), rng)
                own = f"{text[:at]} {new}{text[at:]}"
                spans = [(a + (len(new) + 1) * (a >= at), b + (len(new) + 1) * (a >= at), k) for a, b, k in spans]
                spans += [(at + 1, at + 1 + len(new), kind)] if kind else []
            start = rng.randint(0, max(0, len(own) - size))
            for rows, row in ((windows, classes(own)), (tags, _tags(own, spans))):
                rows.append(np.pad(row[start:start + size], (0, max(0, size - len(own)))))
    return np.array(windows), np.array(tags)


def trained_tagger(docs: DataFrame, sample: int = 500) -> Tagger | None:
    """A tagger for KINDS, or None if no text has a digit or an @.

    It learns in one task from at most `sample` stretches of `docs` (text) around such
    characters, those with the smallest hashes.
    """
    bound_batches(docs.sparkSession)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, reach = [], CORE + MARGIN
            for text in batch.column("text"):
                text, at = text.as_py() or "", 0
                while match := _SIGNAL.search(text, at):
                    found.append(text[max(0, match.start() - reach):match.start() + reach])
                    at = match.start() + reach
            yield pa.RecordBatch.from_pydict({"stretch": pa.array(found, pa.string())})

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [t for batch in batches for t in batch.column("stretch").to_pylist()]
        if texts:
            yield pa.RecordBatch.from_pydict({"tagger": [pickle.dumps(Tagger(len(KINDS)).fit(*labelled_windows(texts)))]})

    chosen = (docs.select("text").mapInArrow(stretches, "stretch string")
              .select(F.xxhash64("stretch").alias("key"), "stretch").orderBy("key", "stretch").limit(sample))
    row = chosen.select("stretch").coalesce(1).mapInArrow(learned, "tagger binary").first()
    return pickle.loads(row.tagger) if row else None


def _plausible(text: str, kind: str) -> bool:
    digits = sum(c in "0123456789" for c in text)
    return {"email": "@" in text[1:-1], "ip": text.count(".") == 3 and digits > 3, "card": 12 <= digits <= 19, "phone": 7 <= digits <= 15}[kind]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, str]]]:
    """(start, stop, kind) of the data that the tagger finds in each text.

    Windows without a digit or an @ in or next to their core hold none of the kinds and aren't decoded.
    """
    cores, rows = [], []
    for k, text in enumerate(texts):
        if not _SIGNAL.search(text):
            continue
        own = np.pad(classes(text), (MARGIN, MARGIN + CORE))
        at = np.flatnonzero((own == 1) | (own == classes("@")[0])) - MARGIN
        near = np.unique((at // CORE)[:, None] + np.arange(-1, 2))
        near = near[(near >= 0) & (near * CORE < len(text))]
        cores += [(k, int(c)) for c in near]
        rows.append(np.lib.stride_tricks.sliding_window_view(own, CORE + 2 * MARGIN)[near * CORE])
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    if not rows:
        return found
    rows = np.concatenate(rows)
    tags = np.concatenate([tagger.decode(rows[k:k + BLOCK])[:, MARGIN:MARGIN + CORE] for k in range(0, len(rows), BLOCK)])
    owner, core = np.array(cores).T
    text, place, tag = np.repeat(owner, CORE), (core[:, None] * CORE + np.arange(CORE)).ravel(), tags.ravel()
    inside = tag > 0
    text, place, tag = text[inside], place[inside], tag[inside]
    kind = (tag - 1) // 2
    new = np.ones(len(tag), dtype=bool)
    new[1:] = (tag[1:] % 2 == 1) | (kind[1:] != kind[:-1]) | (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)
    edges = np.append(np.flatnonzero(new), len(tag))
    for a, b in pairwise(edges):
        own, start, stop = texts[text[a]], int(place[a]), int(place[b - 1]) + 1
        start, stop = start + len(own[start:stop]) - len(own[start:stop].lstrip()), start + len(own[start:stop].rstrip())
        if _plausible(own[start:stop], KINDS[kind[a]]):
            found[text[a]].append((start, stop, KINDS[kind[a]]))
    return found


def find_personal_data(spark: SparkSession, tagger: Tagger | None) -> callable:
    """A column function: text -> struct(base, spans), both lists of (start, stop, kind) in code points.

    `base` is what the patterns find; `spans` adds what the tagger finds elsewhere. A null text has none.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(tagger)
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))

    @arrow_udf("struct<base: array<struct<start: long, stop: long, kind: string>>, spans: array<struct<start: long, stop: long, kind: string>>>")
    def found(texts: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        base = [pattern_spans(t) if _SIGNAL.search(t) else [] for t in texts]
        added = tagged_spans(texts, shared.value) if shared.value else [[] for _ in texts]
        spans = []
        for known, new in zip(base, added, strict=True):
            free = _free(known, new)
            spans.append(sorted(known + free, key=lambda s: (s[0], KINDS.index(s[2]))))
        return pa.StructArray.from_arrays([_list(base, span), _list(spans, span)], ["base", "spans"])

    return found


def _free(known: list[tuple[int, int, str]], new: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The new spans that touch no known one; both are sorted by start."""
    free, at, reach = [], 0, -1
    for start, stop, kind in new:
        while at < len(known) and known[at][0] < stop:
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= start:
            free.append((start, stop, kind))
    return free


def _list(rows: list[list[tuple[int, int, str]]], kind: pa.DataType) -> pa.Array:
    return pa.array([[{"start": a, "stop": b, "kind": k} for a, b, k in row] for row in rows], kind)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_report(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """For each row of `docs` (doc_id, text): the data found by the patterns, counted by kind, its digest, and all spans."""
    found = docs.select("doc_id", find_personal_data(docs.sparkSession, tagger)("text").alias("found"))
    counts = [F.expr(f"cast(size(filter(found.base, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("found.base")), 256).alias("base_sha256"),
                        _joined(F.col("found.spans")).alias("spans"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of a folder, by patterns and by a tagger trained on the same documents."""
    docs = read(spark, folder, "documents")
    return personal_data_report(docs, trained_tagger(docs))
