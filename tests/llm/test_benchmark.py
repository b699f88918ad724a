"""Benchmark windows in documents, against a plain search, with one automaton and with many."""

from __future__ import annotations

import hashlib
import random
import re

from ticketscope.llm.decontaminate import contamination, with_matches


def made_up_tables(spark):
    """Made-up items and documents of few different words, so that windows overlap and touch; some are odd."""
    rng = random.Random(3)
    words = lambda n: [rng.choice(["la", "lo", "É", "x1", "Mi"]) for _ in range(n)]
    items = [(k, " ".join(words(rng.choice([3, 13, 14, 30])))) for k in range(40)]
    items += [(2, "another text of item two"), (None, "an item without id"), (90, None), (91, ""), (92, "?!")]
    docs = [(0, None), (1, ""), (2, " - "), (3, "an item, without ID"), (4, "word " * 150_000 + items[3][1])]
    for k in range(5, 60):
        pieces = [rng.choice(items)[1] or "" if rng.random() < 0.6 else " ".join(words(rng.randrange(20))) for _ in range(4)]
        docs.append((k, rng.choice([" ", ", ", " -- "]).join(pieces)))
    docs.append(docs[-1])
    return (spark.createDataFrame(docs, "doc_id long, text string").repartition(3), docs,
            spark.createDataFrame(items, "item_id long, text string"), items)


def plain_search(text, items, size=13):
    """Words, hit words and items found, by comparing every window with every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    places = {}
    for item, own in items:
        own = split(own)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            places.setdefault(tuple(own[k:k + size]), set()).add(item)
    for n in {len(w) for w in places}:
        for k in range(len(words) - n + 1):
            if own := places.get(tuple(words[k:k + n])):
                hit |= set(range(k, k + n))
                found |= own
    return len(words), len(hit), sorted(found - {None})


def test_one_and_many_automata_equal_a_plain_search(spark):
    docs, texts, benchmark, items = made_up_tables(spark)
    want = sorted((k, *plain_search(text, items)) for k, text in texts)
    results = [with_matches(docs, benchmark, "m", automaton_bytes=size).collect() for size in (64 << 20, 700)]
    for rows in results:
        assert sorted((r.doc_id, r.m.n_words, r.m.n_hit, r.m["items"]) for r in rows) == want
    spans = [sorted((r.doc_id, [tuple(s) for s in r.m.spans]) for r in rows) for rows in results]
    assert spans[0] == spans[1]


def test_contamination_columns(spark, scratch_dir):
    docs, texts, benchmark, items = made_up_tables(spark)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = sorted(tuple(r)[:6] for r in contamination(spark, scratch_dir).collect())
    want = []
    for k, text in texts:
        n, hit, found = plain_search(text, items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        want.append((k, n, hit, len(found), digest, hit > 0 and 20 * hit >= n))
    assert got == sorted(want)


def test_empty_tables(spark):
    docs, _, benchmark, _ = made_up_tables(spark)
    assert with_matches(docs.limit(0), benchmark).count() == 0
    assert {r.matches.n_hit for r in with_matches(docs, benchmark.limit(0)).collect()} == {0}
