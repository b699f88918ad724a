"""The filter audit against a plain walk through every order, over small made-up documents."""

from __future__ import annotations

import re
from itertools import permutations

from ticketscope.llm.filter_audit import FILTERS, filter_interactions, filter_masks, order_audit

WORDS = " ".join(f"word{k}" for k in range(60))
TEXTS = [None, "", WORDS, WORDS, WORDS.upper(), f"{WORDS} #", "a " * 80, "A " * 80 + "$", "A b", "A b", f"\t{WORDS}\n", WORDS + " é" * 40, "x" * 300_000]


def plain(rows: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    def fails(k: int, text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any(other < k and (t or "") == text for other, t, _ in rows)}
        return {f for f, hit in found.items() if hit}

    docs = [(source or "", fails(k, text or ""), *labels.get(k, (0, 0))) for k, text, source in rows]
    out = []
    for part in {d[0] for d in docs}:
        own, removed_by, steps = [d for d in docs if d[0] == part], dict.fromkeys(FILTERS, 0), []
        for order in permutations(FILTERS):
            left = own
            for k, f in enumerate(order):
                here = [d for d in left if f in d[1]]
                left, before = [d for d in left if f not in d[1]], len([d for d in own if f in d[1]]) - len(here)
                removed_by[f] += len(here)
                steps.append((part, "".join(order), k + 1, len(left), len(here), before, sum(d[1] == {f} for d in own),
                              sum(d[2] == 1 for d in here), sum(d[3] == 1 for d in here)))
        out += [(*s, removed_by[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_audit_matches_plain_walk(spark, scratch_dir):
    rows = [(3 * k % 13, text, [None, "", "b", "c"][k % 4]) for k, text in enumerate(TEXTS)]
    labels = {0: (1, 0), 3: (0, 1), 5: (1, 1), 6: (None, 1), 99: (1, 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS part", "1 AS mask", "2 AS quality")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").selectExpr("*", "'x' AS text")
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    marks.write.parquet(f"{scratch_dir}/labels.parquet")
    assert sorted(map(tuple, filter_interactions(spark, scratch_dir).collect())) == plain(rows, labels)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (2, "a", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    rows = [r for r in order_audit(filter_masks(docs, labels)).collect() if r.filter_order == "EABCD" and r.step == 1]
    assert [(r.kept, r.removed, r.good_lost, r.toxic_lost) for r in rows] == [(1, 2, 1, 1)]
    assert order_audit(filter_masks(docs.limit(0), labels)).count() == 0
    assert order_audit(filter_masks(docs, labels.limit(0))).count() == 600
