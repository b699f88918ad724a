"""Personal data: patterns against plain regular expressions, the tagger by held-out accuracy. All data is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from ticketscope.llm.personal_data import CORE, KINDS, MARGIN, labelled_windows, pattern_spans, personal_data_report, tagged_spans, trained_tagger
from ticketscope.llm.tagger import Tagger

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text: str) -> list[tuple[int, int, str]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            odd = sum(digits[-1::-2]) + sum(2 * d // 10 + 2 * d % 10 for d in digits[-2::-2])
            if {"email": True, "ip": all(int(n) < 256 for n in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and odd % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def test_patterns_match_plain_expressions():
    rng, bits = random.Random(3), ["1", "2", "12", "255", "300", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "é", "4111", "1111"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 16)))
        assert pattern_spans(text) == plain(text), text
    for long in ("a" * 10**6, "1" * 10**6, "@" * 10**6, "a@" * 10**5, "+" + " " * 10**6):  # takes hours if a pattern backtracks over it
        assert pattern_spans(long) == []


def stretches(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiounrstlm", k=rng.randint(2, 8)))
    return [" ".join(word() for _ in range(18)) + f" in {rng.randint(1900, 2030)} " + " ".join(word() for _ in range(6)) for _ in range(n)]


def test_tagger_finds_held_out_data():
    tagger = Tagger(len(KINDS)).fit(*labelled_windows(stretches(1, 400)))
    windows, tags = labelled_windows(stretches(2, 200), seed=5)
    core = slice(MARGIN, MARGIN + CORE)  # data that a window's edge cuts is judged by the next window
    found, tags = tagger.decode(windows)[:, core], tags[:, core]
    assert (found == tags)[tags > 0].mean() > 0.9
    assert (found > 0)[tags == 0].mean() < 0.02
    text = " ".join(stretches(3, 40)) + " call (212) 555-0143 today " + " ".join(stretches(4, 40))
    start = text.index("(212)")
    assert (start, start + 14, "phone") in tagged_spans(["", text], tagger)[1]


def test_gradients_match_differences():
    windows, tags = labelled_windows(stretches(1, 2))
    tagger = Tagger(len(KINDS), hidden=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}

    def loss() -> float:
        scores, w, total = tagger._scores(tagger._states(windows)[0])[1].astype(np.float64), tagger.weights, 0.0
        for k, own in enumerate(tags):
            ahead, gold = scores[0, k] + w["first"], scores[0, k, own[0]] + w["first"][own[0]]
            for t in range(1, len(scores)):
                ahead = np.logaddexp.reduce(ahead[:, None] + w["moves"], axis=0) + scores[t, k]
                gold += w["moves"][own[t - 1], own[t]] + scores[t, k, own[t]]
            total += np.logaddexp.reduce(ahead) - gold
        return total / len(tags)

    for name, gradient in tagger._gradients(windows, tags).items():
        weight, at = tagger.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 0.01
        above = loss()
        weight[at] -= 0.02
        assert np.isclose((above - loss()) / 0.02, gradient[at], rtol=0.02), name
        weight[at] += 0.01


def test_report_keeps_what_the_patterns_find(spark):
    texts = [None, "", "none here", "a@b.cd 1.2.3.4 4111 1111 1111 1111 and +1 (212) 555-0143", "é" * 50_000 + " x@y.zz"] + stretches(6, 60)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, texts[3]])], "doc_id long, text string, spans string").repartition(3)
    tagger = trained_tagger(docs)
    for rows in (personal_data_report(docs, tagger).collect(), personal_data_report(docs, None).collect()):
        assert len(rows) == len(texts) + 1
        for r in rows:
            base = plain([*texts, texts[3]][r.doc_id] or "")
            written = [f"{k}:{a}:{b}" for a, b, k in base]
            assert [r[f"n_{k}"] for k in KINDS] == [sum(s[2] == k for s in base) for k in KINDS]
            assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
            assert set(written) <= set(r.spans.split(",")) or not written
    assert trained_tagger(docs.limit(0)) is None and personal_data_report(docs.limit(0), None).count() == 0
