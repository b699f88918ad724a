"""Token alignment against a plain computation over small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np

from ticketscope.llm.alignment import ByteTokens, PieceTokens, aligned_documents, alignment_report, coalesced

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "a", "The  quick\tbrown fox.\n\n  jumps", "über größe 東京 🙂🙂", "▁ isn't kept as a space", "<|endoftext|> </s> <0x41>",
         "same text", "same text", " " * 5000 + "end", "unbrokenword" * 3000]


def plain(texts: list[str | None]) -> list[tuple]:
    a, b = (kind(open(path, "rb").read()) for kind, path in zip((ByteTokens, PieceTokens), FILES, strict=True))
    rows, seen = [], Counter()
    for text in texts:
        sides = [v.encode(t) for v, t in ((a, f" {text}"), (b, text))] if text else [[], []]
        if any(b"".join(v.spelling[k] for k in ids) != f" {text}".encode() for v, ids in zip((a, b), sides, strict=True)):
            sides = [[], []]
        ends = [dict(zip(np.cumsum([len(v.spelling[k]) for k in ids]).tolist(), ids, strict=True)) for v, ids in zip((a, b), sides, strict=True)]
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups = ["|".join(",".join(str(k) for e, k in own.items() if since < e <= cut) for own in ends)
                  for since, cut in zip([0, *cuts], cuts, strict=False)]
        links = [(ends[0][c], ends[1][c]) for c in cuts]
        seen.update(links)
        rows.append((len(sides[0]), len(sides[1]), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if cuts else ""))
    best = {second: max(n for (_, other), n in seen.items() if other == second) for _, second in seen}
    return [(k, a, b, n, len(links), sum(seen[x] == best[x[1]] for x in links), sum(seen[x] for x in links), digest)
            for k, (a, b, n, links, digest) in enumerate(rows)]


def test_alignment_matches_plain_computation(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    assert sorted(tuple(r)[:8] for r in alignment_report(docs, *FILES).collect()) == plain(TEXTS)


def test_documents_of_a_folder_and_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([(7, "twice"), (7, "twice"), (8, None)], "doc_id long, text string")
    docs.selectExpr("doc_id", "text", "1 AS row", "'x' AS links").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = sorted(tuple(r)[:8] for r in aligned_documents(spark, scratch_dir).collect())
    assert rows[0] == rows[1] and rows[0][0] == 7 and rows[0][6] == 2 * rows[0][4] and rows[2] == (8, 0, 0, 0, 0, 0, 0, "")
    assert alignment_report(docs.limit(0), *FILES).count() == 0


def test_coalescing_groups_and_overlaps():
    a, b, left, right = coalesced(np.array([2, 5, 6, 9]), np.array([3, 5, 6, 7, 9]))
    assert a.tolist() == [0, 0, 1, 2] and b.tolist() == [0, 0, 1, 2, 2]
    assert list(zip(left.tolist(), right.tolist(), strict=True)) == [(0, 0), (1, 0), (1, 1), (2, 2), (3, 3), (3, 4)]
