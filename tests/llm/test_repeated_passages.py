"""Passages of some fifty words that occur in several documents are cut; the text around them stays."""

from __future__ import annotations

import contextlib
import io

from ticketscope.llm.suffix_dedup import without_repeats


def test_a_passage_of_fifty_words_is_cut(spark):
    passage = " ".join(f"shared{k % 7}" for k in range(20)) + " " + " ".join(chr(97 + k) * 4 for k in range(26)) + " and so on"
    own = [" ".join(f"w{doc}x{k}" for k in range(40)) for doc in range(4)]
    texts = [f"{own[0]} 0{passage}0 end", f"{own[1]} 1{passage}1 end", own[2], f"{own[3]} {passage[:150]}", passage[:150]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert 200 < len(passage) < 350
    kept = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert kept == {0: f"{own[0]} 00 end", 1: f"{own[1]} 11 end"} | {k: texts[k] for k in (2, 3, 4)}


def test_each_text_is_cut_once(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        without_repeats(docs).explain()
    assert plan.getvalue().count("ArrowEvalPython") == 1
