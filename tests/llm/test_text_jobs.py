"""The text jobs against plain Python over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ticketscope.llm.chat import ChatTemplate, format_conversations, read_back
from ticketscope.llm.decontaminate import with_matches, without_benchmark
from ticketscope.llm.embedding_dedup import embedding_groups, similar_pairs
from ticketscope.llm.html_text import main_text
from ticketscope.llm.language import known_language, language_of, learn_languages
from ticketscope.llm.lattice_score import Lattice, text_scores
from ticketscope.llm.mixing import mixed, shard_quotas, source_targets
from ticketscope.llm.shingle_join import SignatureTree, _packed, _repeated, _sharing, one_of_each_group, part_keys, shingle_components
from ticketscope.llm.suffix_dedup import suffix_array, with_windows, without_repeats
from ticketscope.llm.warc import read_archives, with_revisits, write_archives

COLUMNS = "doc_id long, text string, lang string, source string, shard int, block string, part string"


def sentences(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def edited(text: str, seed: int, edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for k in rng.sample(range(len(words)), min(edits, len(words))):
        words[k] = f"new{seed}x{k}"
    return " ".join(words)


def odd_documents(spark):
    """Made-up texts: copies, near copies with few and many edits, shared passages, null, empty, blank and one-word texts."""
    base, passage = sentences(1, 120), sentences(2, 60)
    texts = [None, "", " \t\n", "one", "One", base, base, base.upper()]
    texts += [edited(base, k, k % 7) for k in range(40)]
    texts += [f"{sentences(100 + k, 20)} {passage} é{k} {sentences(200 + k, 15)}" for k in range(12)] + ["ab " * 300, "x" * 500]
    rows = [(k, t, "en", [None, "b", "a"][k % 3], 1, "block", "part") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3), texts


def test_shingle_components_match_brute_force(spark):
    docs, texts = odd_documents(spark)
    for size, percent in ((5, 80), (4, 85), (2, 60)):
        sets = []
        for t in texts:
            words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
            sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
        group = list(range(len(texts)))
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = [new if g == old else g for g in group]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(docs, size, percent).collect()}
        assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(0)
    for n in (1, 2, 7, 8, 14, 40, 300):
        for _ in range(60):
            a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
            gone = n * 15 // 100
            b = a[gone:] if rng.random() < 0.5 else np.unique(np.concatenate([a[gone // 2:], rng.integers(0, 1 << 63, gone // 3, dtype=np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 100 * both >= 85 * (len(a) + len(b) - both):
                assert len(np.intersect1d(part_keys(a, 85), part_keys(b, 85)))


def test_common_parts_are_joined_without_a_window(spark):
    met = _sharing(spark.createDataFrame([(1, 5), (1, 3), (1, 3), (2, 4), (3, 7), (3, 7)], "part long, doc_id long"))
    assert "Window" not in met._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in met.collect()} == {(3, 3), (3, 5)}


def test_parts_are_sent_in_few_bytes_and_repeated_ones_found():
    rng = np.random.default_rng(5)
    sent = []
    for k in range(3):  # part 7 is in every document, part 8 once in each batch
        part = np.concatenate([rng.integers(9, 1 << 63, 200_000, dtype=np.uint64), np.full(1000, 7, np.uint64), np.array([8], np.uint64)])
        sent.append(_packed(part, np.arange(len(part), dtype=np.uint64) // np.uint64(200) + np.uint64(1000 * k)))
    table = pa.Table.from_batches(sent)
    assert pc.sum(pc.binary_length(table["keys"])).as_py() < 5.2 * 600_000
    groups = [table.filter(pc.equal(table["part_group"], g)) for g in pc.unique(table["part_group"]).to_pylist()]
    found = pa.concat_tables([_repeated(g) for g in groups]).group_by("part").aggregate([("doc_id", "count")])
    assert sorted(found["doc_id_count"].to_pylist()) == [3, 3003]
    assert max(g.num_rows for g in groups) <= 6


def test_signature_tree_connects_what_links_connect():
    rng = np.random.default_rng(3)
    core = rng.integers(0, 1 << 63, 100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([core[:90 - k % 9], rng.integers(0, 1 << 63, k % 25, dtype=np.uint64)])) for k in range(100)]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))

    def groups(pairs):
        label = list(range(len(sets)))
        for i, j in pairs:
            label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
        return label

    everything = [(i, j) for i in range(len(sets)) for j in range(i) if near(sets[i], sets[j])]
    assert groups(SignatureTree(sets).links(85)) == groups(everything)


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(1)
    for _ in range(500):
        x = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        assert suffix_array(x).tolist() == sorted(range(len(x)), key=lambda i: x[i:].tolist())


@pytest.mark.parametrize("length", [40, 60])
def test_repeated_passages_match_brute_force(spark, length):
    docs, texts = odd_documents(spark)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    got = with_windows(docs, length)[0].collect()
    for row in got:
        own = data[row.doc_id]
        want = {k for k in range(len(own) - length + 1) if seen[own[k:k + length]] > 1}
        assert {k for w in row["__windows"] or [] for k in range(w.first, w.last + 1)} == want
    assert len(got) == len(texts)
    kept = without_repeats(docs, length)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {0, 1, 2, 3, 4}


def test_repeated_rows_keep_their_text_once(spark):
    text, other = sentences(7, 150), sentences(8, 150)
    rows = [(1, text), (1, text), (2, other), (3, edited(text, 1, 2)), (4, None), (4, None), (5, "short"), (5, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = without_repeats(one_of_each_group(docs))
    assert sorted(map(tuple, kept.collect())) == [(1, text), (2, other), (4, None), (5, "short")]


def test_benchmark_windows(spark):
    item = "What is the Capital of the large island that lies south of here, and why?"
    text = f"Intro é words. {item.upper().replace(' ', ' - ')} More words follow."
    bench = spark.createDataFrame([(7, item), (8, "ok!"), (9, None), (None, ""), (10, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None), (4, ""), (5, "well OK then")], "doc_id long, text string")
    got = {r.doc_id: r.m for r in with_matches(docs, bench, "m").collect()}
    assert (got[1]["n_hit"], got[1]["items"]) == (15, [7])
    span = got[1]["spans"][0]
    assert text[span.start:span.stop].startswith("WHAT") and text[span.start:span.stop].endswith("WHY")
    assert [got[k]["items"] for k in (2, 3, 4, 5)] == [[], [], [], [8]]
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == {2, 3, 4}


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(k, sentences(k, k % 50), ["s1", "s2", None, "s3"][min(3, k % 7)], 1) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    mix, sources = mixed(docs, words_per_shard=2000)
    size = {r[0]: len(r[1].split()) for r in rows}
    taken = defaultdict(int)
    first = sorted((r.doc_id, r.shard, r.position, r.source) for r in mix.collect())
    for doc, _, _, source in first:
        taken[source] += size[doc]
    for r in sources.collect():
        assert abs(taken[r.source] - r.target) <= 0.01 * r.target + 5
    assert max(Counter(d for d, *_ in first).values()) <= 2
    assert first == sorted((r.doc_id, r.shard, r.position, r.source) for r in mixed(docs.repartition(5), words_per_shard=2000)[0].collect())
    assert source_targets([10, 100, 100]) == pytest.approx([20, 2 / 3 * 295, 1 / 3 * 295])
    assert shard_quotas(np.array([5, 0, 9]), 4, 1).sum(axis=0).tolist() == [5, 0, 9]
    assert mixed(docs.limit(0))[0].count() == 0


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcdefg", "bb": "defghijk", "cc": "lmnop"}
    rows = [(k, sentences(k, 60, letters[lang]), lang) for k, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", None), (902, "abc", None)], "doc_id long, text string, lang string")
    predict = language_of(spark, learn_languages(docs.where("doc_id % 4 != 0")))
    got = {r.doc_id: r.p for r in docs.select("doc_id", predict("text").alias("p")).collect()}
    assert np.mean([got[k]["lang"] == lang for k, _, lang in rows if k % 4 == 0]) > 0.95
    assert got[900]["lang"] == got[901]["lang"] == "und"
    assert {r.doc_id for r in known_language(docs).collect()} == {k for k, *_ in rows} | {902}


def test_chat_reads_back_whatever_texts_hold(spark):
    # Made-up turns whose texts and roles hold the template's own marks.
    bits = ["\\", "### Assistant: ", "</turn>", "\n", "a", "</role>", "### Role: ", "</turn>\n"]
    rng, template = random.Random(4), ChatTemplate()
    for _ in range(2000):
        turns = [(rng.choice(["user", "assistant", "tool", "x</role> \\", ""]), "".join(rng.choices(bits, k=rng.randint(0, 6)))) for _ in range(3)]
        assert template.read("".join(t for t, _ in template.segments(turns)[0])) == turns
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "hi"), (2, None, None, None), (3, 0, "user", "a"), (3, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(table)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyes\n").hexdigest()
    assert (got[1].loss_chars, got[1].problem, got[2].n_turns, got[3].n_turns) == (3, None, 1, 2)
    assert got[3].problem == "turn 1: user after user"


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>News &amp; views</h1><p>It is the   first\nof the days.<p>Short.<br>Line<script>var a="</p>"</script></article>
    <div id=comments><p>Nice article of the day, it is the best of all that I have read in a long time, and so on.</div><footer>me</footer>"""
    assert main_text(page) == "News & views\n\nIt is the first of the days.\n\nShort. Line"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_without_article_element():
    links = "<ul>" + "<li><a href=x>Link of the list</a></li>" * 4 + "</ul>"
    finnish = "Kaupungin uusi kirjasto avattiin eilen, ja ensimmäiset kävijät jonottivat ovella jo aamulla."
    assert main_text(f"{links}<p>{finnish}</p><p>Lyhyt rivi.</p>{links}") == f"{finnish}\n\nLyhyt rivi."
    assert main_text(f"{links}<p>Open today.</p><p>Closed on Sunday.</p>") == "Open today.\n\nClosed on Sunday."


def test_main_text_in_elements_with_layout_names():
    text = "The council has voted for the new bridge, and work on it is to begin in the spring."
    for names in ("has-sidebar", "no-sidebar", "post comments-open", "with-banner", "left-sidebar", "tag-ads"):
        assert main_text(f'<div class="{names}"><div class=menu>Menu</div><article><p>{text}</article></div>') == text
        assert main_text(f'<div class=menu>Menu</div><article class="{names}"><p>{text}</article>') == text
    for names in ("has-sidebar", "comments-open"):
        assert main_text(f'<div class="{names}"><p>{text}</div>') == text
    comments = f"<div class=comments><article class=comment-body><p>{text}</article></div><div class=related><article><p>{text}</article></div>"
    assert main_text(f"<article><p>{text}</article>{comments}") == text
    assert main_text(f"<p>{text}</p>{comments.partition('<div class=related>')[0]}") == text


def test_main_text_leaves_out_lists_of_links_in_main():
    text = "The council has voted for the new bridge, and work on it is to begin in the spring."
    links = "<h3>Elsewhere</h3><ul>" + "<li><a href=x>Another page</a></li>" * 4 + "</ul>"
    assert main_text(f"<main><h1><a href=x>A bridge</a></h1><p>{text}</p><p>{text}</p>{links}</main>") == f"A bridge\n\n{text}\n\n{text}"


def test_archives_read_back(spark, scratch_dir):
    same = "<p>" + "é" * 80
    rows = [(3, "http://a/ b", same), (1, None, same), (2, "http://c", None), (4, "u", "short"), (5, "v", "short"), (6, "w", "a" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = write_archives(with_revisits(pages), f"{scratch_dir}/archives", max_bytes=500)
    got = {r.page_id: r for r in read_archives(archives).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[page].payload == (None if page == 3 else data)
    assert (got[3].record_type, got[3].refers_to, got[1].record_type) == ("revisit", 1, "response")


def test_similar_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(150, 32))
    vectors = [(c + rng.normal(size=32) * 0.3 * (k % 3)).tolist() for k, c in enumerate(np.repeat(centres, 4, axis=0))]
    vectors += [vectors[0], None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [], [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, id int")
    got = {r.vec_id: r for r in embedding_groups(table).collect()}
    x = np.array(vectors[:601])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = ((x @ x.T) >= 0.9).sum(axis=1) - 1
    found = np.array([got[k].n_links for k in range(601)])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(601, len(vectors)))


def test_similar_pairs_meet_in_the_tables_of_many_vectors(spark):
    rng = np.random.default_rng(6)
    x, noise = rng.normal(size=(2, 1000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    near = 0.901 * x + (1 - 0.901 ** 2) ** 0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(np.concatenate([x, near]).tolist())), "id long, embedding array<double>")
    pairs = [tuple(r) for r in similar_pairs(table, 64, width=(10_000_000).bit_length()).collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) <= {(k, k + 1000) for k in range(1000)}
    assert len(pairs) >= 0.97 * 1000


def test_lattice_sums_all_segmentations(spark):
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b" ab"]
    weights = np.log(np.arange(1, 8) / 28)

    def total(text: bytes) -> float:
        return 1.0 if not text else sum(math.exp(w) * total(text[len(p):]) for p, w in zip(pieces, weights, strict=True) if text.startswith(p))

    lattice, words = Lattice(pieces, weights), [b"a", b"abba", b"baab", b"ababab"]
    assert np.exp(lattice.log_probability(words)) == pytest.approx([total(b" " + w) for w in words])


def test_base_scores_match_counts(spark):
    import os

    rows = [(k, t, k % 3 > 0) for k, t in enumerate(["The cat sat", "the dog", None, "", "a Cat é", "unseen words the"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    tokens = {k: [*(t or "").lower().split(), None] for k, t, _ in rows}
    c = Counter(t for k, _, train in rows if train for t in tokens[k])
    n, v = sum(c.values()), len(c)
    got = text_scores(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), frequent_words=2).collect()
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in c for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((c[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own))
        assert r.score < 0
