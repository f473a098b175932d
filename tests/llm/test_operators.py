"""The text and vector operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfactor.llm import (chat_format, decontamination, language_model, licences, mixing, ngram_join,
                             page_text, toxicity, warc)

random.seed(3)
WORDS = [f"w{k}" for k in range(400)]
DOCS = "doc_id long, text string, source string, copies int"


def prose(n: int) -> list[str]:
    return [random.choice(WORDS) for _ in range(n)]


def documents() -> list[tuple]:
    """Made-up texts: random prose, near copies of two texts, exact copies, empty, null and long ones."""
    base, texts = prose(60), [None, "", " \t\n", "one two", "One TWO", " ".join(prose(5000))]
    for k in range(40):
        copy = list(base)
        for at in random.sample(range(60), k % 5):
            copy[at] = random.choice(WORDS)
        texts += [" ".join(copy), " ".join(prose(random.randint(1, 80)))]
    texts += [texts[8]] * 3
    return [(k, t, [None, "a", "b"][k % 3], k) for k, t in enumerate(texts)]


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_near_duplicates_match_brute_force(spark):
    rows = documents()
    sets = [shingles(r[1], 4) for r in rows]
    label = list(range(len(rows)))
    for _ in rows:  # smallest reachable id
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
        if label == [label[k] for k in label]:
            break
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), label[k]) for k in range(len(rows))}


def test_mix_meets_targets_and_repeats(spark):
    docs = spark.createDataFrame([(k, " ".join(prose(10)), "abc"[k % 3], k) for k in range(600)], DOCS)
    plan = mixing.systematic_copies(docs).collect()
    assert sorted(plan) == sorted(mixing.systematic_copies(docs).collect())
    for target in {r.target for r in plan}:
        assert abs(sum(r.size * r.copies for r in plan if r.target == target) - target) <= 10
    assert all(r.copies <= 3 for r in plan)
    assert mixing.mix(docs).count() == sum(r.copies for r in plan)


def test_benchmark_items_are_found_in_edited_copies(spark):
    item = prose(30)
    edited = list(item)
    edited[7], edited[20] = "changed", "words"
    rows = [(1, " ".join([*prose(50), *item, *prose(50)])), (2, " ".join([*prose(20), *edited])), (3, " ".join(prose(300))), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "w1")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_items(docs, items).collect()}
    assert set(found) == {1, 2} and found[1].similarity == 1 and (found[1].first_word, found[1].last_word) == (50, 79)
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {3, 4, 5}


def test_benchmark_items_are_found_with_every_fifth_word_replaced(spark):
    # Made-up items: one occurs only edited, the other also as a full copy elsewhere.
    items = [[f"{name}{k}" for k in range(40)] for name in ("a", "b")]
    edited = [[f"other{k}" if k % 5 == 2 else w for k, w in enumerate(item)] for item in items]
    rows = [(k, " ".join([*prose(30), *copy, *prose(30)])) for k, copy in enumerate([*edited, items[1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, known).collect()} == {(0, 0), (1, 1), (2, 1)}


def test_chat_markup_is_reversible(spark):
    # Made-up turns that imitate the markup.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "user", None), (1, 2, "assistant", "<\\|a<\\\\|"),
             (1, 3, "assistant", "b"), (2, None, None, ""), (3, 0, "assistant", "<|im_sep|>%0A")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in chat_format.chat_digests(chats).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        trained = "".join(t[3] for t in own if t[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_archives_return_every_page(spark):
    page = "<p>é" + "x" * 2000
    rows = [(1, "http://a.example/1", page), (2, "http://b.example/", page), (3, None, None), (4, "http://[bad", "short"), (5, "x y", "short")]
    found = {r.page_id: r for r in warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for key, _, text in rows:
        data = (text or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[key].record_type, found[key].refers_to) == (("revisit", 2) if key == 1 else ("response", None))


@pytest.mark.parametrize("page, text", [
    (None, ""), ("<p", ""),
    ("<body><nav>menu</nav><article><h1>T &amp; t</h1><p>one<br>two<p>three</article><footer>f</footer>", "T & t\n\none two\n\nthree"),
    ("<body><div class='cookie-notice'>c</div><div class='post'><h2>H</h2><p>long text here</p><div id='comments'><p>hi</p></div></div>", "H\n\nlong text here"),
    ("<main><script>var a='</p>'</script><p>a < b</p><form><p>x</p></form></main>", "a < b")])
def test_page_text(page, text):
    assert page_text.page_text(page, None) == text


def test_titles_and_leads_beside_the_body_are_kept(spark):
    body = "<p>" + "long text " * 50 + "</p>"
    titled = f"<div class=post><h1>Title</h1><p>lead</p><div class=body>{body}<h2>Sub</h2>{body}</div></div>"
    plain = f"<div class=post><p>lead</p><div class=body>{body}</div></div>"
    rows = [(k, f"http://{host}.example/{k}", f"<body><nav>menu</nav>{page}<footer>f</footer>")
            for k, (host, page) in enumerate([("a", titled)] * 3 + [("b", plain)] * 3)]
    texts = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in texts:
        assert r.text.startswith("Title\n\nlead\n\nlong" if r.page_id < 3 else "lead\n\nlong") and "menu" not in r.text


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [(1, "LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x"), (3, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
             (4, "a/d.py", "# SPDX-License-Identifier: MIT"), (5, None, None), (6, "e.py", "")]
    found = {r.file_id: (r.licence, r.found_in) for r in licences.file_licences(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", "file"), 2: ("Apache-2.0", "a"), 3: ("Apache-2.0", "file"), 4: ("MIT", "file"), 5: (None, None), 6: ("MIT", "")}


def test_whole_licence_texts_and_headers_are_recognised(spark):
    texts = dict(licences.NOTICES)  # the full texts come last
    # Made-up copyright holders.
    full = {name: f"Copyright (c) 2020 Some Body\n\n{texts[name]}" for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "GPL-3.0")}
    files = [(name, f"{name}/LICENSE", text) for name, text in full.items()] + [(f"{name} below", f"{name}/a/b.c", "int x;") for name in full]
    files.append(("MIT header", "c.py", "".join(f"# {line}\n" for line in full["MIT"].split("\n")) + "x = 1\n" * 500))
    found = licences.file_licences(spark.createDataFrame(files, "file_id string, path string, text string")).collect()
    assert {r.file_id: r.licence for r in found} == {f[0]: f[0].split(" ")[0] for f in files}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_toxicity_recognises_misspelt_words(seed):
    own = random.Random(seed)
    insults = ["blockhead", "nitwit", "dimwit"]
    clean = [" ".join(own.choices(WORDS, k=40)) for _ in range(200)]
    toxic = [" ".join([*own.choices(WORDS, k=40), own.choice(insults), *own.choices(WORDS, k=9)]) for _ in range(100)]
    model = toxicity.train([*clean, *toxic, None, ""], np.array([0] * 200 + [1] * 100 + [0, 0]))
    scorer = toxicity.Scorer(model.logits(), float(model.bias[1] - model.bias[0]), model.params)
    fresh, exact, misspelt, empty, null = scorer([" ".join(own.choices(WORDS, k=60)), "w5 w6 dimwit w7", "w1 w2 blockheadd w3 w4 w5", "", None])
    assert fresh < 0.5 < min(exact, misspelt) and empty == null and 0 <= empty < 0.5


def test_one_long_text_leaves_the_others_in_the_toxicity_sample(spark):
    own = random.Random(4)
    texts = [" ".join([*own.choices(WORDS, k=20), *(["nitwit"] if k % 2 else [])]) for k in range(200)]
    order = [r.id for r in spark.range(200).orderBy(F.xxhash64("id")).collect()]
    texts[order[0]] = "w1 " * 100_000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "id long, label int")
    params = toxicity.ToxicityParams(sample_chars=200_000)
    fresh = spark.createDataFrame([(1, " ".join(own.choices(WORDS, k=20))), (2, "w5 w6 nitwit w7"), (3, "")], docs.schema)
    assert [r.doc_id for r in toxicity.keep_clean(fresh, toxicity.fit(docs, labels, params)).orderBy("doc_id").collect()] == [1, 3]
    for few in (labels.limit(0), labels.where("label = 1")):
        assert toxicity.keep_clean(fresh, toxicity.fit(docs, few, params)).count() == 3


def test_language_model_is_a_distribution(spark):
    docs = spark.createDataFrame([(k, " ".join(prose(50))) for k in range(60)] + [(98, None), (99, "")], "doc_id long, text string")
    model = language_model.fit(docs)
    trie = language_model.Trie(model)
    words = [*WORDS, "unseen"]
    groups = list(language_model._tokens([f"w1 {w}" for w in words]))
    tokens, starts = language_model._joined(groups)
    first = trie.score(*language_model._joined(list(language_model._tokens(["w1"]))))[2][0]
    _, _, pairs = trie.score(tokens, starts)
    ends = trie.score(*language_model._joined(list(language_model._tokens(words))))[2]
    alone = [trie.score(np.array([t]), np.array([0]))[2][0] for t in tokens[starts + 1]]
    after = 10 ** (pairs - (ends - np.array(alone))) / 10 ** trie.score(tokens[:1], np.array([0]))[2][0]
    end = 10 ** (first - trie.score(tokens[:1], np.array([0]))[2][0])
    assert abs(after.sum() + end - 1) < 0.01
    assert {r.doc_id: r.n_tokens for r in language_model.score(docs, model).collect()}[98] == 1


def test_word_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "green red")], "doc_id long, text string")
    trie = language_model.Trie(language_model.fit(docs))
    tokens, _ = language_model._joined(list(language_model._tokens(["red green blue"])))
    assert trie.follow(tokens[:-1], tokens[1:]) == pytest.approx([0.25] * 3, abs=0.001)
