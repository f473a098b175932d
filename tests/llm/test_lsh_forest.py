"""The LSH forest against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from clickfactor.llm import lsh_forest

SCHEMA = "doc_id long, text string, component int, node int"


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def plain_groups(rows: list[tuple], words: int, percent: int) -> dict:
    """Set size and smallest reachable key of every row."""
    sets = [shingles(r[1], words) for r in rows]
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and 100 * len(x & y) >= percent * len(x | y)]
    label = [r[0] for r in rows]
    while True:
        old = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if old == label:
            return {r[0]: (len(s), c) for r, s, c in zip(rows, sets, label, strict=True)}


def made_up_texts(rng: random.Random) -> list[str | None]:
    """Near copies of one text with more and more edits, texts that share a passage, and odd ones."""
    def prose(n: int) -> list[str]:
        return [rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(n)]

    texts: list[str | None] = [None, "", " \t\n", "one two", "One TWO", "word " * 20_000]
    base, passage = prose(120), prose(60)
    for k in range(150):
        copy = list(base)
        for at in rng.sample(range(120), k % 9):
            copy[at] = "edited"
        texts.append(" ".join(copy))
    texts += [" ".join(prose(rng.randint(1, 40)) + passage) for _ in range(60)]
    return texts + texts[6:10] * 3


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_a_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = made_up_texts(rng)
    keys = rng.sample(range(1000), len(texts))
    rows = [(k, t, 1, 1) for k, t in zip(keys, texts, strict=True)]
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(6), words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows, 3, 85)


def test_empty_table_and_missing_keys(spark):
    assert lsh_forest.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(map(str, range(50)))
    rows = [(None, text, 1, 1), (7, text + " 51", 1, 1), (7, text, 1, 1), (None, None, 1, 1)]
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found if r.n_shingles) == [(0, 46, 7), (7, 46, 7), (7, 47, 7)]


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    grams = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    a, b = lsh_forest.signatures([grams[:1000], grams[500:]])
    assert abs((a == b).mean() - 1 / 3) < 0.15


def test_regions_with_many_groups_are_cut_deeper():
    labels = np.zeros((1000, lsh_forest.DEPTH), np.uint16)
    labels[:, 1] = np.sort(np.arange(1000) % 100)  # equal first values, a hundred second ones
    frame = pd.DataFrame({"tree": 0, "label": [x.tobytes() for x in labels], "node": range(1000), "sketch": [bytes(lsh_forest.HASHES)] * 1000})
    regions = [(f, e) for _, first, end in lsh_forest._regions(lsh_forest._Block(frame), np.arange(1000)) for f, e in zip(first, end, strict=True)]
    assert set(regions) == {(k, k + 10) for k in range(0, 1000, 10)}


def test_regions_of_a_large_group_compare_only_the_others():
    label, sketch = bytes(2 * lsh_forest.DEPTH), bytes(lsh_forest.HASHES)
    block = lsh_forest._Block(pd.DataFrame({"tree": 0, "label": [label] * 1000, "node": range(1000), "sketch": [sketch] * 1000}))
    groups = np.zeros(1000, np.int64)
    groups[17] = 17
    (own, first, end), = [r for r in lsh_forest._regions(block, groups) if len(r[0])]
    assert (own.tolist(), first.tolist(), end.tolist()) == ([17], [0], [1000])


def test_all_near_copies_of_a_text_with_many_are_found(spark):
    """Made-up copies, each with edits of its own, link with the original but not with each other."""
    rng = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    rows = [(0, " ".join(base), 1, 1)]
    for key in range(1, 1500):
        copy = list(base)
        for part in range(5):
            copy[40 * part + rng.randrange(2, 36)] = f"edit{key}"
        rows.append((key, " ".join(copy), 1, 1))
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(6), words=3, percent=85).collect()
    assert [r.doc_id for r in found if r.component_id != 0] == []
