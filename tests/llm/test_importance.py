"""Importance resampling against a plain computation over all rows, and its quickselect."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from clickfactor.llm import importance

SCHEMA = "doc_id long, text string, rank int, key int"


def plain_draw(rows: list[tuple], target: list[str | None], percent: int, longest: int) -> dict:
    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    def counts(texts) -> list[int]:
        out = [0] * 10000
        for text in texts:
            for bucket in features(text)[1]:
                out[bucket] += 1
        return out

    s, t = counts(r[1] for r in rows), counts(target)
    out, long_ones = {}, []
    for key, text, *_ in rows:
        words, own = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(own), weight, score, None]
        if words >= 20:
            long_ones.append((-score, key))
    for rank, (_, key) in enumerate(sorted(long_ones)[:len(long_ones) * percent // 100], 1):
        out[key][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_plain_computation(spark, longest):
    rng = random.Random(4)
    words = ["Apple", "bear", "größe", "日本", "x9", "tree-top", "end."]
    rows = [(k, " ".join(rng.choices(words, k=rng.randint(0, 60))), 1, 1) for k in range(400)]
    rows += [(1000, None, 1, 1), (1001, "", 1, 1), (1002, "bear " * 50_000, 1, 1)]
    target = ["bear tree bear", None, "日本 x9"]
    found = importance.resample(spark.createDataFrame(rows, SCHEMA).repartition(7), spark.createDataFrame([(t,) for t in target], "text string"),
                                percent=30, longest=longest)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == plain_draw(rows, target, 30, longest)


def test_repeated_rows_are_drawn_one_by_one(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text)] * 7 + [(None, text)] * 3, "doc_id long, text string")
    found = importance.resample(docs, docs, percent=50).collect()
    assert len(found) == 10 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance.resample(none, none).collect() == []
    short = importance.resample(spark.createDataFrame([(1, "few words", 1, 1)], SCHEMA), none).collect()
    assert [(r.doc_id, r["rank"]) for r in short] == [(1, None)]


@pytest.mark.parametrize("k", [1, 2, 777, 4999, 5000])
def test_quickselect_finds_every_place(spark, k):
    rows = spark.range(5000).select((F.col("id") * 7919 % 13).alias("below"), F.lit(False).alias("keyless"), (F.col("id") % 5).alias("key"), F.col("id").alias("row"))
    expected = sorted((r.below, r.keyless, r.key, r.row) for r in rows.collect())[k - 1]
    assert tuple(importance.kth_key(rows, k)) == expected
