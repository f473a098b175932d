"""Importance resampling: drawing the documents that most resemble a target collection.

Runs of words are hashed into buckets. A bucket's gain is the logarithm of how
much more often the target texts fill it than the documents do, and a document's
weight is the mean gain of its features. Random Gumbel noise, fixed by the seed
and the document's key, turns the weights into a draw without replacement: the
highest scores win.

The lowest winning score is found by a distributed quickselect. A few random rows
serve as pivots, one pass counts the rows before, at and after each, and the next
round looks only between two of them. Only the winners are sorted.

Null texts have no words, like empty ones; texts may have any length. Repeated
keys are separate rows with equal noise, and a null key counts as an empty one.
Ties go to the smaller key, null last. Empty tables give an empty result, and
without target texts all gains compare with equally filled buckets.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickfactor.llm.storage import prepare_workers, store
from clickfactor.operators.layout import dense_index

PIVOTS = 24  # rows that one round of the quickselect compares with
KEY = ("below", "keyless", "key", "row")  # the order of the draw, no two rows alike

# Digits, letters in lower case and bytes of characters beyond ASCII make words; all other bytes part them.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_buckets(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of every run of 1 to ``longest`` words."""
    words = (text or b"").translate(_LETTERS).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[k:k + n]) for k in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts (binary column ``text``) fall into each bucket."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                counts += np.bincount(feature_buckets(text, longest, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": filled, "n": counts[filled]})

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInPandas(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the smoothed shares of each bucket, rounded down."""
    size = len(documents)
    ratio = (target + 1.0) * (documents.sum() + float(size)) / ((documents + 1.0) * (target.sum() + float(size)))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _noise(seed: int) -> Column:
    """A thousand times Gumbel noise from the digest of the seed and the row's key, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _place(key: Row) -> Column:
    return F.struct(*[F.lit(key[c]).alias(c) for c in KEY])


def kth_key(rows: DataFrame, k: int) -> Row:
    """The k-th of the rows (from 1) in the order of their ``KEY`` columns, of which no two are alike."""
    own = F.struct(*KEY)
    inside, left, turn = rows, k, 0  # the row sought is the left-th of those inside
    low = high = F.lit(True)
    while True:
        turn += 1
        pivots = inside.select(*KEY).orderBy(F.xxhash64("row", F.lit(turn)), "row").limit(PIVOTS).orderBy(own).collect()
        places = F.array(*map(_place, pivots))
        passed = F.size(F.filter(places, lambda p: p < own))
        counts = {(r.passed, r.hit): r["count"] for r in inside.groupBy(passed.alias("passed"), F.array_contains(places, own).alias("hit")).count().collect()}
        for at in range(len(pivots) + 1):
            between = counts.get((at, False), 0)
            if left <= between:
                low = own > _place(pivots[at - 1]) if at else low
                high = own < _place(pivots[at]) if at < len(pivots) else high
                break
            if left == between + 1:
                return pivots[at]
            left -= between + 1
        inside = rows.where(low & high)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10,
             least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``percent`` of the documents with at least ``least_words`` words are drawn
    and ranked from 1; the others have a null rank. ``target`` needs the column ``text``.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    wanted = bucket_counts(target.select(F.col(text).cast("binary").alias("text")), longest, buckets)
    gains = bucket_gains(bucket_counts(rows.select("text"), longest, buckets), wanted)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, len(batch)), np.int64)
            for k, text in enumerate(batch["text"]):
                words, features = feature_buckets(text.as_py(), longest, buckets)
                out[:, k] = words, len(features), gains[features].sum() // max(1, len(features))
            yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, out)], ["key", "words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    scored = rows.mapInArrow(weigh, f"key {kind}, words long, n_features long, weight long").withColumn("score", F.col("weight") + _noise(seed))
    scored = store(scored.withColumns({"below": -F.col("score"), "keyless": F.col("key").isNull(), "row": F.monotonically_increasing_id()}), "scores")
    eligible = scored.where(F.col("words") >= least_words)
    size = eligible.count() * percent // 100
    result = [F.col("key").alias(key), "n_features", "weight", "score"]
    if not size:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    last = kth_key(eligible, size)
    drawn = (F.col("words") >= least_words) & (F.struct(*KEY) <= _place(last))
    winners = dense_index(scored.where(drawn), list(KEY), "rank", offset=1)
    return winners.select(*result, "rank").unionByName(scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))
