"""Toxicity scores from subword embeddings.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelt word lies near the words it resembles. The vectors of each passage of
a few words are averaged and go into a linear softmax; a text is as toxic as its
most toxic passage. Vectors and softmax are trained jointly, in NumPy, on a
bounded sample of labelled texts.

Null and empty texts have no passage and get the model's bias alone. Columns
beyond the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.llm.storage import broadcast_if_small, prepare_workers, slices, store

BATCH_WORDS = 200_000  # words split before their values are looked up
CACHED_WORDS = 400_000  # words whose values a task remembers before it starts anew


@dataclass(frozen=True)
class ToxicityParams:
    per_label: int = 2500  # labelled texts sampled for each label
    sample_chars: int = 14_000_000  # characters of the sample, at most
    buckets: int = 1 << 18  # vectors shared by the hashed character n-grams
    dim: int = 8
    shortest: int = 3
    longest: int = 5
    passage: int = 3  # words averaged together
    steps: int = 60
    rate: float = 0.1
    damping: float = 2e-4  # n-grams whose gradients are far below it, those of few texts, hardly move
    clean_weight: float = 0.75  # share of the loss that clean texts have
    seed: int = 11


@dataclass(frozen=True)
class ToxicityModel:
    params: ToxicityParams
    vectors: np.ndarray  # buckets x dim
    softmax: np.ndarray  # dim x 2
    bias: np.ndarray  # 2

    def logits(self) -> np.ndarray:
        """What each n-gram adds to the toxic side against the clean side."""
        return (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)


def _subwords(text: str, params: ToxicityParams) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of the character n-grams of words parted by one space, the word of each, and the number of words."""
    chars = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    gap = chars == 32
    word = np.cumsum(gap[:-1] & ~gap[1:], dtype=np.int32) - np.int32(1)  # of the character after each position
    grams, words = [], []
    hashed, inside = chars.copy(), np.ones(len(chars), bool)
    for n in range(2, params.longest + 1):
        count = len(chars) - n + 1
        if count <= 0:
            break
        hashed = hashed[:count] * np.uint32(0x01000193) ^ chars[n - 1:]
        inside = inside[:count] & ~gap[n - 2:n - 2 + count] if n > 2 else inside[:count]
        if n >= params.shortest:
            at = np.flatnonzero(inside)
            mixed = hashed[at] * np.uint32(0x9E3779B1)
            grams.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(params.buckets))
            words.append(word[at])
    if not grams:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    return np.concatenate(grams), np.concatenate(words), int(word[-1]) + 1


def _passage_means(values: np.ndarray, width: int) -> np.ndarray:
    """Means of all runs of ``width`` words; of all words if there are fewer."""
    width = min(width, len(values))
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[width:] - sums[:-width]) / width


def _sums(to: np.ndarray, values: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """``values[of]`` summed up by ``to``, a slice at a time to save memory."""
    out = np.zeros(size)
    for start in range(0, len(to), 1_000_000):
        part = slice(start, start + 1_000_000)
        out += np.bincount(to[part], values[of[part]], size)
    return out


class Scorer:
    """Scores texts and remembers the values of words it has seen."""

    def __init__(self, logits: np.ndarray, bias: float, params: ToxicityParams):
        self.logits, self.bias, self.params = logits, bias, params
        self.known: dict[str, float] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        fresh = [w for w in words if w not in self.known]
        if fresh:
            grams, owner, count = _subwords(" ".join(fresh), self.params)
            means = np.bincount(owner, self.logits[grams], count) / np.maximum(np.bincount(owner, minlength=count), 1)
            self.known.update(zip(fresh, means.tolist(), strict=True))

    def _score(self, words: list[str]) -> float:
        top = 0.0
        if words:
            values = np.fromiter(map(self.known.__getitem__, words), float, len(words))
            top = _passage_means(values, self.params.passage).max()
        return float(1 / (1 + np.exp(-np.clip(top + self.bias, -60, 60))))

    def __call__(self, texts: Iterable[str | None]) -> list[float]:
        """The probability that the most toxic passage of each text is toxic."""
        scores, waiting, size = [], [], 0
        for text in texts:
            waiting.append((text or "").lower().split())
            size += len(waiting[-1])
            if size > BATCH_WORDS:
                self._learn(set().union(*waiting))
                scores += map(self._score, waiting)
                waiting, size = [], 0
        self._learn(set().union(*waiting))
        return scores + [self._score(w) for w in waiting]


def train(texts: Iterable[str | None], labels: np.ndarray, params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Fits vectors and softmax with Adam; each text's label applies to its most toxic passage.

    The first steps average whole texts instead, which tells toxic words from others.
    Without texts of both labels nothing tells them apart, and every text scores 0.
    """
    ids: dict[str, int] = {}
    docs = [np.fromiter((ids.setdefault(w, len(ids)) for w in (t or "").lower().split()), np.int32) for t in texts]
    keep = [k for k, d in enumerate(docs) if len(d)]
    labels = np.asarray(labels, float)[keep]
    if not (labels > 0).any() or (labels > 0).all():
        return ToxicityModel(params, np.zeros((params.buckets, params.dim), np.float32), np.zeros((params.dim, 2)), np.array([60.0, 0.0]))
    rng = np.random.default_rng(params.seed)
    vectors = rng.normal(0, 0.1, (params.buckets, params.dim)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (params.dim, 2))
    bias = np.zeros(2)
    docs = [docs[k] for k in keep]
    grams, owner, count = _subwords(" ".join(ids), params)
    share = 1 / np.maximum(np.bincount(owner, minlength=count), 1)
    lengths = np.array([len(d) for d in docs])
    tokens = np.concatenate(docs)
    del ids, docs
    first = np.cumsum(lengths) - lengths
    width = np.minimum(lengths, params.passage)
    # Passages may not cross into the next text.
    places, widths = np.arange(len(tokens), dtype=np.int32), np.repeat(width.astype(np.int32), lengths)
    room = np.repeat((first + lengths).astype(np.int32), lengths) - places >= widths
    last = np.minimum(places + widths, np.int32(len(tokens)))
    weight = np.where(labels > 0, (1 - params.clean_weight) / max(labels.sum(), 1),
                      params.clean_weight / max((1 - labels).sum(), 1))
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in (vectors, softmax, bias)]
    warm = params.steps // 5
    for step in range(1, params.steps + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        word = _sums(owner, vectors @ direction, grams, count) * share
        sums = np.concatenate([[0.0], np.cumsum(word[tokens])])
        if step <= warm:
            begin, end = first, first + lengths
        else:
            means = np.where(room, ((sums[last] - sums[:-1]) / widths).astype(np.float32), np.float32(-np.inf))
            best = np.maximum.reduceat(means, first)
            hit = np.flatnonzero(means == np.repeat(best, lengths))
            begin = hit[np.searchsorted(hit, first)]
            end = begin + width
        toxic = 1 / (1 + np.exp(-np.clip((sums[end] - sums[begin]) / (end - begin) + bias[1] - bias[0], -60, 60)))
        error = (toxic - labels) * weight
        edges = np.zeros(len(tokens) + 1)
        np.add.at(edges, begin, error / (end - begin))
        np.subtract.at(edges, end, error / (end - begin))
        by_word = np.bincount(tokens, np.cumsum(edges, out=edges)[:-1], count) * share
        by_gram = _sums(grams, by_word, owner, params.buckets)
        pull = by_gram @ vectors
        gradients = (np.outer(by_gram.astype(np.float32), direction.astype(np.float32)), np.stack([-pull, pull], 1), np.array([-error.sum(), error.sum()]))
        for value, gradient, (mean, square) in zip((vectors, softmax, bias), gradients, state, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= params.rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + params.damping)
    return ToxicityModel(params, vectors, softmax, bias)


def _fitting(sizes: np.ndarray, labels: np.ndarray, room: int) -> np.ndarray:
    """Which texts fit into ``room`` characters, in order; each label has half of it and what the other leaves."""
    fits = np.zeros(len(sizes), bool)
    for left, label in zip((2, 1), sorted((0, 1), key=lambda y: sizes[labels == y].sum()), strict=True):
        share = room // left
        for k in np.flatnonzero(labels == label):
            if sizes[k] <= share:
                fits[k] = True
                share -= sizes[k]
                room -= sizes[k]
    return fits


def fit(texts: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Trains on a sample of the labelled texts, bounded by ``per_label`` and ``sample_chars``.

    ``texts`` has an id and a text, ``labels`` an ``id`` and a ``label`` (above 0:
    toxic). Null labels are left out, and so are texts too long for what is left
    of the sample. The sample depends on the ids and lengths alone.
    """
    key, text = texts.columns
    order = [F.xxhash64("id"), F.col("id")]
    picked = {r.id: y for y, of in ((0, F.col("label") <= 0), (1, F.col("label") > 0))
              for r in labels.where(of).select("id").orderBy(*order).limit(params.per_label).collect()}
    if not picked:
        return train([], np.zeros(0), params)
    ids = labels.sparkSession.createDataFrame([(k,) for k in picked], labels.select("id").schema)
    sample = texts.join(F.broadcast(ids), F.col(key) == F.col("id"), "left_semi")
    sizes = sample.groupBy(F.col(key).alias("id")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0))).alias("n"), F.count("*").alias("rows")).orderBy(*order).collect()
    fits = _fitting(np.array([r.n for r in sizes], np.int64), np.array([picked[r.id] for r in sizes]), params.sample_chars)
    taken = [r for r, fit in zip(sizes, fits, strict=True) if fit]
    ids = labels.sparkSession.createDataFrame([(r.id,) for r in taken], ids.schema)
    rows = texts.join(F.broadcast(ids), F.col(key) == F.col("id"), "left_semi").orderBy(F.xxhash64(key), key)
    # In the order of the sizes, a partition at a time.
    return train((r[1] for r in rows.toLocalIterator()), np.array([picked[r.id] for r in taken for _ in range(r.rows)]), params)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``, the probability that the text is toxic, for every row."""
    spark = docs.sparkSession
    prepare_workers(spark)
    params = model.params
    shared = spark.sparkContext.broadcast((model.logits(), float(model.bias[1] - model.bias[0])))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(*shared.value, params)
        for frame in slices(frames):
            yield pd.DataFrame({key: frame["k"], "score": scorer(frame["t"])})

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInPandas(run, f"`{key}` {kind}, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id", least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``, with all their columns. Rows of one key go together."""
    toxic = store(score(docs, model, text, key).where(F.col("score") >= least).select(F.col(key).alias("toxic")).distinct(), "toxic")
    return docs.join(broadcast_if_small(toxic), docs[key] == toxic["toxic"], "left_anti")
