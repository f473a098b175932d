"""Near-duplicate groups by exact Jaccard similarity of word shingles.

Texts become sets of hashed shingles in one global order: rare shingles by hash,
then frequent ones by frequency. Two similar sets share one of their first few
shingles, so only those are shuffled. Small profiles of the sets rule out most
candidate pairs. Whole sets are read only for the rest, which a prefix tree compares: the sets that meet one set are laid out as
paths, most frequent shingles first, so that shared beginnings are counted once,
and a branch is left as soon as its remaining length can't reach the similarity.

A large group of near copies is joined to the one member with the fewest rare
shingles first. After that only pairs across groups are compared, so the pairs
of a group are never listed, and no link between groups is lost.

Texts with fewer words than a shingle have one shingle, the whole sequence.
Null texts and texts without words have none and stay alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfactor.llm.components import components
from clickfactor.llm.storage import broadcast_if_small, discard, prepare_workers, slices, store
from clickfactor.llm.words import hash_texts, mix, ngram_hashes

FREQUENT_SHARE = 500  # a shingle in one of so many documents is frequent
FREQUENT = 200_000  # frequent shingles that are told apart; only speed depends on it
MANY = 255  # the highest count in a profile; pairs that reach it are compared in full
PARTNERS = 2000  # sets that one task compares with a set, about
REMEMBERED = 200_000  # sets that a task recognises when they come again


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    for hashes, bounds in hash_texts(texts):
        grams = ngram_hashes(hashes, words)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= words:
                own = np.sort(grams[low:high - words + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif high > low:
                yield mix(ngram_hashes(hashes[low:high], high - low) + np.uint64(high - low))
            else:
                yield np.zeros(0, np.uint64)


def _set_id(grams: np.ndarray) -> int:
    return int(mix(np.array([grams.sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Each document's set size, set id and profile; in rows of their own, shingles frequent in a batch.

    A shingle in one of ``FREQUENT_SHARE`` documents is that frequent in some batch, so all are found.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            sets = list(shingle_sets(frame["text"], words))
            yield pd.DataFrame({"key": frame["key"].to_numpy(), "n": [len(s) for s in sets], "node": pd.array(
                [_set_id(s) if len(s) else None for s in sets], "Int64"), "profile": list(map(_profile, sets)),
                "gram": pd.array([None] * len(sets), "Int64"), "docs": 0})
            grams, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64), np.zeros(0, int))
            often = counts >= max(4, len(sets) // FREQUENT_SHARE)
            yield pd.DataFrame({"key": None, "n": 0, "node": None, "profile": None, "gram": grams[often].view(np.int64), "docs": counts[often]})

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInPandas(run, f"key {kind}, n long, node long, profile binary, gram long, docs long")


class _Order:
    """The global order of shingles: rare ones by hash, then frequent ones by frequency."""

    def __init__(self, frequent: np.ndarray):
        self.rank = np.argsort(frequent)
        self.frequent = frequent[self.rank]

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return grams
        at = np.minimum(np.searchsorted(self.frequent, grams), len(self.frequent) - 1)
        often = self.frequent[at] == grams
        return np.concatenate([grams[~often], grams[often][np.argsort(self.rank[at[often]])]])


def _firsts(docs: DataFrame, words: int, percent: int, order) -> DataFrame:
    """The shingles of each set of which similar sets must share one: shingle, set, set size, place."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrange, seen = _Order(order.value), set()
        for frame in slices(frames):
            grams, nodes, sizes = [], [], []
            for own in shingle_sets(frame["text"], words):
                node = _set_id(own) if len(own) else None
                if node is None or node in seen:
                    continue
                if len(seen) < REMEMBERED:
                    seen.add(node)
                grams.append(arrange(own)[:len(own) + percent * -len(own) // 100 + 1])
                nodes.append(node)
                sizes.append(len(own))
            count = [len(g) for g in grams]
            if count:
                yield pd.DataFrame({"gram": np.concatenate(grams).view(np.int64), "node": np.repeat(np.array(nodes), count),
                                    "n": np.repeat(sizes, count).astype(np.int32),
                                    "place": np.concatenate([np.arange(c, dtype=np.int32) for c in count])})

    return docs.select("text").mapInPandas(run, "gram long, node long, n int, place int")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sets can be similar if the shingle they share is the first in both."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + percent) * left.cast("long") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n")).cast("long")


def similar(grams: np.ndarray, others: list[np.ndarray], percent: int) -> list[bool]:
    """Which of the other sets are similar to the first; all in the global order, most frequent shingles first.

    The others, sorted, are the paths of a prefix tree, walked depth first.
    """
    own, out = np.sort(grams), [False] * len(others)
    path, shared = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for k in sorted(range(len(others)), key=lambda k: others[k].tobytes()):
        other = others[k]
        common = min(len(path), len(other))
        differs = path[:common] != other[:common]
        depth = int(differs.argmax()) if differs.any() else common
        needed = -(-percent * (len(own) + len(other)) // (100 + percent))
        if shared[depth] + min(len(other) - depth, len(own) - shared[depth]) < needed:
            continue
        rest = other[depth:]
        found = own[np.minimum(np.searchsorted(own, rest), len(own) - 1)] == rest
        path, shared = other, np.concatenate([shared[:depth + 1], shared[depth] + np.cumsum(found)])
        out[k] = bool(shared[-1] >= needed)
    return out


def _profile(grams: np.ndarray) -> bytes:
    """How many of the shingles fall into each 256th of the hash range, at most ``MANY``."""
    counts = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256)
    return np.minimum(counts, MANY).astype(np.uint8).tobytes()


def _plausible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Without the pairs whose profiles have too little in common for similar sets.

    Sets share at most the smaller count of each range, so no similar pair is lost.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x, y = (np.frombuffer(b"".join(frame[c]), np.uint8).reshape(-1, 256).astype(np.int64) for c in "xy")
            enough = (100 + percent) * np.minimum(x, y).sum(1) >= percent * (x.sum(1) + y.sum(1))
            yield frame.loc[enough | (np.maximum(x, y).max(1) == MANY), ["a", "b"]]

    first = broadcast_if_small(pairs).join(profiles.select(F.col("node").alias("a"), F.col("profile").alias("x")), "a")
    both = first.join(profiles.select(F.col("node").alias("b"), F.col("profile").alias("y")), "b")
    return store(both.select("a", "b", "x", "y").mapInPandas(run, "a long, b long"), "plausible-pairs")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("parts"))
    pairs = broadcast_if_small(store(pairs.join(parts, "a"), "pairs"))
    own = broadcast_if_small(parts).join(sets, F.col("a") == F.col("node")).select(
        "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("partner"), F.lit(0).cast("long").alias("b"), "grams")
    others = pairs.join(sets, F.col("b") == F.col("node")).select(
        "a", F.pmod(F.hash("b"), F.col("parts")).alias("part"), F.lit(True).alias("partner"), "b", "grams")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, grams = None, None
        for frame in frames:
            arrays = [np.frombuffer(g, np.uint64) for g in frame["grams"]]
            keys, partner, others = (frame[c].to_numpy() for c in ("a", "partner", "b"))
            edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
            out = []
            for low, high in zip(edges, [*edges[1:], len(keys)], strict=True):
                if not partner[low]:
                    now, grams = keys[low], arrays[low]
                rest = low + np.flatnonzero(partner[low:high])
                hits = similar(grams, [arrays[k] for k in rest], percent)
                out += [(now, others[k]) for k, hit in zip(rest, hits, strict=True) if hit]
            yield pd.DataFrame(out, columns=["a", "b"])

    rows = own.unionByName(others).repartition("a", "part").sortWithinPartitions("a", "part", "partner")
    return rows.mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document.

    Documents link if their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100; the component is the smallest key reachable by links.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = store(_describe(rows, words), "shingle-sets")
    members = described.where("gram is null").select("key", "n", "node")
    frequent = described.where("gram is not null").groupBy("gram").agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "gram").limit(FREQUENT)
    order = spark.sparkContext.broadcast(np.array([r.gram for r in frequent.collect()][::-1], np.int64).view(np.uint64))

    # One exchange by shingle finds the shingles that several sets share, and their rows.
    of_gram = Window.partitionBy("gram")
    firsts = _firsts(rows, words, percent, order).withColumns({"low": F.min("node").over(of_gram), "high": F.max("node").over(of_gram)})
    met = store(firsts.where("low < high").drop("low", "high").dropDuplicates(["gram", "node"]), "meetings")

    # The documents whose sets are compared, one for each set.
    chosen = members.join(met.select("node").distinct(), "node").groupBy("node").agg(F.min("key").alias("key"))
    chosen = broadcast_if_small(store(chosen, "compared-sets"))

    # Rows with one key and one text count once.
    profiles = store(described.join(chosen, ["key", "node"]).select("node", "profile").dropDuplicates(["node"]), "profiles")

    def as_paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrange, seen = _Order(order.value), set()
        for frame in slices(frames):
            paths = []
            for own in shingle_sets(frame["text"], words):
                node = _set_id(own)
                if node not in seen:
                    paths.append((node, arrange(own)[::-1].tobytes()))
                    if len(seen) < REMEMBERED:
                        seen.add(node)
            yield pd.DataFrame(paths, columns=["node", "grams"])

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = _plausible(pairs, profiles, percent)
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = broadcast_if_small(store(chosen.join(nodes, "node").select("key").distinct(), "wanted-sets"))
        sets = store(rows.join(wanted, "key").select("text").mapInPandas(as_paths, "node long, grams binary"), "paths")
        links = store(_linked(pairs, sets, percent), "links")
        discard(sets)
        return links

    hubs = met.groupBy("gram").agg(F.min(F.struct((F.col("place") / F.col("n")).alias("rare"), "node", "n", "place")).alias("hub")).select("gram", "hub.*")
    pairs = met.alias("x").join(hubs.alias("y"), "gram").where((F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent)).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    pairs = store(pairs, "first-pairs")
    links = linked(pairs)

    groups = broadcast_if_small(components(links))
    placed = store(met.join(groups, "node", "left").select("gram", "node", "n", "place", F.coalesce("component", "node").alias("component")), "grouped")
    split = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    apart = placed.join(broadcast_if_small(store(split, "split-shingles")), "gram", "left_semi")
    across = apart.alias("x").join(apart.alias("y"), "gram").where(
        (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent))
    more = store(across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"), "more-pairs")
    groups = components(links.union(linked(more)))
    discard(met, placed, profiles)

    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = store(grouped.where("component is not null").groupBy("component").agg(F.min("key").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"), "least-keys")
    return grouped.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents with the smallest key of their group, with all their columns."""
    groups = near_duplicates(docs, key, **options)
    others = store(groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("other")).distinct(), "near-copies")
    return docs.join(broadcast_if_small(others), docs[key] == others["other"], "left_anti")
