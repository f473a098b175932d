"""Near-duplicate groups by an LSH forest of MinHash signatures.

Each text becomes a set of hashed shingles and a signature of ``HASHES`` minima. Two sets
agree in a value of the signature as often as their Jaccard similarity says.
The forest sorts the signatures in several orders, each starting at another value,
so that similar sets come to stand beside each other with a long common prefix.

First, every set is compared with the next one in each order. That links most copies, and
only representatives of different groups need comparing from then on. Then each order is cut into
regions with two common values, where unrelated sets hardly meet; a region that would need
too many comparisons is cut once more by the next value.
Only pairs from different groups are compared there, so that the pairs of a large group
are never listed.

Pairs whose signatures agree well are confirmed on their full sets. Where many sets are so much alike
that signatures can't tell which of them link, an exact join of their shingles finds the links.
A pair within reach is missed if it shares no region in any order or its signatures differ by
chance: less than one pair in ten thousand at a similarity of 0.85.

Texts with fewer words than a shingle have one shingle, the whole sequence. Null texts
and texts without words have none and stay alone. Texts may have any length, and
repeated rows and repeated or null keys are separate rows. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.llm import ngram_join
from clickfactor.llm.components import components
from clickfactor.llm.ngram_join import shingle_sets
from clickfactor.llm.storage import broadcast_if_small, discard, prepare_workers, store
from clickfactor.llm.words import mix

HASHES = 120
ORDERS = 12
DEPTH = 16  # values of a signature that an order sorts by
REGION = (2, 3)  # leading values that the sets of a region share: at first, and if it is crowded
PARTNERS = 32  # comparisons for each set of a region, on average, and possible links of one set; beyond, the sets are joined exactly
REMEMBERED = 200_000  # sets that a task recognises when they come again
BLOCK = 50_000  # sorted rows whose regions a task forms at once
CHANCE = 4  # standard deviations by which signatures may understate a similarity

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Two bytes of the minimum under each hash function, for sets that aren't empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    grams = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(grams * factor, starts) for factor in _FACTORS], 1).astype(np.uint16)


def _set_id(grams: np.ndarray) -> int:
    return int(mix(np.array([grams.sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _groups(sets: Iterator[np.ndarray], size: int = 1 << 16) -> Iterator[list[np.ndarray]]:
    """The sets in lists of about ``size`` shingles, so that working memory stays small."""
    group: list[np.ndarray] = []
    waiting = 0
    for own in sets:
        group.append(own)
        waiting += len(own)
        if waiting > size:
            yield group
            group, waiting = [], 0
    if group:
        yield group


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """``key``, set size ``n`` and set id ``node`` of every document, with ``signature`` and ``sketch`` of sets that are new to the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes: list[int] = []
            nodes: list[int | None] = []
            signs: list[bytes | None] = []
            for group in _groups(shingle_sets(batch["text"].to_pylist(), words)):
                ids = [_set_id(s) if len(s) else None for s in group]
                new = [k for k, node in enumerate(ids) if node is not None and node not in seen]
                own: list[bytes | None] = [None] * len(group)
                for k, values in zip(new, signatures([group[k] for k in new]) if new else [], strict=True):
                    own[k] = values.tobytes()
                if len(seen) < REMEMBERED:
                    seen.update(ids)
                sizes += map(len, group)
                nodes += ids
                signs += own
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signs, pa.binary()),
                                              pa.array([s and s[::2] for s in signs], pa.binary())], ["key", "n", "node", "signature", "sketch"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n long, node long, signature binary, sketch binary")


# A row of an order: the values it sorts by, the set, and the lower byte of all values of its signature.
ORDER_ROWS = "tree int, label binary, node long, sketch binary"


def _sorted(rows: DataFrame) -> DataFrame:
    """Every order in itself, spread evenly: equal labels may lie in several partitions."""
    return rows.repartitionByRange("tree", "label", "node").sortWithinPartitions("tree", "label", "node")


class _Block:
    """Sorted rows as arrays."""

    def __init__(self, frame: pd.DataFrame):
        self.frame = frame
        self.tree = frame["tree"].to_numpy()
        self.labels = np.frombuffer(b"".join(frame["label"]), np.uint16).reshape(len(frame), DEPTH)
        self.node = frame["node"].to_numpy()
        self.sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), HASHES)
        # How many leading values each row shares with the one before.
        same = (self.labels[1:] == self.labels[:-1]) & (self.tree[1:] == self.tree[:-1])[:, None]
        self.shared = np.concatenate([[0], np.where(same.all(1), DEPTH, same.argmin(1))])

    def alike(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets may be similar by their signatures. One in 256 different values has an equal lower byte."""
        share = percent / 100 + (1 - percent / 100) / 256
        least = HASHES * (share - CHANCE * (share * (1 - share) / HASHES) ** 0.5)
        return (self.sketches[a] == self.sketches[b]).sum(1) >= least


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        waiting.append(frame)
        if sum(map(len, waiting)) >= BLOCK:
            yield pd.concat(waiting, ignore_index=True)
            waiting = []
    if sum(map(len, waiting)):
        yield pd.concat(waiting, ignore_index=True)


def _meet(rows: DataFrame, percent: int) -> DataFrame:
    """The rows that share a region with a neighbour, with the next set (``next``) if the two may be similar."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _blocks(frames):
            frame = frame[(frame["node"] != frame["node"].shift(-1)) | (frame["tree"] != frame["tree"].shift(-1))].reset_index(drop=True)
            block = _Block(frame)
            near = block.shared >= REGION[0]
            a = np.flatnonzero(near[1:])
            a = a[block.alike(a, a + 1, percent)]
            following = np.full(len(frame), None, object)
            following[a] = block.node[a + 1]
            met = near | np.append(near[1:], True)
            met[0] = True  # what lies beyond a block isn't known
            yield frame.assign(next=pd.array(following, "Int64"))[met]

    return _sorted(rows).mapInPandas(run, f"{ORDER_ROWS}, next long")


def _regions(block: _Block, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows to compare with all rows of their region, and the first and last row of the region.

    Left out is each region's largest group, whose rows the others meet anyway.
    Rows of regions that stay crowded come last, with nothing between first and last.
    """
    left = np.arange(len(groups))
    for depth in REGION:
        if not len(left):
            return
        starts = np.flatnonzero((block.shared[left] < depth) | (np.diff(left, prepend=-2) > 1))
        region = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(left))))
        order = np.lexsort((groups[left], region))
        edge = np.flatnonzero(np.concatenate([[True], (np.diff(region[order]) != 0) | (np.diff(groups[left][order]) != 0)]))
        size = np.diff(np.append(edge, len(left)))
        of = region[order][edge]
        total = np.bincount(region, minlength=len(starts))
        pairs = (total ** 2 - np.bincount(of, size.astype(float) ** 2, len(starts))) / 2
        done = pairs <= PARTNERS * total
        largest = np.zeros(len(starts), np.int64)
        by_size = np.argsort(size, kind="stable")
        largest[of[by_size]] = groups[left][order][edge][by_size]
        few = done[region] & (pairs[region] > 0) & (groups[left] != largest[region])
        first = left[starts][region]
        yield left[few], first[few], first[few] + total[region][few]
        left = left[~done[region]]
    yield left, left, left


def _across(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets from different groups that share a region and may be similar.

    Sets with too many such partners, and those partners, come alone, as ``a``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _blocks(frames):
            block, groups = _Block(frame), frame["component"].to_numpy()
            crowded = np.zeros(len(frame), bool)
            for own, first, end in _regions(block, groups):
                crowded[own[first == end]] = True
                done = np.cumsum(end - first)
                for k in range(int(done[-1]) // BLOCK + 1 if len(done) else 0):
                    part = slice(*np.searchsorted(done, [k * BLOCK, (k + 1) * BLOCK]))
                    count = (end - first)[part]
                    a = np.repeat(own[part], count)
                    b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[part], count)
                    differ = groups[a] != groups[b]
                    a, b = a[differ], b[differ]
                    close = block.alike(a, b, percent)
                    a, b = a[close], b[close]
                    many = np.bincount(a, minlength=len(frame))[a] > PARTNERS
                    crowded[a[many]] = crowded[b[many]] = True
                    x, y = block.node[a[~many]], block.node[b[~many]]
                    yield pd.DataFrame({"a": np.minimum(x, y), "b": pd.array(np.maximum(x, y), "Int64")}).drop_duplicates()
            alone = np.unique(block.node[crowded])
            yield pd.DataFrame({"a": alone, "b": pd.array([None] * len(alone), "Int64")})

    return _sorted(rows).mapInPandas(run, "a long, b long").distinct()


def _texts_of(nodes: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """Texts among which are those of the given sets (``node``)."""
    wanted = members.join(broadcast_if_small(store(nodes, "compared-sets")), "node").groupBy("node").agg(F.min("key").alias("wanted"))
    wanted = broadcast_if_small(store(wanted.select("wanted").distinct(), "compared-keys"))
    return docs.join(wanted, F.col("key").eqNullSafe(F.col("wanted"))).select("text")


def _joined(nodes: DataFrame, members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect the given sets as far as they are similar, by a join of their shingles."""
    def named(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [_set_id(s) if len(s) else None for s in shingle_sets(frame["text"], words)]
            yield pd.DataFrame({"node": pd.array(ids, "Int64"), "text": frame["text"]})

    texts = _texts_of(nodes, members, docs).mapInPandas(named, "node long, text string")
    texts = store(texts.join(broadcast_if_small(nodes), "node", "left_semi").dropDuplicates(["node"]), "crowded-texts")
    groups = ngram_join.near_duplicates(texts, "node", "text", words, percent)
    links = store(groups.where("node != component_id").select(F.col("component_id").alias("a"), F.col("node").alias("b")), "crowded-links")
    discard(texts)
    return links


def _confirmed(pairs: DataFrame, members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar."""
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group in _groups(shingle_sets(frame["text"], words)):
                yield pd.DataFrame({"node": [_set_id(s) for s in group], "grams": [s.tobytes() for s in group]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for x, y in zip(frame["x"], frame["y"], strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield frame.loc[keep, ["a", "b"]]

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    full = _texts_of(nodes, members, docs).mapInPandas(sets, "node long, grams binary")
    full = store(full.dropDuplicates(["node"]), "full-sets")
    both = pairs.join(full.withColumnsRenamed({"node": "a", "grams": "x"}), "a").join(full.withColumnsRenamed({"node": "b", "grams": "y"}), "b")
    links = store(both.select("a", "b", "x", "y").mapInPandas(compare, "a long, b long"), "links")
    discard(full)
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document.

    Documents link if their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100; the component is the smallest key reachable by links.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = store(_describe(rows, words), "signatures")
    members = described.select("key", "n", "node")

    start = F.lit(2 * HASHES // ORDERS) * F.col("tree") + 1
    orders = described.where("signature is not null").select("node", "signature", "sketch", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
    label = F.concat("signature", "signature").substr(start, F.lit(2 * DEPTH))
    met = store(_meet(orders.select("tree", label.alias("label"), "node", "sketch"), percent), "neighbours")
    first = store(met.where("next is not null").select(F.least("node", "next").alias("a"), F.greatest("node", "next").alias("b")).distinct(), "next-pairs")
    links = _confirmed(first, members, rows, words, percent)

    groups = broadcast_if_small(components(links))
    grouped = met.drop("next").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    across = store(_across(grouped, percent).join(first, ["a", "b"], "left_anti"), "region-pairs")
    discard(met)
    links = links.union(_confirmed(across.where("b is not null"), members, rows, words, percent))
    crowded = across.where("b is null").select(F.col("a").alias("node"))
    if not crowded.isEmpty():
        links = links.union(_joined(crowded, members, rows, words, percent))
    groups = components(links)

    placed = members.join(broadcast_if_small(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("key").alias("least"), F.count("*").alias("copies"))
    least = broadcast_if_small(store(least.where("copies > 1").drop("copies"), "least-keys"))
    return placed.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))
