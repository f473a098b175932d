"""Documents that contain items of a benchmark, edited copies included.

Every n-gram of an item is a seed, so a copy is found by whichever n-grams its
edits left. Where a document has a seed, the passage around it is aligned with
the item (Smith-Waterman over words), unless it has too few of the item's words
to reach the threshold. An item counts as contained if the best alignment
reaches ``least`` of the score of a full copy.

Null and empty documents contain nothing. Items of fewer than ``shortest`` words
can't identify a copy and aren't looked for. Repeated items are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.llm.storage import broadcast_if_small, prepare_workers, slices, store
from clickfactor.llm.words import hash_texts, ngram_hashes, word_hashes

ITEMS_AT_ONCE = 100_000  # larger benchmarks take a pass over the documents for each so many items
MATCH, MISMATCH, GAP = 2, -1, 1


@dataclass(frozen=True)
class DecontaminationParams:
    gram: int = 2  # words in a seed; at half of a full score, two neighbouring words always match
    least: float = 0.5  # of the score of a full copy
    shortest: int = 5  # words of an item


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and where it ends in the passage."""
    steps = GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above - GAP, 0)
        np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH), out=row[1:])
        above = np.maximum.accumulate(row + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


def _passages(starts: np.ndarray, size: int, length: int) -> list[tuple[int, int]]:
    """Stretches of the document around the places where a copy would start, merged where they overlap."""
    out: list[list[int]] = []
    for start in np.unique(starts):
        low, high = max(0, int(start) - size // 2), min(length, int(start) + size + size // 2)
        if out and low <= out[-1][1]:
            out[-1][1] = max(high, out[-1][1])
        else:
            out.append([low, high])
    return [(a, b) for a, b in out]


def _grams(frame: pd.DataFrame, n: int) -> Iterator[tuple]:
    """Each document's id, words and n-grams."""
    ids = iter(frame["id"])
    for hashes, bounds in hash_texts(frame["text"]):
        own = ngram_hashes(hashes, n)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            yield next(ids), hashes[low:high], own[low:max(low, high - n + 1)]


def _shared_words(items: list[np.ndarray], passage: np.ndarray) -> np.ndarray:
    """How many words of each item the passage has; an alignment matches no more."""
    words, distinct = np.concatenate(items), np.unique(passage)
    has = distinct[np.minimum(np.searchsorted(distinct, words), len(distinct) - 1)] == words
    return np.add.reduceat(has.astype(np.int64), np.cumsum([0, *(len(i) for i in items[:-1])]))


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", params: DecontaminationParams = DecontaminationParams()) -> DataFrame:
    """One row per document and item in it: ids, ``similarity`` (1: a full copy), ``first_word`` and ``last_word``."""
    spark = docs.sparkSession
    prepare_workers(spark)
    wanted = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item].dataType.simpleString()
    schema = f"`{key}` {kinds[0]}, `{item}` {kinds[1]}, similarity double, first_word long, last_word long"
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    parts = max(1, -(-wanted.count() // ITEMS_AT_ONCE))
    found = None
    for part in range(parts):
        mine = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        one = _find(rows, mine, schema, params)
        found = one if found is None else found.unionByName(one)
    return found


def _find(rows: DataFrame, items: DataFrame, schema: str, params: DecontaminationParams) -> DataFrame:
    names = [f.split("`")[1] for f in schema.split(", ")[:2]]
    words = [(r.item, word_hashes(r.text)) for r in items.collect()]
    words = [(i, w) for i, w in words if len(w) >= max(params.shortest, params.gram)]
    grams = [ngram_hashes(w, params.gram) for _, w in words]
    if not words:
        return rows.sparkSession.createDataFrame([], schema)
    known = np.concatenate(grams)
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams])
    order = np.argsort(known, kind="stable")
    table = known[order], owner[order], place[order]
    shared = rows.sparkSession.sparkContext.broadcast((table, words))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (known, owner, place), items = shared.value
        for frame in slices(frames):
            out = []
            for doc, document, own in _grams(frame, params.gram):
                low = np.searchsorted(known, own)
                hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == own)
                if not len(hits):
                    continue
                # A seed may belong to several items.
                many = np.searchsorted(known, own[hits], "right") - low[hits]
                at = np.repeat(low[hits] - np.cumsum(many) + many, many) + np.arange(many.sum())
                starts, owners = np.repeat(hits, many) - place[at], owner[at]
                near = np.unique(owners)
                sizes = np.array([len(items[k][1]) for k in near])
                for k in near[_shared_words([items[k][1] for k in near], document) >= params.least * sizes]:
                    name, item = items[k]
                    best = (0, 0, 0)
                    for a, b in _passages(starts[owners == k], len(item), len(document)):
                        if _shared_words([item], document[a:b])[0] < params.least * len(item):
                            continue
                        score, end = align(item, document[a:b])
                        best = max(best, (score, a, a + end))
                    score, a, end = best
                    if score >= params.least * MATCH * len(item):
                        size = align(item[::-1], document[a:end][::-1])[1]
                        out.append((doc, name, score / (MATCH * len(item)), end - size, end - 1))
            yield pd.DataFrame(out, columns=[*names, "similarity", "first_word", "last_word"])

    return rows.mapInPandas(search, schema)


def remove_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    found = store(find_items(docs, items, key, **options).select(F.col(key).alias("found")).distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), docs[key] == found["found"], "left_anti")
