"""Compact codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are rounded down to whole numbers of ``1 / SCALE``, so that all
distances and codebooks are exact and don't depend on how rows are spread.

Finding the nearest of many entries takes few distances. A few fixed pivots are
chosen for each part position, and every part's distances to them are stored once.
In each round, the difference between a part's and an entry's distance to the same
pivot is a lower bound for the distance between the two. Entries are tried in the
order of their bounds, until the next bound exceeds the nearest distance found.

Vectors that are null or hold null or non-finite components are left out. The others
must have one length, a multiple of the number of parts, and components below 2**17
in magnitude. Repeated keys are separate rows; of equal keys, the smaller vector
comes first in the codebook. A null key comes last. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfactor.llm.storage import broadcast_if_small, prepare_workers, store

SCALE = 1024
PIVOTS = 8  # for each part position; only speed depends on it
SLACK = 1e-9  # more than the rounding error of a root


def usable(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.col(vector).isNotNull() & finite


def _split(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Whole-number components, indexed by part, row and place."""
    numbers = np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)
    return np.ascontiguousarray(numbers.reshape(len(numbers), parts, -1).swapaxes(0, 1))


def _distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The distance of every row to each of the few others."""
    return np.stack([np.sqrt(((rows - o) ** 2).sum(1)) for o in others], 1)


def choose_pivots(book: np.ndarray) -> np.ndarray:
    """Entries far from each other: each the farthest from those before it."""
    chosen, far = [0], ((book - book[0]) ** 2).sum(1)
    while len(chosen) < min(PIVOTS, len(book)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((book - book[chosen[-1]]) ** 2).sum(1))
    return book[chosen]


def nearest_entries(rows: np.ndarray, near: np.ndarray, book: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equally near ones, and their squared distance.

    ``near`` and ``far`` hold the distances of rows and entries to the pivots.
    """
    bound = np.zeros((len(rows), len(book)))
    for pivot in range(near.shape[1]):
        np.maximum(bound, np.abs(near[:, pivot, None] - far[:, pivot]), out=bound)
    found = bound.argmin(1)
    least = ((rows - book[found]) ** 2).sum(1)

    def reachable(row, low):
        return low <= np.sqrt(least[row]) * (1 + SLACK) + SLACK

    row, entry = np.nonzero(reachable(slice(None), bound.T).T)
    order = np.lexsort((bound[row, entry], row))
    entry, low = entry[order], bound[row, entry][order]
    first, end = np.searchsorted(row, np.arange(len(rows))), np.searchsorted(row, np.arange(len(rows)), "right")
    open_rows = np.arange(len(rows))
    while len(open_rows):  # every row tries its next entry
        at = first[open_rows]
        tried, distance = entry[at], ((rows[open_rows] - book[entry[at]]) ** 2).sum(1)
        better = (distance < least[open_rows]) | ((distance == least[open_rows]) & (tried < found[open_rows]))
        found[open_rows[better]], least[open_rows[better]] = tried[better], distance[better]
        first[open_rows] += 1
        open_rows = open_rows[first[open_rows] < end[open_rows]]
        open_rows = open_rows[reachable(open_rows, low[first[open_rows]])]
    return found, least


def _assign(batch: pa.RecordBatch, books: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The parts of the rows, and nearest entries and squared distances for each part position."""
    parts, _, width = books.shape
    numbers = np.frombuffer(b"".join(batch["numbers"].to_pylist()), np.int64).reshape(len(batch), parts, width).swapaxes(0, 1)
    near = np.frombuffer(b"".join(batch["near"].to_pylist()), np.float64).reshape(len(batch), parts, -1).swapaxes(0, 1)
    return numbers, [nearest_entries(numbers[p], near[p], books[p], far[p]) for p in range(parts)]


def _next_books(rows: DataFrame, books: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused ones stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            numbers, nearest = _assign(batch, books, far)
            for p, (found, _) in enumerate(nearest):
                np.add.at(sums[p], found, numbers[p])
                counts[p] += np.bincount(found, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry], "total": list(sums[part, entry])})

    summed = rows.select("numbers", "near").mapInArrow(run, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(k))) for k in range(width)]).alias("total"))
    books = books.copy()
    for row in summed.collect():  # at most parts x entries
        books[row.part, row.entry] = np.array(row.total) // row.n
    return books


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4,
             entries: int = 256, rounds: int = 4) -> DataFrame:
    """``key``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    The codebooks start as the parts of the vectors with the smallest keys and are
    refined for some rounds. A code has two hexadecimal digits for each part, so
    there are at most 256 entries. The error is the squared distance between the
    vector and its code, ``label_error`` its sum over vectors of the same label.
    """
    if not 0 < entries <= 256:
        raise ValueError("need 1 to 256 entries")
    prepare_workers(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label")).where(usable("vector"))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("key", "label")}
    start = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    if not start:
        return rows.select(F.col("key").alias(key), F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")],
                           F.lit("").alias("codebooks_sha256"))
    books = _split(np.array([r.vector for r in start]), parts)
    pivots = [choose_pivots(book) for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                numbers = _split(batch["vector"].flatten().to_numpy().reshape(len(batch), -1), parts)
                near = np.stack([_distances(numbers[p], pivots[p]) for p in range(parts)], 1)
                packed = [pa.array([row.tobytes() for row in rows]) for rows in (numbers.swapaxes(0, 1), near)]
                yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], *packed], ["key", "label", "numbers", "near"])

    own = f"key {kinds['key']}, label {kinds['label']}"
    measured = store(rows.mapInArrow(measure, f"{own}, numbers binary, near binary"), "pivot-distances")

    def pivot_distances() -> np.ndarray:
        return np.stack([_distances(books[p], pivots[p]) for p in range(parts)])

    for _ in range(rounds):
        books = _next_books(measured, books, pivot_distances())
    far = pivot_distances()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, nearest = _assign(batch, books, far)
                digits = np.stack([found for found, _ in nearest], 1).astype(np.uint8)
                codes = pa.array([row.tobytes().hex() for row in digits])
                yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], codes, pa.array(sum(least for _, least in nearest))],
                                                 ["key", "label", "code", "error"])

    coded = store(measured.mapInArrow(encode, f"{own}, code string, error long"), "vector-codes")
    by_label = broadcast_if_small(store(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
