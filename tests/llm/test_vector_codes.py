"""Vector codes against a plain search over all entries, odd vectors included."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from clickfactor.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, n int"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    numbers = np.floor(1024 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(int).reshape(len(kept), parts, -1)
    books = numbers[:entries].copy()

    def nearest() -> tuple[np.ndarray, np.ndarray]:
        distance = ((numbers[:, None] - books[None]) ** 2).sum(3)
        return distance.argmin(1), distance.min(1)

    for _ in range(rounds):
        found, _ = nearest()
        for p in range(parts):
            for e in set(found[:, p]):
                books[e, p] = numbers[found[:, p] == e, p].sum(0) // (found[:, p] == e).sum()
    found, error = nearest()
    of_label: dict = {}
    for r, e in zip(kept, error.sum(1), strict=True):
        of_label[r[2]] = of_label.get(r[2], 0) + int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.swapaxes(0, 1).ravel()).encode()).hexdigest()
    return {r[0]: ("".join(f"{c:02x}" for c in f), int(e), of_label[r[2]]) for r, f, e in zip(kept, found, error.sum(1), strict=True)}, digest


@pytest.mark.parametrize("size", [5, 700])
def test_codes_match_a_search_over_all_entries(spark, size):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.normal(size=16).round(1)], [None, 1, 2][k % 3], k) for k in range(size)]
    rows += [(size + k, rows[k % 5][1], 1, k) for k in range(20)]  # repeated vectors, so that distances tie
    rows += [(9001, None, 1, 1), (9002, [None, *rows[0][1][1:]], 1, 1), (9003, [float("nan"), *rows[0][1][1:]], 2, 1), (9004, [float("inf")] * 16, 2, 1)]
    expected, digest = plain_codes(rows, 4, 64, 3)
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=64, rounds=3).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_no_usable_vectors(spark):
    found = vector_codes.compress(spark.createDataFrame([(1, None, 1, 1)], SCHEMA))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and found.collect() == []


def test_large_and_missing_keys_stay_as_they_are(spark):
    rows = [((1 << 62) + 1, [0.5] * 8, 1, 1), (None, [0.25] * 8, None, 1)]
    assert {r.vec_id for r in vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()} == {(1 << 62) + 1, None}
