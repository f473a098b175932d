"""The most similar categories against all pairs, on vectors that are made up for the test."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from clickfactor.operators.nearest_categories import nearest_categories, scored_pairs

TERMS = 400


def _vectors(categories: int, negative: bool) -> list[tuple[int, str, float]]:
    """Term frequencies fall by rank, and frequent terms weigh little; every third category is a near copy."""
    rng = np.random.default_rng(5)
    chance = 1 / np.arange(1, TERMS + 1)
    out: dict[int, dict[int, float]] = {}
    for c in range(categories):
        if c % 3 == 2:
            out[c] = {t: w * rng.uniform(0.9, 1.1) for t, w in out[c - 1].items()}
        else:
            terms = rng.choice(TERMS, 12, replace=False, p=chance / chance.sum())
            out[c] = {int(t): float(np.log(t + 2) * rng.uniform(0.5, 1.5)) * (-1 if negative and rng.random() < 0.3 else 1) for t in terms}
    out[categories] = {0: 0.0}  # no length
    out[categories + 1] = {TERMS: 1.0}  # shares no term
    return [(c, f"t{t}", w) for c, v in out.items() for t, w in v.items()]


@pytest.mark.parametrize(("negative", "k"), [(False, 3), (True, 3), (False, 1000)])
def test_equal_to_all_pairs_with_fewer_scored(spark, negative, k):
    rows = _vectors(300, negative)
    by_category: dict[int, dict[str, float]] = defaultdict(dict)
    for c, t, w in rows:
        by_category[c][t] = w
    length = {c: sum(w * w for w in v.values()) ** 0.5 for c, v in by_category.items()}
    expected, pairs = {}, 0
    for a, v in by_category.items():
        found = [(-round(sum(v[t] * u[t] for t in v.keys() & u.keys()) / (length[a] * length[b]), 9), b)
                 for b, u in by_category.items() if a != b and length[a] and length[b] and v.keys() & u.keys()]
        pairs += len(found)
        expected.update({(a, rank): (b, -x) for rank, (x, b) in enumerate(sorted(found)[:k], 1)})
    vectors = spark.createDataFrame(rows, "category_id long, term string, weight double")
    actual = {(r.category_id, r.rank): (r.similar_id, r.cosine) for r in nearest_categories(vectors, k).collect()}
    assert actual.keys() == expected.keys()
    assert all(actual[x][0] == expected[x][0] and actual[x][1] == pytest.approx(expected[x][1], abs=1e-8) for x in expected)
    if k == 3 and not negative:
        assert scored_pairs(vectors, k).count() < pairs / 2 / 2


def test_no_vectors(spark):
    assert nearest_categories(spark.createDataFrame([], "category_id long, term string, weight double")).isEmpty()
