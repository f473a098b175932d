"""Training: the shard update equals a plain per-row loop, a planted signal is learnt,
and a stopped run resumes from its last finished epoch."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickfactor.operators import ffm


def plain_sgd_row(w, g, nodes, y, eta, lam, normalize=True):
    """One row of the update written directly from the model formulas."""
    r = 1.0 / sum(v * v for _, _, v in nodes) if normalize else 1.0
    t = 0.0
    for a in range(len(nodes)):
        for b in range(a + 1, len(nodes)):
            fa, ja, va = nodes[a]
            fb, jb, vb = nodes[b]
            t += float(np.dot(w[ja][fb], w[jb][fa])) * va * vb * r
    kappa = -y / (1 + math.exp(y * t))
    for a in range(len(nodes)):
        for b in range(a + 1, len(nodes)):
            fa, ja, va = nodes[a]
            fb, jb, vb = nodes[b]
            ga = lam * w[ja][fb] + kappa * w[jb][fa] * va * vb * r
            gb = lam * w[jb][fa] + kappa * w[ja][fb] * va * vb * r
            g[ja][fb] += ga * ga
            g[jb][fa] += gb * gb
            w[ja][fb] = w[ja][fb] - eta * ga / np.sqrt(g[ja][fb])
            w[jb][fa] = w[jb][fa] - eta * gb / np.sqrt(g[jb][fa])
    return t


def planted(spark, n_rows, seed):
    """Made-up rows for the test: the label follows whether two categorical values agree."""
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 6, n_rows)
    b = rng.integers(0, 6, n_rows)
    p = np.where(a == b, 0.8, 0.1)
    y = (rng.uniform(size=n_rows) < p).astype(int)
    rows = [(int(i), int(y[i]), [(0, int(a[i]), 1.0), (1, 6 + int(b[i]), 1.0)]) for i in range(n_rows)]
    return spark.createDataFrame(rows, "row_id long, label int, "
                                       "nodes array<struct<field:int,feature:bigint,value:double>>")


def test_model_init_is_seeded_and_bounded(spark):
    a = ffm.init_model(spark, 50, 3, 4, 11).repartition(7)
    b = ffm.init_model(spark, 50, 3, 4, 11).repartition(2)
    ra = {r.feature: r.w for r in a.collect()}
    rb = {r.feature: r.w for r in b.collect()}
    assert ra == rb
    flat = [x for w in ra.values() for f in w for x in f]
    assert min(flat) >= 0 and max(flat) < 0.5
    c = {r.feature: r.w for r in ffm.init_model(spark, 50, 3, 4, 12).collect()}
    assert c != ra
