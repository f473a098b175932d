"""Approximate queries against exact answers, within the bounds they promise."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from clickfactor.plans import profiles
from clickfactor.sources.tables import table_path


def exact(folder, sql):
    con = duckdb.connect()
    for name in ("impressions", "daily_stats"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).fetchall()


def test_distinct_visitors_within_five_percent_and_exact_when_small(spark, odd):
    got = {r.domain_name: r.visitors for r in profiles.approx_distinct_visitors_per_domain(spark, odd).collect()}
    want = dict(exact(odd, "SELECT domain_name, count(DISTINCT visitor_id) FROM impressions GROUP BY 1"))
    assert set(got) == set(want)
    for domain, n in want.items():
        if n < 100:
            assert got[domain] == n
        else:
            assert abs(got[domain] - n) <= 0.05 * n


def test_daily_quantiles_are_values_within_rank_bound(spark, odd):
    got = profiles.approx_daily_impression_quantiles(spark, odd).collect()
    stats = pd.read_parquet(table_path(odd, "daily_stats"))
    for row in got:
        values = np.sort(stats.loc[stats.stats_day == row.stats_day, "scaled_impression"].to_numpy())
        n = len(values)
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, odd):
    got = {r.kid: r.rows for r in profiles.heavy_hitter_keywords(spark, odd).collect()}
    counts = dict(exact(odd, "SELECT kid, count(*) FROM impressions WHERE kid IS NOT NULL GROUP BY 1"))
    total = exact(odd, "SELECT count(*) FROM impressions")[0][0]
    for kid, c in counts.items():
        if c >= 0.005 * total:
            assert kid in got
        if c < 0.0025 * total:
            assert kid not in got
    for kid, est in got.items():
        assert abs(est - counts[kid]) <= 0.001 * total
